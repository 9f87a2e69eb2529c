"""Logistic regression by Newton's method with distributed sufficient statistics.

Each Newton step is one Spark job: every partition computes, with NumPy on
its Arrow batches, the gradient, Hessian and log-likelihood contributions
of each model being fitted, and Spark sums them with a tree aggregation.  Only the k x k systems
(k = model size) are solved on the driver.  Many models (for example every
candidate of a forward-selection step) are fitted together in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.stats.distributions import normal_two_sided

Z95 = 1.959964


@dataclass
class LogitFit:
    features: list[str]
    intercept: bool
    coef: np.ndarray
    hessian: np.ndarray
    loglik: float
    n: int
    iterations: int

    @property
    def params(self) -> int:
        return len(self.coef)

    @property
    def aic(self) -> float:
        return 2 * self.params - 2 * self.loglik

    def std_err(self) -> np.ndarray:
        return np.sqrt(np.diag(np.linalg.inv(self.hessian)))


def _stats_fn(cols, models, betas, intercept, label):
    idx = [[cols.index(f) for f in m] for m in models]

    def fn(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            y = pdf[label].to_numpy(dtype=float)
            out = []
            for mi, ix in enumerate(idx):
                xm = x[:, ix]
                if intercept:
                    xm = np.hstack([np.ones((len(y), 1)), xm])
                eta = xm @ betas[mi]
                p = 1.0 / (1.0 + np.exp(-eta))
                w = p * (1.0 - p)
                grad = xm.T @ (y - p)
                hess = (xm * w[:, None]).T @ xm
                ll = float(np.sum(y * eta - np.logaddexp(0.0, eta)))
                out.append(np.concatenate([grad, hess.ravel(), [ll]]))
            yield pd.DataFrame({"v": [np.concatenate(out)]})
    return fn


def _newton_pass(data: DataFrame, cols, models, betas, intercept, label):
    fn = _stats_fn(cols, models, betas, intercept, label)
    parts = data.mapInPandas(fn, "v array<double>")
    # One partial vector per Arrow batch, summed by a tree aggregation.
    vec = parts.select(Summarizer.sum(array_to_vector("v")).alias("s")).first()["s"].toArray()
    res, off = [], 0
    for b in betas:
        k = len(b)
        grad = vec[off:off + k]
        hess = vec[off + k:off + k + k * k].reshape(k, k)
        ll = vec[off + k + k * k]
        res.append((grad, hess, ll))
        off += k + k * k + 1
    return res


def fit_logistic_models(df: DataFrame, models: Sequence[Sequence[str]], label: str,
                        intercept: bool = True, l2: float = 0.0, max_iter: int = 100,
                        tol: float = 1e-9) -> list[LogitFit]:
    """Fit one logistic model per feature list on the complete rows of ``df``.

    Objective: log-likelihood minus ``l2 * |w|^2 / 2`` (the intercept is not
    penalised).  Newton steps with step halving; all models share each pass.
    """
    models = [list(m) for m in models]
    cols = sorted({f for m in models for f in m})
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols],
                     F.col(label).cast("double").alias(label)).dropna()
    data = materialize(data)
    n = data.count()
    k_of = [len(m) + (1 if intercept else 0) for m in models]
    betas = [np.zeros(k) for k in k_of]
    pen = [np.diag([0.0] * (1 if intercept else 0) + [l2] * len(m)) for m in models]
    prev = [None] * len(models)
    steps = [np.zeros(k) for k in k_of]
    done = [False] * len(models)
    last = None
    iters = 0
    for it in range(max_iter):
        iters = it + 1
        last = _newton_pass(data, cols, models, betas, intercept, label)
        for i, (grad, hess, ll) in enumerate(last):
            obj = ll - 0.5 * betas[i] @ pen[i] @ betas[i]
            if prev[i] is not None and obj < prev[i] - 1e-10 and np.max(np.abs(steps[i])) > tol:
                steps[i] = steps[i] / 2.0
                betas[i] = betas[i] - steps[i]
                continue
            prev[i] = obj
            g = grad - pen[i] @ betas[i]
            h = hess + pen[i]
            step = np.linalg.solve(h, g)
            if np.max(np.abs(step)) < tol:
                done[i] = True
                steps[i] = np.zeros_like(step)
                continue
            done[i] = False
            steps[i] = step
            betas[i] = betas[i] + step
        if all(done):
            break
    final = _newton_pass(data, cols, models, betas, intercept, label) if not all(done) else last
    data.unpersist()
    return [LogitFit(m, intercept, betas[i], final[i][1] + pen[i], final[i][2], n, iters)
            for i, m in enumerate(models)]


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, intercept: bool = True,
                 l2: float = 0.0, **kw) -> LogitFit:
    """Fit one logistic model."""
    return fit_logistic_models(df, [features], label, intercept, l2, **kw)[0]


def logit_summary(df: DataFrame, features: Sequence[str], label: str, intercept: bool = False) -> DataFrame:
    """Coefficients, standard errors (inverse Fisher information), z, p and 95% intervals."""
    fit = fit_logistic(df, features, label, intercept)
    se = fit.std_err()
    names = (["intercept"] if intercept else []) + list(features)
    rows = []
    for i, f in enumerate(names):
        z = fit.coef[i] / se[i]
        p = normal_two_sided(z)
        rows.append((f, float(fit.coef[i]), float(se[i]), float(z), float(p),
                     float(fit.coef[i] - Z95 * se[i]), float(fit.coef[i] + Z95 * se[i]), bool(p < 0.05)))
    return df.sparkSession.createDataFrame(
        rows, "feature string, coef double, std_err double, z double, p_value double, "
              "ci_low double, ci_high double, significant boolean")


def odds_ratios(summary: DataFrame) -> DataFrame:
    """Odds ratios and 95% intervals from a ``logit_summary`` result."""
    return summary.select("feature", F.exp("coef").alias("odds_ratio"),
                          F.exp(F.col("coef") - Z95 * F.col("std_err")).alias("or_low"),
                          F.exp(F.col("coef") + Z95 * F.col("std_err")).alias("or_high"))


def forward_selection(df: DataFrame, candidates: Sequence[str], label: str) -> DataFrame:
    """Add, one at a time, the feature that lowers AIC most; stop when none does.

    The model has an unpenalised intercept; ties go to the feature name that
    sorts first.  All candidates of a step are fitted in the same passes.
    """
    data = df.select(*candidates, label).where(F.col(label).isNotNull())
    data = materialize(data.dropna())
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("m")).first()
    n, m = stats["n"], stats["m"]
    ll0 = n * (m * np.log(m) + (1 - m) * np.log(1 - m)) if 0 < m < 1 else 0.0
    current_aic = 2 * 1 - 2 * ll0
    chosen: list[str] = []
    rows = []
    remaining = sorted(candidates)
    while remaining:
        fits = fit_logistic_models(data, [chosen + [c] for c in remaining], label, intercept=True)
        best = min(range(len(remaining)), key=lambda i: (fits[i].aic, remaining[i]))
        if not fits[best].aic < current_aic:
            break
        current_aic = fits[best].aic
        chosen.append(remaining.pop(best))
        rows.append((len(chosen), chosen[-1], float(current_aic)))
    data.unpersist()
    return df.sparkSession.createDataFrame(rows, "step int, feature string, aic double")
