"""Canonical correlation, linear discriminant analysis and variance inflation.

Each method reads its input once through one moment aggregation; the small
matrices are factorised on the driver and the results are applied back to
rows as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.stats.moments import grouped_moments, moments, pooled_covariance


def _inv_sqrt(m: np.ndarray) -> np.ndarray:
    vals, vecs = np.linalg.eigh(m)
    if np.any(vals <= 0):
        raise np.linalg.LinAlgError("covariance matrix is singular")
    return vecs @ np.diag(vals ** -0.5) @ vecs.T


@dataclass
class CanonicalModel:
    """Canonical correlations and weights; scores of centred data have variance 1."""
    xs: list[str]
    ys: list[str]
    corr: np.ndarray
    x_weights: np.ndarray
    y_weights: np.ndarray
    x_mean: np.ndarray
    y_mean: np.ndarray
    cov: np.ndarray


def canonical_correlation(df: DataFrame, xs: Sequence[str], ys: Sequence[str]) -> CanonicalModel:
    """Fit canonical correlation from sample covariances (SVD of Sxx^-1/2 Sxy Syy^-1/2).

    Each pair's sign makes its x weight of largest magnitude positive.
    """
    xs, ys = list(xs), list(ys)
    _, mean, cov = moments(df, xs + ys)
    p = len(xs)
    sxx, syy, sxy = cov[:p, :p], cov[p:, p:], cov[:p, p:]
    a_half, b_half = _inv_sqrt(sxx), _inv_sqrt(syy)
    u, d, vt = np.linalg.svd(a_half @ sxy @ b_half)
    k = min(len(xs), len(ys))
    a = a_half @ u[:, :k]
    b = b_half @ vt.T[:, :k]
    for j in range(k):
        if a[np.argmax(np.abs(a[:, j])), j] < 0:
            a[:, j] *= -1
            b[:, j] *= -1
    return CanonicalModel(xs, ys, d[:k], a, b, mean[:p], mean[p:], cov)


def canonical_weights(model: CanonicalModel, spark) -> DataFrame:
    """One row per pair, side and variable: the pair's correlation and the variable's weight."""
    rows = []
    for j in range(len(model.corr)):
        rows += [(j + 1, "x", v, float(model.corr[j]), float(model.x_weights[i, j])) for i, v in enumerate(model.xs)]
        rows += [(j + 1, "y", v, float(model.corr[j]), float(model.y_weights[i, j])) for i, v in enumerate(model.ys)]
    return spark.createDataFrame(rows, "pair int, side string, variable string, corr double, weight double")


def canonical_scores(df: DataFrame, model: CanonicalModel, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's centred values times the weights: u1.., v1.. columns."""
    def score(cols, mean, w) -> Column:
        return sum((F.col(c).cast("double") - float(mean[i])) * float(w[i]) for i, c in enumerate(cols))
    k = len(model.corr)
    return df.select(*keep, *[score(model.xs, model.x_mean, model.x_weights[:, j]).alias(f"u{j + 1}") for j in range(k)],
                     *[score(model.ys, model.y_mean, model.y_weights[:, j]).alias(f"v{j + 1}") for j in range(k)])


def canonical_loadings(model: CanonicalModel, spark) -> DataFrame:
    """Correlation of each variable with its own side's scores, from the fitted moments."""
    p = len(model.xs)
    cov = model.cov
    rows = []
    for j in range(len(model.corr)):
        for side, names, block, w in (("x", model.xs, cov[:p, :p], model.x_weights[:, j]),
                                      ("y", model.ys, cov[p:, p:], model.y_weights[:, j])):
            load = block @ w / np.sqrt(np.diag(block)) / np.sqrt(w @ block @ w)
            rows += [(j + 1, side, v, float(load[i])) for i, v in enumerate(names)]
    return spark.createDataFrame(rows, "pair int, side string, variable string, loading double")


@dataclass
class DiscriminantModel:
    """Two-class linear discriminant: score = x'w + c (positive means class 1)."""
    features: list[str]
    w: np.ndarray
    c: float


def fit_linear_discriminant(df: DataFrame, features: Sequence[str], label: str) -> DiscriminantModel:
    """Pooled-covariance discriminant with observed class priors (classes 0 and 1)."""
    groups = grouped_moments(df, features, label)
    n, s = pooled_covariance(groups)
    (n0, m0, _), (n1, m1, _) = groups[0], groups[1]
    s_inv_m0, s_inv_m1 = np.linalg.solve(s, m0), np.linalg.solve(s, m1)
    w = s_inv_m1 - s_inv_m0
    c = -0.5 * (m1 @ s_inv_m1 - m0 @ s_inv_m0) + np.log(n1 / n) - np.log(n0 / n)
    return DiscriminantModel(list(features), w, float(c))


def discriminant_scores(df: DataFrame, model: DiscriminantModel, keep: Sequence[str] = ()) -> DataFrame:
    """Per row: predicted class, posterior of class 1 and the discriminant score."""
    score = sum(F.col(f).cast("double") * float(model.w[i]) for i, f in enumerate(model.features)) + model.c
    out = df.select(*keep, score.alias("score"))
    return out.select(*keep, F.when(F.col("score") > 0, 1).otherwise(0).alias("predicted"),
                      (1.0 / (1.0 + F.exp(-F.col("score")))).alias("posterior_1"), "score")


def variance_inflation(df: DataFrame, cols: Sequence[str], spark=None) -> DataFrame:
    """1 / (1 - R²) of each column on the others: the diagonal of the inverse correlation matrix."""
    cols = list(cols)
    _, _, cov = moments(df, cols)
    sd = np.sqrt(np.diag(cov))
    corr = cov / np.outer(sd, sd)
    rows = []
    try:
        if not np.all(np.isfinite(corr)) or np.linalg.cond(corr) > 1e12:
            raise np.linalg.LinAlgError("singular")
        inv = np.linalg.inv(corr)
        rows = [(c, float(inv[i, i])) for i, c in enumerate(cols)]
    except np.linalg.LinAlgError:
        rows = [(c, None) for c in cols]
    return (spark or df.sparkSession).createDataFrame(rows, "feature string, vif double")
