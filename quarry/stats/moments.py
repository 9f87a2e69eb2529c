"""Counts, means and sample covariances of numeric columns in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_aggs(cols: Sequence[str]) -> list[Column]:
    """Aggregates giving n, the means and the upper triangle of the sample covariance."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.avg(F.col(c)).alias(f"__m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(F.col(a), F.col(cols[j])).alias(f"__c{i}_{j}"))
    return aggs


def _unpack(row, p: int) -> tuple[int, np.ndarray, np.ndarray]:
    n = int(row["__n"])
    mean = np.array([row[f"__m{i}"] if row[f"__m{i}"] is not None else np.nan for i in range(p)], float)
    cov = np.full((p, p), np.nan)
    for i in range(p):
        for j in range(i, p):
            v = row[f"__c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return n, mean, cov


def moments(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """n, mean vector and sample covariance matrix of complete rows of ``cols``."""
    cols = list(cols)
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    return _unpack(complete.agg(*moment_aggs(cols)).first(), len(cols))


def grouped_moments(df: DataFrame, cols: Sequence[str], by: str) -> dict:
    """Per group value: n, mean vector and sample covariance (one aggregation, few rows collected)."""
    cols = list(cols)
    complete = df.select(F.col(by), *[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    rows = complete.groupBy(by).agg(*moment_aggs(cols)).collect()
    return {r[by]: _unpack(r, len(cols)) for r in rows}


def pooled_covariance(groups: dict) -> tuple[int, np.ndarray]:
    """Pooled within-group covariance: summed cross-products over (n - groups)."""
    n = sum(g[0] for g in groups.values())
    p = next(iter(groups.values()))[2].shape[0]
    s = np.zeros((p, p))
    for cnt, _, cov in groups.values():
        if cnt > 1:
            s += (cnt - 1) * cov
    return n, s / (n - len(groups))


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair, long form; NULL for a constant column."""
    _, _, cov = moments(df, cols)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            den = (cov[i, i] * cov[j, j]) ** 0.5
            rows.append((a, b, float(cov[i, j] / den) if den > 0 else None))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def covariance_by_group(df: DataFrame, cols, by: str) -> DataFrame:
    """Per group and ordered pair: n, mean of the first column and sample covariance."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    aggs += [F.covar_samp(a, b).alias(f"c_{a}__{b}") for a in cols for b in cols]
    wide = df.groupBy(by).agg(*aggs)
    parts = [f"named_struct('col_a', '{a}', 'col_b', '{b}', 'mean_a', `m_{a}`, 'covariance', `c_{a}__{b}`)"
             for a in cols for b in cols]
    return wide.select(by, "n", F.expr(f"inline(array({', '.join(parts)}))")) \
        .select(by, "col_a", "col_b", "n", "mean_a", "covariance")


def standardize(df: DataFrame, cols: Sequence[str], scale: bool = True, ddof: int = 1,
                keep: Sequence[str] = ()) -> DataFrame:
    """Centre columns on their means and, with ``scale``, divide by the standard deviation
    (``ddof=1`` sample, ``ddof=0`` population), fitted in one aggregation."""
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), sd(c).alias(f"s_{c}"))]).first()
    out = []
    for c in cols:
        e = F.col(c) - row[f"m_{c}"]
        out.append((e / row[f"s_{c}"] if scale else e).alias(c))
    return df.select(*keep, *out)
