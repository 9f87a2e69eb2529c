"""Hypothesis tests from grouped aggregates: chi-square independence, Welch t, Hotelling T²."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.stats.distributions import chi2_upper, f_upper, t_two_sided
from quarry.stats.moments import grouped_moments, pooled_covariance


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square test of independence of two categorical columns (no continuity correction).

    Observed counts come from one grouped count and margins from that small
    table; only the final row is collected.
    """
    obs = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    rows_a = obs.groupBy(a).agg(F.sum("o").alias("ra"))
    rows_b = obs.groupBy(b).agg(F.sum("o").alias("rb"))
    n = obs.select(F.sum("o")).scalar()
    # Sum of (O - E)^2 / E over all cells equals sum of O^2 / E over non-empty cells
    # minus n, so empty cells never have to be generated.
    full = obs.join(rows_a, a).join(rows_b, b)
    e = F.col("ra") * F.col("rb") / n
    stat = full.agg((F.sum(F.col("o") * F.col("o") / e) - F.first(n)).alias("statistic"),
                    F.count_distinct(a).alias("ka"), F.count_distinct(b).alias("kb"),
                    F.first(n).alias("n")).first()
    dof = int((stat["ka"] - 1) * (stat["kb"] - 1))
    p = chi2_upper(stat["statistic"], dof) if dof > 0 else float("nan")
    return df.sparkSession.createDataFrame(
        [(float(stat["statistic"]), dof, float(p), int(stat["n"]))],
        "statistic double, df int, p_value double, n bigint")


def welch_t_test(df: DataFrame, col: str, group: str, first, second) -> DataFrame:
    """Welch two-sample t test of ``col`` between ``group == first`` and ``group == second``."""
    g = df.where(F.col(group).isin(first, second) & F.col(col).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(col).cast("double")).alias("m"),
        F.var_samp(F.col(col).cast("double")).alias("v"))
    s = {r[group]: r for r in g.collect()}
    a, b = s[first], s[second]
    se2 = a["v"] / a["n"] + b["v"] / b["n"]
    t = (a["m"] - b["m"]) / np.sqrt(se2)
    dof = se2 ** 2 / ((a["v"] / a["n"]) ** 2 / (a["n"] - 1) + (b["v"] / b["n"]) ** 2 / (b["n"] - 1))
    return df.sparkSession.createDataFrame(
        [(int(a["n"]), int(b["n"]), float(a["m"]), float(b["m"]), float(t), float(dof),
          float(t_two_sided(t, dof)))],
        "n1 bigint, n0 bigint, mean1 double, mean0 double, t double, df double, p_value double")


def hotelling_t2(df: DataFrame, cols: Sequence[str], group: str) -> dict:
    """Two-sample Hotelling T² with pooled covariance; returns t2, f, df1, df2 and p."""
    groups = grouped_moments(df, cols, group)
    if len(groups) != 2:
        raise ValueError("Hotelling's test needs exactly two groups")
    (n1, m1, _), (n2, m2, _) = groups.values()
    n, s = pooled_covariance(groups)
    p = len(cols)
    d = m1 - m2
    t2 = n1 * n2 / n * float(d @ np.linalg.solve(s, d))
    f = t2 * (n - p - 1) / (p * (n - 2))
    df2 = n - p - 1
    return {"t2": t2, "f": f, "df1": float(p), "df2": float(df2), "p": f_upper(f, p, df2)}
