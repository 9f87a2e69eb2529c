"""Aggregations.

All of them are hash aggregations with a map-side partial step, so a hot
key is reduced inside each task before anything is shuffled.  Modes and
box statistics avoid per-group sorts: a mode is an arg-max over pre-counted
values, and whiskers come from a second pass with the fences joined back.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.window import share_of_total
from quarry.operators.quantiles import QUARTILES, exact_quantiles, with_quantiles


def global_agg(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """Whole-table aggregates, one row."""
    return df.agg(*[e.alias(n) for n, e in aggs.items()])


def group_agg(df: DataFrame, keys: Sequence, aggs: Mapping[str, Column]) -> DataFrame:
    """Named aggregates by key columns or expressions (NULL keys form a group)."""
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])


def count_distinct(df: DataFrame, col: str, keys: Sequence = (), name: str = "distinct") -> DataFrame:
    """Exact distinct count of ``col``, global or per key."""
    agg = F.count_distinct(F.col(col)).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def conditional_agg(cond: Column, value: Column | None = None, kind: str = "count") -> Column:
    """Count, sum or share (0-1) of rows meeting ``cond``."""
    if kind == "count":
        return F.count_if(cond)
    if kind == "sum":
        return F.sum(F.when(cond, value))
    if kind == "share":
        return F.try_divide(F.count_if(cond), F.count(F.lit(1)))
    raise ValueError(kind)


def value_counts(df: DataFrame, col: str, by: Sequence[str] = (), normalize: bool = False,
                 digits: int | None = 2) -> DataFrame:
    """Frequency of each non-NULL value (optionally as a percentage within ``by``)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("count"))
    if normalize:
        counts = share_of_total(counts, "count", "pct", digits, within=by)
    return counts


def group_mode(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None,
               count_name: str | None = None) -> DataFrame:
    """Most frequent non-NULL value per group and its count; ties to the smallest value.

    Values are counted first (partial aggregation), then an arg-max over
    ``(count, -value)`` picks the mode without sorting any group.
    """
    name = name or f"{col}_mode"
    counts = (df.where(F.col(col).isNotNull()).groupBy(*keys, col)
              .agg(F.count(F.lit(1)).alias("_n")))
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(col).alias("_v")))
    out = counts.groupBy(*keys).agg(best.alias("_b"))
    cols = [*keys, F.col("_b._v").alias(name)]
    if count_name:
        cols.append((-F.col("_b._neg")).alias(count_name))
    return out.select(*cols)


def string_agg(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ",
               order: str | None = None, name: str | None = None) -> DataFrame:
    """Join non-NULL values per group in ``order``; NULL when there are none."""
    order = order or col
    expr = F.expr(f"listagg(`{col}`, '{sep}') WITHIN GROUP (ORDER BY {order})")
    return df.groupBy(*keys).agg(expr.alias(name or col))


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per column (and group): count, mean, sample std, min, quartiles, max.

    Quartiles interpolate linearly between order statistics and are exact.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in cols])
    long = df.select(*by, F.explode(values).alias("_x")).select(*by, "_x.*")
    keys = [*by, "column_name"]
    stats = long.groupBy(*keys).agg(F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                    F.min("value").alias("min"), F.max("value").alias("max"))
    q = F.col("quantiles")
    return with_quantiles(stats, exact_quantiles(long, "value", QUARTILES, keys), keys).select(
        *keys, "count", "mean", "std", "min", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"), "max")


def group_stddev(df: DataFrame, keys: Sequence[str], col: str, name: str = "std") -> DataFrame:
    """Sample standard deviation per group; NULL for a one-row group."""
    return df.groupBy(*keys).agg(F.stddev_samp(col).alias(name))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, names: Sequence[str] | None = None,
             total: str | None = "total") -> DataFrame:
    """Zero-filled count matrix of ``row`` by the listed ``values`` of ``col``, with row totals.

    The column values are given, so the output schema does not depend on data.
    """
    names = list(names or [str(v) for v in values])
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    out = df.groupBy(row).agg(*aggs)
    if total:
        out = out.withColumn(total, sum((F.col(f"`{n}`") for n in names), F.lit(0)).cast("bigint"))
    return out


def presence_flags(df: DataFrame, key: str, col: str, values: Sequence,
                   names: Sequence[str] | None = None) -> list[Column]:
    """Aggregates giving 0/1 per value: 1 when the group has a row with that value."""
    names = list(names or [f"is_{v}" for v in values])
    return [F.max(F.when(F.col(col) == F.lit(v), 1).otherwise(0)).alias(n)
            for v, n in zip(values, names)]


def count_distribution(df: DataFrame, key: str, name: str = "per_key") -> DataFrame:
    """Rows per key, then keys per row count with their percentage."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    dist = per_key.groupBy(name).agg(F.count(F.lit(1)).alias("keys"))
    return share_of_total(dist, "keys", "pct")


def duration_agg(df: DataFrame, keys: Sequence[str], start: str, end: str,
                 unit: str = "SECOND") -> DataFrame:
    """Mean and total of ``end - start`` in whole ``unit``s, per group."""
    d = F.timestamp_diff(unit, F.col(start), F.col(end))
    return df.groupBy(*keys).agg(F.avg(d).alias("mean_duration"), F.sum(d).alias("total_duration"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts over ``[min, max]``, empty bins included.

    Bin i covers ``[lo + (i-1)w, lo + iw)``; the last bin also holds max.
    The range comes from scalar subqueries, the counts from one partial
    aggregation, and the bin list from a generated ``sequence``.
    """
    spark = df.sparkSession
    v = F.col(col).cast("double")
    lo = df.select(F.min(v)).scalar()
    hi = df.select(F.max(v)).scalar()
    width = (hi - lo) / F.lit(float(bins))
    near = F.least(F.floor((v - lo) / width).cast("int") + 1, F.lit(bins))
    # The quotient is rounded, so a value next to an edge is compared with the edges themselves.
    raw = (F.when(hi == lo, F.lit(1)).when(v < lo + (near - 1) * width, near - 1)
           .when((v >= lo + near * width) & (near < bins), near + 1).otherwise(near))
    counts = (df.where(v.isNotNull()).groupBy(raw.alias("bin"))
              .agg(F.count(F.lit(1)).alias("rows")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.select("bin", (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                       (lo + F.col("bin") * width).alias("bin_high"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "bin_low", "bin_high", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def box_stats(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR, and outlier count.

    Pass one computes quartiles per group; pass two joins the fences back
    (null-safe on the group key) and takes conditional min, max and count.
    """
    if not by:
        keyed = df.withColumn("_all", F.lit(0))
        return box_stats(keyed, col, ["_all"]).drop("_all")
    v = F.col(col).cast("double")
    q = F.col("quantiles")
    quart = (with_quantiles(df.groupBy(*by).agg(F.count(v).alias("n")), exact_quantiles(df, col, QUARTILES, by), by)
             .select(*by, "n", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3")))
    fences = quart.select(*[F.col(b).alias(f"_k_{b}") for b in by],
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # One fence row per group: adaptive execution broadcasts it once its size is known.
    joined = df.join(fences, _null_safe_on(df, fences, by, [f"_k_{b}" for b in by]), "inner")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    wh = joined.groupBy(*by).agg(F.min(F.when(inside, v)).alias("whisker_low"),
                                 F.max(F.when(inside, v)).alias("whisker_high"),
                                 F.count_if(v.isNotNull() & ~inside).alias("outliers"))
    wh = wh.select(*[F.col(b).alias(f"_k_{b}") for b in by], "whisker_low", "whisker_high", "outliers")
    return (quart.join(wh, _null_safe_on(quart, wh, by, [f"_k_{b}" for b in by]), "left")
            .select(*by, "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                    "whisker_low", "whisker_high", "outliers"))


def _null_safe_on(left: DataFrame, right: DataFrame, lcols, rcols) -> Column:
    cond = None
    for a, b in zip(lcols, rcols):
        e = left[a].eqNullSafe(right[b])
        cond = e if cond is None else cond & e
    return cond


def density_curve(df: DataFrame, col: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on a shared grid of ``points`` values.

    Bandwidth is Scott's rule ``h = s * n^(-1/5)`` per group.  Rows are first
    counted per distinct value, so the kernel is evaluated once per distinct
    value and grid point (weighted by its count), never per row and point.
    """
    v = F.col(col).cast("double")
    rows = df.where(v.isNotNull())
    lo = rows.select(F.min(v)).scalar()
    hi = rows.select(F.max(v)).scalar()
    step = (hi - lo) / F.lit(float(points - 1))
    per_group = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(v).alias("_s"))
    per_group = per_group.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    values = rows.groupBy(by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    joined = values.join(per_group, by)
    grid = F.posexplode(F.sequence(F.lit(0), F.lit(points - 1)))
    expanded = joined.select(by, "_v", "_c", "_n", "_h", grid.alias("point", "_k"))
    x = lo + F.col("point") * step
    kern = F.exp(-F.pow((x - F.col("_v")) / F.col("_h"), 2) / 2) / (F.col("_h") * math.sqrt(2 * math.pi))
    return (expanded.groupBy(by, "point")
            .agg((F.sum(F.col("_c") * kern) / F.first("_n")).alias("density"))
            .select(by, F.col("point").cast("int").alias("point"),
                    (lo + F.col("point") * step).alias("x"), "density"))
