"""Exact quantiles of any number of values, without holding a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

RANGE_VALUES = 1_000_000
QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(df: DataFrame, column: str, shares: Sequence[float] = QUARTILES, by: Sequence[str] = (),
                    range_values: int = RANGE_VALUES) -> DataFrame:
    """Per group of ``by`` the quantiles of a column in ``quantiles``, interpolated between the nearest two values.

    Equal values are counted first.  The distinct ones of a group are cut into ranges of about ``range_values``, whose
    running totals tell in which range each quantile lies and at which place.  NULL values are skipped; a group
    without others has no row.  NULL is a group of its own.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    counted = materialize(df.select(group.alias("group"), F.col(column).cast("double").alias("value")).dropna(subset=["value"])
                          .groupBy("group", "value").agg(F.count("*").alias("n")))
    ranges = 1 + counted.count() // range_values
    if ranges > 1:
        edges = counted.groupBy("group").agg(
            F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 100 * ranges).alias("edges"))
        counted = counted.join(edges, "group").select(
            "group", "value", "n", F.size(F.filter("edges", lambda edge: edge < F.col("value"))).alias("range"))
    else:
        counted = counted.withColumn("range", F.lit(0))
    sizes = counted.groupBy("group", "range").agg(F.sum("n").alias("rows"))
    ahead, whole = Window.partitionBy("group").orderBy("range"), Window.partitionBy("group")
    offsets = sizes.select("group", "range", (F.sum("rows").over(ahead) - F.col("rows")).alias("before"),
                           F.sum("rows").over(whole).alias("total"))
    inside = Window.partitionBy("group", "range").orderBy("value")
    placed = counted.withColumn("upto", F.sum("n").over(inside)).join(offsets, ["group", "range"])
    end = F.col("before") + F.col("upto")

    found, quantiles = [], []
    for i, share in enumerate(shares):
        position = (F.col("total") - 1) * F.lit(float(share))
        for name, place in (("low", F.floor(position)), ("high", F.ceil(position))):
            found.append(F.max(F.when((end - F.col("n") <= place) & (place < end), F.col("value"))).alias(f"{name}{i}"))
        part = position - F.floor(position)
        quantiles.append(F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}"))
                         .otherwise((1 - part) * F.col(f"low{i}") + part * F.col(f"high{i}")))
    return (placed.groupBy("group", "total").agg(*found)
            .select(*[F.col("group")[x].alias(x) for x in by], F.array(*quantiles).alias("quantiles")))


def with_quantiles(stats: DataFrame, quantiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``stats`` with its ``quantiles``, NULL where the group has none."""
    if not by:
        return stats.withColumn("quantiles", quantiles.select("quantiles").scalar())

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_group", F.struct(*by))

    return keyed(stats).join(keyed(quantiles).select("_group", "quantiles"), "_group", "left").drop("_group")
