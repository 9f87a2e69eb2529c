"""Shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  Sorted by rank over the size of the
source, all sources are spread evenly, so equal cuts of that order match the mixture of the whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def _ranked(rows: DataFrame, group: list[str], place: Column, order: list[str], ranges: int,
            rank: str, total: str | None = None) -> DataFrame:
    """Number rows from 0 by ``order`` within ``group``, without sorting a group in one task.

    ``place`` (from 0 to below 1) must rise with ``order``.  It cuts a group into ranges, which are counted,
    and each range is then ordered on its own.
    """
    rows = rows.withColumn("_range", F.least(F.floor(place * ranges), F.lit(ranges - 1)))
    counts = rows.groupBy(*group, "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total:
        counts = counts.withColumn(total, F.sum("_n").over(Window.partitionBy(*group)))
    keys = [*group, "_range"]
    within = Window.partitionBy(*keys).orderBy(*order)
    return (rows.withColumn("_in", F.row_number().over(within) - 1)
            .join(counts.drop("_n"), keys)
            .withColumn(rank, F.col("_before") + F.col("_in")).drop("_range", "_before", "_in"))


def mixture_shards(rows: DataFrame, key: str, source: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, from 0 without gaps.

    The counts of two shards differ by at most one, and so do, nearly, those of one source in two shards.
    NULL is a source of its own.  Equal rows are told apart by their place only.  ``rows`` should be narrow:
    it is stored once and shuffled by hash.  Work is cut into about as many ranges as each range has rows, so
    neither the ranges nor a large source land in one task.
    """
    names = rows.columns
    rows = rows.withColumn("_source", F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit("")))
    rows = materialize(rows.withColumn("_hash", F.xxhash64(F.lit(seed), F.col(key), *[F.col(c) for c in names])))
    count = rows.count()
    ranges = max(1, math.isqrt(count))
    tie = [c for c in names if c != key]
    uniform = F.col("_hash") / F.lit(2.0**64) + 0.5
    rows = _ranked(rows, ["_source"], uniform, ["_hash", key, *tie], ranges, "_rank", "_size")
    start = F.xxhash64(F.lit(seed), "_source") / F.lit(2.0**64) + 0.5  # keeps many small sources from tying
    rows = materialize(rows.withColumn("_place", (F.col("_rank") + start) / F.col("_size")))
    rows = _ranked(rows.withColumn("_all", F.lit(0)), ["_all"], F.col("_place"),
                   ["_place", "_hash", key, *tie], ranges, "_rank")
    shard = F.expr(f"(_rank * {shards}) div {max(count, 1)}")
    first = F.expr(f"(shard * {count} + {shards} - 1) div {shards}")
    return (rows.withColumn("shard", shard).withColumn("slot", F.col("_rank") - first)
            .select(*names, F.col("shard").cast("int"), F.col("slot").cast("long")))
