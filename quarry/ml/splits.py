"""Repeatable samples, splits and folds that depend only on a key and a seed.

Membership comes from an MD5-based hash of ``seed:key``, so it does not
change with partitioning or run order.  Stratified variants rank rows by
hash within each stratum with a distributed rank: rows are cut into hash
ranges, ranges are counted, and offsets are added to ranks within each
range, so no stratum is ever ordered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import key_hash, key_unit


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose keyed hash falls below ``fraction``; a smaller fraction gives a subset."""
    return df.where(key_unit(F.col(key), seed) < fraction)


def train_test_split(df: DataFrame, key: str, size: float = 0.33, seed: int = 42) -> DataFrame:
    """Add ``side`` (train or test); about ``size`` of rows go to test."""
    return df.withColumn("side", F.when(key_unit(F.col(key), seed) < size, "test").otherwise("train"))


def train_test_split_count(df: DataFrame, key: str, n_test: int, seed: int = 42) -> DataFrame:
    """Add ``side`` with exactly ``n_test`` test rows: the smallest keyed hashes.

    Planned as a top-k (each task keeps its n best), then a left semi check.
    """
    h = df.withColumn("_h", key_hash(F.col(key), seed))
    test = h.orderBy("_h", key).limit(n_test).select(key, F.lit("test").alias("_side"))
    return (h.join(test, key, "left")
            .withColumn("side", F.coalesce("_side", F.lit("train"))).drop("_h", "_side"))


def stratified_rank(df: DataFrame, key: str, strata: Sequence[str], seed: int = 42,
                    buckets: int = 2 ** 16, name: str = "_rank") -> DataFrame:
    """0-based rank of each row by keyed hash within its stratum, computed without a
    single-task window: rank = rows of the stratum in lower hash ranges + rank in range.
    Hashes spread evenly over the ranges, so a billion rows of a stratum leave some 15,000 in each."""
    h = df.withColumn("_h", key_hash(F.col(key), seed))
    h = h.withColumn("_b", (F.col("_h") * buckets / F.lit(2 ** 32)).cast("int"))
    counts = h.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_off = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*strata, "_b", F.coalesce(F.sum("_c").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(*strata, "_b").orderBy("_h", key)
    ranked = h.withColumn("_r", F.row_number().over(w_in) - 1)
    out = ranked.join(offsets.withColumnsRenamed({c: f"_s_{c}" for c in [*strata, "_b"]}),
                      [ranked[c].eqNullSafe(F.col(f"_s_{c}")) for c in [*strata, "_b"]], "inner")
    return (out.withColumn(name, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_h", "_b", "_r", "_off", *[f"_s_{c}" for c in [*strata, "_b"]]))


def assign_folds(df: DataFrame, key: str, k: int, stratify: Sequence[str] = (), seed: int = 42,
                 name: str = "fold") -> DataFrame:
    """Fold number 0..k-1; stratified folds give each stratum's rows to folds in turn."""
    if not stratify:
        return df.withColumn(name, F.pmod(key_hash(F.col(key), seed), F.lit(k)).cast("int"))
    r = stratified_rank(df, key, stratify, seed)
    return r.withColumn(name, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def stratified_split(df: DataFrame, key: str, strata: Sequence[str], size: float = 0.2,
                     seed: int = 42, name: str = "side") -> DataFrame:
    """Add ``side``: exactly ``size`` of each stratum's rows (rounded) go to test."""
    r = stratified_rank(df, key, strata, seed)
    test = F.floor((F.col("_rank") + 1) * size) > F.floor(F.col("_rank") * size)
    return r.withColumn(name, F.when(test, "test").otherwise("train")).drop("_rank")


def group_stratified_split(df: DataFrame, group: str, label: str, size: float = 0.2,
                           seed: int = 42, name: str = "side") -> DataFrame:
    """Split whole groups (e.g. orders) so each label keeps its share.

    A group is stratified by its most common label (ties to the smallest);
    every row of the group takes the group's side.
    """
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("_n"))
    g_label = counts.groupBy(group).agg(F.min(F.struct((-F.col("_n")).alias("_m"), F.col(label).alias("_l")))
                                        .alias("_x")).select(group, F.col("_x._l").alias("_stratum"))
    sides = stratified_split(g_label, group, ["_stratum"], size, seed, name).select(group, name)
    return df.join(sides, group, "left")


def group_assign_folds(df: DataFrame, group: str, label: str, k: int, seed: int = 42,
                       name: str = "fold") -> DataFrame:
    """Stratified k folds of whole groups (e.g. orders): every row of a group shares a fold."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("_n"))
    g_label = counts.groupBy(group).agg(F.min(F.struct((-F.col("_n")).alias("_m"), F.col(label).alias("_l")))
                                        .alias("_x")).select(group, F.col("_x._l").alias("_stratum"))
    folds = assign_folds(g_label, group, k, ["_stratum"], seed, name).select(group, name)
    return df.join(folds, group, "left")
