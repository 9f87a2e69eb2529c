"""Joins.  Strategy is left to Catalyst and adaptive execution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inner_join(df: DataFrame, right: DataFrame, on) -> DataFrame:
    """Equi-join keeping matched rows."""
    return df.join(right, on, "inner")


def left_join(df: DataFrame, right: DataFrame, on) -> DataFrame:
    """Keep every left row; NULL keys never match (unlike pandas)."""
    return df.join(right, on, "left")


def inequality_join(df: DataFrame, right: DataFrame, keys: Sequence[str], cond: Column,
                    how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with an extra condition such as a date before/after test.

    The equality keeps it a hash or sort-merge join; ``cond`` is a residual filter.
    Refer to the sides as ``df.alias('l')`` and ``right.alias('r')`` in ``cond``.
    """
    l, r = df.alias("l"), right.alias("r")
    eq = None
    for k in keys:
        e = F.col(f"l.{k}") == F.col(f"r.{k}")
        eq = e if eq is None else eq & e
    return l.join(r, eq & cond, how)


def semi_join(df: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows with at least one match (correlated ``EXISTS``)."""
    return df.join(right, on, "left_semi")


def anti_join(df: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows with no match."""
    return df.join(right, on, "left_anti")


def update_from(df: DataFrame, source: DataFrame, on: Sequence[str], col: str,
                value: str, default=None) -> DataFrame:
    """Fill ``col`` from ``source.value``, keyed by ``on`` (source keys unique).

    A matched NULL takes ``default``; an unmatched row keeps its old value
    (NULL when ``col`` is new).
    """
    src = source.select(*on, F.col(value).alias("__v"), F.lit(True).alias("__m"))
    joined = df.join(src, list(on), "left")
    old = F.col(col) if col in df.columns else F.lit(None)
    new = F.when(F.col("__m"), F.coalesce(F.col("__v"), F.lit(default))).otherwise(old)
    return joined.withColumn(col, new).drop("__v", "__m")


def milestone_join(df: DataFrame, key: str, state: str, time: str,
                   start_state, end_state, first_only: bool = True) -> DataFrame:
    """Pair each entity's end milestone with its start milestone.

    With ``first_only`` the earliest time of each milestone per key is used,
    computed by one grouped aggregation instead of a self-join.
    """
    if first_only:
        return (df.groupBy(key).agg(
            F.min(F.when(F.col(state) == start_state, F.col(time))).alias("start_time"),
            F.min(F.when(F.col(state) == end_state, F.col(time))).alias("end_time"))
            .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()))
    s = df.where(F.col(state) == start_state).select(key, F.col(time).alias("start_time"))
    e = df.where(F.col(state) == end_state).select(key, F.col(time).alias("end_time"))
    return s.join(e, key, "left")
