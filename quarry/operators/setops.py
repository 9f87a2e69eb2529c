"""Sorts, limits and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Total sort on several keys; give NULL placement explicitly in ``keys``."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Top k rows in ``order`` (add a tie-breaker for a stable answer).

    Planned as ``TakeOrderedAndProject``: each task keeps its k best rows.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    ties: bool = True, name: str = "rank") -> DataFrame:
    """Best k rows per group; with ``ties`` every row tied at rank k is kept.

    Catalyst turns the rank filter into a ``WindowGroupLimit`` that trims
    each group before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(name, fn.over(w)).where(F.col(name) <= k)


def union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = df
    for o in others:
        out = out.unionByName(o)
    return out


def union_distinct(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Concatenate and deduplicate."""
    return union_all(df, *others).distinct()


def except_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Set difference, deduplicated (SQL ``EXCEPT``)."""
    return df.subtract(other)
