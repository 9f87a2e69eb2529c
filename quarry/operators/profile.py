"""Profiling and data-quality checks, each one pass of partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: Spark SQL type, rows, non-NULL and NULL counts.

    One aggregation for all columns; empty strings count as values.
    """
    cols = list(cols or df.columns)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"{c}__non_null") for c in cols]
    wide = df.agg(*aggs)
    parts = [f"named_struct('column_name', '{c}', 'data_type', '{types[c]}', "
             f"'rows', __rows, 'non_null', `{c}__non_null`, "
             f"'nulls', __rows - `{c}__non_null`)" for c in cols]
    return wide.select(F.expr(f"inline(array({', '.join(parts)}))"))


def cardinality_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, exact distinct non-NULL values, and repeats.

    repeats = rows minus distinct values counting NULL as one value.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"{c}__d"))
        aggs.append(F.max(F.col(f"`{c}`").isNull().cast("int")).alias(f"{c}__hasnull"))
    wide = df.agg(*aggs)
    parts = [f"named_struct('column_name', '{c}', 'rows', __rows, "
             f"'distinct_values', `{c}__d`, "
             f"'repeats', __rows - `{c}__d` - coalesce(`{c}__hasnull`, 0))" for c in cols]
    return wide.select(F.expr(f"inline(array({', '.join(parts)}))")) \
        .withColumn("repeats", F.col("repeats").cast("bigint"))


def approx_cardinality_profile(df: DataFrame, cols: Sequence[str] | None = None,
                               rsd: float = 0.015, exact_below: int = 1000) -> DataFrame:
    """Per column: exact rows and an estimate of distinct non-NULL values.

    One HyperLogLog++ pass over all columns.  Columns whose estimate is small
    (below ``exact_below``) are then counted exactly, which is cheap because
    their partial aggregates hold few values; this makes small counts exact.
    """
    cols = list(cols or df.columns)
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(c) for c in cols]
    est = df.agg(*aggs).first()
    small = [c for c in cols if est[c] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    rows = [(c, int(est["__rows"]), int(exact.get(c, est[c]))) for c in cols]
    return spark.createDataFrame(rows, "column_name string, rows bigint, approx_distinct bigint")


def duplicate_keys(df: DataFrame, keys: Sequence[str],
                   extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Keys seen on more than one row, with their row count (plus extra aggregates)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [e.alias(n) for n, e in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs).where(F.col("rows") > 1)


def duplicate_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring more than once, with the number of surplus copies.

    Grouping treats NULLs as equal, so NULL-bearing rows are matched too.
    Partial aggregation collapses copies before the shuffle, so a row repeated
    many times costs no more than one.
    """
    cols = list(cols or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
            .where(F.col("_k") > 1)
            .select(*cols, (F.col("_k") - 1).cast("bigint").alias("extra_copies")))


def duplicate_copies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Every copy of a row after the first (rows themselves, not counts)."""
    cols = list(cols or df.columns)
    w = Window.partitionBy(*cols).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn > 1").drop("_rn")


def negative_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: non-NULL values and negative values."""
    aggs = []
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"{c}__non_null"))
        aggs.append(F.count_if(F.col(c) < 0).alias(f"{c}__negatives"))
    wide = df.agg(*aggs)
    parts = [f"named_struct('column_name', '{c}', 'non_null', `{c}__non_null`, "
             f"'negatives', `{c}__negatives`)" for c in cols]
    return wide.select(F.expr(f"inline(array({', '.join(parts)}))"))


def rule_violations(df: DataFrame, rules: Mapping[str, Column], digits: int = 2) -> DataFrame:
    """Per named rule: rows breaking it and their percentage of all rows.

    A rule is a Column that is true when the row breaks it; NULL is not broken.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.coalesce(e, F.lit(False))).alias(f"r{i}") for i, e in enumerate(rules.values())]
    wide = df.agg(*aggs)
    parts = [f"named_struct('rule', '{name}', 'violations', r{i})" for i, name in enumerate(rules)]
    return (wide.select("__rows", F.expr(f"inline(array({', '.join(parts)}))"))
            .select("rule", "violations",
                    F.round(F.try_divide(100.0 * F.col("violations"), F.col("__rows")), digits)
                    .cast("double").alias("pct")))
