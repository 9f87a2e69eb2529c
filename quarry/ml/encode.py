"""Encoders: one-hot columns, first-appearance label codes, feature assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_hot(df: DataFrame, col: str, values: Sequence, prefix: str = "is_") -> DataFrame:
    """A named 0/1 column per listed category (none dropped); 0 for NULL and unlisted values."""
    return df.withColumns({f"{prefix}{v}": F.when(F.col(col) == F.lit(v), 1).otherwise(0)
                           for v in values})


def label_encode(df: DataFrame, col: str, order: str, name: str = "code") -> DataFrame:
    """Integer codes in order of first appearance (by ``order``); NULL gets -1.

    The dictionary is one row per distinct value (first position by ``min``),
    numbered by a window over that small result, then joined back.
    """
    firsts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(order).alias("_first"))
    codes = firsts.select(col, (F.row_number().over(Window.orderBy("_first", col)) - 1)
                          .cast("int").alias(name))
    out = df.join(codes, col, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(-1)))


def assemble_features(df: DataFrame, features: Sequence[str], label: str | None = None,
                      keep: Sequence[str] = (), output: str = "features") -> DataFrame:
    """Complete rows only, features in a fixed order packed into one vector column."""
    needed = list(features) + ([label] if label else [])
    complete = df.dropna(subset=needed)
    casted = complete.select(*keep, *[F.col(f).cast("double").alias(f) for f in features],
                             *([F.col(label).cast("double").alias("label")] if label else []))
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(casted)
