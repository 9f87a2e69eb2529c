"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 256


def fold(key: Column, folds: int) -> Column:
    """A repeatable fold from 0 to ``folds`` - 1 by the CRC-32 of the key as text; NULL keys are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0)).cast("int")


def chunks(values: pa.Array, size: int = CHUNK) -> Iterator[list[bytes]]:
    """The UTF-8 bytes of a text array, a few texts at a time; NULL is empty."""
    for at in range(0, len(values), size):
        part = values.slice(at, size)
        yield [x or b"" for x in part.cast(pa.large_binary()).to_pylist()]


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a distinct number for each row.

    The numbers repeat when the rows come in a repeatable order, as from a file scan or a stored table.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def without_rows(df: DataFrame, dropped: DataFrame) -> DataFrame:
    """``df`` without the rows whose number by ``numbered`` is in column ``row`` of ``dropped``."""
    name = "_row"
    while name in df.columns:
        name += "_"
    return numbered(df, name).join(dropped.select(F.col("row").alias(name)), name, "left_anti").drop(name)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_bytes: int, max_text: int) -> DataFrame:
    """A bounded sample of labelled texts for fitting a classifier: columns ``text`` and ``label``.

    Joins on ``doc_id`` (a key labelled more than once counts as 1 if any label is 1; rows without a key,
    text or label are left out).  Texts over ``max_text`` bytes are not learned from.  If the rest exceeds
    ``max_bytes``, texts are taken by a hash of the key, so that about that many bytes remain.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    texts = docs.select("doc_id", "text", F.octet_length("text").alias("size"))
    known = texts.where(F.col("size").between(1, max_text)).join(marks, "doc_id")
    total = known.agg(F.sum("size")).first()[0] or 0
    share = min(1.0, max_bytes / max(total, 1))
    steps = 1_000_000
    return (known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(steps)) < int(share * steps))
            .select("doc_id", "text", F.col("label").cast("int").alias("label")))
