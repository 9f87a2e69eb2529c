"""Exact deduplication of texts that differ only in white space, safe for texts copied without limit.

Only texts whose digest occurs more than once are compared.  They are combined in three stages, each on the
full text: within each task, then within salted groups, then over the salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import numbered, without_rows
from quarry.session import materialize

SALTS = 32
ASCII_SPACES = " \t\n\x0b\f\r"


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; NULL is empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACES, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, digest=sha256, salts: int = SALTS) -> DataFrame:
    """For each row of ``docs`` the row that stays of its group of equal texts.

    Reads ``doc_id`` and ``text``.  Returns ``row`` (the row's number by ``numbered``), ``doc_id``,
    ``digest``, ``keep_id``, ``keep_row``, ``group_size`` and ``kept``.  The row with the most characters in
    its original text stays, then the smallest ``doc_id`` (NULL last), then the first row, so one of several
    equal rows stays.  NULL texts count as empty and are copies of each other.  ``digest`` only narrows the
    comparison: texts with one digest but other content stay apart.
    """
    normal = without_spaces(F.col("text"))
    rows = numbered(docs.select("doc_id", "text"), "row").select(
        "row", "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("characters"), normal.alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    repeated = (docs.select(digest(normal).alias("digest")).groupBy("digest").count()
                .where("count > 1").select("digest", F.lit(True).alias("repeated")))
    rows = materialize(rows.join(repeated, "digest", "left")
                       .withColumn("content", F.when(F.col("repeated"), F.col("content"))))

    rank = F.struct("characters", (-F.col("doc_id")).alias("by_id"), (-F.col("row")).alias("by_row"), "doc_id", "row")
    winners = (rows.where("repeated")
               .groupBy("digest", "content", (F.spark_partition_id() % salts).alias("salt"))
               .agg(F.max(rank).alias("best"), F.count("*").alias("size"))
               .groupBy("digest", "content")
               .agg(F.max("best").alias("best"), F.sum("size").alias("size")))
    found = rows.join(winners, ["digest", "content"], "left")
    return found.select(
        "row", "doc_id", "digest",
        F.when(F.col("repeated"), F.col("best.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("best.row", "row").alias("keep_row"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.coalesce("best.row", "row") == F.col("row")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns as before."""
    return without_rows(docs, exact_duplicates(docs).where(~F.col("kept")))
