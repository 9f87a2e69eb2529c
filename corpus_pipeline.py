"""From raw documents to training sequences: five stages, each on what the one before it kept.

Toxic texts go, then texts of poor quality, then copies that differ only in white space, then all but one of
each group of near duplicates; the rest is packed into training sequences.  Every stage takes the session, the
documents and the folder of tables (for ``labels``), and all but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, quality, queries, simhash, toxicity
from quarry.session import materialize
from quarry.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic, by a model fitted to labelled ones among them."""
    model = queries.toxicity_model(docs, load_table(spark, data_dir, "labels"))
    return docs.where(toxicity.scorer(model)("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier good than poor, by a model fitted to labelled ones among them."""
    weights = queries.quality_weights(docs, load_table(spark, data_dir, "labels"))
    return docs.where(quality.scorer(weights)("text") >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are linked at two bits or fewer."""
    return simhash.drop_near_duplicates(docs, words=3, bits=2)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level training sequences of four lengths that hold all documents."""
    return queries.byte_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` of a folder; the results between them are stored."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
