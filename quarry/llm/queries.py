"""The text operators applied to whole tables: ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (byte_bpe, embeddings, exact_dedup, language_model, licenses, packing, phrases, prefix_tree,
                        quality, secrets, sharding, simhash, toxicity)
from quarry.llm.common import fold, labelled_sample
from quarry.session import materialize
from quarry.sources.tables import load_table

# States the result of ``exact_duplicates`` for DuckDB over the same tables.
EXACT_DUPLICATES_SQL = (Path(__file__).parent / "sql" / "exact_duplicates.sql").read_text()


def full_text() -> Column:
    return F.coalesce("text", F.lit(""))


# Labelled texts that a classifier is fitted to: their bytes in all, and of the longest.
SAMPLE_BYTES, SAMPLE_TEXT = 8_000_000, 200_000


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Fitted to labelled texts outside fold 0 of 5."""
    learned = docs.where(fold(F.col("doc_id"), 5) != 0)
    return toxicity.fit(labelled_sample(learned, labels, "toxic", SAMPLE_BYTES, SAMPLE_TEXT))


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = load_table(spark, data_dir, "documents")
    score = toxicity.scorer(toxicity_model(docs, load_table(spark, data_dir, "labels")))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_weights(docs: DataFrame, labels: DataFrame):
    """Fitted to labelled texts outside fold 1 of 3."""
    learned = docs.where(fold(F.col("doc_id"), 3) != 1)
    return quality.fit(labelled_sample(learned, labels, "quality", SAMPLE_BYTES, SAMPLE_TEXT))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, from 0 to 1."""
    docs = load_table(spark, data_dir, "documents")
    score = quality.scorer(quality_weights(docs, load_table(spark, data_dir, "labels")))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document under models of the documents outside fold 2 of 7."""
    docs = load_table(spark, data_dir, "documents")
    return language_model.score_texts(docs, fold(F.col("doc_id"), 7) != 2).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts and equal mixtures of sources."""
    docs = load_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", "source", (F.octet_length(full_text()) + 1).cast("long").alias("size"),
                       F.crc32(full_text()).alias("text_crc32"))
    return sharding.mixture_shards(rows, "doc_id", "source", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document names a license, and the labels of phrases and signature rules.

    ``score`` is 0 without a finding and nears 1 as findings add up.
    """
    found = licenses.scan_licenses(load_table(spark, data_dir, "documents"))
    base = F.transform("places", lambda x: x["label"])
    labels = F.array_union(base, F.transform("matches", lambda x: x["label"]))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda n, x: n + x["count"]).alias("n_base"),
        F.array_min(F.transform("places", lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform("places", lambda x: x["last_word"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        (1 - F.pow(F.lit(0.5), F.size("places") + F.size("matches"))).alias("score"))


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes that they decode to.

    The vocabulary is read from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encode, decode = byte_bpe.encoder(spark, tokens), byte_bpe.decoder(spark, tokens)
    docs = load_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       byte_bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
                       F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all whose texts are equal but for white space."""
    return exact_dedup.exact_duplicates(load_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"), "kept",
        F.col("digest").alias("text_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(load_table(spark, data_dir, "documents"), words=3, bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_sequences(docs: DataFrame) -> DataFrame:
    """Training sequences for a byte-level model: a token for each UTF-8 byte and one for the end of a text."""
    sizes = docs.select("doc_id", (F.octet_length(full_text()).cast("long") + 1).alias("size"))
    return packing.pack(sizes, [2048, 4096, 8192, 16384])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into byte-level training sequences of four lengths."""
    return byte_sequences(load_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    vectors = load_table(spark, data_dir, "embeddings")
    return embeddings.near_vectors(vectors, "vec_id", "embedding", 0.9).withColumnRenamed("key", "vec_id")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where these and random strings stand."""
    found = secrets.scan_secrets(load_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    known = F.filter("secrets", lambda x: x["kind"] != secrets.CANDIDATE.kind)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def spliced_conversations(conversations: DataFrame) -> DataFrame:
    """Turn lists in which neighbours share beginnings, as forks of one conversation do.

    The first turns of each conversation, up to eight by a hash of its id, are those of the conversation whose id is
    the next lower multiple of five; its own follow from there.
    """
    lists = materialize(prefix_tree.turn_lists(conversations))
    origin = F.col("conv_id") - F.col("conv_id") % 5
    heads = lists.where(F.col("conv_id") % 5 == 0).select(F.col("conv_id").alias("origin"),
                                                         F.slice("turns", 1, 8).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    return lists.withColumn("origin", origin).join(heads, "origin", "left").select("conv_id", F.concat(
        F.coalesce(F.slice("head", F.lit(1), taken), F.array()), F.slice("turns", taken + 1, F.size("turns"))).alias("turns"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beginning that forked conversations share, with the text that storing it once would save."""
    found = prefix_tree.prefix_tree(spliced_conversations(load_table(spark, data_dir, "conversations")))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.col("saved").alias("saved_tokens"), "ends_sha256")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language in all documents whose words belong together most."""
    return phrases.collocations(load_table(spark, data_dir, "documents"), least=30, share=80, top=2000)
