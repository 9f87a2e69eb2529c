"""Near-duplicate texts by SimHash fingerprints, found by a join on a grid of bit counts.

Two fingerprints that differ in d bits have bit counts per segment that differ by at most d in sum, so the
Manhattan distance of the counts is a lower bound of the Hamming distance.  Each fingerprint is entered in
the grid cells within half that distance; two that share a cell are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import chunks, numbered, without_rows
from quarry.llm.graph import components
from quarry.session import materialize

SEED = 42
PAIRS = 30  # segments of two bits; the last four bits are one more, so that cells fit in a signed long
BLOCK = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text's word shingles: each bit is 1 if it is set in over half of their hashes.

    Words are parted by ASCII white space and compared without the case of A-Z.  A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    import xxhash

    parts = text.lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else iter([parts])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    count, ones = 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, BLOCK), np.uint64)):
        count += len(block)
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(words: int):
    """A column function: text to its fingerprint as a long."""

    @F.arrow_udf("bigint")
    def fingerprint_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(text, words) for part in chunks(batch) for text in part], pa.int64())

    return fingerprint_column


def bit_counts(bits: Column) -> Column:
    """The number of ones in each segment, as the digits of one number to the base 4."""
    odd = F.lit((4**PAIRS - 1) // 3)  # the lower bit of each pair
    pairs = bits.bitwiseAND(odd) + F.shiftrightunsigned(bits, 1).bitwiseAND(odd)
    return pairs + F.bit_count(F.shiftrightunsigned(bits, 2 * PAIRS)) * F.lit(4**PAIRS)


def _steps(reach: int) -> list[int]:
    """Differences between a cell and all cells within a Manhattan distance."""
    found = {0}
    for _ in range(reach):
        found |= {at + sign * 4**i for at in found for i in range(PAIRS + 1) for sign in (1, -1)}
    return sorted(found)


def close_pairs(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in ``fingerprint`` that differ in at most ``bits`` bits."""
    cell = bit_counts(F.col("fingerprint"))

    def entered(reach: int, name: str) -> DataFrame:
        steps = F.array(*[F.lit(step).cast("long") for step in _steps(reach)])
        cells = F.explode(F.transform(steps, lambda step: F.col("at") + step))
        return (prints.select("fingerprint", cell.alias("at"))
                .select(F.col("fingerprint").alias(name), cells.alias("cell")))

    # Spark takes the cells for as small as the fingerprints that they are made from, and would broadcast them.
    pairs = entered(bits - bits // 2, "a").hint("merge").join(entered(bits // 2, "b"), "cell").where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """Groups of rows whose fingerprints are linked, directly or through others, at ``bits`` bits or fewer.

    Reads ``doc_id`` and ``text``; NULL and empty texts share fingerprint 0 and so one group.  Returns
    ``row`` (by ``numbered``), ``doc_id``, ``fingerprint``, ``component_id`` (the smallest ``doc_id`` of the
    group) and ``kept``, true for one row of each group: the first with that ``doc_id``.
    """
    hashed = fingerprints(words)
    rows = materialize(numbered(docs.select("doc_id", "text"), "row")
                       .select("row", "doc_id", hashed("text").alias("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    prints = materialize(rows.groupBy("fingerprint").agg(first.alias("first")))
    groups = components(close_pairs(prints, bits)).withColumnRenamed("node", "fingerprint")
    linked = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("first"))
    found = linked.select("fingerprint", "component").join(firsts, "component")
    return rows.join(found, "fingerprint").select(
        "row", "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; columns as before."""
    return without_rows(docs, near_duplicates(docs, words, bits).where(~F.col("kept")))
