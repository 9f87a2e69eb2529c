"""Phrases whose words belong together, from a weighted graph of overlapping word sequences.

Each place in a text gives one record: the four words from there on, an edge between two overlapping nodes of three
words, or fewer words where a piece of text ends.  A shorter phrase then occurs as often as all that flows from its
node, pieces that end there included.  Nodes with a single way in and out are compacted into longer passages.

Rare phrases are most of a text but can't matter.  So words and pairs, then longer sequences of frequent pairs, are
first counted in tables of hashed slots.  A record ends before a sequence whose slot stays below the least count,
which changes no count from there on up.  Sequences share slots and none is dropped, so the tables only save work,
the less the more text there is for the largest size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import chunks
from quarry.session import materialize, release

LONGEST = 4  # words of a phrase
BREAK = b"."  # stands for all characters that end a piece
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
BLOCK = 1_000_000  # words that are counted together in a task
SLICE = 1 << 20  # bytes of text that are split at once
SEGMENT = 20  # bits of a slot within its segment of the table
SLOT_BITS = 20, 30  # of the smallest and the largest table: at most 128 MB, as one bit tells if a slot is frequent


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The words and breaks of a text, some at a time."""
    clean, at = text.lower().translate(BREAKS).replace(BREAK, b" . "), 0
    while at < len(clean):
        end = clean.find(b" ", at + SLICE)
        end = len(clean) if end < 0 else end
        yield clean[at:end].split()
        at = end


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, distinct words and word numbers of about ``BLOCK`` words at a time; number 0 is a break."""
    def flushed():
        for lang, (numbers, parts) in held.items():
            yield lang, list(numbers), np.concatenate([np.zeros(1, np.int64), *parts, np.zeros(LONGEST, np.int64)])

    held, size = {}, 0
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in chunks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                for words in _slices(BREAK.join([*texts, b""])):
                    if lang not in held:
                        numbers = defaultdict(count().__next__)
                        held[lang] = numbers, [np.zeros(numbers[BREAK], np.int64)]
                    numbers, parts = held[lang]
                    parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    size += len(words)
                if size >= BLOCK:
                    yield from flushed()
                    held, size = {}, 0
    yield from flushed()


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    import xxhash

    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.array([0, *(xxhash.xxh64_intdigest(word, seed) for word in words[1:])], np.uint64)


def _joined(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Hashes of sequences with a word more; a word by itself is joined with hash 0."""
    mixed = (one * np.uint64(0x9E3779B97F4A7C15) ^ two) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)


class SlotTable:
    """Which hashed slots of some sequence lengths are frequent: a bit for each of 2 ** ``bits`` slots."""

    def __init__(self, bits: int, table: np.ndarray):
        self.bits, self.table = bits, table

    def frequent(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.bits)
        return (self.table[slots >> np.uint64(3)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8)) & 1 > 0


def _sequences(at: np.ndarray, hashes: np.ndarray, tables: list[SlotTable]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one to four words the places from which so many go on without a break, and the hashes of the sequences.

    Once there is a table for a length, only frequent sequences count, and longer ones only if all within are.
    """
    places, found = np.flatnonzero(at > 0), None
    for size in range(1, LONGEST + 1):
        if size == 1:
            joined = _joined(hashes[at[places]], np.uint64(0))
        else:
            goes_on = at[places + size - 1] > 0
            if size > 2:  # the sequence without its first word counts too
                goes_on &= reached[places + 1]
            places, before = places[goes_on], (hashes[at[places]] if size == 2 else found)[goes_on]
            joined = _joined(before, hashes[at[places + size - 1]])
        if len(tables) > (size - 1) // 2:
            kept = tables[(size - 1) // 2].frequent(joined)
            places, joined = places[kept], joined[kept]
        found, reached = joined, np.zeros(len(at), bool)
        reached[places] = True
        yield places, joined


def _slot_counts(bits: int, shared: list):
    """Counts the next two lengths of sequences by slot: for each segment its slots and counts, both compressed."""
    schema = pa.schema([("segment", pa.int32()), ("size", pa.int32()), ("steps", pa.binary()), ("counts", pa.binary())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [SlotTable(*x.value) for x in shared]
        for lang, words, at in _blocks(batches):
            hashes = [joined for _, joined in islice(_sequences(at, _hashes(lang, words), tables), 2 * len(tables) + 2)]
            slots = (np.concatenate(hashes[-2:]) >> np.uint64(64 - bits)).astype(np.int64)
            slots, counts = np.unique(slots, return_counts=True)
            counts = np.minimum(counts, 255).astype(np.uint8)
            segments, starts = np.unique(slots >> SEGMENT, return_index=True)
            rows = []
            for segment, low, high in zip(segments.tolist(), starts.tolist(), [*starts[1:].tolist(), len(slots)]):
                steps = np.diff(slots[low:high], prepend=segment << SEGMENT).astype(np.uint32)
                rows.append((segment, high - low, pa.compress(steps, "zstd", asbytes=True),
                             pa.compress(counts[low:high], "zstd", asbytes=True)))
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in
                                              zip(zip(*rows) if rows else [[]] * 4, schema)], schema=schema)

    return counted


def _frequent_slots(least: int):
    """Adds the counts of each segment, which come together, and tells as bits which slots reach ``least``."""
    def result(segment: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()),
                                           "frequent": [np.packbits(total >= min(least, 255)).tobytes()]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = total = None
        for batch in batches:
            for segment, size, steps, counts in zip(*(batch[name].to_pylist() for name in ("segment", "size", "steps", "counts"))):
                if segment != current:
                    if total is not None:
                        yield result(current, total)
                    current, total = segment, np.zeros(1 << SEGMENT, np.int64)
                steps = np.frombuffer(pa.decompress(steps, size * 4, "zstd"), np.uint32)
                total[np.cumsum(steps, dtype=np.int64)] += np.frombuffer(pa.decompress(counts, size, "zstd"), np.uint8)
        if total is not None:
            yield result(current, total)

    return added


def slot_tables(texts: DataFrame, least: int) -> list:
    """Tables, shared with all tasks, of the slots that reach ``least``: for one and two words, then for more.

    Each has a slot for eight bytes of text, within the bounds of ``SLOT_BITS``.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // 8).bit_length(), SLOT_BITS[0]), SLOT_BITS[1])
    shared = []
    for _ in range(LONGEST // 2):
        counts = texts.mapInArrow(_slot_counts(bits, list(shared)), "segment int, size int, steps binary, counts binary")
        rows = (counts.repartition("segment").sortWithinPartitions("segment")
                .mapInArrow(_frequent_slots(least), "segment int, frequent binary"))
        table = np.zeros((1 << (bits - SEGMENT), 1 << (SEGMENT - 3)), np.uint8)
        for segment, frequent in rows.toLocalIterator():
            table[segment] = np.frombuffer(frequent, np.uint8)
        shared.append(texts.sparkSession.sparkContext.broadcast((bits, table.ravel())))
    return shared


def _records(shared: list):
    """The frequent sequence from each place on, with its count, and as an empty phrase the number of all words."""
    schema = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.binary()), ("count", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [SlotTable(*x.value) for x in shared]
        for lang, words, at in _blocks(batches):
            size = np.zeros(len(at), np.int32)
            for places, _ in _sequences(at, _hashes(lang, words), tables):
                size[places] += 1
            places = np.flatnonzero(size)
            columns = [np.where(size[places] > step, at[places + step], 0) for step in range(LONGEST)]
            halves = [np.unique(a * len(words) + b, return_inverse=True)[1] for a, b in (columns[:2], columns[2:])]
            _, first, counts = np.unique(halves[0] << 32 | halves[1], return_index=True, return_counts=True)
            texts = pa.array(words, pa.binary())
            parts = [texts.take(pa.array(x[first], mask=x[first] == 0)) for x in columns]
            phrases = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(first) + 1), pa.array(np.append(size[places][first], np.int32(0))),
                                              pa.concat_arrays([phrases, pa.array([b""])]),
                                              pa.array(np.append(counts, (at > 0).sum()))], schema=schema)

    return found


def _words(phrase: Column | str, first: Column | int, size: Column | int) -> Column:
    """``size`` words of a phrase from number ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """How often each phrase of up to four words occurs, from ``least`` times on: ``lang, size, phrase, count``.

    Words are parted by blanks and tabs, compared without the case of A-Z, and phrases stay within a piece between
    marks and line ends.  The empty phrase counts all words of a language, however rare.  A NULL text is empty and
    a NULL language ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    edges = (texts.mapInArrow(_records(slot_tables(texts, least)), "lang string, size int, phrase binary, count bigint")
             .groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
             .withColumn("phrase", F.col("phrase").cast("string")))
    starts = F.transform(F.sequence(F.least("size", F.lit(1)), "size"),
                         lambda n: F.struct(n.alias("size"), _words("phrase", 1, n).alias("phrase")))
    flows = edges.select("lang", F.explode(starts).alias("start"), "count").select("lang", "start.*", "count")
    return (flows.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | (F.col("size") == 0)))


def passages(counts: DataFrame) -> DataFrame:
    """Longest sequences that occur only as a whole: ``lang, phrase, size, count``, from the result of ``phrase_counts``.

    Edges of four words are joined where the three words between them are never met without both.  In each round
    every passage offers one of its open ends, so that joined pairs never overlap, and the graph shrinks by a share.
    """
    node = LONGEST - 1
    edges = counts.where(F.col("size") == LONGEST).select(
        "lang", "phrase", "size", "count", _words("phrase", 1, node).alias("head"), _words("phrase", 2, node).alias("tail"))
    inner = (counts.where(F.col("size") == node).select("lang", "phrase", "count")
             .intersect(edges.select("lang", "head", "count")).intersect(edges.select("lang", "tail", "count")))
    ends = materialize(inner.select("lang", F.col("phrase").alias("end")))

    def opened(paths: DataFrame, side: str) -> DataFrame:
        known = ends.select("lang", F.col("end").alias(side), F.xxhash64("end").alias(f"{side}_rank"))
        return paths.join(known, ["lang", side], "left")

    current = materialize(opened(opened(edges, "head"), "tail"))
    columns = ["phrase", "size", "count", "head", "head_rank", "tail", "tail_rank"]
    while current.where("head_rank is not null or tail_rank is not null").limit(1).count():
        by_tail = F.col("tail_rank").isNotNull() & (F.col("head_rank").isNull() | (F.col("tail_rank") > F.col("head_rank")))
        by_head = F.col("head_rank").isNotNull() & ~by_tail
        left, right = (current.where(side).select("lang", F.struct(*columns).alias(name))
                       for side, name in ((by_tail, "a"), (by_head, "b")))
        met = left.withColumn("end", F.col("a.tail")).join(right.withColumn("end", F.col("b.head")), ["lang", "end"], "full")
        whole = F.struct(
            F.concat_ws(" ", "a.phrase", _words("b.phrase", node + 1, F.col("b.size"))).alias("phrase"),
            (F.col("a.size") + F.col("b.size") - node).alias("size"), F.col("a.count").alias("count"),
            *[F.col(f"a.{x}").alias(x) for x in ("head", "head_rank")], *[F.col(f"b.{x}").alias(x) for x in ("tail", "tail_rank")])
        joined = met.select("lang", F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), whole)
                            .otherwise(F.coalesce("a", "b")).alias("path")).select("lang", "path.*")
        closed = current.where("head_rank is null and tail_rank is null").select("lang", *columns)
        following = materialize(joined.unionByName(closed))
        release(current)
        current = following
    return current.select("lang", "phrase", "size", "count")


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words are most often met together.

    Phrases of two to four words that occur ``least`` times are scored at their weakest cut: two million times their
    count over the counts of both parts, rounded down; of equal cuts the first counts.  A phrase is left out if a
    longer one that contains it has ``share`` percent of its count.  Returns the first ``top`` phrases of each
    language by score, count and phrase: ``lang, rank, phrase, a`` (count)``, l, r`` (counts of the parts)``, n``
    (all words of the language) and ``score``.
    """
    counts = materialize(phrase_counts(docs, least))
    # Within a passage all sequences of four words are as frequent as the whole, and cover all shorter ones inside.
    spans = F.transform(F.sequence(F.lit(1), F.col("size") - LONGEST + 1), lambda i: _words("phrase", i, LONGEST))
    longest = passages(counts).select("lang", F.explode(spans).alias("phrase"), F.lit(LONGEST).alias("size"), "count")
    known = materialize(counts.where(F.col("size").between(2, LONGEST - 1)).unionByName(longest, allowMissingColumns=True))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _words("phrase", i, n))))
    covers = (known.where("size > 2").select("lang", F.explode(inside).alias("phrase"), "count")
              .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    exact = "decimal(20,0)"
    left_out = F.col("longer").cast(exact) * 100 >= F.col("count").cast(exact) * share
    kept = known.join(covers, ["lang", "phrase"], "left").where(~F.coalesce(left_out, F.lit(False)))

    cuts = F.flatten(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.array(
        F.struct(k.alias("cut"), F.lit("l").alias("side"), _words("phrase", 1, k).alias("part")),
        F.struct(k.alias("cut"), F.lit("r").alias("side"), _words("phrase", k + 1, F.lit(LONGEST)).alias("part")))))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("count").alias("occurs"))
    sides = (kept.select("lang", "phrase", F.col("count").alias("a"), F.explode(cuts).alias("x"))
             .select("lang", "phrase", "a", "x.*").join(parts, ["lang", "part"]))
    both = [F.max(F.when((F.col("cut") == cut) & (F.col("side") == side), F.col("occurs"))).alias(f"{side}{cut}")
            for cut in range(1, LONGEST) for side in "lr"]
    scores = [F.when(F.col(f"l{cut}").isNotNull(), F.struct(
        F.expr(f"(2000000 * cast(a as {exact})) div (cast(l{cut} as {exact}) + r{cut})").alias("score"),
        F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r"))) for cut in range(1, LONGEST)]
    best = (sides.groupBy("lang", "phrase", "a").agg(*both)
            .select("lang", "phrase", "a", F.array_min(F.array(*scores)).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    total = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
