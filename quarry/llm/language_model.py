"""Scoring texts by a bigram model with deleted interpolation, trained on the corpus itself.

The corpus is kept as blocks of numbered words.  Each block asks for the counts of the distinct words and word
pairs it holds, in slices by hash, so a word is asked for once a block however often it occurs.  Each slice adds up
what all blocks hold and answers.  From then on only the counts of each token are kept, and a block is scored on its own.

The probability of a word after another mixes the pair's share of what followed the first word, the word's share
of all tokens, and an equal share for each known word.  The weights depend on how often the first word occurs.
They are learned by expectation-maximisation on held-out counts: every token is left out of the counts in turn.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import chunks
from quarry.session import materialize, release

BLOCK_TOKENS = 500_000
SLICE_KEYS = 2_000_000
SPARE_BITS = {"words": 24, "pairs": 16}  # one is taken for another with a chance below 1 in 2 to this power
BUCKETS = 48  # contexts by the binary logarithm of their count
PER_OCTAVE = 4  # steps in which probabilities are told apart when weights are learned
FACTOR = np.uint64(0x9E3779B97F4A7C15)
TEXTS = "doc_ids array<bigint>, learned array<boolean>, ends array<bigint>"
TEXT_FIELDS = [("doc_ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())), ("ends", pa.list_(pa.int64()))]
BLOCK = f"block bigint, {TEXTS}, words binary, tokens binary"
COUNTED = f"{TEXTS}, words binary, pairs binary, types bigint, tokens bigint"


def _packed(values: np.ndarray) -> bytes:
    """Compressed, with bytes of like weight together."""
    import zstandard

    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    values = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(values.T).view(kind).ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, so that only one block is held beside its batch."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbered words, some hundred thousand tokens a row; number 0 ends a text."""
    import zstandard

    place = count(TaskContext.get().partitionId() << 32)

    def start():
        numbers = defaultdict(count().__next__)
        numbers[b" "]
        return numbers, [], [], [], 0

    def row():
        ends = np.cumsum([len(text) for text in tokens])
        return pa.RecordBatch.from_pylist([{
            "block": next(place), "doc_ids": keys, "learned": learned, "ends": ends.tolist(),
            "words": zstandard.compress(b"\n".join(numbers)), "tokens": _packed(np.concatenate(tokens))}], schema=schema)

    schema = pa.schema([("block", pa.int64()), *TEXT_FIELDS, ("words", pa.binary()), ("tokens", pa.binary())])
    numbers, keys, learned, tokens, size = start()
    for batch in batches:
        ids, marks = batch["doc_id"].to_pylist(), batch["learned"].to_pylist()
        for text, key, mark in zip((text for part in chunks(batch["text"]) for text in part), ids, marks):
            words = text.lower().split()
            words.append(b" ")
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            keys.append(key)
            learned.append(mark)
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield row()
                numbers, keys, learned, tokens, size = start()
    if keys:
        yield row()


class Block:
    """The tokens of a block, its distinct words and pairs by hashes of some ``bits``, and which texts are learned from."""

    def __init__(self, row: dict, bits: dict[str, int]):
        import xxhash
        import zstandard

        texts = zstandard.decompress(row["words"]).split(b"\n")
        words, self.tokens = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts)), _unpacked(row["tokens"], np.int32)
        self.learned = np.repeat(np.array(row["learned"]), np.diff(row["ends"], prepend=0))
        before = np.append(0, self.tokens[:-1])  # the end of a text, or nothing, stands before the next
        first = words * FACTOR
        first = (first ^ first >> np.uint64(32)) * FACTOR
        self.pairs, self.pair = np.unique((first[before] + words[self.tokens]) >> np.uint64(64 - bits["pairs"]),
                                          return_inverse=True)
        self.words = words >> np.uint64(64 - bits["words"])
        self.order = np.argsort(self.words)

    def held(self) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Sorted hashes and counts in learned texts, of words and of pairs."""
        words = np.bincount(self.tokens[self.learned], minlength=len(self.words))
        return ((self.words[self.order], words[self.order]),
                (self.pairs, np.bincount(self.pair[self.learned], minlength=len(self.pairs))))

    def counted(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """For each token the corpus counts of its word, and of its word after the one before."""
        answers = sorted(answers, key=lambda x: x["slice"])
        words = np.empty(len(self.words), np.int64)
        words[self.order] = np.concatenate([_unpacked(x["words"], np.int64) for x in answers])
        pairs = np.concatenate([_unpacked(x["pairs"], np.int64) for x in answers])
        return words[self.tokens], pairs[self.pair]


def _requests(slices: int, bits: dict[str, int]):
    """Rows for each block and slice: hashes as differences, and counts."""
    cuts = [np.arange(1, slices, dtype=np.uint64) * np.uint64(2**bits[name] // slices) for name in ("words", "pairs")]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            parts = [[np.split(x, np.searchsorted(keys, cut)) for x in (np.diff(keys, prepend=np.uint64(0)), keys, counts)]
                     for cut, (keys, counts) in zip(cuts, Block(row, bits).held())]
            for i in range(slices):
                values = {"slice": i, "block": row["block"]}
                for name, (steps, keys, counts) in zip(("words", "pairs"), parts):
                    steps = np.append(keys[i][:1], steps[i][1:])
                    values |= {name: _packed(steps), f"{name}_n": _packed(counts[i].astype(np.int64))}
                yield pa.RecordBatch.from_pylist([values])

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus counts for one slice, in the order in which each block asked; the slice's known words and tokens."""
    rows = {"slice": asked["slice"], "block": asked["block"]}
    for name in ("words", "pairs"):
        keys = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in asked[name]]
        counts = np.concatenate([_unpacked(x.as_py(), np.int64) for x in asked[f"{name}_n"]])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)
        rows[name] = pa.array([_packed(x) for x in np.split(total[place], np.cumsum([len(x) for x in keys])[:-1])], pa.binary())
        if name == "words":
            first = np.arange(len(asked)) == 0
            rows |= {"types": pa.array(np.where(first, (total > 0).sum(), 0)), "tokens": pa.array(np.where(first, total.sum(), 0))}
    return pa.table(rows).select(["slice", "block", "words", "pairs", "types", "tokens"])


def _counts(bits: dict[str, int]):
    """Blocks with the corpus counts of each token in place of its word."""
    schema = pa.schema([*TEXT_FIELDS, ("words", pa.binary()), ("pairs", pa.binary()), ("types", pa.int64()), ("tokens", pa.int64())])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, pairs = Block(row, bits).counted(row["answers"])
            yield pa.RecordBatch.from_pylist([{
                **{name: row[name] for name in ("doc_ids", "learned", "ends")}, "words": _packed(words), "pairs": _packed(pairs),
                **{name: sum(x[name] for x in row["answers"]) for name in ("types", "tokens")}}], schema=schema)

    return take


def _token_counts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the corpus counts of its word, of the word before and of both together."""
    word = _unpacked(row["words"], np.int64)
    before = np.roll(word, 1)  # a block ends with the end of a text, which also stands before its first word
    return word, before, np.minimum(_unpacked(row["pairs"], np.int64), np.minimum(word, before))


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1), BUCKETS - 1).astype(np.int64)


def _observed(tokens: int):
    """How often learned texts show each context bucket with each pair of left-out shares, in steps."""
    def step(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
        share = np.divide(part, whole, out=np.zeros(len(part)), where=part > 0)
        return np.where(part > 0, np.round(np.log2(np.maximum(share, 1e-30)) * PER_OCTAVE), 1).astype(np.int64)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            learned = np.repeat(np.array(row["learned"]), np.diff(row["ends"], prepend=0))
            word, before, pair = (x[learned] - 1 for x in _token_counts(row))
            keys = np.stack([_bucket(before), step(pair, before), step(word, max(tokens - 1, 1))])
            packed, n = np.unique(((keys[0] << 40) + (keys[1] + 2**19 << 20) + keys[2] + 2**19), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(packed), pa.array(n)], ["seen", "n"])

    return observe


def learn_weights(seen: np.ndarray, n: np.ndarray, types: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights by bucket, for pairs, words and an equal share, by expectation-maximisation."""
    bucket = seen >> 40
    shares = [np.where(x == 1, 0.0, 2.0 ** (x / PER_OCTAVE)) for x in ((seen >> 20) % 2**20 - 2**19, seen % 2**20 - 2**19)]
    shares = np.stack([*shares, np.full(len(seen), 1 / (types + 1))], 1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        parts = weights[bucket] * shares
        parts *= (n / parts.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, part, BUCKETS) for part in parts.T], 1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _scores(tokens: int, types: int, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            word, before, pair = _token_counts(row)
            ends = np.array(row["ends"])
            starts = np.append(0, ends[:-1])
            mix = weights[_bucket(before)]
            chance = mix[:, 0] * pair / np.maximum(before, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (types + 1)
            base = np.log10((word + 1) / (tokens + types + 1))
            sums = [np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, np.log10(chance))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["learned"]), pa.array(ends - starts),
                 *map(pa.array, sums)], ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probabilities of all texts under models of those for which ``learned`` holds.

    Reads ``doc_id`` and ``text``.  Words are parted by ASCII white space, without the case of A-Z, and each text
    ends with one more token; NULL is empty.  Returns one row per row: ``doc_id``, ``learned``, ``n_tokens``,
    ``n_known`` (tokens that occur in learned texts), ``train_tokens``, ``base_score`` (single words, one added to
    each count) and ``score`` (the interpolated model).  If nothing is learned from, texts of one length score alike.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    blocks = materialize(rows.mapInArrow(_blocks, BLOCK))
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    bits = {name: min(63, size.bit_length() + spare) for name, spare in SPARE_BITS.items()}
    slices = 1 << max(1, (size // SLICE_KEYS).bit_length())
    asked = blocks.mapInArrow(_requests(slices, bits), "slice bigint, block bigint, words binary, words_n binary, pairs binary, pairs_n binary")
    answers = asked.groupBy("slice").applyInArrow(
        _answer, "slice bigint, block bigint, words binary, pairs binary, types bigint, tokens bigint")
    own = answers.groupBy("block").agg(F.collect_list(F.struct(*answers.drop("block").columns)).alias("answers"))
    counted = materialize(blocks.join(own, "block").mapInArrow(_counts(bits), COUNTED))
    release(blocks)
    types, tokens = counted.agg(F.sum("types"), F.sum("tokens")).first()
    types, tokens = types or 0, tokens or 0
    seen = counted.mapInArrow(_observed(tokens), "seen bigint, n bigint").groupBy("seen").agg(F.sum("n").alias("n")).toArrow()
    weights = learn_weights(seen["seen"].to_numpy(), seen["n"].to_numpy(), types)
    return (counted.mapInArrow(_scores(tokens, types, weights), "doc_id bigint, learned boolean, n_tokens bigint, "
                                                                "n_known bigint, base_score double, score double")
            .withColumn("train_tokens", F.lit(tokens).cast("long")))
