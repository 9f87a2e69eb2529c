"""Text quality by Naive Bayes support vectors over indicators of word and shape n-grams.

A shape shows the kinds of characters of a word, so "WORD!!" and "TEXT!!" look alike; a word that repeats the one
before it has a shape of its own.  Each n-gram a text holds is scaled by how much more often good texts hold it
than poor ones, and a linear model is fitted to these values with hinge loss.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import chunks

BITS = 18
WORDS = 2  # longest n-gram of words
SHAPES = 3  # longest n-gram of shapes
MAX_WORDS = 300_000
REPEATED = np.uint64(7)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Small letters and bytes beyond ASCII read a, capitals A, digits 0; other signs stand for themselves.
KINDS = bytes(97 if 97 <= b < 123 or b > 127 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b for b in range(256))


def _shape(word: bytes) -> bytes:
    """The kinds of a word's characters, its first and last three, without telling letters' number."""
    kinds = word.translate(KINDS)
    return kinds if len(kinds) < 3 else kinds[:2] + kinds[-3:]


class Indicators:
    """Turns texts into the distinct hashed n-grams that each holds; remembers recent words."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._known = defaultdict(count().__next__)
        self._hashes = np.empty((2, 0), np.uint64)

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text number and n-gram, sorted and without repeats."""
        import xxhash

        if len(self._known) > MAX_WORDS:
            self._forget()
        words = [text.split() for text in texts]
        ids = np.fromiter((i for text in words for i in map(self._known.__getitem__, text)), np.int64)
        if new := list(islice(self._known, self._hashes.shape[1], None)):
            digest = xxhash.xxh64_intdigest
            more = np.array([[digest(word.lower()) for word in new], [digest(_shape(word), 1) for word in new]], np.uint64)
            self._hashes = np.concatenate([self._hashes, more], 1)
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in words])
        word, shape = self._hashes[:, ids]
        again = np.zeros(len(ids), bool)
        again[1:] = (ids[1:] == ids[:-1]) & (owner[1:] == owner[:-1])
        shape = np.where(again, REPEATED, shape)
        found = []
        for single, longest in ((word, WORDS), (shape, SHAPES)):
            run = single
            for n in range(1, longest + 1):
                whole = owner[n - 1:] == owner[:len(owner) - n + 1]
                found.append(self._keys(owner[n - 1:][whole], run[whole] + np.uint64(n)))
                run = run[:-1] * FACTOR + single[n:] if len(run) > 1 else run[:0]
        return np.divmod(np.unique(np.concatenate(found)), 1 << BITS)

    @staticmethod
    def _keys(owner: np.ndarray, hashed: np.ndarray) -> np.ndarray:
        return (owner << BITS) + ((hashed ^ hashed >> np.uint64(31)) * FACTOR >> np.uint64(64 - BITS)).astype(np.int64)


def margins(weights: np.ndarray, owner: np.ndarray, grams: np.ndarray, texts: int) -> np.ndarray:
    """Sum of weights over the n-grams of each text, over the root of their number; the last weight is the offset."""
    held = np.bincount(owner, minlength=texts)
    return np.bincount(owner, weights[grams], texts) / np.sqrt(np.maximum(held, 1)) + weights[-1]


def train(texts: list[bytes], labels: list[int], cost: float = 1.0, rounds: int = 20, seed: int = 0) -> np.ndarray:
    """Weights of all n-grams, and an offset, from labelled texts (1 is good).

    Both labels weigh the same in all.  If only one occurs, all texts score alike.
    """
    label = np.array(labels, np.int64)
    weights = np.zeros((1 << BITS) + 1)
    if not 0 < label.sum() < len(label):
        weights[-1] = 1.0 if len(label) and label[0] else -1.0
        return weights
    source, parts = Indicators(), []
    for at in range(0, len(texts), 256):
        owner, grams = source.of(texts[at:at + 256])
        parts.append((owner + at, grams))
    owner, grams = (np.concatenate(x) for x in zip(*parts))
    good = np.bincount(grams, label[owner], 1 << BITS) + 1
    poor = np.bincount(grams, 1 - label[owner], 1 << BITS) + 1
    ratio = np.log(good / good.sum()) - np.log(poor / poor.sum())

    # Dual coordinate descent: one multiplier a text, each set to its optimum given the others.
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    sign = np.where(label == 1, 1.0, -1.0)
    most = cost * len(label) / (2 * np.where(label == 1, label.sum(), (1 - label).sum()))
    alpha, linear = np.zeros(len(texts)), np.zeros(len(weights))
    rows = []
    for a, b in zip(ends, ends[1:]):
        held = np.append(grams[a:b], 1 << BITS)
        value = np.append(ratio[grams[a:b]] / np.sqrt(max(b - a, 1)), 1.0)
        rows.append((held, value, value @ value))
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            held, value, norm = rows[i]
            new = min(max(alpha[i] - (sign[i] * (linear[held] @ value) - 1) / norm, 0.0), most[i])
            if new != alpha[i]:
                linear[held] += (new - alpha[i]) * sign[i] * value
                alpha[i] = new
    weights[:-1], weights[-1] = linear[:-1] * ratio, linear[-1]
    return weights


def fit(sample: DataFrame) -> np.ndarray:
    """Train on a bounded ``sample`` with columns ``doc_id``, ``text`` and ``label`` (see ``labelled_sample``)."""
    rows = sample.toArrow().sort_by("doc_id")
    return train(rows["text"].cast(pa.large_binary()).to_pylist(), rows["label"].to_pylist())


def scores(weights: np.ndarray, source: Indicators, texts: list[bytes]) -> np.ndarray:
    """The probability-like score of each text: 0.5 on the boundary, higher for better texts."""
    return 1 / (1 + np.exp(-2 * np.clip(margins(weights, *source.of(texts), len(texts)), -300, 300)))


def scorer(weights: np.ndarray):
    """A column function: text to its quality from 0 to 1.  NULL is scored as an empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        source = Indicators()
        for batch in batches:
            yield pa.array(np.concatenate([np.empty(0), *(scores(weights, source, part) for part in chunks(batch))]))

    return score
