"""Toxic texts, told by a bidirectional gated recurrent network over windows of words.

A word enters the network by how much more often it, and the character sequences in it, occur in toxic than
in other texts.  The states of both directions are pooled by attention.  A text is as toxic as its most toxic
window, and in training only the most toxic window of a toxic text stands for its label.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import chunks

WINDOW, STRIDE = 64, 48
HIDDEN = 8
GRAMS = (3, 4, 5)
BITS = 20
PRIOR = 5.0  # texts that a sequence counts as seen in, at the usual share of toxic ones
MAX_WORDS = 300_000
BLOCK = 768
FACTOR = np.uint64(0x9E3779B97F4A7C15)
split_words = re.compile(r"[^\W_]+").findall


class Sequences:
    """Hashes of the character sequences of words, and of the words themselves, with their owners."""

    def __init__(self, words: list[str]):
        marked = [f"^{word}$" for word in words]
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        self.starts = np.cumsum(sizes) - sizes
        letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.owner = np.repeat(np.arange(len(words)), sizes)
        last = np.repeat(self.starts + sizes, sizes)
        place = np.arange(len(letters)) - np.repeat(self.starts, sizes)
        whole = np.add.reduceat(letters * (FACTOR ** (place.astype(np.uint64) + np.uint64(1))), self.starts)
        self.words = (whole * FACTOR >> np.uint64(64 - BITS)).astype(np.int64)
        self.grams, rolling = [], np.zeros(len(letters), np.uint64)
        for n in range(1, max(GRAMS) + 1):
            rolling = rolling * FACTOR + np.append(letters[n - 1:], np.zeros(min(n - 1, len(letters)), np.uint64))
            if n in GRAMS:
                inside = np.arange(len(letters)) + n <= last
                bucket = ((rolling ^ rolling >> np.uint64(31)) * FACTOR >> np.uint64(64 - BITS)).astype(np.int64)
                self.grams.append(np.where(inside, bucket, -1))


def _excess(toxic: np.ndarray, other: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """Log ratio of the shares of toxic and of other texts with a sequence, near 0 for rare ones."""
    share = min(max(texts[0] / max(sum(texts), 1), 0.01), 0.99)
    return (np.log((toxic + PRIOR * share) / (texts[0] + PRIOR * share))
            - np.log((other + PRIOR * (1 - share)) / (texts[1] + PRIOR * (1 - share)))).astype(np.float32)


def word_inputs(words: list[str], tables: np.ndarray) -> np.ndarray:
    """The network's inputs for each word: its own excess, and the greatest and mean excess of its sequences."""
    found = Sequences(words)
    columns = [tables[0][found.words]]
    for table, grams in zip(tables[1:], found.grams):
        excess = np.where(grams >= 0, table[grams], -np.inf)
        columns.append(np.maximum(np.maximum.reduceat(excess, found.starts), -4))
    excess = np.where(found.grams[0] >= 0, tables[1][found.grams[0]], 0)
    columns.append(np.add.reduceat(excess, found.starts) / np.maximum(np.add.reduceat(found.grams[0] >= 0, found.starts), 1))
    columns.append(np.ones(len(words)))
    return np.stack(columns, 1).astype(np.float32)


def window_starts(count: int) -> range:
    """First words of the overlapping windows that cover a text of ``count`` words."""
    return range(0, max(count - WINDOW + STRIDE, 1), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one for each direction, attention over their states, and a logistic output."""

    def __init__(self, inputs: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"attend": normal(2 * HIDDEN, HIDDEN), "focus": normal(HIDDEN, 1), "out": normal(2 * HIDDEN, 1),
                        "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"in_{way}": normal(inputs, 3 * HIDDEN), f"state_{way}": normal(HIDDEN, 3 * HIDDEN)}

    def _run(self, x: np.ndarray, way: str, kept: list | None) -> np.ndarray:
        """States of one direction; ``x`` is (steps, windows, inputs)."""
        state, states = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32)
        enter, carry = self.weights[f"in_{way}"], self.weights[f"state_{way}"]
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            given, past = x[t] @ enter, state @ carry
            gates = _sigmoid(given[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
            if kept is not None:
                kept.append((t, state, keep, reset, new, past[:, 2 * HIDDEN:]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def logits(self, x: np.ndarray, filled: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """One number a window, above 0 if toxic is likelier; ``filled`` (steps, windows) marks real words."""
        steps = {way: [] if kept is not None else None for way in "fb"}
        states = np.concatenate([self._run(x, way, steps[way]) for way in "fb"], 2)
        attended = np.tanh(states @ self.weights["attend"])
        focus = np.where(filled, (attended @ self.weights["focus"])[:, :, 0], -1e9)
        share = np.exp(focus - focus.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if kept is not None:
            kept.update(steps=steps, states=states, attended=attended, share=share, pooled=pooled)
        return (pooled @ self.weights["out"])[:, 0] + self.weights["bias"][0]

    def gradients(self, x: np.ndarray, filled: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss."""
        kept: dict = {}
        error = ((_sigmoid(self.logits(x, filled, kept)) - label) * weight / weight.sum())[:, None].astype(np.float32)
        w, share, states = self.weights, kept["share"], kept["states"]
        found = {"out": kept["pooled"].T @ error, "bias": error.sum(0)}
        pooled = error @ w["out"].T
        by_share = np.einsum("bh,tbh->tb", pooled, states)
        by_focus = (share * (by_share - (share * by_share).sum(0)))[:, :, None]
        found["focus"] = np.einsum("tbh,tbo->ho", kept["attended"], by_focus)
        by_attend = by_focus @ w["focus"].T * (1 - kept["attended"] ** 2)
        found["attend"] = np.einsum("tbs,tbh->sh", states, by_attend)
        by_states = share[:, :, None] * pooled + by_attend @ w["attend"].T
        for way, part in (("f", slice(HIDDEN)), ("b", slice(HIDDEN, None))):
            enter, carry = np.zeros_like(w[f"in_{way}"]), np.zeros_like(w[f"state_{way}"])
            later = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, before, keep, reset, new, past in reversed(kept["steps"][way]):
                total = later + by_states[t][:, part]
                by_new = total * (1 - keep) * (1 - new**2)
                by_keep = total * (before - new) * keep * (1 - keep)
                by_reset = by_new * past * reset * (1 - reset)
                given = np.concatenate([by_keep, by_reset, by_new], 1)
                carried = np.concatenate([by_keep, by_reset, by_new * reset], 1)
                enter += x[t].T @ given
                carry += before.T @ carried
                later = total * keep + carried @ w[f"state_{way}"].T
            found |= {f"in_{way}": enter, f"state_{way}": carry}
        return found


class Model:
    """Association tables and a trained network; scores texts."""

    def __init__(self, tables: np.ndarray, network: Network):
        self.tables, self.network = tables, network
        self._forget()

    def _forget(self) -> None:
        self._known = defaultdict(count(1).__next__)  # numbers words as they come
        self._inputs = np.zeros((1, len(self.tables) + 2), np.float32)

    def windows(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows of the texts, 0 where a window is not full, and the first window of each."""
        if len(self._known) > MAX_WORDS:
            self._forget()
        rows = []
        for text in texts:
            ids = np.zeros(window_starts(len(text))[-1] + WINDOW, np.int32)
            ids[:len(text)] = np.fromiter(map(self._known.__getitem__, text), np.int32, len(text))
            rows.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[::STRIDE])
        if new := list(islice(self._known, len(self._inputs) - 1, None)):
            self._inputs = np.concatenate([self._inputs, word_inputs(new, self.tables)])
        return np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])

    def inputs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._inputs[windows.T], windows.T > 0

    def window_logits(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.network.logits(*self.inputs(windows[at:at + BLOCK])) for at in range(0, len(windows), BLOCK)])

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic, by its most toxic window."""
        windows, firsts = self.windows([split_words(text.lower()) for text in texts])
        return _sigmoid(np.maximum.reduceat(self.window_logits(windows), firsts).astype(np.float64))


def _tables(texts: list[list[str]], labels: np.ndarray, folds: np.ndarray) -> np.ndarray:
    """Numbers of texts with each sequence: by fold, label and kind of sequence."""
    counts = np.zeros((2, 2, 1 + len(GRAMS), 1 << BITS), np.float32)
    for text, label, fold in zip(texts, labels, folds):
        if text:
            found = Sequences(sorted(set(text)))
            for kind, buckets in enumerate([found.words, *found.grams]):
                seen = np.unique(buckets)
                counts[fold, label, kind, seen[seen >= 0]] += 1
    return counts


def train(texts: list[str], labels: list[int], rounds: int = 8, seed: int = 0) -> Model:
    """Fit the tables and the network to labelled texts (1 is toxic).

    The network learns from tables made of the other half of the texts, as it will meet new texts.  Without
    both labels the score is the same for all texts.
    """
    words, label = [split_words(text.lower()) for text in texts], np.array(labels, np.int64)
    draw = np.random.default_rng(seed)
    folds = draw.integers(0, 2, len(words))
    counts = _tables(words, label, folds)
    sizes = np.array([[np.sum((folds == fold) & (label == x)) for x in (0, 1)] for fold in (0, 1)])
    network = Network(len(GRAMS) + 3, seed)
    model = Model(_excess(counts[:, 1].sum(0), counts[:, 0].sum(0), (sizes[:, 1].sum(), sizes[:, 0].sum())), network)
    if not 0 < label.sum() < len(label):
        network.weights["out"][:] = 0
        network.weights["bias"][:] = 4 if label.sum() else -4
        return model

    halves = []
    for fold in (0, 1):
        other = 1 - fold
        part = Model(_excess(counts[other, 1], counts[other, 0], (sizes[other, 1], sizes[other, 0])), network)
        own = np.flatnonzero(folds == fold)
        if len(own):
            halves.append((part, label[own], *part.windows([words[i] for i in own])))
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in network.weights.items()}
    step = 0
    for turn in range(rounds):
        chosen = []
        for part, marks, windows, firsts in halves:
            # At first the windows with the most telling words stand for toxic texts, then those the network picks.
            worth = part.window_logits(windows) if turn > 1 else np.maximum(part._inputs[windows][:, :, :-2], 0).sum((1, 2))
            ends = np.append(firsts[1:], len(windows))
            top = np.array([a + np.argmax(worth[a:b]) for a, b in zip(firsts, ends)])
            more = np.array([draw.integers(a, b) for a, b in zip(firsts, ends)])[marks == 0]
            rows, mark = np.concatenate([top, more]), np.concatenate([marks, np.zeros(len(more), np.int64)])
            chosen.append((*part.inputs(windows[rows]), mark))
        x, filled, mark = (np.concatenate([c[i] for c in chosen], axis) for i, axis in ((0, 1), (1, 1), (2, 0)))
        for _ in range(2):
            order = draw.permutation(len(mark))
            for batch in np.array_split(order, max(len(order) // 256, 4)):
                if not len(batch):
                    continue
                step += 1
                found = network.gradients(x[:, batch], filled[:, batch], mark[batch], np.ones(len(batch)))
                for name, gradient in found.items():
                    first, second = moments[name]
                    first += 0.1 * (gradient - first)
                    second += 0.01 * (gradient**2 - second)
                    rate = 0.02 * (1 - turn / rounds) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    network.weights[name] -= (rate * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
    return model


def fit(sample: DataFrame, seed: int = 0) -> Model:
    """Train on a bounded ``sample`` with columns ``doc_id``, ``text`` and ``label`` (see ``labelled_sample``)."""
    rows = sample.toArrow().sort_by("doc_id")
    return train(rows["text"].to_pylist(), rows["label"].to_pylist(), seed=seed)


def scorer(model: Model):
    """A column function: text to the probability that it is toxic.  NULL and texts without words are scored as empty."""
    shared = model.tables, model.network

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Model(*shared)
        for batch in batches:
            found = [own.scores([text.decode() for text in part]) for part in chunks(batch)]
            yield pa.array(np.concatenate([np.empty(0), *found]))

    return score
