"""The tree of all prefixes that conversations share, from sorted order and range minima.

Conversations are sorted by their turns, so that those with a common beginning stand side by side, and cut into
blocks.  Within a block a sparse table answers how many turns any stretch of neighbours shares; for each prefix
two binary searches in it give the first and the last conversation that starts so, independently of all others.
Counts over a whole subtree are then differences of running totals.  Only prefixes that reach over the edge of a
block are merged afterwards, and these are few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

BLOCK = 1 << 17  # turns and conversations in a block, about
DIGEST = 16  # bytes that stand for a turn
PIECE = 500  # ids in a piece of a list that goes on in another block
NO_ENDS = hashlib.sha256(b"").hexdigest()
KEY = ["depth", "key_a", "key_b"]
PARENT_KEY = ["parent_depth", "parent_a", "parent_b"]
PARTS = ("block int, open boolean, depth bigint, key_a bigint, key_b bigint, parent_open boolean, parent_a bigint, "
         "parent_b bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved bigint, ends_sha256 string, ends array<string>")


class RangeMinimum:
    """Minima of any stretch of an array, and how far a stretch reaches without falling below a value."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minima from ``first`` to ``last``, both included."""
        found, level = np.empty_like(self.levels[0], shape=len(first)), np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return found

    def last_from(self, start: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``start`` are at least ``floor``."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            inside = at + 1 < len(values)
            at += (inside & (values[np.where(inside, at + 1, 0)] >= floor)).astype(at.dtype) << k
        return at

    def first_to(self, end: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The first place after which all values up to ``end`` are at least ``floor``."""
        at = end.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = at - (1 << k) >= 0
            at -= (inside & (self.levels[k][np.where(inside, at + 1 - (1 << k), 0)] >= floor)).astype(at.dtype) << k
        return at


def _turns(path: bytes | None) -> np.ndarray:
    return np.frombuffer(path or b"", np.uint64).reshape(-1, 2)


def _common(one: bytes | None, other: bytes | None) -> int:
    """Turns that two conversations share from the start; -1 if one does not exist."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other)) // DIGEST
    differ = (_turns(one)[:size] != _turns(other)[:size]).any(1)
    return int(differ.argmax()) if differ.any() else size


def block_nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """What one block of sorted conversations knows about each prefix that occurs in it."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")]).combine_chunks()
    before, after = (edges[name][0].as_py() for name in ("before", "after"))
    paths, conv = rows["path"].combine_chunks(), rows["conv_id"].to_numpy()
    n, sizes = len(conv), rows["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    turns = _turns(b"".join(paths.to_pylist()))
    length = np.diff(np.frombuffer(paths.buffers()[1], np.int32, n + 1, paths.offset * 4)).astype(np.int64) // DIGEST
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(n), length)
    place = np.arange(len(turns)) - start[row]

    # Turns shared with the conversation before; in ``inner`` the first one of the block counts as new.
    other = np.where((row > 0) & (place < length[row - 1]), start[row - 1] + place, -1)
    differs = (other < 0) | (turns != turns[other]).any(1)
    shared = length.copy()
    np.minimum.at(shared, row[differs], place[differs])
    shared[0] = _common(before, paths[0].as_py())
    following = np.append(shared[1:], _common(paths[n - 1].as_py(), after))
    inner = shared.copy()
    inner[0] = -1
    table = RangeMinimum(inner)

    # One node for each prefix with which a conversation is the first of the block.
    new = length - inner
    first = np.repeat(np.arange(n), new)
    offset = np.cumsum(new) - new
    depth = np.arange(len(first)) - offset[first] + inner[first] + 1
    last = table.last_from(first, depth)
    branches = np.flatnonzero((np.arange(n) > 0) & (new > 0))
    owner = table.first_to(branches, inner[branches])
    above = offset[owner] + inner[branches] - inner[owner] - 1
    parent = np.arange(len(first)) - 1
    parent[offset[branches]] = above

    def before_depth(values: np.ndarray, of_row: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Sums of the first ``count`` turns of some rows, from running totals over all turns."""
        return values[start[of_row] + count] - values[start[of_row]]

    nothing = np.zeros(1, np.int64)
    read = np.concatenate([nothing, np.cumsum(sizes)])
    met = np.concatenate([nothing, np.cumsum(before_depth(read, np.arange(n), np.maximum(shared, 0)))])
    leaves = np.concatenate([nothing, np.cumsum(following < length)])
    goes_on = (first == 0) & (shared[0] >= depth)  # the conversation before the block has this prefix too
    repeats = last - first + goes_on
    saved = met[last + 1] - met[first + 1 - goes_on] - repeats * before_depth(read, first, np.maximum(depth - 1, 0))
    children = np.bincount(above, minlength=len(first)) + (
        (depth < length[first]) & ~((first == 0) & (shared[0] > depth)))
    is_open = goes_on | ((last == n - 1) & (following[-1] >= depth))
    smallest = RangeMinimum(conv).least(first, last)

    # A prefix is known across blocks by the sums of its turns' digests, each weighted by its place.
    weights = np.cumprod(np.full(length.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    keys = []
    for half in range(2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(turns[:, half] * weights[place], dtype=np.uint64)])
        keys.append(before_depth(sums, first, depth).view(np.int64))

    ended = np.flatnonzero(depth == length[first])
    stops = np.append(first[ended][1:], n)  # equal conversations stand together, up to the next that is new
    ids = list(map(str, conv.tolist()))
    digests, pieces = [NO_ENDS] * len(first), [None] * len(first)
    for node, low, high in zip(ended.tolist(), first[ended].tolist(), stops.tolist()):
        if is_open[node]:
            pieces[node] = [",".join(ids[at:min(at + PIECE, high)]) for at in range(low, high, PIECE)]
        else:
            digests[node] = hashlib.sha256(",".join(ids[low:high]).encode()).hexdigest()
    has_parent = parent >= 0
    return pa.table({
        "block": pa.array(np.full(len(first), rows["block"][0].as_py(), np.int32)), "open": is_open, "depth": depth,
        "key_a": keys[0], "key_b": keys[1], "parent_open": is_open[parent] & has_parent,
        "parent_a": keys[0][parent], "parent_b": keys[1][parent], "conv_id": smallest,
        "parent_conv_id": pa.array(smallest[parent], mask=~has_parent), "n_convs": last - first + 1,
        "n_children": children.astype(np.int64), "n_leaves": leaves[last + 1] - leaves[first], "saved": saved,
        "ends_sha256": pa.array(digests, pa.string()), "ends": pa.array(pieces, pa.list_(pa.string()))})


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each key joined by commas; pieces come sorted, and only one is held at a time."""
    def result(key: tuple, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(KEY, key), ends_sha256=digest.hexdigest())],
                                          pa.schema([*((name, pa.int64()) for name in KEY), ("ends_sha256", pa.string())]))

    current = digest = None
    for batch in batches:
        for *key, piece in zip(*(batch[name].to_pylist() for name in (*KEY, "piece"))):
            if key == current:
                digest.update(b",")
            else:
                if digest:
                    yield result(current, digest)
                current, digest = key, hashlib.sha256()
            digest.update(piece.encode())
    if digest:
        yield result(current, digest)


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``, its ``turns`` in order as digests of role and text with the bytes of the text.

    Turns are ordered by ``turn``, NULL first, then by role and text.  A NULL role or text counts as empty, repeated
    turns stay, and rows without a ``conv_id`` are left out.
    """
    full = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = full.select("conv_id", F.struct(
        F.row_number().over(order).alias("place"),
        F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text")).alias("digest"),
        F.octet_length("text").alias("size")).alias("turn"))
    listed = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.withColumn("turns", F.transform("turns", lambda x: F.struct(x["digest"], x["size"])))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, as made by ``turn_lists``: ``conv_id`` and ``turns``.

    Returns a row for each node: ``conv_id`` (the smallest of its members, whose first ``depth`` turns it is),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of its subtree, ``saved`` (bytes of
    text that its subtree's members repeat) and ``ends_sha256`` (a digest of the ids of the members that end here,
    ascending and joined by commas).  Conversations without turns belong to the root; without conversations there
    is no node.  ``conv_id`` must be distinct.  A conversation is held whole, as 20 bytes for each turn.
    """
    stored = materialize(conversations.select(
        "conv_id", F.unhex(F.array_join(F.col("turns.digest"), "")).alias("path"), F.col("turns.size").alias("sizes")))
    total = stored.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    blocks = materialize(stored.repartitionByRange(1 + total // BLOCK, "path", "conv_id")
                         .withColumn("block", F.spark_partition_id()))
    in_order = Window.orderBy("block")
    edges = (blocks.groupBy("block").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("block", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))
    parts = materialize(blocks.groupBy("block").cogroup(edges.groupBy("block")).applyInArrow(block_nodes, PARTS))

    figures = ["n_convs", "n_children", "n_leaves", "saved"]
    across = parts.where("open")
    pieces = across.select(*KEY, "block", F.posexplode("ends").alias("at", "piece"))
    digests = (pieces.repartition(*KEY).sortWithinPartitions(*KEY, "block", "at").select(*KEY, "piece")
               .mapInArrow(_joined_digests, "depth bigint, key_a bigint, key_b bigint, ends_sha256 string"))
    merged = materialize(
        across.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.first("parent_a").alias("parent_a"),
                                 F.first("parent_b").alias("parent_b"), *[F.sum(x).alias(x) for x in figures])
        .join(digests, KEY, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))

    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    inside = parts.where("not open")
    below = (merged.select("conv_id", *KEY, "parent_a", "parent_b", *figures, "ends_sha256")
             .unionByName(inside.where("parent_open").select("conv_id", *KEY, "parent_a", "parent_b", *figures, "ends_sha256"))
             .withColumn("parent_depth", F.col("depth") - 1))
    parents = merged.select(F.col("conv_id").alias("parent_conv_id"), *[F.col(a).alias(b) for a, b in zip(KEY, PARENT_KEY)])
    return (inside.where("not parent_open").select(*columns)
            .unionByName(below.join(parents, PARENT_KEY, "left").select(*columns)))
