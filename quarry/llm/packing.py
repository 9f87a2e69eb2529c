"""Packing texts into training sequences of several permitted lengths.

Long sequences cost more per token, short ones leave gaps.  Each batch of pieces is packed once for every
permitted length as the least length to open, best fit first, and each sequence is then cut down to the
shortest length that holds its contents.  The cheapest of these packings stays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 8192
Bin = tuple[int, list[int]]


def training_cost(length: int) -> float:
    """Relative work of one sequence: in proportion to its length, plus attention that grows with its square."""
    return length * (1 + length / 24_576)


def best_fit(sizes: list[int], lengths: list[int], opened: int, cost: Callable[[int], float]) -> list[Bin]:
    """Bins as (length, item numbers): each item, largest first, goes where it leaves the least room.

    If it fits nowhere, the cheapest length is opened that holds it and is at least ``opened``.
    """
    bins: list[list[int]] = []
    filled: list[int] = []
    room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            place = room[left].pop()
            if not room[left]:
                rooms &= ~(1 << left)
        else:
            left = min((x for x in lengths if x >= max(size, opened)), key=cost)
            place = len(bins)
            bins.append([])
            filled.append(0)
        bins[place].append(item)
        filled[place] += size
        room[left - size].append(place)
        rooms |= 1 << (left - size)
    return [(min((x for x in lengths if x >= used), key=cost), items) for used, items in zip(filled, bins)]


def cheapest_fit(sizes: list[int], lengths: list[int], cost: Callable[[int], float]) -> list[Bin]:
    """The cheapest of the packings that ``best_fit`` makes with each permitted length as the least to open."""
    return min((best_fit(sizes, lengths, opened, cost) for opened in lengths),
               key=lambda bins: sum(cost(length) for length, _ in bins))


def pack(items: DataFrame, lengths: list[int], cost: Callable[[int], float] = training_cost) -> DataFrame:
    """Training sequences of the permitted ``lengths`` that together hold all ``items``.

    ``items`` has ``doc_id`` and ``size``, its tokens.  An item over the greatest length is cut into pieces of
    that length and a rest; NULL and zero sizes take no room and are left out.  Rows are packed where they
    lie, some thousands at a time, without a shuffle.  Returns one row per sequence: ``sequence_id``,
    ``length``, ``used``, and for its pieces in order ``doc_ids``, ``starts`` (first token within the item)
    and ``sizes``.
    """
    lengths = sorted(set(lengths))
    most = lengths[-1]
    starts = F.sequence(F.lit(0).cast("long"), F.col("size").cast("long") - 1, F.lit(most).cast("long"))
    pieces = (items.where("size > 0").select("doc_id", "size", F.explode(starts).alias("start"))
              .select(F.col("doc_id").cast("long").alias("doc_id"), "start",
                      F.least(F.col("size") - F.col("start"), F.lit(most)).cast("int").alias("size")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                sizes = part["size"].to_pylist()
                bins = cheapest_fit(sizes, lengths, cost)
                ends = [0]
                for _, members in bins:
                    ends.append(ends[-1] + len(members))
                order = part.take(pa.array([i for _, members in bins for i in members], pa.int32()))
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(number, number + len(bins)), pa.int64()),
                     pa.array([length for length, _ in bins], pa.int32()),
                     pa.array([sum(sizes[i] for i in members) for _, members in bins], pa.int32()),
                     *(pa.ListArray.from_arrays(offsets, order[name]) for name in ("doc_id", "start", "size"))],
                    ["sequence_id", "length", "used", "doc_ids", "starts", "sizes"])
                number += len(bins)

    return pieces.mapInArrow(packed, "sequence_id bigint, length int, used int, doc_ids array<bigint>, "
                                     "starts array<bigint>, sizes array<int>")
