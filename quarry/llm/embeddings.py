"""Near-duplicate vectors: binary codes by iterative quantisation, found in several Hamming tables.

Vectors are taken from their common centre, so that a direction they all share doesn't fill the codes, and principal
directions are rotated so that the signs of the rotated vectors lose as little as possible.  The codes are cut into
parts, one table for each; vectors that nearly agree in a part are compared by the whole code, and those that are
close by the vectors themselves.  How codes of close vectors differ depends on the data, so it is measured: sampled
vectors get partners just at the wanted cosine, and tables are added until these are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.common import numbered
from quarry.llm.graph import components
from quarry.session import materialize

SAMPLE = 8192
ROUNDS = 50
CODE_BITS = 64
MISSED = 0.01  # share of pairs just at the least cosine that may agree in no table
MOST_TABLES = 64


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = ROUNDS, seed: int = 0) -> np.ndarray:
    """A matrix whose products' signs are balanced codes of ``vectors`` (unit rows); each ``seed`` gives another."""
    _, _, directions = np.linalg.svd(vectors.T @ vectors)
    flat = vectors @ directions[:bits].T
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ rotation >= 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    return directions[:bits].T @ rotation


def _rows(batch: pa.Array) -> np.ndarray:
    values = batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(batch), -1) if len(batch) else np.empty((0, 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very small or large values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codes(matrix: np.ndarray, middle: np.ndarray, width: int):
    """A column function: a vector to the signs of its products with ``matrix``, a long for each ``width`` of them.

    Products are taken from those of ``middle``, the centre of all vectors.
    """
    longs = matrix.shape[1] // width

    @F.arrow_udf("array<bigint>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            signs = np.zeros((len(batch), longs, 64), bool)
            if len(batch):
                signs[:, :, :width] = ((_unit(_rows(batch)) - middle) @ matrix >= 0).reshape(len(batch), longs, width)
            values = np.packbits(signs, axis=2, bitorder="little").view(np.int64).ravel()
            yield pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * longs, values)

    return code


@F.arrow_udf(DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    """Cosine of two vector columns in double precision."""
    return pa.array((_unit(_rows(a)) * _unit(_rows(b))).sum(1) if len(a) else np.empty(0))


def partners(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit row another just at ``cosine`` from it, in the direction of a third one."""
    draw = np.random.default_rng(0)
    aside = vectors[draw.permutation(len(vectors))] + draw.normal(size=vectors.shape) * 1e-3
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return cosine * vectors + math.sqrt(1 - cosine**2) * aside


def learn_codes(sample: np.ndarray, count: int, least: float) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Centre and directions of the codes, the bits of a part, and how many bits of a whole code may differ.

    Parts have as many bits as it takes to number ``count`` vectors, so a table entry holds few of them.  Rotations
    are added until all but ``MISSED`` of the sample's partners at cosine ``least`` differ in two bits of some part
    at most.  The whole code is the first ``CODE_BITS`` directions.
    """
    middle = sample.mean(0)
    flat, size = sample - middle, sample.shape[1]
    width = min(32, max(8, math.ceil(math.log2(max(count, 2)))))
    both = flat, partners(sample, least) - middle
    differ, directions, found, part = np.zeros((len(sample), 0), bool), [], np.zeros(len(sample), bool), 0
    while part * width < CODE_BITS or (found.mean() < 1 - MISSED and part < MOST_TABLES):
        while differ.shape[1] < (part + 1) * width:
            # Short vectors have few directions to learn, so only the first rotation is; the rest stay random.
            rounds = ROUNDS if not directions or size >= CODE_BITS else 0
            directions.append(learn_rotation(flat, min(CODE_BITS, size), rounds, len(directions)))
            one, other = (x @ directions[-1] >= 0 for x in both)
            differ = np.concatenate([differ, one != other], 1)
        found |= differ[:, part * width:(part + 1) * width].sum(1) <= 2
        part += 1
    return middle, np.concatenate(directions, 1)[:, :part * width], width, int(differ[:, :CODE_BITS].sum(1).max())


def close_codes(vectors: DataFrame, sample: np.ndarray, count: int, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``node`` whose codes agree but for two bits in some part and are close as a whole.

    ``vectors`` has columns ``node`` and ``vector``, about ``count`` rows in all; the codes are learned from
    ``sample`` (unit rows).
    """
    middle, directions, width, far = learn_codes(sample, count, least)
    coded = materialize(vectors.select("node", codes(directions[:, :CODE_BITS], middle, CODE_BITS)("vector")[0].alias("code"),
                                       codes(directions, middle, width)("vector").alias("parts")))
    flips = F.array(*[F.lit(x).cast("long") for x in (0, *(1 << i for i in range(width)))])
    entered = (coded.select("node", "code", F.posexplode("parts").alias("table", "part"))
               .select("node", "code", "table", "part", F.explode(flips).alias("flip"))
               .select("node", "code", "table", F.col("part").bitwiseXOR(F.col("flip")).alias("part")))
    one, two = (entered.withColumnsRenamed({"node": x, "code": f"code_{x}"}) for x in "ab")
    return (one.join(two, ["table", "part"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("code_a").bitwiseXOR(F.col("code_b"))) <= far))
            .select("a", "b").distinct())


def near_vectors(vectors: DataFrame, key: str, column: str, least: float = 0.9) -> DataFrame:
    """Links between vectors of a cosine of at least ``least``, and the groups that they form.

    Returns for each row ``key``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    key reachable by links) and ``kept`` (the key is that one).  Rows whose vector is NULL, empty, all zero, of
    another length than most, or has a NULL or non-finite value link with nothing.  Equal vectors are
    searched once.  Rotations are learned from ``SAMPLE`` vectors at most; all others are only coded.
    """
    value = F.col("vector")
    rows = numbered(vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")), "row")
    sound = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0))
    rows = materialize(rows.withColumn("sound", F.coalesce(sound, F.lit(False))))
    usual = rows.where("sound").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = F.col("sound") & (F.size("vector") == (usual.n if usual else 0))
    classes = materialize(rows.where(usable).groupBy("vector").agg(F.min("row").alias("node"), F.count("*").alias("size")))
    alone = rows.where(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    if not usual:
        return alone.withColumn("kept", F.lit(True))

    sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    pairs = close_codes(classes.select("node", "vector"), _unit(_rows(sample)), classes.count(), least)
    sides = [classes.select(F.col("node").alias(x), F.col("vector").alias(f"vector_{x}"), F.col("size").alias(f"size_{x}"))
             for x in "ab"]
    links = materialize(pairs.join(sides[0], "a").join(sides[1], "b")
                        .where(cosine("vector_a", "vector_b") >= least).select("a", "b", "size_a", "size_b"))

    partners = (links.select(F.col("a").alias("node"), F.col("size_b").alias("n"))
                .unionByName(links.select(F.col("b").alias("node"), F.col("size_a").alias("n")))
                .groupBy("node").agg(F.sum("n").alias("partners")))
    groups = (classes.select("node", "size").join(partners, "node", "left").join(components(links), "node", "left")
              .select("node", (F.col("size") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component")))
    members = (rows.where(usable).join(classes.select("vector", "node"), "vector").select("key", "node")
               .join(groups, "node"))
    smallest = members.groupBy("component").agg(F.min("key").alias("component_id"))
    found = members.join(smallest, "component").select("key", "n_links", "component_id")
    return found.unionByName(alone).withColumn("kept", F.col("key").eqNullSafe(F.col("component_id")))
