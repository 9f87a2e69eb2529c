"""Classifiers and vector search, against labels and brute force on made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import embeddings, quality, queries, toxicity
from quarry.testing import assert_same_rows, reference_rows


def test_network_gradients_match_differences():
    draw = np.random.default_rng(1)
    network = toxicity.Network(3)
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    x, filled, label = draw.normal(size=(6, 5, 3)), np.ones((6, 5), bool), np.array([0, 1, 1, 0, 1])
    found = network.gradients(x, filled, label, np.ones(5))

    def loss():
        margin = network.logits(x, filled)
        return np.mean(np.log1p(np.exp(-np.where(label == 1, margin, -margin))))

    for name, value in network.weights.items():
        place = tuple(0 for _ in value.shape)
        kept = value[place]
        losses = []
        for shift in (1e-3, -1e-3):
            value[place] = kept + shift
            losses.append(loss())
        value[place] = kept
        assert found[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=1e-4), name


def _held_out(df, labels, label, positive):
    rows = df.join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull()).collect()
    yes, no = ([r.score for r in rows if (r[label] == positive) is side] for side in (True, False))
    return np.mean([a > b if positive else a < b for a in yes for b in no])


def test_classifiers_rank_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    assert _held_out(queries.toxic_texts(spark, folder), labels, "toxic", 1) > 0.85
    assert _held_out(queries.text_quality(spark, folder), labels, "quality", 0) > 0.95


def test_classifiers_score_odd_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), ("!!",), ("word " * 50_000,)], "text string")
    for score in (toxicity.scorer(toxicity.train(["a b", "c"], [0, 0])), toxicity.scorer(toxicity.train([], [])),
                  toxicity.scorer(toxicity.train(["vile words here", "kind words here"] * 8, [1, 0] * 8)),
                  quality.scorer(quality.train([b"fine text", b"BAD!! BAD!!"] * 4, [1, 0] * 4)),
                  quality.scorer(quality.train([], []))):
        assert all(0 <= r[0] <= 1 for r in texts.select(score("text")).collect())
        assert texts.limit(0).select(score("text")).count() == 0


def test_quality_tells_word_orders_apart():
    texts = [b"the fox ran off", b"off ran fox the"]
    weights = quality.train(texts * 4, [1, 0] * 4)
    good, poor = quality.scores(weights, quality.Indicators(), texts)
    assert good > 0.5 > poor


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(150, 32))
    points = np.concatenate([centres + draw.normal(size=centres.shape) * spread for spread in (0, 0, 0.15, 0.3, 0.4)])
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [1.0] * 3]
    rows = [(i, point.tolist()) for i, point in enumerate(points)] + [(1000 + i, x) for i, x in enumerate(odd)]
    frame = spark.createDataFrame(rows, "id bigint, v array<double>")
    found = {r.key: r for r in embeddings.near_vectors(frame, "id", "v").collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(points))])
    assert (got <= linked).all() and got.sum() >= 0.9 * linked.sum()
    assert all(found[i].component_id <= i % 150 for i in range(300))
    assert all(tuple(found[1000 + i]) == (1000 + i, 0, 1000 + i, True) for i in range(len(odd)))
    assert embeddings.near_vectors(frame.limit(0), "id", "v").count() == 0


@pytest.mark.parametrize("count", [1_000, 100_000, 3_000_000])
def test_close_codes_find_pairs_at_the_threshold_in_tables_of_any_size(spark, count):
    draw = np.random.default_rng(6)
    one, other = draw.normal(size=(2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    points = np.concatenate([one, 0.9 * one + np.sqrt(1 - 0.9**2) * other])
    frame = spark.createDataFrame(list(enumerate(points.tolist())), "node bigint, vector array<double>")
    pairs = embeddings.close_codes(frame, points, count, 0.9)
    assert pairs.where(F.col("b") == F.col("a") + 1000).count() >= 0.97 * 1000


@pytest.mark.parametrize("size, shared", [(3, 0), (6, 0), (64, 1)])
def test_links_of_short_vectors_and_of_vectors_with_a_common_direction(spark, size, shared):
    draw = np.random.default_rng(size)
    points = draw.normal(size=(1500, size)) / np.sqrt(size) + shared * np.eye(size)[0]
    points[1000:] = points[:500] + 0.3 * draw.normal(size=(500, size)) / np.sqrt(size)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    linked = np.triu(points @ points.T >= 0.9, 1)
    frame = spark.createDataFrame(list(enumerate(points.tolist())), "node bigint, vector array<double>")
    pairs = np.array([tuple(x) for x in embeddings.close_codes(frame, points, len(points), 0.9).collect()])
    assert linked[pairs[:, 0], pairs[:, 1]].sum() >= 0.95 * linked.sum()
    assert size < 64 or len(pairs) < 0.05 * 1500**2 / 2


def test_exact_duplicates_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(queries.exact_duplicates(spark, folder), *reference_rows(queries.EXACT_DUPLICATES_SQL, folder))
