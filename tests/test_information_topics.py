"""Mutual information against a NumPy brute force, and the topic classifier's laws."""

import numpy as np
import pytest

from quarry.plans import documents
from quarry.sources import load_table
from quarry.stats.information import mutual_information


def _mi(x, y):
    total = 0.0
    for xv in np.unique(x):
        for yv in np.unique(y):
            pxy = np.mean((x == xv) & (y == yv))
            if pxy > 0:
                total += pxy * np.log(pxy / (np.mean(x == xv) * np.mean(y == yv)))
    return total


def test_mutual_information_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    n = 500
    y = rng.integers(0, 2, n)
    cont = rng.normal(size=n) + y
    few = rng.integers(0, 4, n)
    rows = [(float(cont[i]), int(few[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "cont double, few int, y int")
    got = {r.feature: (r.mi, r.rank) for r in mutual_information(df, ["cont", "few"], "y").collect()}
    deciles = np.percentile(cont, np.arange(10, 100, 10))
    binned = (cont[:, None] > deciles[None, :]).sum(axis=1)
    assert got["cont"][0] == pytest.approx(_mi(binned, y), rel=1e-9)
    assert got["few"][0] == pytest.approx(_mi(few, y), rel=1e-9, abs=1e-12)
    assert got["cont"][1] == 1


def test_topic_classifier_laws(spark, small_dir):
    out = {r.model: r for r in documents.topic_classifier(
        load_table(spark, small_dir, "documents"), load_table(spark, small_dir, "labels")).collect()}
    assert set(out) == {"metadata", "metadata_topics"}
    assert out["metadata"].test_rows == out["metadata_topics"].test_rows > 0
    for r in out.values():
        assert 0 <= r.accuracy <= 1 and 0 <= r.auc <= 1
