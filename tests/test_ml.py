"""Splits, neighbour search, SMOTE, evaluation and cross-validation laws on small built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.ml.splits import assign_folds, group_stratified_split, sample_rows, train_test_split


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.normal(size=(n, 3)) * [1.0, 10.0, 100.0]
    y = (rng.random(n) < 0.2).astype(int)
    x[y == 1] += [2.0, 5.0, 0.0]
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, label int, a double, b double, c double")
    return df, x, y


def test_splits_are_repeatable_disjoint_and_nested(spark, points):
    df, _, y = points
    a = {r.id: r.side for r in train_test_split(df, "id", 0.3, 1).collect()}
    b = {r.id: r.side for r in train_test_split(df.repartition(7), "id", 0.3, 1).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    small = {r.id for r in sample_rows(df, "id", 0.1, 5).collect()}
    large = {r.id for r in sample_rows(df, "id", 0.3, 5).collect()}
    assert small <= large
    folds = assign_folds(df, "id", 4, ["label"], 9).groupBy("label", "fold").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r.label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per.values())
    grouped = group_stratified_split(df.withColumn("g", F.col("id") % 50), "g", "label", 0.2, 3)
    assert grouped.groupBy("g").agg(F.count_distinct("side").alias("k")).where("k > 1").count() == 0
