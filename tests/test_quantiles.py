"""Exact quantiles against NumPy, in one and in many ranges."""

import numpy as np
import pytest

from quarry.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("range_values", [1_000_000, 100, 1])
def test_quantiles_equal_numpy(spark, range_values):
    draw = np.random.default_rng(2)
    groups = {"a": draw.normal(size=300), "b": draw.integers(0, 5, 200) * 1.0, None: np.array([3.0]), "c": np.array([1.0, 2.0])}
    if range_values == 1:
        groups = {"b": groups["b"], None: groups[None]}
    rows = [(key, float(x)) for key, values in groups.items() for x in values] + [("a", None), ("empty", None)]
    shares = [0, 0.1, 0.25, 0.5, 0.9, 1]
    found = exact_quantiles(spark.createDataFrame(rows, "key string, x double"), "x", shares, ["key"], range_values).collect()
    assert {x.key for x in found} == set(groups)
    for x in found:
        assert x.quantiles == pytest.approx(np.quantile(groups[x.key], shares), abs=1e-12)


def test_no_groups_and_no_values(spark):
    values = spark.range(1, 11)
    assert exact_quantiles(values, "id").first().quantiles == [3.25, 5.5, 7.75]
    assert exact_quantiles(values.where("id > 99"), "id").collect() == []
