"""Bins at their own edges, and the holdout of the claims report."""

from pyspark.sql import functions as F

from quarry.operators.aggregate import histogram
from quarry.plans.claims import claims_analysis
from quarry.sources import load_table


def test_values_on_an_edge_are_in_the_bin_that_starts_there(spark):
    edges = [0.1 + i * ((0.8 - 0.1) / 7) for i in range(7)] + [0.8]
    found = histogram(spark.createDataFrame([(x,) for x in edges], "x double"), "x", 7).orderBy("bin").collect()
    for row in found:
        inside = [x for x in edges if row.bin_low <= x and (x < row.bin_high or row.bin == 7)]
        assert row["rows"] == len(inside)


def test_claims_report_needs_as_many_rows_to_fit_as_it_holds_out(spark, small_dir):
    claims = load_table(spark, small_dir, "claims").where(F.col("claim_id").isNotNull())
    rows = claims.count()
    accuracy = lambda holdout: {r.statistic: r.value for r in claims_analysis(claims, holdout).collect()}["lda_accuracy"]
    assert accuracy(rows) is None
    assert 0.5 < accuracy(rows // 3) <= 1
