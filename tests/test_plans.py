"""Physical plans of the SQL-checked jobs: no cartesian products, nested-loop joins or
row-at-a-time Python functions, and filters reach the scans."""

import re

import pytest

from tests.test_reference_sql import JOBS, NAMES

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, small_dir, name):
    plan = JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from quarry.plans import commerce
    plan = commerce.payment_type_summary_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_type), Not(EqualTo(payment_type,not_defined))]" in plan
    assert "ReadSchema: struct<order_id:string,payment_type:string,payment_value:double>" in plan


@pytest.mark.parametrize("name, tables", [
    ("score_by_delay", {"order_reviews", "shop_orders", "order_items"}),
    ("confusion_matrix", {"order_reviews", "shop_orders", "order_items"}),
    ("category_review_mix", {"order_reviews", "shop_orders", "order_items", "products", "category_names"}),
    ("same_state_effect", {"order_reviews", "shop_orders", "order_items", "shop_customers", "sellers"}),
    ("review_score_profile", {"order_reviews", "shop_orders", "order_items", "order_payments"})])
def test_each_needed_table_is_scanned_once(spark, small_dir, name, tables):
    plan = JOBS[name](spark, small_dir)._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
    scans = re.findall(r"^Relation \[(\w+)#", plan, re.M)
    read = [path.rsplit("/", 1)[-1] for path in JOBS[name](spark, small_dir).inputFiles()]
    assert {x.removesuffix(".parquet") for x in read} == tables
    assert len(scans) == len(tables)
