"""Delivery jobs on a small kitchen with dirty text, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import delivery as dl

LINES = "order_id int, customer_id int, product_id int, exclusions string, extras string, order_time string"
RUNS = "order_id int, runner_id int, pickup_time string, distance string, duration string, cancellation string"


@pytest.fixture(scope="module")
def kitchen(spark):
    # Orders of a soup bar, made up for the test: '' and 'null' mean missing and units are free text.
    lines = spark.createDataFrame([
        (70, 9, 3, None, None, "2023-05-05 12:00:00"),
        (70, 9, 4, "8", "", "2023-05-05 12:00:00"),
        (71, 9, 4, "null", "5 6", "2023-05-05 12:30:00"),
        (72, 8, 3, "2", "2", "2023-05-06 19:00:00"),
        (73, 7, 5, "", "", "2023-05-07 20:00:00")], LINES)
    lines = dl.clean_lines(lines.withColumn("order_time", lines.order_time.cast("timestamp_ntz")))
    runs = spark.createDataFrame([
        (70, 1, "2023-05-05 12:12:00", "6 km", "12 mins", None),
        (71, 1, "2023-05-05 12:36:00", "9km", "20", "null"),
        (72, 2, "2023-05-06 19:09:00", "7.5", "15min", ""),
        (73, 2, None, "", None, "Road closed")], RUNS)
    recipes = spark.createDataFrame([(3, "1, 2, 3"), (4, "2, 5, 8")], "product_id int, toppings string")
    return lines, runs, recipes


def test_counts_and_runners(kitchen):
    lines, runs, _ = kitchen
    assert tuple(dl.order_counts(lines).first()) == (5, 4, 3)
    assert {r.runner_id: r.deliveries for r in dl.deliveries_per_runner(runs).collect()} == {1: 2, 2: 1}
    assert {r.product_id: r.items for r in dl.delivered_by_product(lines, runs).collect()} == {3: 2, 4: 2}
    rate = {r.runner_id: (r.runs, r.delivered, r.pct) for r in dl.runner_success_rate(runs).collect()}
    assert rate == {1: (2, 2, 100), 2: (2, 1, 50)}


def test_changes_latency_and_speed(kitchen):
    lines, runs, _ = kitchen
    ch = {r.customer_id: (r.changed, r.unchanged, r.both) for r in dl.change_counts(lines, runs).collect()}
    assert ch == {9: (2, 1, 0), 8: (1, 0, 1)}
    lat = {r.runner_id: (r.orders, r.mean_minutes) for r in dl.pickup_latency(lines, runs).collect()}
    assert lat == {None: (3, 9.0), 1: (2, 9.0), 2: (1, 9.0)}
    speed = {r.order_id: r.speed_kmh for r in dl.delivery_speed(runs).collect()}
    assert speed == {70: 30.0, 71: 27.0, 72: 30.0}
    assert tuple(dl.largest_order(lines, runs).first()) == (2, 1)


def test_latency_joins_orders_once_and_heeds_odd_runs(kitchen, spark):
    lines, _, _ = kitchen
    # Made-up runs: no runner, no pickup time, an order that comes twice, one without lines, one without an id.
    runs = spark.createDataFrame([
        (70, None, "2023-05-05 12:12:00", None, None, None), (71, 1, None, None, None, None),
        (72, 1, "2023-05-06 19:08:00", None, None, None), (72, 1, "2023-05-06 19:08:59", None, None, None),
        (73, 2, None, None, None, "Road closed"), (99, 3, "2023-05-06 19:08:00", None, None, None),
        (None, 4, "2023-05-06 19:08:00", None, None, None)], RUNS)
    found = dl.pickup_latency(lines, runs)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 3, 8.0), (None, 1, 12.0), (None, 4, 9.333)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    assert [tuple(x) for x in dl.pickup_latency(lines, runs.where("order_id = 73")).collect()] == [(None, 0, None)]


def test_revenue_and_ingredients(kitchen):
    lines, runs, recipes = kitchen
    price = lambda product: F.when(product == 3, 12).otherwise(10)
    assert tuple(dl.base_revenue(lines, runs, price).first()) == (4, 44)
    assert dl.revenue_with_extras(lines, runs, price).first().revenue == 47
    ing = {r.topping_id: r.quantity for r in dl.line_ingredients(lines, recipes).collect() if r.order_id == 71}
    assert ing == {2: 1, 5: 2, 6: 1, 8: 1}
    net = dl.net_revenue(lines, runs, price, per_km=0.30).first()
    assert (net.revenue, net.runner_pay, net.net) == (44.0, 6.75, 37.25)
    assert dl.weekly_signups(
        lines.sparkSession.createDataFrame([(1, dt.date(2023, 3, 6)), (2, dt.date(2023, 3, 12)),
                                            (3, dt.date(2023, 3, 13))], "runner_id int, registration_date date"),
        "2023-03-06").count() == 2


def test_item_labels(kitchen, spark):
    lines, runs, recipes = kitchen
    names = spark.createDataFrame([(3, "Broth"), (4, "Salad"), (5, "Surprise")], "product_id int, product_name string")
    toppings = spark.createDataFrame([(1, "Leek"), (2, "Egg"), (3, "tofu"), (5, "Basil"), (6, "Radish"), (8, "Almond")],
                                     "topping_id int, topping_name string")
    labels = {(r.order_id, r.line_id): r.label for r in dl.order_item_labels(lines, names, toppings).collect()}
    assert labels[(72, 1)] == "Broth - Exclude Egg - Extra Egg"
    assert labels[(71, 1)] == "Salad - Extra Basil, Radish"
    ing = dl.line_ingredients(lines, recipes)
    text = {(r.order_id, r.line_id): r.label for r in dl.ingredient_labels(lines, ing, names, toppings).collect()}
    assert len(text) == 5
    assert text[(71, 1)] == "Salad: Almond, 2xBasil, Egg, Radish"
    assert text[(73, 1)] == "Surprise"
    usage = dl.ingredient_usage(ing, runs, toppings).collect()
    assert usage[0].quantity >= usage[-1].quantity


def test_ingredients_are_counted_within_each_item(spark, kitchen):
    lines, _, recipes = kitchen
    twice = recipes.unionByName(recipes.where("product_id = 3"))
    found = dl.line_ingredients(lines, twice)
    assert "topping_id" not in "".join(x for x in found._jdf.queryExecution().executedPlan().toString().splitlines(True)
                                       if "Aggregate" in x or "Exchange" in x)
    # Order 72 leaves out topping 2 and adds it again, in both copies of its recipe.
    assert {r.topping_id: r.quantity for r in found.collect() if r.order_id == 72} == {1: 2, 2: 2, 3: 2}


def test_order_sizes_and_times_take_one_pass(spark, kitchen):
    lines, runs, _ = kitchen
    found = dl.prep_time_by_size(lines, runs)
    assert {r.order_id: (r.items, r.minutes) for r in found.collect()} == {70: (2, 12), 71: (1, 6), 72: (1, 9)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
