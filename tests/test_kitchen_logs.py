"""Outcomes of orders from raw kitchen logs."""

from quarry.plans.kitchen_logs import clean_kitchen_logs, order_outcomes


def test_each_order_has_the_first_status_that_fits(spark):
    # Logs made up for the test, with units, blanks and missing values written in several ways.
    items = spark.sql("""SELECT * FROM VALUES (1, TIMESTAMP_NTZ'2024-02-02 10:00:00'), (1, TIMESTAMP_NTZ'2024-02-02 10:00:00'),
        (2, TIMESTAMP_NTZ'2024-02-02 11:00:00'), (3, TIMESTAMP_NTZ'2024-02-02 12:00:00'), (4, NULL), (NULL, NULL),
        (6, TIMESTAMP_NTZ'2024-02-02 13:00:00') AS t(order_id, order_time)""")
    runs = spark.createDataFrame([
        (1, 5, " 2024-02-02 10:20:00", "4.5 km", "12mins", " NULL "), (2, 5, "null", "", None, "Flat tyre"),
        (4, 6, "2024-02-02 12:20:00", "3", "9", None), (5, 6, "2024-02-02 12:20:00", "3km", "9 min", ""),
        (6, 7, "2024-02-02 12:59:59", "3km", "9", None), (6, 7, "soon", "far", "9", None), (None, 7, None, None, None, None)],
        "order_id int, runner_id int, pickup_time string, distance string, duration string, cancellation string")
    found = {r.order_id: r for r in order_outcomes(items, runs).collect()}
    assert {key: r.status for key, r in found.items()} == {
        1: "delivered", 2: "cancelled", 3: "open", 4: "rejected", 5: "rejected", 6: "rejected"}
    assert (found[1]["items"], found[1].distance_km, found[1].duration_min) == (2, 4.5, 12.0)
    assert found[5]["items"] == 0 and found[2].pickup_at is None


def test_rejected_runs_are_set_aside(spark, small_dir):
    orders = clean_kitchen_logs(spark, small_dir, "test_orders", "test_rejected_runs")
    assert orders.count() == orders.select("order_id").distinct().count() > 0
    rejected = orders.where("status = 'rejected'").select("order_id")
    aside = spark.table("test_rejected_runs")
    assert "cancellation" in aside.columns
    assert {r[0] for r in aside.select("order_id").collect()} == {r[0] for r in rejected.collect()}
