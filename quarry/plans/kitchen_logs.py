"""A delivery kitchen's raw order and run logs as one typed table of orders with their outcome.

Runs whose log cannot be right (no items, a pickup before the order, no distance or time) are set aside with
their raw text, so that they can be corrected at the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import create_table_as, load_table


def _written(text: str) -> Column:
    """The text without outer white space; NULL if blank or the word null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(~F.lower(trimmed).isin("", "null"), trimmed)


def _number(text: str) -> Column:
    return F.regexp_extract(_written(text), r"^[+-]?(\d+\.?\d*|\.\d+)", 0).try_cast("double")


def order_outcomes(items: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per order in either log: times, distance, duration, items and status.

    The status is open (no run), cancelled, delivered or rejected.  Of several runs of an order the one picked up
    last counts.  Rows without an order id belong to no order and are left out.
    """
    ordered = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_time").cast("timestamp_ntz").alias("order_time"), F.count(F.lit(1)).alias("items"))
    pickup = _written("pickup_time")
    run = F.struct(
        F.when(pickup.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), pickup).try_cast("timestamp_ntz").alias("pickup_at"),
        "runner_id", _number("distance").alias("distance_km"), _number("duration").alias("duration_min"),
        _written("cancellation").isNotNull().alias("cancelled"))
    sent = runs.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max(run).alias("run"))
    sound = ((F.col("items") > 0) & (F.col("run.pickup_at") >= F.col("order_time"))
             & (F.col("run.distance_km") > 0) & (F.col("run.duration_min") > 0))
    status = (F.when(F.col("run").isNull(), "open").when(F.col("run.cancelled"), "cancelled")
              .when(sound, "delivered").otherwise("rejected"))
    return ordered.join(sent, "order_id", "full").select(
        "order_id", "run.runner_id", "order_time", "run.pickup_at", "run.distance_km", "run.duration_min",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), status.alias("status"))


def clean_kitchen_logs(spark: SparkSession, data_dir: str, orders_table: str = "kitchen_orders",
                       quarantine_table: str = "kitchen_rejected_runs") -> DataFrame:
    """Store the typed orders, and the raw runs of rejected ones in a quarantine table; returns the orders."""
    runs = load_table(spark, data_dir, "kitchen_runs")
    orders = create_table_as(order_outcomes(load_table(spark, data_dir, "kitchen_items"), runs), orders_table)
    create_table_as(runs.join(orders.where("status = 'rejected'"), "order_id", "left_semi"), quarantine_table)
    return orders
