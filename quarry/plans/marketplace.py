"""Do the marketplace tables fit together, and which sellers need help?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.commerce import load_marketplace
from quarry.sources import create_table_as, load_tables

# Each table's own key and, for each column that refers to another table, that table.
REFERENCES = {
    "shop_orders": (["order_id"], {"customer_id": "shop_customers"}),
    "order_items": (["order_id", "order_item_id"],
                    {"order_id": "shop_orders", "product_id": "products", "seller_id": "sellers"}),
    "order_payments": (["order_id", "payment_sequential"], {"order_id": "shop_orders"}),
    "order_reviews": (["review_id", "order_id"], {"order_id": "shop_orders"}),
    "products": (["product_id"], {"product_category_name": "category_names"}),
}
HALF_CENT = 0.005


def _violation(rows: DataFrame, rule: str, keys: list[str], value: str) -> DataFrame:
    """Rows that break ``rule``, named by their key columns, with the value at fault as text."""
    key = F.create_map(*[x for k in keys for x in (F.lit(k), F.col(k).cast("string"))])
    return rows.select(F.lit(rule).alias("rule"), key.alias("row_key"), F.col(value).cast("string").alias("value"))


def paid_differences(t: dict[str, DataFrame]) -> DataFrame:
    """Per order with both lines and payments, what was paid less what its lines cost."""
    paid = t["order_payments"].groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    cost = t["order_items"].groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("cost"))
    # Rounding takes away what the order of summation adds to a sum of doubles.
    return (t["shop_orders"].select("order_id").join(paid, "order_id").join(cost, "order_id")
            .select("order_id", F.round(F.col("paid") - F.col("cost"), 6).alias("difference")))


def integrity_violations(t: dict[str, DataFrame], differences: DataFrame) -> DataFrame:
    """Every row that refers to a missing row, and every order whose payments don't add up to its lines."""
    off = differences.where(F.abs("difference") >= HALF_CENT)
    found = [_violation(off, "paid_total", ["order_id"], "difference")]
    for table, (keys, parents) in REFERENCES.items():
        for column, parent in parents.items():
            known = t[parent].select(column)
            # A row without a value refers to nothing; an anti join alone would keep it.
            lost = t[table].where(F.col(column).isNotNull()).join(known, column, "left_anti")
            found.append(_violation(lost, f"{table}.{column}", keys, column))
    return reduce(DataFrame.unionByName, found)


def rows_checked(t: dict[str, DataFrame], differences: DataFrame) -> DataFrame:
    """Rows that each rule applies to, from one scan of each table."""
    counts = [differences.agg(F.count("order_id").alias("checked")).select(F.lit("paid_total").alias("rule"), "checked")]
    for table, (_, parents) in REFERENCES.items():
        rules = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("rule"), F.col(c).alias("checked")) for c in parents])
        counts.append(t[table].agg(*[F.count(c).alias(c) for c in parents]).select(F.inline(rules)))
    return reduce(DataFrame.unionByName, counts)


def marketplace_integrity_check_job(spark: SparkSession, data_dir: str,
                                    quarantine_table: str = "marketplace_quarantine") -> DataFrame:
    """Store the rows that break a rule in a quarantine table; returns rows checked and violations per rule."""
    t = load_marketplace(spark, data_dir)
    differences = paid_differences(t)
    broken = create_table_as(integrity_violations(t, differences), quarantine_table)
    violations = broken.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    return rows_checked(t, differences).join(violations, "rule", "left").select(
        "rule", "checked", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, percentage handed over late, percentage delivered late and mean review score.

    An order counts once for each of its sellers, however many lines it has.  It is handed over late if the carrier
    got it after the earliest shipping limit of the seller's lines.  Figures without any base are NULL.
    """
    # Lines, orders and reviews meet on the order, so lines are exchanged once; sellers' sums combine before theirs.
    lines = (items.select("order_id", "seller_id", "shipping_limit_date").repartition("order_id")
             .groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("limit")))
    scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))
    handed, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    late = F.to_date(delivered) > F.to_date("order_estimated_delivery_date")
    figures = (lines.join(orders, "order_id").join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(100.0 * F.count_if(handed > F.col("limit")), F.count(handed)).alias("late_handover_pct"),
        F.try_divide(100.0 * F.count_if(late), F.count(delivered)).alias("late_delivery_pct"),
        F.try_divide(F.sum("score").cast("double"), F.sum("scores")).alias("mean_score")))
    return sellers.select("seller_id").join(figures, "seller_id", "left").withColumn(
        "orders", F.coalesce("orders", F.lit(0)).cast("bigint"))


def seller_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir, ["sellers", "order_items", "shop_orders", "order_reviews"])
    return seller_scorecard(t["sellers"], t["order_items"], t["shop_orders"], t["order_reviews"])
