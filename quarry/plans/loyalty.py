"""Restaurant loyalty: spend, visits, favourites and points per diner.

Inputs: ``sales`` (customer_id, order_date, product_id), ``menu``
(product_id, product_name, price) and ``members`` (customer_id, join_date).
Purchases of products missing from the menu are ignored.  "First" and
"favourite" questions keep ties and are answered with per-customer
aggregates joined back, so no customer's purchases are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.window import global_rank
from quarry.sources import create_table_as

SIGNATURE_ITEM = 1


def priced(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with their menu row (inner join: unknown products drop out)."""
    return sales.join(menu.select("product_id", "product_name", "price"), "product_id", "inner")


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spent per customer; every purchase counts."""
    return priced(sales, menu).groupBy("customer_id").agg(F.sum("price").alias("spend"))


def visit_days(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct purchase days per customer."""
    return priced(sales, menu).groupBy("customer_id").agg(F.count_distinct("order_date").alias("days"))


def first_purchase(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct products bought on each customer's first purchase day."""
    p = priced(sales, menu)
    first = p.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return p.join(first, ["customer_id", "order_date"]) \
        .select("customer_id", "order_date", "product_id", "product_name").distinct()


def item_popularity(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases per product, with rank (ties share a rank)."""
    counts = priced(sales, menu).groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("purchases"))
    return global_rank(counts, "purchases", descending=True, name="rank") \
        .select("product_id", "product_name", "purchases", "rank")


def favourite_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought products, ties kept."""
    counts = priced(sales, menu).groupBy("customer_id", "product_id", "product_name") \
        .agg(F.count(F.lit(1)).alias("purchases"))
    best = counts.groupBy("customer_id").agg(F.max("purchases").alias("purchases"))
    return counts.join(best, ["customer_id", "purchases"]) \
        .select("customer_id", "product_id", "product_name", "purchases")


def _member_purchases(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return priced(sales, menu).join(members.select("customer_id", "join_date"), "customer_id")


def first_member_purchase(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Products of each member's first purchase day on or after joining (a forward as-of join)."""
    after = _member_purchases(sales, menu, members).where(F.col("order_date") >= F.col("join_date"))
    first = after.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return after.join(first, ["customer_id", "order_date"]) \
        .select("customer_id", "product_id", "join_date", "order_date", "product_name").distinct()


def pre_member_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member strictly before joining."""
    before = _member_purchases(sales, menu, members).where(F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("spend"))


def loyalty_points(sales: DataFrame, menu: DataFrame, signature: int = SIGNATURE_ITEM) -> DataFrame:
    """10 points per currency unit, doubled for the signature item."""
    mult = F.when(F.col("product_id") == signature, 20).otherwise(10)
    return priced(sales, menu).groupBy("customer_id").agg(F.sum(F.col("price") * mult).alias("points"))


def promo_points(sales: DataFrame, menu: DataFrame, members: DataFrame, period_end: str = "1998-01-31",
                 signature: int = SIGNATURE_ITEM) -> DataFrame:
    """Members' points up to ``period_end``: doubled in the first week after joining
    (join day to join day + 6) and always for the signature item."""
    p = _member_purchases(sales, menu, members).where(F.col("order_date") <= F.lit(period_end).cast("date"))
    first_week = (F.col("order_date") >= F.col("join_date")) & (F.col("order_date") <= F.date_add("join_date", 6))
    mult = F.when((F.col("product_id") == signature) | first_week, 20).otherwise(10)
    return p.groupBy("customer_id").agg(F.sum(F.col("price") * mult).alias("points"))


def store_loyalty_points(sales: DataFrame, menu: DataFrame, table: str = "loyalty_points") -> DataFrame:
    """Store each customer's points as a new table and return a scan of it."""
    return create_table_as(loyalty_points(sales, menu), table)
