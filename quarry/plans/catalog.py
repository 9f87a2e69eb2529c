"""Product catalogue: landing raw text, cleaning it, category paths and summaries.

The raw catalogue is all text: prices with a currency sign and thousands
separators, a percent sign on discounts, a ``|`` placeholder for a missing
rating, and a ``|``-separated category path.  Cleaning strips the symbols
and retypes strictly (a value that still does not convert is an error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import delimiter_count, split_levels, strip_symbols
from quarry.operators.window import global_rank
from quarry.sources import create_table_as

RAW_SCHEMA = ("product_id STRING, category STRING, discounted_price STRING, actual_price STRING, "
              "discount_percentage STRING, rating STRING, rating_count STRING")
# Currency sign, thousands separator and percent sign found in the raw prices and discounts.
SYMBOLS = "₹,%"
LEVELS = [f"level_{i}" for i in range(1, 7)]


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Strip symbols and retype strictly; a ``|`` rating and a missing rating count become 0."""
    money = "decimal(18,2)"
    rating = F.when(F.trim("rating") == "|", F.lit("0")).otherwise(F.col("rating"))
    return raw.select(
        F.col("product_id").cast("bigint").alias("product_id"), "category",
        strip_symbols(F.col("discounted_price"), SYMBOLS).cast(money).alias("discounted_price"),
        strip_symbols(F.col("actual_price"), SYMBOLS).cast(money).alias("actual_price"),
        strip_symbols(F.col("discount_percentage"), SYMBOLS).cast(money).alias("discount_percentage"),
        rating.cast(money).alias("rating"),
        F.coalesce(strip_symbols(F.col("rating_count"), SYMBOLS), F.lit("0")).cast("decimal(18,0)")
        .alias("rating_count"))


def category_hierarchy(catalog: DataFrame, depth: int = 6) -> DataFrame:
    """The first ``depth`` path pieces as columns ('' past the end) and the path depth."""
    names = [f"level_{i}" for i in range(1, depth + 1)]
    return catalog.select("product_id", *[c.alias(n) for n, c in split_levels(F.col("category"), "|", names).items()],
                          (delimiter_count(F.col("category"), "|") + 1).alias("depth"))


def with_levels(catalog: DataFrame, depth: int = 6) -> DataFrame:
    names = [f"level_{i}" for i in range(1, depth + 1)]
    return catalog.withColumns(split_levels(F.col("category"), "|", names))


def catalog_totals(catalog: DataFrame) -> DataFrame:
    """Rating range and total revenue (sum of discounted prices)."""
    return catalog.agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                       F.sum("discounted_price").cast("decimal(18,2)").alias("revenue"))


def category_drilldown(catalog: DataFrame, depth: int = 4) -> DataFrame:
    """Revenue by the first ``depth`` levels, with rank = 1 + groups with more revenue."""
    keys = [f"level_{i}" for i in range(1, depth + 1)]
    g = with_levels(catalog).groupBy(*keys).agg(F.sum("discounted_price").cast("decimal(18,2)").alias("revenue"))
    return global_rank(g, "revenue", descending=True, name="rank").select(*keys, "revenue", "rank")


def category_rating(catalog: DataFrame, level: int = 1, value: str = "ECONOMY") -> DataFrame:
    """Mean rating (2 decimals) of the products whose ``level``-th path piece equals ``value``."""
    piece = F.split_part(F.col("category"), F.lit("|"), F.lit(level))
    hit = catalog.where(piece == value)
    return hit.agg(F.count(F.lit(1)).alias("products"),
                   F.round(F.avg("rating"), 2).cast("decimal(18,2)").alias("avg_rating")) \
        .select(F.lit(value).alias("value"), "products", "avg_rating")


def category_summary(catalog: DataFrame) -> DataFrame:
    """Per top category: id (by name), mean discount, total rating count, mean rating, revenue."""
    g = with_levels(catalog, 1).groupBy(F.col("level_1").alias("category")).agg(
        F.round(F.avg("discount_percentage"), 2).cast("decimal(18,2)").alias("avg_discount_pct"),
        F.sum("rating_count").cast("decimal(18,0)").alias("total_rating_count"),
        F.round(F.avg("rating"), 2).cast("decimal(18,2)").alias("avg_rating"),
        F.sum("discounted_price").cast("decimal(18,2)").alias("revenue"))
    return g.select(F.row_number().over(Window.orderBy("category")).cast("int").alias("id"), "category",
                    "avg_discount_pct", "total_rating_count", "avg_rating", "revenue")


def catalog_report(raw: DataFrame, raw_table: str = "catalog_raw",
                   summary_table: str = "category_summary") -> DataFrame:
    """Land the raw rows as an all-text table, clean them strictly, and store the summary
    as a new table (replacing an old one); returns a scan of the summary."""
    text = raw.select(*[F.col(c.split()[0]).cast("string") for c in RAW_SCHEMA.split(", ")])
    landed = create_table_as(text, raw_table)
    return create_table_as(category_summary(clean_catalog(landed)), summary_table)
