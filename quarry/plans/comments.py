"""What buyers complain about: themes in review comments by product category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.sinks import create_view
from quarry.sources.tables import load_tables

THEMES = {
    "missing": ["faltando", "veio só"],
    "not_received": ["não recebi"],
    "broken": ["quebrado"],
    "slow": ["demorou"],
    "quality": ["má qualidade"],
    "service": ["atendimento péssimo", "não responde"],
}


def categorised_comments(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each written review comment once for every category of its order's products: ``category`` and ``comment``.

    Products without a category or an English name for it, and orders without lines, are ``unknown``.
    """
    products = (t["products"].join(t["category_names"].dropDuplicates(["product_category_name"]), "product_category_name", "left")
                .select("product_id", F.col("product_category_name_english").alias("category")))
    categories = (t["order_items"].select("order_id", "product_id").join(products, "product_id", "left")
                  .select("order_id", F.coalesce("category", F.lit("unknown")).alias("category")).distinct())
    written = t["order_reviews"].where(F.col("review_comment_message").rlike(r"\S"))
    return written.join(categories, "order_id", "left").select(
        F.coalesce("category", F.lit("unknown")).alias("category"), F.col("review_comment_message").alias("comment"))


def themes_of(comment: Column, themes: Mapping[str, Sequence[str]]) -> Column:
    """The names of all themes of which a comment holds a phrase, without regard to case."""
    known = F.array(*[F.struct(F.lit(name).alias("name"), F.array(*[F.lit(x.lower()) for x in phrases]).alias("phrases"))
                      for name, phrases in themes.items()])

    def matching(text: Column) -> Column:
        return F.transform(F.filter(known, lambda theme: F.exists(theme["phrases"], lambda phrase: F.contains(text, phrase))),
                           lambda theme: theme["name"])

    return F.flatten(F.transform(F.array(F.lower(comment)), matching))  # each comment is lowered once


def complaint_themes(comments: DataFrame, themes: Mapping[str, Sequence[str]] = THEMES) -> DataFrame:
    """Per category and theme the comments that match, all comments of the category, and the percentage."""
    found = comments.select("category", themes_of(F.col("comment"), themes).alias("themes"))
    # One row for each set of themes in a category, so that each text is read once and little is left to count.
    sets = found.groupBy("category", "themes").agg(F.count("*").alias("comments"))
    totals = sets.groupBy("category").agg(F.sum("comments").alias("comments"))
    matches = (sets.select("category", F.explode("themes").alias("theme"), F.col("comments").alias("matches"))
               .groupBy("category", "theme").agg(F.sum("matches").alias("matches")))
    return matches.join(totals, "category").select(
        "category", "theme", "matches", "comments", (F.lit(100.0) * F.col("matches") / F.col("comments")).alias("match_pct"))


def complaint_themes_job(spark: SparkSession, data_dir: str, view: str = "review_comments") -> DataFrame:
    """Publish the comments with their categories as a view and count the themes in it."""
    tables = load_tables(spark, data_dir, ["order_reviews", "order_items", "products", "category_names"])
    return complaint_themes(create_view(categorised_comments(tables), view))
