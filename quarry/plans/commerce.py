"""Marketplace orders: payments, products, order milestones, and the review feature table.

Payments and order lines are aggregated to one row per order before any
join, so joins never multiply rows.  The review feature table joins the
order-keyed inputs on ``order_id`` (they share one hash partitioning), then
adds buyers, products and sellers; adaptive execution broadcasts the small
dimension tables and splits skewed sellers or products at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregate import box_stats, histogram, presence_flags
from quarry.operators.profile import (cardinality_profile, duplicate_keys, negative_profile,
                                      null_profile, rule_violations)
from quarry.operators.quantiles import QUARTILES, exact_quantiles, with_quantiles
from quarry.operators.window import share_of_total
from quarry.sources import create_table_as, load_table, load_tables, write_csv
from quarry.session import materialize, output_root

PAYMENT_TYPES = ["boleto", "credit_card", "debit_card", "voucher"]
FEATURE_TABLES = ["shop_orders", "shop_customers", "order_payments", "order_items", "products",
                  "category_names", "order_reviews", "sellers"]
GAPS = ["days_purchase_to_approved", "days_approved_to_carrier", "days_carrier_to_customer",
        "days_customer_to_estimated", "delivery_minus_purchase"]
CLASS_NAMES = {0: "Bad", 1: "Neutral", 2: "Good"}


def _pct(num: Column, den: Column, digits: int = 2) -> Column:
    return F.round(F.try_divide(num.cast("double") * 100.0, den), digits).cast("double")


# ---------------------------------------------------------------- payments

def defined_payments(payments: DataFrame) -> DataFrame:
    """Payments without the placeholder type ``not_defined``."""
    return payments.where(F.col("payment_type") != "not_defined")


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Per payment type: orders, payments, total and zero-value payments, value statistics."""
    p = defined_payments(payments)
    v = F.col("payment_value")
    out = p.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("payments"),
        F.sum(v).alias("total_value"), F.count_if(v == 0).alias("zero_value_payments"),
        F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("std_value"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))
    out = with_quantiles(out, exact_quantiles(p, "payment_value", QUARTILES, ["payment_type"]), ["payment_type"])
    return out.select("payment_type", "orders", "payments", "total_value", "zero_value_payments",
                      "mean_value", "std_value", "min_value", F.col("quantiles")[0].alias("q1_value"),
                      F.col("quantiles")[1].alias("median_value"), F.col("quantiles")[2].alias("q3_value"),
                      "max_value")


def _order_values(payments: DataFrame) -> DataFrame:
    return defined_payments(payments).groupBy("order_id").agg(
        F.count_distinct("payment_sequential").alias("payment_count"),
        F.sum("payment_value").alias("order_value"),
        *presence_flags(payments, "order_id", "payment_type", PAYMENT_TYPES))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Orders by number of payments, with their share of orders and total value."""
    per = _order_values(payments).groupBy("payment_count").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_value").alias("total_payment_value"))
    per = share_of_total(per, "order_count", "pct_of_orders", 2)
    return per.select(F.col("payment_count").cast("bigint"), "order_count", "pct_of_orders",
                      "total_payment_value")


def payment_mix_by_position(payments: DataFrame) -> DataFrame:
    """Payment type mix of first and of second payments."""
    p = defined_payments(payments).where(F.col("payment_sequential").isin(1, 2))
    counts = p.groupBy(F.col("payment_sequential").alias("position"), "payment_type") \
        .agg(F.count(F.lit(1)).alias("payments"))
    return share_of_total(counts, "payments", "pct", 2, within=["position"]) \
        .select(F.col("position").cast("int"), "payment_type", "payments", "pct")


def installment_profile(payments: DataFrame) -> DataFrame:
    """Value statistics per type and instalment count, plus all-type counts per instalment count."""
    p = defined_payments(payments)
    v = F.col("payment_value")
    by_type = p.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("std_value"), F.min(v).alias("min_value"),
        F.max(v).alias("max_value"))
    keys = ["payment_type", "payment_installments"]
    by_type = with_quantiles(by_type, exact_quantiles(p, "payment_value", [0.5], keys), keys).select(
        *keys, "payments", "mean_value", "std_value", "min_value", F.col("quantiles")[0].alias("median_value"), "max_value")
    overall = (p.where(F.col("payment_installments") != 0).groupBy("payment_installments")
               .agg(F.count(F.lit(1)).alias("payments"))
               .select(F.lit(None).cast("string").alias("payment_type"), "payment_installments",
                       "payments", *[F.lit(None).cast("double").alias(c) for c in
                                     ["mean_value", "std_value", "min_value", "median_value", "max_value"]]))
    return by_type.unionByName(overall)


def order_payment_features(payments: DataFrame) -> DataFrame:
    """One row per order: highest sequence, total value, total instalments, type flags."""
    p = defined_payments(payments)
    return p.groupBy("order_id").agg(
        F.max("payment_sequential").alias("total_payments_method"),
        F.sum("payment_value").alias("total_payment_value"),
        F.sum(F.col("payment_installments").cast("bigint")).alias("num_of_installments"),
        *presence_flags(p, "order_id", "payment_type", PAYMENT_TYPES))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Gross value, order value statistics and share of orders using each type."""
    per = materialize(_order_values(payments))
    v = F.col("order_value")
    out = per.agg(F.sum(v).alias("gross_value"), F.count(F.lit(1)).alias("orders"), F.avg(v).alias("mean_order_value"),
                  F.stddev_samp(v).alias("std_order_value"), F.min(v).alias("min_order_value"),
                  F.max(v).alias("max_order_value"),
                  *[F.sum(f"is_{t}").alias(f"_n_{t}") for t in PAYMENT_TYPES])
    out = with_quantiles(out, exact_quantiles(per, "order_value"))
    return out.select("gross_value", "orders", "mean_order_value", "std_order_value",
                      "min_order_value", F.col("quantiles")[0].alias("q1_order_value"),
                      F.col("quantiles")[1].alias("median_order_value"), F.col("quantiles")[2].alias("q3_order_value"),
                      "max_order_value",
                      *[_pct(F.col(f"_n_{t}"), F.col("orders")).alias(f"pct_{t}") for t in PAYMENT_TYPES])


def one_hot_payment_types(payments: DataFrame,
                          values=("credit_card", "boleto", "voucher", "debit_card", "not_defined")) -> DataFrame:
    """A 0/1 column per payment type for every payment row (none dropped)."""
    from quarry.ml.encode import one_hot
    return one_hot(payments, "payment_type", list(values)).select(
        "order_id", "payment_sequential", *[f"is_{v}" for v in values])


# ---------------------------------------------------------------- products, items, buyers

def product_features(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Complete products with volume and English category (own name when untranslated)."""
    needed = ["product_category_name", "product_description_lenght", "product_photos_qty",
              "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    complete = products.dropna(subset=needed)
    names = category_names.select("product_category_name", "product_category_name_english")
    out = complete.join(names, "product_category_name", "left")
    return out.select("product_id",
                      F.coalesce("product_category_name_english", "product_category_name")
                      .alias("product_category_name_english"),
                      "product_description_lenght", "product_photos_qty", "product_weight_g",
                      (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
                      .alias("volume_cm3"))


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Line count and summed price per order, product and seller."""
    return items.groupBy("order_id", "product_id", "seller_id").agg(
        F.count(F.lit(1)).alias("number_of_items"), F.sum("price").alias("price"))


def price_histogram(items: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of item prices, empty bins included."""
    return histogram(items, "price", bins)


def repeat_customers(customers: DataFrame) -> DataFrame:
    """Persons with more than one order, their share, and distinct buyer cities and states."""
    per = customers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("_orders"))
    stats = per.agg(F.count(F.lit(1)).alias("customers"),
                    F.count_if(F.col("_orders") > 1).alias("repeat_customers"))
    places = customers.agg(F.count_distinct("customer_city").alias("cities"),
                           F.count_distinct("customer_state").alias("states"))
    both = places.select(F.struct("cities", "states")).scalar()
    return stats.select("customers", "repeat_customers",
                        _pct(F.col("repeat_customers"), F.col("customers")).alias("pct_repeat"),
                        both["cities"].alias("cities"), both["states"].alias("states"))


def marketplace_distributions(products: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Products by photo count, orders by status and sellers by state, in one long table."""
    def dist(df: DataFrame, col: str, name: str) -> DataFrame:
        c = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")) \
            .agg(F.count(F.lit(1)).alias("count"))
        c = share_of_total(c, "count", "pct", 2)
        return c.select(F.lit(name).alias("distribution"), "value", "count", "pct")
    return (dist(products, "product_photos_qty", "photos")
            .unionByName(dist(orders, "order_status", "status"))
            .unionByName(dist(sellers, "seller_state", "seller_state")))


# ---------------------------------------------------------------- order milestones

def _milestone_dates(orders: DataFrame) -> dict[str, Column]:
    return {"purchase": F.to_date("order_purchase_timestamp"), "approved": F.to_date("order_approved_at"),
            "carrier": F.to_date("order_delivered_carrier_date"),
            "customer": F.to_date("order_delivered_customer_date"),
            "estimated": F.to_date("order_estimated_delivery_date")}


def order_gaps(orders: DataFrame) -> DataFrame:
    """The five calendar-day gaps between milestones, for every order."""
    d = _milestone_dates(orders)
    return orders.select(
        "order_id", "customer_id", "order_status",
        F.datediff(d["approved"], d["purchase"]).alias("days_purchase_to_approved"),
        F.datediff(d["carrier"], d["approved"]).alias("days_approved_to_carrier"),
        F.datediff(d["customer"], d["carrier"]).alias("days_carrier_to_customer"),
        F.datediff(d["estimated"], d["customer"]).alias("days_customer_to_estimated"),
        F.datediff(d["customer"], d["purchase"]).alias("delivery_minus_purchase"))


def order_lead_times(orders: DataFrame) -> DataFrame:
    """Delivered orders whose first three gaps are present and not negative."""
    g = order_gaps(orders)
    ok = F.col("order_status") == "delivered"
    for c in GAPS[:3]:
        ok = ok & F.col(c).isNotNull() & (F.col(c) >= 0)
    return g.where(ok).select("order_id", "customer_id", *GAPS)


def milestone_violations(orders: DataFrame) -> DataFrame:
    """Orders breaking each milestone-order rule, with their percentage of all orders."""
    d = _milestone_dates(orders)
    rules = {"approved_after_carrier": d["approved"] > d["carrier"],
             "carrier_after_delivery": d["carrier"] > d["customer"],
             "late_delivery": (F.col("order_status") == "delivered") & (d["customer"] > d["estimated"])}
    return rule_violations(orders, rules)


def gap_negatives(orders: DataFrame) -> DataFrame:
    """Non-NULL and negative values of each gap, before any cleaning."""
    return negative_profile(order_gaps(orders), GAPS)


# ---------------------------------------------------------------- review feature table

def review_class(score: Column) -> Column:
    """0 for scores 1-2, 1 for 3, 2 for 4-5."""
    return F.when(score <= 2, 0).when(score == 3, 1).when(score >= 4, 2)


PAYMENT_FEATURES = ["total_payments_method", "total_payment_value", "num_of_installments",
                    *[f"is_{t}" for t in PAYMENT_TYPES]]
PRODUCT_FEATURES = ["product_description_lenght", "product_photos_qty", "product_weight_g", "volume_cm3",
                    "product_category_name_english"]
FEATURES = ["product_id", "seller_id", "customer_id", "customer_unique_id", *GAPS, *PAYMENT_FEATURES,
            "number_of_items", "price", *PRODUCT_FEATURES, "state_is_equal"]
REVIEW_KEYS = ["review_id", "order_id", "product_id", "seller_id"]


def order_line_features(t: dict[str, DataFrame], orders: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``orders`` (``order_id`` and any columns) that were delivered in order, one row per product and seller, with
    the listed order, payment, item, product and seller features.

    Payments, buyers, products and sellers add columns but never rows, so only those that a listed feature needs are
    read and joined.
    """
    def listed(*names: str) -> bool:
        return not set(names).isdisjoint(features)

    rows = orders.join(order_lead_times(t["shop_orders"]), "order_id")
    if listed(*PAYMENT_FEATURES):
        rows = rows.join(order_payment_features(t["order_payments"]), "order_id", "left")
    rows = rows.join(order_item_rollup(t["order_items"]), "order_id", "left")
    if listed("customer_unique_id", "state_is_equal"):
        buyers = t["shop_customers"].select("customer_id", "customer_unique_id", "customer_state")
        rows = rows.join(buyers, "customer_id", "left")
    if listed(*PRODUCT_FEATURES):
        rows = rows.join(product_features(t["products"], t["category_names"]), "product_id", "left")
    if listed("state_is_equal"):
        same = F.when(F.trim("customer_state") == F.trim("seller_state"), 1).otherwise(0)
        rows = (rows.join(t["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
                .withColumn("state_is_equal", same))
    return rows.select(*orders.columns, *features)


def review_feature_table(t: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """One row per review, order, product and seller with the order's features and the review class.

    With ``columns`` only these are made, from the tables that they need.
    """
    columns = columns or [*REVIEW_KEYS, "review_score", *[x for x in FEATURES if x not in REVIEW_KEYS], "review_category"]
    reviews = t["order_reviews"].select("review_id", "order_id", "review_score")
    features = order_line_features(t, reviews, [x for x in FEATURES if x in columns])
    return features.withColumn("review_category", review_class(F.col("review_score"))).select(*columns)


def unreviewed_features(t: dict[str, DataFrame]) -> DataFrame:
    """The same features, without a review, for delivered orders that nobody has reviewed."""
    return order_line_features(t, t["shop_orders"].select("order_id").join(t["order_reviews"], "order_id", "left_anti"))


def load_marketplace(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight marketplace tables, scanned with their declared schemas."""
    return load_tables(spark, data_dir, FEATURE_TABLES)


def review_features(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return review_feature_table(load_marketplace(spark, data_dir), columns)


# ---------------------------------------------------------------- analyses of the feature table

def _named(features: DataFrame) -> DataFrame:
    return features.where(F.col("product_category_name_english").isNotNull())


def review_score_profile(features: DataFrame) -> DataFrame:
    """Per score: payments (once per order and review), delivery days, buyer and seller rows."""
    days = F.col("delivery_minus_purchase")
    # Rows of one review of an order are summed first; they lie together already, from the joins on the order.
    reviews = features.groupBy("order_id", "review_id", "review_score", "total_payment_value").agg(
        F.sum(days).alias("days"), F.count(days).alias("timed"), F.count("customer_id").alias("buyers"),
        F.count("seller_id").alias("sellers"))
    out = reviews.groupBy("review_score").agg(
        F.sum("total_payment_value").alias("payment_total"),
        F.try_divide(F.sum("days").cast("double"), F.sum("timed")).alias("mean_delivery_days"),
        F.sum("buyers").alias("customer_rows"), F.sum("sellers").alias("seller_rows"))
    scores = Window.partitionBy()  # one row per score
    return out.withColumns({"pct_payment": _pct(F.col("payment_total"), F.sum("payment_total").over(scores)),
                            "pct_customer_rows": _pct(F.col("customer_rows"), F.sum("customer_rows").over(scores))})


def category_review_mix(features: DataFrame, k: int | None = None) -> DataFrame:
    """Reviews per English category and class (zero-filled), with totals; optionally top k."""
    c = F.col("review_category")
    out = _named(features).groupBy("product_category_name_english").agg(
        F.count_if(c == 0).alias("bad"), F.count_if(c == 1).alias("neutral"),
        F.count_if(c == 2).alias("good"))
    out = out.withColumn("total_reviews", F.col("bad") + F.col("neutral") + F.col("good"))
    if k is not None:
        out = out.orderBy(F.desc("total_reviews"), "product_category_name_english").limit(k)
    return out


def _category_scores(features: DataFrame) -> DataFrame:
    return _named(features).groupBy("product_category_name_english").agg(
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        F.count(F.lit(1)).alias("reviews"))


def category_score_ranking(features: DataFrame, k: int = 10) -> DataFrame:
    """Best, worst and most reviewed categories with mean score and review count."""
    s = _category_scores(features)
    name = F.col("product_category_name_english")
    orders = {"best": [F.desc("mean_score"), F.desc("reviews"), name.asc()],
              "worst": [F.asc("mean_score"), F.desc("reviews"), name.asc()],
              "most_reviewed": [F.desc("reviews"), F.desc("mean_score"), name.asc()]}
    parts = []
    for lst, order in orders.items():
        top = s.orderBy(*order).limit(k)
        parts.append(top.select(F.lit(lst).alias("list"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "product_category_name_english", "mean_score", "reviews"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def category_score_spread(features: DataFrame, k: int = 5) -> DataFrame:
    """Categories whose scores vary most, with their share of all feature rows."""
    s = features.groupBy("product_category_name_english").agg(
        F.stddev_samp(F.col("review_score").cast("double")).alias("std_score"),
        F.count(F.lit(1)).alias("_rows"))
    # The total takes in rows without a category; one row per category is left to add up.
    s = s.withColumn("pct_of_rows", _pct(F.col("_rows"), F.sum("_rows").over(Window.partitionBy()))).drop("_rows")
    return (_named(s).where(F.col("std_score").isNotNull())
            .orderBy(F.desc("std_score"), "product_category_name_english").limit(k))


def category_lead_time(features: DataFrame, k: int = 10) -> DataFrame:
    """Categories with the longest mean purchase-to-delivery days; ties by review count."""
    s = _named(features).groupBy("product_category_name_english").agg(
        F.avg(F.col("delivery_minus_purchase").cast("double")).alias("mean_days"),
        F.count(F.lit(1)).alias("reviews"))
    return (s.where(F.col("mean_days").isNotNull())
            .orderBy(F.desc("mean_days"), F.desc("reviews"), "product_category_name_english").limit(k))


def review_class_profile(features: DataFrame) -> DataFrame:
    """Mean payment, price and lead times per review class."""
    names = F.create_map(*[x for k_, v in CLASS_NAMES.items() for x in (F.lit(k_), F.lit(v))])
    out = features.where(F.col("review_category").isNotNull()).groupBy("review_category").agg(
        F.avg("total_payment_value").alias("mean_payment"), F.avg("price").alias("mean_price"),
        F.avg("days_purchase_to_approved").alias("mean_purchase_to_approved"),
        F.avg("days_approved_to_carrier").alias("mean_approved_to_carrier"),
        F.avg("days_carrier_to_customer").alias("mean_carrier_to_customer"),
        F.avg("days_customer_to_estimated").alias("mean_customer_to_estimated"),
        F.avg("delivery_minus_purchase").alias("mean_delivery_minus_purchase"))
    return out.select("review_category", F.element_at(names, F.col("review_category")).alias("class_name"),
                      *[c for c in out.columns if c != "review_category"])


def same_state_effect(features: DataFrame) -> DataFrame:
    """Mean review score by whether buyer and seller share a state."""
    return features.groupBy("state_is_equal").agg(
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        F.count(F.lit(1)).alias("rows"))


DELAY_STAGES = {"order_processing": "days_purchase_to_approved",
                "carrier_assignment": "days_approved_to_carrier",
                "final_delivery": "days_carrier_to_customer",
                "delivery_minus_purchase": "delivery_minus_purchase"}


def delay_band(days: Column) -> Column:
    """Left-closed day bands 0-2, 3-9, 10-19, 20-49 and 50+; NULL for NULL or negative days."""
    return (F.when(days < 0, None).when(days < 3, "0-2").when(days < 10, "3-9")
            .when(days < 20, "10-19").when(days < 50, "20-49").when(days >= 50, "50+"))


def score_by_delay(features: DataFrame) -> DataFrame:
    """Mean review score per stage and day band."""
    pairs = ", ".join(f"'{s}', `{c}`" for s, c in DELAY_STAGES.items())
    long = features.select("review_score", F.expr(f"stack({len(DELAY_STAGES)}, {pairs}) AS (stage, days)"))
    long = long.withColumn("band", delay_band(F.col("days"))).where(F.col("band").isNotNull())
    return long.groupBy("stage", "band").agg(
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        F.count(F.lit(1)).alias("rows"))


def volume_band(v: Column) -> Column:
    """Right-closed volume bands: Small <= 5000, Medium <= 20000, Large <= 50000, Extra Large."""
    return (F.when(v.isNull(), None).when(v <= 5000, "Small").when(v <= 20000, "Medium")
            .when(v <= 50000, "Large").otherwise("Extra Large"))


def price_band(p: Column) -> Column:
    """Right-closed price bands (0,100], (100,200], (200,500] and above 500."""
    return (F.when(p.isNull() | (p <= 0), None).when(p <= 100, "0-100").when(p <= 200, "100-200")
            .when(p <= 500, "200-500").otherwise("500+"))


def score_by_size_and_price(features: DataFrame) -> DataFrame:
    """Box statistics of the review score per volume band and per price band."""
    long = features.select("review_score", F.expr(
        "stack(2, 'volume', CAST(NULL AS string), volume_cm3, 'price', CAST(NULL AS string), price)"
        " AS (dimension, band, value)"))
    long = long.withColumn("band", F.when(F.col("dimension") == "volume", volume_band(F.col("value")))
                           .otherwise(price_band(F.col("value"))))
    return box_stats(long, "review_score", ["dimension", "band"]).drop("iqr")


def lateness_predictions(features: DataFrame) -> DataFrame:
    """A fixed rule standing in for a model: early deliveries are predicted good reviews."""
    d = F.col("days_customer_to_estimated")
    pred = F.when(d < 0, 0).when(d <= 3, 1).otherwise(2)
    return features.where(d.isNotNull()).select(
        "review_id", "order_id", "product_id", "seller_id",
        F.col("review_category").alias("actual"), pred.alias("predicted"), d.alias("d"))


def _predicted_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [*REVIEW_KEYS, "review_category", "days_customer_to_estimated"]
    return lateness_predictions(review_features(spark, data_dir, columns))


# ---------------------------------------------------------------- jobs

def payment_type_summary_job(spark, data_dir):
    return payment_type_summary(load_table(spark, data_dir, "order_payments"))


def payments_per_order_job(spark, data_dir):
    return payments_per_order(load_table(spark, data_dir, "order_payments"))


def payment_mix_by_position_job(spark, data_dir):
    return payment_mix_by_position(load_table(spark, data_dir, "order_payments"))


def installment_profile_job(spark, data_dir):
    return installment_profile(load_table(spark, data_dir, "order_payments"))


def order_payment_features_job(spark, data_dir):
    return order_payment_features(load_table(spark, data_dir, "order_payments")).select(
        "order_id", "total_payments_method", "total_payment_value", "num_of_installments",
        *[f"is_{t}" for t in PAYMENT_TYPES])


def payment_totals_job(spark, data_dir):
    return payment_totals(load_table(spark, data_dir, "order_payments"))


def one_hot_job(spark, data_dir):
    return one_hot_payment_types(load_table(spark, data_dir, "order_payments"))


def product_features_job(spark, data_dir):
    return product_features(load_table(spark, data_dir, "products"),
                            load_table(spark, data_dir, "category_names"))


def order_lead_times_job(spark, data_dir):
    return order_lead_times(load_table(spark, data_dir, "shop_orders"))


def order_item_rollup_job(spark, data_dir):
    return order_item_rollup(load_table(spark, data_dir, "order_items"))


def price_histogram_job(spark, data_dir):
    return price_histogram(load_table(spark, data_dir, "order_items"))


def repeat_customers_job(spark, data_dir):
    return repeat_customers(load_table(spark, data_dir, "shop_customers"))


def marketplace_distributions_job(spark, data_dir):
    return marketplace_distributions(load_table(spark, data_dir, "products"),
                                     load_table(spark, data_dir, "shop_orders"),
                                     load_table(spark, data_dir, "sellers"))


def milestone_violations_job(spark, data_dir):
    return milestone_violations(load_table(spark, data_dir, "shop_orders"))


def negative_profile_job(spark, data_dir):
    return gap_negatives(load_table(spark, data_dir, "shop_orders"))


def null_profile_job(spark, data_dir):
    return null_profile(load_table(spark, data_dir, "shop_orders"))


def cardinality_profile_job(spark, data_dir):
    return cardinality_profile(load_table(spark, data_dir, "shop_customers"))


def duplicate_keys_job(spark, data_dir):
    return duplicate_keys(load_table(spark, data_dir, "order_reviews"), ["review_id"],
                          {"orders": F.count_distinct("order_id")})


def review_feature_export_job(spark, data_dir, table: str = "review_features",
                              csv_path: str | None = None):
    """Build the review feature table, store it, export it as CSV, and return a scan of it."""
    stored = create_table_as(review_features(spark, data_dir), table)
    write_csv(stored, csv_path or f"{output_root(spark)}/exports/{table}_csv")
    return stored


def review_score_profile_job(spark, data_dir):
    columns = ["order_id", "review_id", "review_score", "total_payment_value", "delivery_minus_purchase", "customer_id",
               "seller_id"]
    return review_score_profile(review_features(spark, data_dir, columns))


def category_review_mix_job(spark, data_dir):
    return category_review_mix(review_features(spark, data_dir, ["product_category_name_english", "review_category"]))


def category_score_ranking_job(spark, data_dir):
    return category_score_ranking(review_features(spark, data_dir, ["product_category_name_english", "review_score"]))


def category_score_spread_job(spark, data_dir):
    return category_score_spread(review_features(spark, data_dir, ["product_category_name_english", "review_score"]))


def category_lead_time_job(spark, data_dir):
    return category_lead_time(review_features(spark, data_dir, ["product_category_name_english", "delivery_minus_purchase"]))


def review_class_profile_job(spark, data_dir):
    return review_class_profile(review_features(spark, data_dir, ["review_category", "total_payment_value", "price", *GAPS]))


def same_state_effect_job(spark, data_dir):
    return same_state_effect(review_features(spark, data_dir, ["state_is_equal", "review_score"]))


def score_by_delay_job(spark, data_dir):
    return score_by_delay(review_features(spark, data_dir, ["review_score", *DELAY_STAGES.values()]))


def score_by_size_and_price_job(spark, data_dir):
    return score_by_size_and_price(review_features(spark, data_dir, ["review_score", "volume_cm3", "price"]))


def confusion_matrix_job(spark, data_dir):
    from quarry.ml.evaluate import confusion_matrix
    return confusion_matrix(_predicted_lateness(spark, data_dir), "actual", "predicted")


def classification_metrics_job(spark, data_dir):
    from quarry.ml.evaluate import classification_metrics
    return classification_metrics(_predicted_lateness(spark, data_dir), "actual", "predicted")


def classification_report_job(spark, data_dir):
    from quarry.ml.evaluate import classification_report
    return classification_report(_predicted_lateness(spark, data_dir), "actual", "predicted")


def macro_roc_job(spark, data_dir):
    """Macro one-vs-rest ROC of the lateness rule's scores on a 100-point grid."""
    from quarry.ml.evaluate import macro_roc
    p = _predicted_lateness(spark, data_dir)
    d = F.col("d").cast("double")
    scores = p.select("actual", F.explode(F.array(
        F.struct(F.lit(0).alias("cls"), (-d).alias("score")),
        F.struct(F.lit(1).alias("cls"), (-F.abs(d)).alias("score")),
        F.struct(F.lit(2).alias("cls"), d.alias("score")))).alias("s")).select("actual", "s.*")
    return macro_roc(scores, "actual", "cls", "score", 100)


def seller_concentration(items: DataFrame) -> DataFrame:
    """Per seller: order lines, revenue, share of all lines and revenue rank (ties share a rank).

    Shows how concentrated sales are; a few large sellers are the skewed keys
    of the review feature join.
    """
    from quarry.operators.window import global_rank
    per = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    per = share_of_total(per, "lines", "pct_of_lines", 2)
    return global_rank(per, "revenue", descending=True, name="revenue_rank") \
        .select("seller_id", "lines", "revenue", "pct_of_lines", "revenue_rank")


def seller_concentration_job(spark, data_dir):
    return seller_concentration(load_table(spark, data_dir, "order_items"))
