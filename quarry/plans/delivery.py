"""Delivery operations: order lines, runner runs, recipes and revenue.

Inputs follow the operational tables of a delivery kitchen:

* ``lines``: order_id, customer_id, product_id, exclusions, extras, order_time
  (exclusions and extras are topping-id lists, as packed text or arrays);
  identical lines are separate items, so each line gets a ``line_id``;
* ``runs``: order_id, runner_id, pickup_time, distance, duration,
  cancellation (text with units such as ``23.4 km`` or ``25mins`` is parsed);
* ``names`` (product_id, product_name), ``recipes`` (product_id, toppings),
  ``toppings`` (topping_id, topping_name), ``runners`` (runner_id,
  registration_date).

A run is delivered when its cancellation is missing after ``''`` and
``'null'`` are normalised to NULL.  Per-order facts are aggregated to one
row per order before they meet other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType

from quarry.functions.dates import date_bucket
from quarry.functions.lists import parse_id_list
from quarry.functions.numbers import keyed_random_int, leading_number
from quarry.operators.clean import null_if_missing
from quarry.sources import create_table, insert_select

# Default menu prices by product id (a two-product menu).
DEFAULT_PRICES = {1: 12, 2: 10}


def _as_list(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, ArrayType):
        return F.col(col)
    return parse_id_list(F.col(col))


def _as_number(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, NumericType):
        return F.col(col).cast("double")
    return leading_number(null_if_missing(F.col(col)))


def _as_time(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, StringType):
        return null_if_missing(F.col(col)).try_cast("timestamp_ntz")
    return F.col(col)


def clean_lines(lines: DataFrame, line_id: str | None = None) -> DataFrame:
    """Topping lists as arrays (NULL when missing) and a line id within each order.

    Without a given ``line_id`` column, lines are numbered within their order,
    so two identical lines stay two items.
    """
    out = lines.withColumns({"exclusions": _as_list(lines, "exclusions"),
                             "extras": _as_list(lines, "extras")})
    if line_id:
        return out.withColumn("line_id", F.col(line_id))
    extra_order = [F.col(c) for c in lines.columns if c not in
                   ("order_id", "product_id", "order_time", "exclusions", "extras", "customer_id")]
    w = Window.partitionBy("order_id").orderBy("product_id", "order_time", F.col("exclusions").cast("string"),
                                              F.col("extras").cast("string"), *extra_order)
    return out.withColumn("line_id", F.row_number().over(w))


def clean_runs(runs: DataFrame) -> DataFrame:
    """Numbers from distance and duration text, a pickup timestamp and a delivered flag."""
    canc = runs.schema["cancellation"].dataType
    cancelled = null_if_missing(F.col("cancellation")) if isinstance(canc, StringType) else F.col("cancellation")
    return runs.select(
        "order_id", "runner_id", _as_time(runs, "pickup_time").alias("pickup_time"),
        _as_number(runs, "distance").alias("distance_km"),
        _as_number(runs, "duration").alias("duration_min"),
        cancelled.isNull().alias("delivered"))


def _exact(col: Column) -> Column:
    """Measured values as decimals, so half-up rounding acts on the written value."""
    return col.cast("decimal(18,6)")


def _speed(distance: Column, duration: Column) -> Column:
    return F.round(F.try_divide(60 * _exact(distance), duration), 1).cast("double")


def delivered_orders(runs: DataFrame) -> DataFrame:
    return clean_runs(runs).where("delivered")


def _delivered_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    return lines.join(delivered_orders(runs).select("order_id"), "order_id", "left_semi")


def order_counts(lines: DataFrame) -> DataFrame:
    """Items (lines), distinct orders and distinct customers."""
    return lines.agg(F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
                     F.count_distinct("customer_id").alias("customers"))


def deliveries_per_runner(runs: DataFrame) -> DataFrame:
    """Delivered runs per runner."""
    return delivered_orders(runs).groupBy("runner_id").agg(F.count(F.lit(1)).alias("deliveries"))


def delivered_by_product(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered items per product."""
    return _delivered_lines(lines, runs).groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))


def customer_product_mix(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Items per customer and product (all lines), with the product name."""
    counts = lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("items"))
    return counts.join(names.select("product_id", "product_name"), "product_id", "left") \
        .select("customer_id", "product_id", "product_name", "items")


def _items_per_delivered_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    return _delivered_lines(lines, runs).groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))


def largest_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Most items in one delivered order, and how many orders have that many."""
    sizes = _items_per_delivered_order(lines, runs).groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    top = sizes.agg(F.max(F.struct("items", "orders")).alias("_t"))
    return top.select(F.col("_t.items").alias("max_items"), F.col("_t.orders").alias("orders"))


def change_counts(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer: delivered items with any change, with none, and with both kinds."""
    ex = F.coalesce(F.size("exclusions"), F.lit(0)) > 0
    xt = F.coalesce(F.size("extras"), F.lit(0)) > 0
    return _delivered_lines(lines, runs).groupBy("customer_id").agg(
        F.count_if(ex | xt).alias("changed"), F.count_if(~ex & ~xt).alias("unchanged"),
        F.count_if(ex & xt).alias("both"))


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Items per hour of the order time."""
    return lines.groupBy(F.hour("order_time").alias("hour")).agg(F.count(F.lit(1)).alias("items"))


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Items per weekday of the order time, Sunday 0."""
    return lines.groupBy((F.dayofweek("order_time") - 1).alias("weekday")).agg(F.count(F.lit(1)).alias("items"))


def weekly_signups(runners: DataFrame, anchor: str = "2021-01-01") -> DataFrame:
    """Runner sign-ups per 7-day period counted from ``anchor``."""
    return runners.groupBy(date_bucket(F.col("registration_date"), anchor=anchor).alias("period_start")) \
        .agg(F.count(F.lit(1)).alias("signups"))


def _order_pickup_minutes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("items"))
    d = delivered_orders(runs)
    return d.join(orders, "order_id").select(
        "order_id", "runner_id", "order_time", "pickup_time", "distance_km", "duration_min", "items",
        F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_time")).alias("minutes"))


def pickup_latency(lines: DataFrame, runs: DataFrame, digits: int = 3) -> DataFrame:
    """Mean whole minutes from order to pickup, one value per delivered order,
    per runner and overall (runner_id NULL)."""
    per = _order_pickup_minutes(lines, runs).select("order_id", "runner_id", "minutes")
    # A row without an order, so that there is an overall row even if nothing was delivered.
    empty = per.sparkSession.range(0, 1, numPartitions=1).select(
        *[F.lit(None).cast(x.dataType).alias(x.name) for x in per.schema])
    means = per.union(empty).rollup("runner_id").agg(
        F.count("order_id").alias("orders"), F.round(F.avg(_exact(F.col("minutes"))), digits).cast("double").alias("mean_minutes"),
        F.grouping("runner_id").alias("_overall"))
    return means.where("_overall = 1 or orders > 0").drop("_overall")


def prep_time_by_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Item count and pickup minutes for each delivered order."""
    return _order_pickup_minutes(lines, runs).select("order_id", "items", "minutes")


def customer_distance(lines: DataFrame, runs: DataFrame, digits: int = 2) -> DataFrame:
    """Mean distance per customer over its distinct delivered orders."""
    orders = lines.select("order_id", "customer_id").distinct()
    d = delivered_orders(runs).join(orders, "order_id")
    return d.groupBy("customer_id").agg(
        F.round(F.avg(_exact(F.col("distance_km"))), digits).cast("double").alias("mean_km"))


def duration_range(runs: DataFrame) -> DataFrame:
    """Longest and shortest delivery duration and their difference."""
    d = delivered_orders(runs)
    return d.agg(F.max("duration_min").cast("int").alias("longest"),
                 F.min("duration_min").cast("int").alias("shortest")) \
        .withColumn("range_min", (F.col("longest") - F.col("shortest")).cast("int"))


def delivery_speed(runs: DataFrame) -> DataFrame:
    """Speed in km/h and pickup hour of each delivery."""
    d = delivered_orders(runs)
    return d.select("order_id", "runner_id", F.hour("pickup_time").alias("pickup_hour"), "distance_km",
                    F.col("duration_min").cast("int").alias("duration_min"),
                    _speed(F.col("distance_km"), F.col("duration_min")).alias("speed_kmh"))


def runner_success_rate(runs: DataFrame) -> DataFrame:
    """Runs, delivered runs and the integer part of the delivered percentage, per runner."""
    r = clean_runs(runs).groupBy("runner_id").agg(F.count(F.lit(1)).alias("runs"),
                                                  F.count_if("delivered").alias("delivered"))
    return r.withColumn("pct", (F.col("delivered") * 100 / F.col("runs")).cast("bigint"))


# ---------------------------------------------------------------- toppings and ingredients

def _topping_names(toppings: DataFrame) -> DataFrame:
    return toppings.select("topping_id", "topping_name")


def standard_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each product's recipe topping names as one alphabetical, comma-separated string."""
    r = recipes.select("product_id", F.explode(_as_list(recipes, "toppings")).alias("topping_id"))
    named = r.join(_topping_names(toppings), "topping_id")
    return named.groupBy("product_id").agg(
        F.array_join(F.array_sort(F.collect_list("topping_name")), ", ").alias("ingredients"))


def _topping_frequency(lines: DataFrame, toppings: DataFrame, col: str, name: str) -> DataFrame:
    ids = lines.select(F.explode(col).alias("topping_id"))
    counts = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias(name))
    return counts.join(_topping_names(toppings), "topping_id", "left") \
        .select("topping_id", "topping_name", name)


def common_extras(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Extra toppings by how often they were added (over all orders), most first."""
    return _topping_frequency(lines, toppings, "extras", "times_added") \
        .orderBy(F.desc("times_added"), "topping_id")


def common_exclusions(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Excluded toppings by how often they were removed (over all orders), most first."""
    return _topping_frequency(lines, toppings, "exclusions", "times_removed") \
        .orderBy(F.desc("times_removed"), "topping_id")


def _named_list(lines: DataFrame, toppings: DataFrame, col: str, alias: str) -> DataFrame:
    """Per line, the topping names of list ``col`` joined in list order."""
    items = lines.select("order_id", "line_id", F.posexplode(col).alias("_pos", "topping_id"))
    named = items.join(_topping_names(toppings), "topping_id", "left")
    return named.groupBy("order_id", "line_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "topping_name"))),
                                 lambda s: s["topping_name"]), ", ").alias(alias))


def order_item_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """``Name - Exclude a, b - Extra c, d`` for every ordered item."""
    base = lines.select("order_id", "line_id", "product_id").join(
        names.select("product_id", "product_name"), "product_id", "left")
    exc = _named_list(lines, toppings, "exclusions", "_exc")
    ext = _named_list(lines, toppings, "extras", "_ext")
    out = base.join(exc, ["order_id", "line_id"], "left").join(ext, ["order_id", "line_id"], "left")
    label = F.concat_ws(" - ", F.col("product_name"),
                        F.when(F.col("_exc") != "", F.concat(F.lit("Exclude "), F.col("_exc"))),
                        F.when(F.col("_ext") != "", F.concat(F.lit("Extra "), F.col("_ext"))))
    return out.select("order_id", "line_id", "product_id", label.alias("label"))


def line_ingredients(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Quantity of each topping on each item: the recipe without exclusions, plus extras.

    Each line is an item of its own, as ``clean_lines`` numbers them.
    """
    none = F.array().cast("array<bigint>")
    recipe = F.coalesce(_as_list(recipes, "toppings").cast("array<bigint>"), none)
    known = recipes.groupBy("product_id").agg(F.collect_list(recipe).alias("_recipes"))
    extras, exclusions = (F.coalesce(F.col(x).cast("array<bigint>"), none) for x in ("extras", "exclusions"))
    ids = F.flatten(F.transform(F.coalesce("_recipes", F.array(none)),
                                lambda x: F.concat(F.array_except(x, exclusions), extras)))
    items = lines.join(known, "product_id", "left").select("order_id", "line_id", "product_id", ids.alias("_ids"))
    # Counted within each item's own short list, so no task holds the toppings of many items.
    counted = F.transform(F.array_distinct("_ids"), lambda x: F.struct(
        x.alias("topping_id"), F.size(F.filter("_ids", lambda y: y.eqNullSafe(x))).cast("bigint").alias("quantity")))
    return items.select("order_id", "line_id", "product_id", F.inline(counted))


def ingredient_labels(lines: DataFrame, ingredients: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """``Name: 2xBacon, Beef, ...`` per item, alphabetical by lower-cased topping name; only the name without toppings."""
    named = ingredients.join(_topping_names(toppings), "topping_id", "left")
    part = F.when(F.col("quantity") > 1, F.concat(F.col("quantity").cast("string"), F.lit("x"),
                                                  F.col("topping_name"))).otherwise(F.col("topping_name"))
    parts = named.select("order_id", "line_id", "product_id",
                         F.struct(F.lower("topping_name").alias("_k"), part.alias("_p")).alias("_s"))
    parts = parts.unionByName(lines.select("order_id", "line_id", "product_id"), allowMissingColumns=True)
    per = parts.groupBy("order_id", "line_id", "product_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_s")), lambda s: s["_p"]), ", ").alias("_list"))
    return per.join(names.select("product_id", "product_name"), "product_id", "left").select(
        "order_id", "line_id", F.concat_ws(": ", "product_name", F.nullif("_list", F.lit(""))).alias("label"))


def ingredient_usage(ingredients: DataFrame, runs: DataFrame, toppings: DataFrame) -> DataFrame:
    """Total quantity of each topping used in delivered items, most used first."""
    delivered = ingredients.join(delivered_orders(runs).select("order_id"), "order_id", "left_semi")
    totals = delivered.groupBy("topping_id").agg(F.sum("quantity").alias("quantity"))
    return totals.join(_topping_names(toppings), "topping_id", "left") \
        .select("topping_id", "topping_name", "quantity").orderBy(F.desc("quantity"), "topping_id")


# ---------------------------------------------------------------- revenue and reporting

def menu_price(product_id: Column) -> Column:
    """Menu price by product id from the default two-product menu."""
    m = F.create_map(*[x for k, v in DEFAULT_PRICES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, product_id.cast("int"))


def base_revenue(lines: DataFrame, runs: DataFrame, price=menu_price) -> DataFrame:
    """Delivered items and their revenue at the menu price."""
    d = _delivered_lines(lines, runs)
    return d.agg(F.count(F.lit(1)).alias("items"),
                 F.sum(price(F.col("product_id"))).cast("bigint").alias("revenue"))


def revenue_with_extras(lines: DataFrame, runs: DataFrame, price=menu_price, fee: int = 1) -> DataFrame:
    """Revenue of delivered items plus ``fee`` per extra topping."""
    d = _delivered_lines(lines, runs)
    n_extra = F.coalesce(F.size("extras"), F.lit(0))
    return d.agg(F.sum(price(F.col("product_id")) + n_extra * fee).cast("bigint").alias("revenue"))


def net_revenue(lines: DataFrame, runs: DataFrame, price=menu_price, per_km: float = 0.30) -> DataFrame:
    """Base revenue less runner pay per kilometre, paid once per delivered order."""
    rev = _delivered_lines(lines, runs).agg(_exact(F.sum(price(F.col("product_id")))).alias("r"))
    pay = delivered_orders(runs).agg((F.sum(_exact(F.col("distance_km"))) * _exact(F.lit(per_km))).alias("p"))
    r, p = rev.select("r").scalar(), pay.select("p").scalar()
    return pay.select(*[F.round(c, 2).cast("double").alias(n)
                        for n, c in (("revenue", r), ("runner_pay", p), ("net", r - p))])


def ratings(runs: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable 1-5 rating for every delivered order."""
    return delivered_orders(runs).select("order_id", keyed_random_int(F.col("order_id"), 1, 5, seed).alias("rating"))


def delivery_report(lines: DataFrame, runs: DataFrame, rating_table: DataFrame) -> DataFrame:
    """Per delivered order: customer, runner, rating, times, latency, duration, speed, items."""
    per_order = lines.groupBy("order_id").agg(F.first("customer_id").alias("customer_id"),
                                              F.min("order_time").alias("order_time"),
                                              F.count(F.lit(1)).alias("items"))
    d = delivered_orders(runs).join(per_order, "order_id").join(rating_table, "order_id", "left")
    return d.select("order_id", "customer_id", "runner_id", "rating", "order_time", "pickup_time",
                    F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_time")).alias("latency_min"),
                    F.col("duration_min").cast("int").alias("duration_min"),
                    _speed(F.col("distance_km"), F.col("duration_min")).alias("speed_kmh"), "items")


def store_ratings(runs: DataFrame, table: str = "delivery_ratings", seed: int = 42) -> DataFrame:
    """Create the ratings table and insert one rating per delivered order."""
    spark = runs.sparkSession
    create_table(spark, table, "order_id BIGINT, rating INT", replace=True)
    return insert_select(ratings(runs, seed).select(F.col("order_id").cast("bigint"), "rating"), table)

