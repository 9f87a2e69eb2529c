"""Integrity rules, seller scorecards, revenue movement and late deliveries on small rows made up for the tests."""

import datetime as dt
import tempfile

from quarry.plans.marketplace import integrity_violations, paid_differences, rows_checked, seller_scorecard
from quarry.sources.tables import SCHEMAS
from quarry.streaming.state import PROVIDER_SETTING
from quarry.streaming.vouchers import late_deliveries, read_vouchers, update_vouchers


def day(text):
    return dt.datetime.fromisoformat(text)


def table(spark, name, *rows):
    """Rows of a marketplace table from dictionaries; columns that aren't named are NULL."""
    empty = spark.createDataFrame([], SCHEMAS[name])
    return spark.createDataFrame([tuple(r.get(c) for c in empty.columns) for r in rows], empty.schema)


def test_rows_without_a_partner_and_orders_paid_wrongly(spark):
    t = {"shop_orders": table(spark, "shop_orders", {"order_id": "a", "customer_id": "c"}, {"order_id": "b", "customer_id": "C"},
                              {"order_id": "unpaid", "customer_id": "c"}),
         "shop_customers": table(spark, "shop_customers", {"customer_id": "c"}),
         "order_items": table(spark, "order_items", *[
             {"order_id": o, "order_item_id": i, "product_id": p, "seller_id": "s", "price": 0.1, "freight_value": 0.2}
             for o, i, p in [("a", 1, "p"), ("a", 2, "gone"), ("b", 1, "p"), ("unpaid", 1, "p"), ("lost", 1, None)]]),
         "order_payments": table(spark, "order_payments", {"order_id": "a", "payment_sequential": 1, "payment_value": 0.6},
                                 {"order_id": "b", "payment_sequential": 1, "payment_value": 0.31}),
         "order_reviews": table(spark, "order_reviews"),
         "products": table(spark, "products", {"product_id": "p", "product_category_name": "toys "}, {"product_id": "q"}),
         "category_names": table(spark, "category_names", {"product_category_name": "toys"}),
         "sellers": table(spark, "sellers", {"seller_id": "s"})}
    differences = paid_differences(t)
    broken = {(x.rule, tuple(v for _, v in sorted(x.row_key.items())), x.value) for x in integrity_violations(t, differences).collect()}
    assert broken == {("shop_orders.customer_id", ("b",), "C"), ("order_items.order_id", ("lost", "1"), "lost"),
                      ("order_items.product_id", ("a", "2"), "gone"), ("paid_total", ("b",), "0.01"),
                      ("products.product_category_name", ("p",), "toys ")}
    assert {x.rule: x.checked for x in rows_checked(t, differences).collect()} == {
        "shop_orders.customer_id": 3, "order_items.order_id": 5, "order_items.product_id": 4, "order_items.seller_id": 5,
        "order_payments.order_id": 2, "order_reviews.order_id": 0, "products.product_category_name": 1, "paid_total": 2}


def test_an_order_counts_once_for_each_of_its_sellers(spark):
    orders = table(spark, "shop_orders",
                   {"order_id": "a", "order_delivered_carrier_date": day("2020-01-03"),
                    "order_delivered_customer_date": day("2020-01-09 23:00"), "order_estimated_delivery_date": day("2020-01-09")},
                   {"order_id": "b", "order_delivered_carrier_date": day("2020-01-01"),
                    "order_delivered_customer_date": day("2020-01-10"), "order_estimated_delivery_date": day("2020-01-09")},
                   {"order_id": "c", "order_estimated_delivery_date": day("2020-01-09")})
    items = table(spark, "order_items", *[{"order_id": o, "seller_id": s, "shipping_limit_date": day(d)} for o, s, d in [
        ("a", "s", "2020-01-02"), ("a", "s", "2020-01-05"), ("a", "t", "2020-01-05"), ("b", "s", "2020-01-02"),
        ("c", "u", "2020-01-02"), ("unknown", "u", "2020-01-02")]])
    reviews = table(spark, "order_reviews", *[{"order_id": o, "review_score": n} for o, n in [("a", 1), ("a", 2), ("b", 5)]])
    sellers = table(spark, "sellers", *[{"seller_id": s} for s in "stuv"])
    found = {r[0]: tuple(r)[1:] for r in seller_scorecard(sellers, items, orders, reviews).collect()}
    assert found == {"s": (2, 50.0, 50.0, 8 / 3), "t": (1, 0.0, 0.0, 1.5), "u": (1, None, None, None), "v": (0, None, None, None)}


def test_vouchers_count_an_order_once_over_files_and_stops(spark):
    root = tempfile.mkdtemp(prefix="vouchers-")
    customers = table(spark, "shop_customers", {"customer_id": "c1", "customer_unique_id": "ann"},
                      {"customer_id": "c2", "customer_unique_id": "ann"}, {"customer_id": "c3", "customer_unique_id": "bo"})

    def order(name, customer, delivered, status="delivered"):
        return {"order_id": name, "customer_id": customer, "order_status": status,
                "order_delivered_customer_date": delivered and day(delivered), "order_estimated_delivery_date": day("2020-03-10 12:00")}

    files = [[order("a", "c1", "2020-03-12"), order("b", "c3", "2020-03-10 23:59"), order("d", "c3", "2020-03-20", "shipped")],
             [order("a", "c1", "2020-03-12"), order("c", "c2", "2020-03-11 00:00"), order("d", "c3", "2020-04-01")],
             [order("e", "c2", None), order("f", "gone", "2020-03-30"), order("g", "c1", "2020-04-02")]]
    before = spark.conf.get(PROVIDER_SETTING, None)
    for i, rows in enumerate(files):
        table(spark, "shop_orders", *rows).coalesce(1).write.parquet(f"{root}/landing/part={i}")
        found = update_vouchers(spark, f"{root}/landing/*", customers, f"{root}/table", f"{root}/checkpoint")
    expected = {("ann", 3, 2, 2), ("ann", 4, 1, 23), ("bo", 4, 1, 22)}
    assert {(x[0], x[1].month, x[2], x[3]) for x in found.collect()} == expected
    assert spark.conf.get(PROVIDER_SETTING, None) == before
    whole = late_deliveries(table(spark, "shop_orders", *[r for rows in files for r in rows]), customers)
    assert {(x[0], x[1].month, x[2], x[3]) for x in whole.collect()} == expected
    # A batch that was stored just before a stop is stored again.
    whole.write.mode("append").parquet(f"{root}/table")
    assert {(x[0], x[1].month, x[2], x[3]) for x in read_vouchers(spark, f"{root}/table").collect()} == expected
