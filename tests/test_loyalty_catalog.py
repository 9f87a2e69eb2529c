"""Loyalty and catalogue analyses on small hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from quarry.plans import catalog, loyalty


def _d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def diner(spark):
    # Three guests and the menu of a tea room, made up for the test; item 7 is not on the menu.
    sales = spark.createDataFrame([
        ("P", _d("2022-09-03"), 1), ("P", _d("2022-09-03"), 3), ("P", _d("2022-09-10"), 2),
        ("P", _d("2022-09-12"), 3), ("P", _d("2022-09-12"), 3), ("Q", _d("2022-09-04"), 2),
        ("Q", _d("2022-09-05"), 2), ("Q", _d("2022-09-20"), 1), ("R", _d("2022-09-06"), 3),
        ("R", _d("2022-09-06"), 7)], "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame([(1, "soup", 4.0), (2, "tart", 6.0), (3, "tea", 3.0)],
                                 "product_id int, product_name string, price double")
    members = spark.createDataFrame([("P", _d("2022-09-09")), ("Q", _d("2022-09-15"))],
                                    "customer_id string, join_date date")
    return sales, menu, members


def test_spend_visits_and_favourites(diner):
    sales, menu, members = diner
    assert {r.customer_id: r.spend for r in loyalty.customer_spend(sales, menu).collect()} == \
        {"P": 19.0, "Q": 16.0, "R": 3.0}
    assert {r.customer_id: r.days for r in loyalty.visit_days(sales, menu).collect()} == {"P": 3, "Q": 3, "R": 1}
    first = sorted((r.customer_id, r.product_id) for r in loyalty.first_purchase(sales, menu).collect())
    assert first == [("P", 1), ("P", 3), ("Q", 2), ("R", 3)]
    fav = sorted((r.customer_id, r.product_id) for r in loyalty.favourite_item(sales, menu).collect())
    assert fav == [("P", 3), ("Q", 2), ("R", 3)]
    pop = {r.product_id: (r.purchases, r.rank) for r in loyalty.item_popularity(sales, menu).collect()}
    assert pop == {3: (4, 1), 2: (3, 2), 1: (2, 3)}


def test_member_questions(diner):
    sales, menu, members = diner
    fm = sorted((r.customer_id, r.product_id, r.order_date) for r in
                loyalty.first_member_purchase(sales, menu, members).collect())
    assert fm == [("P", 2, _d("2022-09-10")), ("Q", 1, _d("2022-09-20"))]
    pre = {r.customer_id: (r.items, r.spend) for r in loyalty.pre_member_spend(sales, menu, members).collect()}
    assert pre == {"P": (2, 7.0), "Q": (2, 12.0)}
    pts = {r.customer_id: r.points for r in loyalty.promo_points(sales, menu, members, "2022-09-30").collect()}
    # Soup always counts double, and so does all that is bought in a member's first week.
    # P: soup 80, tea 30, then in that week tart 120 and tea 60 + 60.  Q: tart 60 + 60, soup 80.
    assert pts == {"P": 350.0, "Q": 200.0}
    assert {r.customer_id: r.points for r in loyalty.loyalty_points(sales, menu).collect()}["P"] == 230.0


def test_catalog_cleaning_and_summaries(spark):
    # Raw catalogue text made up for the test.
    raw = spark.createDataFrame([
        ("1", "Home|Kitchen|Pots", "₹1,099.00", "₹1,999.00", "45%", "4.2", "1,024"),
        ("2", "Home|Decor", "₹399.50", "₹499.00", "20%", "|", None),
        ("3", "Toys|Games|Board|Family|Party|Kids|Extra", "₹250.00", "₹250.00", "0%", "3.9", "12")],
        catalog.RAW_SCHEMA)
    clean = catalog.clean_catalog(raw)
    rows = {r.product_id: r for r in clean.collect()}
    assert rows[1].discounted_price == Decimal("1099.00") and rows[2].rating == Decimal("0.00")
    assert rows[2].rating_count == Decimal("0") and rows[1].rating_count == Decimal("1024")
    levels = {r.product_id: (r.level_1, r.level_6, r.depth) for r in catalog.category_hierarchy(clean).collect()}
    assert levels == {1: ("Home", "", 3), 2: ("Home", "", 2), 3: ("Toys", "Kids", 7)}
    tot = catalog.catalog_totals(clean).first()
    assert (tot.min_rating, tot.max_rating, tot.revenue) == (Decimal("0.00"), Decimal("4.20"), Decimal("1748.50"))
    summ = {r.category: (r.id, r.avg_rating, r.revenue) for r in catalog.category_summary(clean).collect()}
    assert summ == {"Home": (1, Decimal("2.10"), Decimal("1498.50")), "Toys": (2, Decimal("3.90"), Decimal("250.00"))}
    assert catalog.category_rating(clean, 2, "Kitchen").first().products == 1
    bad = spark.createDataFrame([("4", "X", "₹abc", "₹1.00", "1%", "4", "1")], catalog.RAW_SCHEMA)
    with pytest.raises(Exception):
        catalog.clean_catalog(bad).collect()
