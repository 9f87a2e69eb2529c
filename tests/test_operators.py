"""Generic operators, column functions, sources and sinks on small built rows."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from quarry.functions import dates, lists, numbers, text
from quarry.operators import aggregate as agg
from quarry.operators import clean, joins, profile


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(1, " NULL ", "5"), (2, "", "x"), (3, "a", "7")], "id int, s string, n string")
    out = clean.normalize_nulls(df, ["s"]).orderBy("id").collect()
    assert [r.s for r in out] == [None, None, "a"]
    assert [r.n for r in clean.coerce_numeric(df, ["n"]).orderBy("id").collect()] == [5.0, None, 7.0]
    with pytest.raises((NumberFormatException, ArithmeticException, Exception)):
        clean.cast_columns(df, {"n": "int"}).collect()
    upd = clean.update_where(df, {"s": F.lit("z"), "n": F.col("s")}, F.col("id") == 3).where("id = 3").first()
    assert (upd.s, upd.n) == ("z", "a")
    bins = clean.bin_values(F.col("v"), [0, 3, 10], ["0-2", "3-9"], closed="left", open_ended=False)
    vals = spark.createDataFrame([(0.0,), (2.9,), (3.0,), (10.0,), (None,)], "v double").select(bins.alias("b"))
    assert [r.b for r in vals.collect()] == ["0-2", "0-2", "3-9", None, None]
    rec = clean.recode(F.col("s"), {"a": "A"}, keep_others=True)
    assert sorted(str(r[0]) for r in df.select(rec).collect()) == ["", " NULL ", "A"]
    assert clean.select_by_type(df, "integer").columns == ["id"]


def test_profiles(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "k int, v string")
    nulls = {r.column_name: (r.data_type, r.nulls) for r in profile.null_profile(df).collect()}
    assert nulls == {"k": ("int", 0), "v": ("string", 1)}
    card = {r.column_name: (r.distinct_values, r.repeats) for r in profile.cardinality_profile(df).collect()}
    assert card == {"k": (3, 1), "v": (2, 1)}
    dups = profile.duplicate_rows(df).collect()
    assert [(r.k, r.v, r.extra_copies) for r in dups] == [(1, "a", 1)]
    assert profile.duplicate_copies(df).count() == 1
    keys = profile.duplicate_keys(df, ["k"]).collect()
    assert [(r.k, r.rows) for r in keys] == [(1, 2)]
    approx = {r.column_name: r.approx_distinct for r in profile.approx_cardinality_profile(df).collect()}
    assert approx == {"k": 3, "v": 2}


def test_joins(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, v string")
    b = spark.createDataFrame([(1, 10), (2, None)], "k int, w int")
    upd = {r.k: r.w for r in joins.update_from(a, b, ["k"], "w", "w", default=0).collect()}
    assert upd == {1: 10, 2: 0, 3: None}
    assert joins.anti_join(a, b, "k").count() == 1 and joins.semi_join(a, b, "k").count() == 2
    ev = spark.createDataFrame([(1, 0, 5), (1, 3, 9), (1, 3, 12), (2, 0, 1)], "c int, s int, t int")
    m = joins.milestone_join(ev, "c", "s", "t", 0, 3).collect()
    assert [(r.c, r.start_time, r.end_time) for r in m] == [(1, 5, 9)]


def test_aggregates(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 2.0), ("h", 5.0), ("h", None)], "k string, v double")
    mode = {r.k: (r.v_mode, r.n) for r in agg.group_mode(df, ["k"], "v", count_name="n").collect()}
    assert mode == {"g": (2.0, 2), "h": (5.0, 1)}
    d = {r.column_name: r for r in agg.describe(df, ["v"]).collect()}
    assert d["v"]["count"] == 4 and d["v"].median == 2.0
    hist = agg.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r.rows for r in hist] == [1, 2, 0, 1] and sum(r.rows for r in hist) == 4
    box = agg.box_stats(df, "v").first()
    assert (box.q1, box.median, box.q3) == (1.75, 2.0, 2.75)
    ct = {r.k: (r["2.0"], r.total) for r in agg.crosstab(df, "k", "v", [2.0]).collect()}
    assert ct == {"g": (2, 2), "h": (0, 0)}
    dist = {r.per_key: r["keys"] for r in agg.count_distribution(df, "k").collect()}
    assert dist == {3: 1, 2: 1}
    s = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None)], "k int, t string")
    joined = {r.k: r.t for r in agg.string_agg(s, ["k"], "t", ", ").collect()}
    assert joined == {1: "a, b", 2: None}


def test_column_functions(spark):
    df = spark.createDataFrame([("₹1,234.50", "a|b|c", "23.4 km", "1, 2", "3")], "p string, c string, d string, e string, x string")
    r = df.select(text.strip_symbols(F.col("p")).cast("decimal(10,2)").alias("p"),
                  text.delimiter_count(F.col("c"), "|").alias("n"),
                  *[v.alias(k) for k, v in text.split_levels(F.col("c"), "|", ["l1", "l4"]).items()],
                  numbers.leading_number(F.col("d")).alias("d"),
                  lists.list_length(F.col("e")).alias("len"),
                  lists.list_length(F.lit(None).cast("string")).alias("none")).first()
    assert (float(r.p), r.n, r.l1, r.l4, r.d, r.len, r.none) == (1234.5, 2, "a", "b", 23.4, 2, 0)
    z = df.select(lists.explode_zipped(lists.parse_id_list(F.col("e")), lists.parse_id_list(F.col("x")), ("a", "b")))
    assert [(r.a, r.b) for r in z.collect()] == [(1, 3), (2, None)]
    d = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 3, 30))], "s date, e date")
    m = d.select(dates.whole_months(F.col("s"), F.col("e")).alias("m"),
                 dates.month_series(F.col("s"), F.lit(2)).alias("ser"),
                 dates.date_bucket(F.col("e"), anchor="2020-03-01").alias("wk")).first()
    assert m.m == 1 and m.ser == [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31)]
    assert m.wk == dt.date(2020, 3, 29)
    k = spark.range(1000).select(numbers.keyed_random_int(F.col("id"), 1, 5, 7).alias("r"))
    assert {r.r for r in k.distinct().collect()} == {1, 2, 3, 4, 5}
