"""Streaming jobs: restarts, late events and repeated rows give the one-batch answer."""

import datetime as dt
import os
import tempfile

from quarry.streaming.plans import current_plans, upsert_current_plans
from quarry.streaming.rides import ingest_rides

RIDE_COLS = ("ride_id string, rideable_type string, started_at string, ended_at string, "
             "start_station_name string, end_station_name string, member_casual string")


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_ride_ingest_survives_restart_and_drops_repeats(spark):
    root = tempfile.mkdtemp(prefix="rides-")
    land, table, cp = f"{root}/landing", f"{root}/table", f"{root}/cp"
    jan = [("A1", "classic_bike", "2021-01-31 23:50:00", "2021-02-01 00:10:00", "S1", None, "member"),
           ("A2", "electric_bike", "2021-01-05 08:00:00", "2021-01-05 07:59:00", None, "S2", "casual")]
    # The February export repeats ride A1 exactly, as monthly exports do at month ends.
    feb = [jan[0], ("B1", "docked_bike", "2021-02-02 10:00:00", "2021-02-02 10:30:05", "S3", "S1", "casual")]
    _write(spark, jan, RIDE_COLS, f"{land}/m=2021-01")
    first = ingest_rides(spark, f"{land}/*", table, cp)
    assert sorted(r.ride_id for r in first.collect()) == ["A1", "A2"]
    _write(spark, feb, RIDE_COLS, f"{land}/m=2021-02")
    again = ingest_rides(spark, f"{land}/*", table, cp)
    rows = {r.ride_id: r for r in again.collect()}
    assert sorted(rows) == ["A1", "A2", "B1"]
    assert rows["A2"].ride_length_s == -60
    assert rows["B1"].ride_length_s == 1805
    assert rows["A1"].started_at == dt.datetime(2021, 1, 31, 23, 50)
    # A third run with nothing new changes nothing.
    assert ingest_rides(spark, f"{land}/*", table, cp).count() == 3


def test_plan_upsert_handles_late_and_repeated_events(spark):
    root = tempfile.mkdtemp(prefix="plans-")
    land = f"{root}/landing"
    schema = "customer_id bigint, plan_id int, start_date date"
    d = dt.date.fromisoformat
    b1 = [(1, 0, d("2020-01-01")), (1, 2, d("2020-02-01")), (2, 0, d("2020-03-01"))]
    b2 = [(1, 1, d("2020-01-20")), (2, 4, d("2020-03-08")), (1, 2, d("2020-02-01"))]
    b3 = [(3, 0, d("2020-05-05")), (2, 4, d("2020-03-08"))]
    for i, b in enumerate([b1, b2, b3]):
        _write(spark, b, schema, f"{land}/b={i}")
        out = upsert_current_plans(spark, f"{land}/*", f"{root}/target", f"{root}/log", f"{root}/cp",
                                   buckets=4, max_files_per_trigger=1)
    got = {r.customer_id: (r.plan_id, r.start_date, r.events, r.churned) for r in out.collect()}
    assert got == {1: (2, d("2020-02-01"), 3, False), 2: (4, d("2020-03-08"), 2, True),
                   3: (0, d("2020-05-05"), 1, False)}
    whole = spark.createDataFrame(b1 + b2 + b3, schema)
    assert sorted(map(tuple, current_plans(whole).collect())) == sorted(map(tuple, out.collect()))
    assert os.path.isdir(f"{root}/log")
