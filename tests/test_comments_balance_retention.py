"""Complaint themes, station balances and retention on small rows made up for the tests."""

import datetime as dt

from quarry.operators.clean import filter_like
from quarry.plans.comments import complaint_themes, themes_of
from quarry.plans.trips import clean_trips, station_daily_balance


def test_themes_heed_accents_but_not_case(spark):
    comments = spark.createDataFrame([("toys", "NÃO RECEBI nada, veio SÓ um"), ("toys", "nao recebi"), ("toys", "100% bom"),
                                      ("home", "demorou, não recebi e não responde")], "category string, comment string")
    found = {(x.category, x.theme): (x.matches, x.comments) for x in complaint_themes(comments).collect()}
    assert found == {("toys", "not_received"): (1, 3), ("toys", "missing"): (1, 3), ("home", "slow"): (1, 1),
                     ("home", "not_received"): (1, 1), ("home", "service"): (1, 1)}
    own = comments.select(themes_of(comments.comment, {"percent": ["0%"], "any": ["_"]}).alias("x")).collect()
    assert [x.x for x in own] == [[], [], ["percent"], []]
    assert filter_like(comments, "comment", "%n_o recebi%").count() == 2
    assert filter_like(comments, "comment", r"100\%%").count() == 1


def test_bikes_needed_counts_arrivals_of_a_second_first(spark):
    def ride(i, start, end, a, b):
        return (str(i), "classic_bike", f"2021-05-01 {start}", f"2021-05-0{end}", a, b, "member")

    rides = [ride(1, "08:00:00", "1 09:00:00", "A", " B "), ride(2, "08:30:00", "1 10:00:00", "A", "A"),
             ride(3, "09:00:00", "1 09:00:00", "B", "A"), ride(3, "09:00:00", "1 09:00:00", "B", "A"),
             ride(4, "10:00:00", "2 00:10:00", "A ", None), ride(5, "11:00:00", "1 10:00:00", "A", "B"),
             ride(6, "12:00:00", "2 07:00:00", " ", "B"), ride(7, "noon", "1 13:00:00", "A", "B")]
    columns = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "end_station_name", "member_casual"]
    found = station_daily_balance(clean_trips(spark.createDataFrame(rides, columns))).collect()
    assert {(x.station, x.day.day): (x.departures, x.arrivals, x.bikes_needed) for x in found} == {
        ("A", 1): (3, 2, 2), ("B", 1): (1, 1, 0), ("B", 2): (0, 1, 0)}


def test_balance_of_odd_rides_from_one_pass_over_the_table(spark):
    # Made-up rides: one id with two vehicle types, an exact copy, no station at all, no end time.
    rides = [("1", kind, "2021-05-01 23:59:59", "2021-05-02 00:00:00", "A", "A", "member") for kind in ("bike", "bike", "e-bike", None)]
    rides += [("2", "bike", "2021-05-01 08:00:00", "2021-05-01 09:00:00", None, None, "member"),
              ("3", "bike", "2021-05-01 08:00:00", None, "A", "A", "member"),
              (None, "bike", "2021-05-02 00:00:00", "2021-05-02 01:00:00", "A", None, None)]
    schema = ", ".join(f"{x} string" for x in ("ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
                                               "end_station_name", "member_casual"))
    balance = station_daily_balance(clean_trips(spark.createDataFrame(rides, schema)))
    assert {(x.station, x.day.day, x.departures, x.arrivals, x.bikes_needed) for x in balance.collect()} == {
        ("A", 1, 3, 0, 3), ("A", 2, 1, 3, 0)}
    assert balance._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert station_daily_balance(clean_trips(spark.createDataFrame([], schema))).collect() == []
