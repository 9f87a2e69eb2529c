"""Bike trips: cleaning the monthly ride exports and usage summaries by rider type.

Ride exports are read with a declared all-text layout, deduplicated, parsed
and given calendar parts.  Summaries are single hash aggregations; the
most frequent weekday, stations and hour come from per-group value counts,
which combine map-side, so a station holding a large share of rides does
not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profile import approx_cardinality_profile, duplicate_rows
from quarry.operators.window import highest_running_sum
from quarry.session import output_root
from quarry.sources import create_table_as, write_csv
from quarry.sources.tables import SCHEMAS, table_path

RIDE_TEXT_SCHEMA = SCHEMAS["rides"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
RIDE_COLUMNS = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
                "end_station_name", "member_casual"]


def read_ride_exports(spark: SparkSession, paths: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Many same-layout ride export files as one all-text table (parquet or header CSV)."""
    reader = spark.read.schema(RIDE_TEXT_SCHEMA)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.format(fmt).load(paths if isinstance(paths, list) else [paths])


def parse_rides(raw: DataFrame) -> DataFrame:
    """Parse start and end text into timestamps and add the ride length in whole seconds."""
    start = F.col("started_at").try_cast("timestamp_ntz")
    end = F.col("ended_at").try_cast("timestamp_ntz")
    return raw.select(*[F.col(c) for c in RIDE_COLUMNS if c not in ("started_at", "ended_at")],
                      start.alias("started_at"), end.alias("ended_at")) \
        .withColumn("ride_length_s", F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at"))) \
        .select(*RIDE_COLUMNS, "ride_length_s")


def clean_trips(raw: DataFrame) -> DataFrame:
    """Distinct rides with parsed times, length >= 0 and calendar parts of the start."""
    rides = parse_rides(raw.select(*RIDE_COLUMNS).distinct())
    rides = rides.where(F.col("ride_length_s").isNotNull() & (F.col("ride_length_s") >= 0))
    s = F.col("started_at")
    return rides.withColumns({"year": F.year(s), "month": F.month(s),
                              "day_of_week": F.weekday(s).cast("int"), "hour": F.hour(s)})


def monthly_rider_summary(trips: DataFrame) -> DataFrame:
    """Per year, month and rider type: rides, busiest weekday, lengths, top stations, peak hour.

    One aggregation: weekdays and hours are bounded, so their modes come from
    fixed arrays of conditional counts (first maximum = smallest value on
    ties); station modes use ``mode`` (ties to the smallest name).
    """
    keys = ["year", "month", "member_casual"]
    hours = F.array(*[F.count_if(F.col("hour") == h) for h in range(24)])
    days = F.array(*[F.count_if(F.col("day_of_week") == d) for d in range(7)])
    base = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rides"), days.alias("_days"), hours.alias("_hours"),
        F.avg(F.col("ride_length_s").cast("double")).alias("mean_length_s"),
        F.sum("ride_length_s").cast("bigint").alias("total_length_s"),
        F.mode("start_station_name", True).alias("top_start_station"),
        F.mode("end_station_name", True).alias("top_end_station"))
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    first_max = lambda arr: F.array_position(arr, F.array_max(arr))
    return base.select(
        *keys, "rides", F.element_at(names, first_max(F.col("_days")).cast("int")).alias("busiest_weekday"),
        "mean_length_s", "total_length_s", "top_start_station", "top_end_station",
        F.format_string("%02d:00", (first_max(F.col("_hours")) - 1).cast("int")).alias("peak_hour"),
        F.array_max("_hours").cast("bigint").alias("peak_hour_rides"))


def vehicle_preference(trips: DataFrame) -> DataFrame:
    """Rides per rider type and vehicle type."""
    return trips.groupBy("member_casual", "rideable_type").agg(F.count(F.lit(1)).alias("rides"))


def hourly_ride_profile(trips: DataFrame) -> DataFrame:
    """Rides per rider type and start hour."""
    return trips.groupBy("member_casual", "hour").agg(F.count(F.lit(1)).alias("rides"))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_ride_exports(spark, table_path(data_dir, "rides")))


def trip_usage_export_job(spark: SparkSession, data_dir: str, table: str = "rides_clean",
                          export_dir: str | None = None) -> DataFrame:
    """Store the cleaned ride table, export the three rider summaries as CSV, return the table."""
    stored = create_table_as(_trips(spark, data_dir), table)
    out = export_dir or f"{output_root(spark)}/exports"
    write_csv(monthly_rider_summary(stored), f"{out}/monthly_rider_summary")
    write_csv(vehicle_preference(stored), f"{out}/vehicle_preference")
    write_csv(hourly_ride_profile(stored), f"{out}/hourly_ride_profile")
    return stored


def monthly_rider_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rider_summary(_trips(spark, data_dir))


def vehicle_preference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_preference(_trips(spark, data_dir))


def hourly_ride_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_ride_profile(_trips(spark, data_dir))


def duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(read_ride_exports(spark, table_path(data_dir, "rides")), RIDE_COLUMNS)


def approx_cardinality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_cardinality_profile(read_ride_exports(spark, table_path(data_dir, "rides")))


def station_flow(trips: DataFrame) -> DataFrame:
    """Rides and mean length per start and end station pair, month and rider type.

    Rides with either station missing are left out.  Partial aggregation
    collapses a busy station's rides inside each task before the shuffle.
    """
    named = trips.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
    return named.groupBy("year", "month", "member_casual", "start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(F.col("ride_length_s").cast("double")).alias("mean_length_s"))


def station_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_flow(_trips(spark, data_dir))


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Per station and day the rides that leave and arrive, and the bikes that must stand ready at midnight.

    ``bikes_needed`` is the most by which departures exceed arrivals at any moment of the day, at least 0; within a
    second, arrivals count first.  Names are compared without outer white space, and a missing station has no row.
    """
    moves = trips.where("start_station_name is not null or end_station_name is not null").select(F.stack(
        F.lit(2), "start_station_name", "started_at", F.lit(1), "end_station_name", "ended_at", F.lit(-1))
        .alias("station", "moment", "missing"))
    named = (moves.withColumn("station", F.regexp_replace("station", r"^\s+|\s+$", ""))
             .where("station <> '' and moment is not null")
             .select("station", F.to_date("moment").alias("day"), F.hour("moment").alias("hour"), "moment", "missing"))
    counts = {"departures": F.count_if(F.col("missing") > 0), "arrivals": F.count_if(F.col("missing") < 0)}
    return highest_running_sum(named, ["station", "day"], "hour", "moment", "missing", "bikes_needed", counts)


def station_daily_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_daily_balance(_trips(spark, data_dir))
