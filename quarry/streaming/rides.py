"""Ingest ride export files as they arrive into an append-only ride table.

A file stream with the declared all-text layout feeds a stateful
``dropDuplicates`` on ``ride_id`` (the state store remembers every ride id
seen in earlier files) and a parquet file sink.  The sink's commit log and
the query checkpoint make the table exactly-once: stopping and restarting
the query never loses or doubles a ride, and because repeated ride ids are
exact copies, the result does not depend on file order or batch sizes.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.trips import RIDE_TEXT_SCHEMA, parse_rides
from quarry.streaming.state import rocksdb_state as in_rocksdb


def ride_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of new ride export files in ``source_dir``."""
    reader = spark.readStream.schema(RIDE_TEXT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def start_ride_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True, rocksdb_state: bool = True) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it stops once all files are in.

    The seen ride ids live in the state store.  With ``rocksdb_state`` the
    RocksDB provider keeps them on executor disk (checkpointed with the
    query) instead of in executor memory, so the id set can outgrow memory.
    The provider is fixed when a checkpoint is first created.
    """
    rides = parse_rides(ride_stream(spark, source_dir, fmt, max_files_per_trigger))
    deduped = rides.dropDuplicates(["ride_id"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with in_rocksdb(spark) if rocksdb_state else nullcontext():
        return writer.start()


def ingest_rides(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None,
                 rocksdb_state: bool = True) -> DataFrame:
    """Ingest every file now in ``source_dir`` (resuming from ``checkpoint``) and read the table."""
    q = start_ride_ingest(spark, source_dir, table_dir, checkpoint, fmt, max_files_per_trigger,
                          rocksdb_state=rocksdb_state)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.schema(
        "ride_id STRING, rideable_type STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
        "start_station_name STRING, end_station_name STRING, member_casual STRING, ride_length_s BIGINT"
    ).parquet(table_dir)
