"""Keep a table of each customer's current plan, merged from batches of plan changes.

Each micro-batch of ``(customer_id, plan_id, start_date)`` rows is merged
into two hash-bucketed parquet tables:

* an event log of the distinct events seen, appended with the batch's
  events that are not in it yet (an anti-join restricted to the buckets
  the batch touches), and
* the current-plan table, whose touched buckets are recomputed from the log
  and replaced with dynamic partition overwrite.

Re-running a batch after a failure finds its events already logged and
recomputes the same buckets, so a batch is never applied twice; an older
event arriving late cannot replace a newer one because the current plan is
always the latest logged event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from quarry.plans.subscriptions import CHURN, plan_name

EVENT_SCHEMA = "customer_id BIGINT, plan_id INT, start_date DATE"
TARGET_COLUMNS = ["customer_id", "plan_id", "plan_name", "start_date", "events", "churned"]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def current_plans(events: DataFrame) -> DataFrame:
    """Latest distinct event per customer (ties: higher plan id), with event counts."""
    ev = events.select("customer_id", "plan_id", "start_date").distinct()
    latest = F.max(F.struct("start_date", "plan_id"))
    out = ev.groupBy("customer_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("events"))
    return out.select("customer_id", F.col("_l.plan_id").alias("plan_id"),
                      plan_name(F.col("_l.plan_id")).alias("plan_name"),
                      F.col("_l.start_date").alias("start_date"), "events",
                      (F.col("_l.plan_id") == CHURN).alias("churned"))


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_batch(batch: DataFrame, log_dir: str, target_dir: str, buckets: int) -> None:
    """Merge one batch of plan-change rows into the event log and the current-plan table."""
    spark = batch.sparkSession
    rows = batch.select("customer_id", "plan_id", "start_date").distinct() \
        .withColumn("bucket", _bucket(buckets))
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    logged = _read_log(spark, log_dir)
    if logged is not None:
        logged = logged.where(F.col("bucket").isin(touched))
        new = rows.join(logged, ["bucket", "customer_id", "plan_id", "start_date"], "left_anti")
    else:
        new = rows
    new.write.mode("append").partitionBy("bucket").parquet(log_dir)
    log = spark.read.parquet(log_dir).where(F.col("bucket").isin(touched))
    fresh = current_plans(log).withColumn("bucket", _bucket(buckets))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target_dir))


def start_plan_upsert(spark: SparkSession, source_dir: str, target_dir: str, log_dir: str,
                      checkpoint: str, buckets: int = 16, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the upsert stream over files arriving in ``source_dir``; stops when caught up."""
    reader = spark.readStream.schema(EVENT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source_dir)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, _id: merge_batch(df, log_dir, target_dir, buckets))
            .trigger(availableNow=True).start())


def upsert_current_plans(spark: SparkSession, source_dir: str, target_dir: str, log_dir: str,
                         checkpoint: str, buckets: int = 16, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every file now in ``source_dir`` (resuming from ``checkpoint``); return the target."""
    q = start_plan_upsert(spark, source_dir, target_dir, log_dir, checkpoint, buckets, fmt,
                          max_files_per_trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.parquet(target_dir).select(*TARGET_COLUMNS)
