"""Keep a table of the people to whom a voucher is due because their orders came late.

Orders arrive as files.  Late ones are told apart by their order id, joined to the fixed customer table, and summed
for each person and month of delivery; order ids and sums live in the query's state.  Each batch appends the new sums
of the people it touches to the stored table.  Sums only ever grow, so the highest stored values are the current
ones, and a batch that is written again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import SCHEMAS
from quarry.streaming.state import rocksdb_state

KEYS = ["customer_unique_id", "month"]
VOUCHER_SCHEMA = "customer_unique_id STRING, month DATE, late_orders BIGINT, max_days_late INT"


def late_deliveries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Late orders and most days late for each person and month of delivery; ``orders`` may be a stream.

    An order is late if it was delivered on a later day than estimated.  Repeats of an order count once; orders of
    unknown customers are left out.
    """
    delivered = F.to_date("order_delivered_customer_date")
    late = orders.where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", F.trunc(delivered, "month").alias("month"),
        F.datediff(delivered, F.to_date("order_estimated_delivery_date")).alias("days_late"))
    people = customers.select("customer_id", "customer_unique_id")
    return (late.where(F.col("days_late") > 0).dropDuplicates(["order_id"]).join(people, "customer_id")
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("late_orders"), F.max("days_late").alias("max_days_late")))


def start_vouchers(spark: SparkSession, source_dir: str, customers: DataFrame, table_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the query over the order files in ``source_dir``; it stops when all are counted."""
    reader = spark.readStream.schema(SCHEMAS["shop_orders"]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sums = late_deliveries(reader.load(source_dir), customers)
    writer = (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(table_dir))
              .trigger(availableNow=True))
    with rocksdb_state(spark):
        return writer.start()


def read_vouchers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current sums of the stored table."""
    stored = spark.read.schema(VOUCHER_SCHEMA).parquet(table_dir)
    return stored.groupBy(*KEYS).agg(F.max("late_orders").alias("late_orders"), F.max("max_days_late").alias("max_days_late"))


def update_vouchers(spark: SparkSession, source_dir: str, customers: DataFrame, table_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Count every order file that has arrived since the last run; returns the current table."""
    query = start_vouchers(spark, source_dir, customers, table_dir, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return read_vouchers(spark, table_dir)
