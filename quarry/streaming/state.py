"""Where streaming queries keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB on executor disks, so it can outgrow memory.

    A query copies the session's settings when it starts; the session itself gets its own setting back.
    """
    before = spark.conf.get(PROVIDER_SETTING, None)
    spark.conf.set(PROVIDER_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_SETTING)
        else:
            spark.conf.set(PROVIDER_SETTING, before)
