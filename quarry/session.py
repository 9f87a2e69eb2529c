"""Session helpers: building a session and cutting long lineages safely."""

from __future__ import annotations

import atexit
import uuid
import weakref

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library assumes.

    UTC session time zone (all timestamps are zoneless), adaptive execution
    with skew-join splitting, and no web UI.  ``master`` and
    ``shuffle_partitions`` are for local runs; on a cluster leave them unset.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, registered with the context.

    Reads ``spark.checkpoint.dir`` from the session; the library never picks a
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    return None


# Folders of the stored tables that this process wrote and has not removed yet.
_stored: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_folders: dict[str, SparkSession] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so later stages (model fits, loops) reuse it.

    Writes ``df`` as a parquet table in a new folder under the cluster's
    shared checkpoint folder and returns a scan of it: it survives executor
    loss and every reuse reads compact column files.  ``release`` removes the
    table once nothing reads it any more; what is left is removed when the
    process ends.  Without a configured folder it falls back to a replicated
    memory-and-disk persist.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if root:
        path = f"{root.rstrip('/')}/quarry-tables/{uuid.uuid4().hex}"
        df.write.parquet(path)
        out = spark.read.schema(df.schema).parquet(path)
        _stored[out] = path
        _folders[path] = spark
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK_2)
    out.count()
    return out


def release(df: DataFrame) -> None:
    """Remove the stored table behind ``df``, a result of ``materialize`` that nothing reads any more."""
    path = _stored.pop(df, None)
    if path is None:
        df.unpersist()
    else:
        _remove(path)


def _remove(path: str) -> None:
    """Delete one folder that ``materialize`` made in this process."""
    spark = _folders.pop(path, None)
    if spark is not None:
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


@atexit.register
def _remove_all() -> None:
    for path in list(_folders):
        try:
            _remove(path)
        except Exception:  # the JVM may be gone already; the folder's retention policy then applies
            return


def output_root(spark: SparkSession) -> str:
    """Folder for tables and exports written by ready-made jobs: the warehouse."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")
