"""Session settings and the durable work area of the jobs.

Jobs that write (outbox, ledger snapshots, staging, stream checkpoints) keep
their tables under the shared folder the cluster names in
``spark.checkpoint.dir``. It is read from the session; a caller that runs
without a cluster setting (a test, a laptop) sets it before calling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # De-duplication state grows with won deals; RocksDB keeps it on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "dealmeter",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job tables, from ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or call spark.sparkContext.setCheckpointDir) before running jobs that write")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a writing job."""
    return f"{work_root(spark)}/dealmeter/{label}/{uuid.uuid4().hex}"


def path_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or folder), read from the file system without a job."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def broadcast_if_under(df: DataFrame, stored_bytes: int, max_bytes: int) -> DataFrame:
    """Hint a broadcast join only when the side's stored size is proven under the bound.

    Above it the frame is returned unchanged and Spark plans a shuffle join,
    where adaptive execution still broadcasts at run time if the filtered
    side turns out small, and splits skewed keys otherwise.
    """
    return F.broadcast(df) if stored_bytes <= max_bytes else df
