"""Write small input tables, built row by row in a test, as Parquet files with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dealmeter.schemas import INPUT_SCHEMAS

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def d(x) -> Decimal:
    return Decimal(str(x))


def write_tables(spark, folder: str, **tables) -> str:
    """Every input table is written (empty when not given), so jobs see a complete folder."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder


def land(spark, df, folder: str, name: str) -> None:
    """Deliver ``df`` as one Parquet file ``folder/name``, the way files land for a stream."""
    staging = f"{folder}/../_staging_{name}"
    df.coalesce(1).write.mode("errorifexists").parquet(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    part = [f for f in spark.read.parquet(staging).inputFiles()][0]
    src = jvm.org.apache.hadoop.fs.Path(part)
    dst = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst.getFileSystem(conf), dst, False, conf)
