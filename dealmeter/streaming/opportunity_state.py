"""Keep the current-state opportunity table up to date from the change stream.

Each micro-batch is reduced to the latest change per opportunity (a partial
aggregate, so a hot opportunity collapses map-side) and appended. Reading the
table keeps, per opportunity, the row with the latest (change_ts, change_id): a
late or redelivered change therefore never replaces a newer one, and the table
does not depend on how the feed was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from dealmeter.session import new_run_dir
from dealmeter.streaming.batches import MergedTable
from dealmeter.streaming.sources import change_stream

STATE = StructType([
    StructField("opportunity_id", StringType()), StructField("stage_name", StringType()),
    StructField("opportunity_type", StringType()), StructField("is_deleted", BooleanType()),
    StructField("last_change_id", LongType()), StructField("last_change_ts", TimestampType()),
])
STATE_COLUMNS = [f.name for f in STATE.fields]


def latest_state(rows: DataFrame) -> DataFrame:
    """Per opportunity, the row of the latest change."""
    latest = F.max_by(F.struct(*STATE_COLUMNS[1:]), F.struct("last_change_ts", "last_change_id"))
    return rows.groupBy("opportunity_id").agg(latest.alias("l")).select("opportunity_id", "l.*")


def state_table(spark: SparkSession, root: str) -> MergedTable:
    """The current-state table kept under ``root``."""
    return MergedTable(spark, root, STATE, latest_state)


def as_state(changes: DataFrame) -> DataFrame:
    """Each change as the state it leads to."""
    return changes.select(
        "opportunity_id", "stage_name", "opportunity_type",
        F.coalesce(F.col("op") == "delete", F.lit(False)).alias("is_deleted"),
        F.col("change_id").alias("last_change_id"), F.col("change_ts").alias("last_change_ts"))


def start_state_stream(changes: DataFrame, table: MergedTable, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps ``table`` equal to the latest state of every opportunity."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        table.append(as_state(batch), epoch_id)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def opportunity_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed change feed into the state table until caught up; returns the table."""
    root = new_run_dir(spark, "opportunity_state_stream")
    table = state_table(spark, f"{root}/state")
    start_state_stream(change_stream(spark, data_dir), table, f"{root}/checkpoint").awaitTermination()
    return table.read()
