"""Change-feed jobs: the cleaned feed, current state, lateness and repeated wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from dealmeter.operators import changes as ch
from dealmeter.operators import intake
from dealmeter.schemas import OPPORTUNITY_CHANGE
from dealmeter.session import new_run_dir
from dealmeter.sinks.snapshots import BatchLog
from dealmeter.sources.tables import Tables, scan_table
from dealmeter.streaming.batches import MergedTable

CLEAN_CHANGE = StructType(OPPORTUNITY_CHANGE.fields + [
    StructField("lateness_seconds", LongType(), True), StructField("is_late", BooleanType(), True)])

CURRENT_STATE = StructType([
    StructField("opportunity_id", StringType()), StructField("stage_name", StringType()),
    StructField("opportunity_type", StringType()), StructField("is_deleted", BooleanType()),
    StructField("last_change_ts", TimestampType()), StructField("last_change_id", LongType()),
    StructField("changes", LongType()),
])

COUNTED_CHANGE = StructType([OPPORTUNITY_CHANGE[c] for c in (
    "change_id", "change_ts", "opportunity_id", "opportunity_type", "stage_name", "op")])


def clean_feed(changes: DataFrame) -> DataFrame:
    """The feed without redelivered copies, with lateness columns, ordered by commit."""
    return ch.with_lateness(ch.dedup_changes(changes))


def write_clean_feed(changes: DataFrame, path: str) -> None:
    """Write the cleaned feed as a table, range-partitioned on change_id so files follow commit order."""
    clean = clean_feed(changes)
    (clean.repartitionByRange("change_id").sortWithinPartitions("change_id")
     .write.mode("errorifexists").parquet(path))


def change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned change feed."""
    path = new_run_dir(spark, "change_feed_dedup") + "/clean_feed"
    write_clean_feed(Tables(spark, data_dir).opportunity_change, path)
    return scan_table(spark, path, CLEAN_CHANGE).orderBy("change_id")


class CurrentStateTable:
    """The durable current state of every opportunity, and the changes it counts.

    A delivery costs what it brings: its changes that are not counted yet are
    logged, and the states they lead to are appended and merged when read. A
    run that stopped in between is finished by the next one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.state = MergedTable(spark, f"{root}/state", CURRENT_STATE, ch.merge_states)
        self.counted = BatchLog(spark, f"{root}/counted", COUNTED_CHANGE)

    def _apply(self, delivery: int) -> None:
        self.state.append(ch.change_states(self.counted.read_batch(delivery)), delivery)

    def upsert(self, changes: DataFrame) -> int:
        """Add delivered changes, redelivered ones included, and return the delivery's number.

        They are compared with counted changes in their own range of ids only;
        files of other deliveries are skipped by their statistics.
        """
        last = max([0, *self.counted.batches()])
        fresh = ch.dedup_changes(changes.select(*COUNTED_CHANGE.fieldNames()))
        if last:
            self._apply(last)
            ids = changes.agg(F.min("change_id").alias("first"), F.max("change_id").alias("last")).first()
            counted = self.counted.read().where(F.col("change_id").between(ids["first"], ids["last"]))
            fresh = fresh.join(counted.select("change_id"), "change_id", "left_anti")
        self.counted.write(fresh, last + 1)
        self._apply(last + 1)
        return last + 1


def opportunity_current_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a durable current-state table and return it."""
    table = CurrentStateTable(spark, new_run_dir(spark, "opportunity_current_stage"))
    table.upsert(Tables(spark, data_dir).opportunity_change)
    return table.state.read().select("opportunity_id", "stage_name", "opportunity_type", "is_deleted",
                                     "last_change_ts", "changes")


def late_change_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profile of how late changes land after commit."""
    return ch.daily_lateness(Tables(spark, data_dir).opportunity_change)


def won_flip_flops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities that fire the won transition more than once."""
    return ch.flip_flops(intake.detect_won(Tables(spark, data_dir).opportunity_change))
