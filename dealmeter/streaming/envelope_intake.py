"""The request entry point as a stream: one request per opportunity, its earliest valid envelope.

Each micro-batch is decoded and recorded in one write: invalid envelopes and
ids of unknown opportunities with their reason, and of the valid ones the
earliest per opportunity. Reading the requests keeps the smallest (received_ts,
request_id) of each opportunity, so a later envelope of it, even after a
restart, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from dealmeter.session import new_run_dir
from dealmeter.sources.envelopes import parse_requests
from dealmeter.sources.tables import Tables
from dealmeter.streaming.batches import MergedTable, persisted_batch
from dealmeter.streaming.sources import envelope_stream

INTAKE = StructType([StructField("opportunity_id", StringType()), StructField("request_id", StringType()),
                     StructField("received_ts", TimestampType()), StructField("reason", StringType())])


def earliest_per_opportunity(rows: DataFrame) -> DataFrame:
    """Requests reduced to the smallest (received_ts, request_id) per opportunity; rejected envelopes all stay."""
    first = F.min(F.struct("received_ts", "request_id"))
    good = rows.where(F.col("reason").isNull()).groupBy("opportunity_id").agg(first.alias("f")).select(
        "opportunity_id", F.col("f.request_id").alias("request_id"), F.col("f.received_ts").alias("received_ts"),
        F.lit(None).cast("string").alias("reason"))
    return good.unionByName(rows.where(F.col("reason").isNotNull()))


def intake_table(spark: SparkSession, root: str) -> MergedTable:
    """Requests and rejected envelopes of the intake kept under ``root``."""
    return MergedTable(spark, root, INTAKE, earliest_per_opportunity)


def read_requests(table: MergedTable) -> DataFrame:
    """One row per requested opportunity."""
    return table.read().where(F.col("reason").isNull()).select("opportunity_id", "request_id", "received_ts")


def read_quarantine(table: MergedTable) -> DataFrame:
    """Rejected envelopes and why."""
    return table.read().where(F.col("reason").isNotNull())


def take_in(batch: DataFrame, opportunities: DataFrame, table: MergedTable, epoch_id: int) -> None:
    """Decode one micro-batch of envelopes into ``table``, invalid ones and unknown ids with their reason."""
    known = opportunities.select("opportunity_id").withColumn("_known", F.lit(True))
    decoded = parse_requests(batch).join(known, "opportunity_id", "left")
    unknown = F.when(F.col("_known").isNull(), F.lit("unknown_opportunity"))
    table.append(decoded.withColumn("reason", F.coalesce("error", unknown)), epoch_id)


def start_envelope_intake(envelopes: DataFrame, t: Tables, table: MergedTable, checkpoint: str,
                          available_now: bool = True):
    """Start the intake stream into ``table``."""
    @persisted_batch
    def apply(batch: DataFrame, epoch_id: int) -> None:
        take_in(batch, t.reopen().opportunity, table, epoch_id)

    writer = envelopes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def envelope_stream_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the posted envelopes through the entry point until caught up; returns the request table."""
    root = new_run_dir(spark, "envelope_stream_intake")
    table = intake_table(spark, f"{root}/intake")
    start_envelope_intake(envelope_stream(spark, data_dir), Tables(spark, data_dir), table,
                          f"{root}/checkpoint").awaitTermination()
    return read_requests(table)
