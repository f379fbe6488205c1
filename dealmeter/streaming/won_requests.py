"""Emit one provisioning request per winning change as the change feed streams in.

Stateless filtering (each change carries its old stage), then de-duplication
on change_id in the streaming state store, so a redelivered copy arriving in
a later micro-batch or after a restart adds nothing. Only winning changes
reach the state store, which therefore grows with won deals, not with the
feed. The file sink commits each batch's files through its metadata log,
which makes the appended requests exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealmeter.functions.predicates import NEW_LOGO, WON_STAGE, is_winning_change
from dealmeter.schemas import OPPORTUNITY_CHANGE
from dealmeter.session import new_run_dir
from dealmeter.sources.tables import scan_table
from dealmeter.streaming.sources import change_stream

REQUEST_COLUMNS = ("change_id", "change_ts", "opportunity_id")


def stream_won(changes: DataFrame, stage: str = WON_STAGE, opportunity_type: str = NEW_LOGO) -> DataFrame:
    """Winning transitions of a change stream, each change_id once.

    Every winning change_id stays in the de-duplication state, so a copy
    redelivered at any delay is dropped and a late win never is.
    """
    won = changes.where(is_winning_change(stage, opportunity_type))
    return won.select(*REQUEST_COLUMNS).dropDuplicates(["change_id"])


def start_won_requests(changes: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append winning transitions to the request table at ``sink``; state and progress in ``checkpoint``."""
    writer = (stream_won(changes).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def request_schema() -> StructType:
    """Schema of the request table the stream appends to."""
    return StructType([OPPORTUNITY_CHANGE[c] for c in REQUEST_COLUMNS])


def won_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request stream over the landed change feed until caught up; returns the request table."""
    root = new_run_dir(spark, "won_request_stream")
    q = start_won_requests(change_stream(spark, data_dir), f"{root}/requests", f"{root}/checkpoint")
    q.awaitTermination()
    return scan_table(spark, f"{root}/requests", request_schema())
