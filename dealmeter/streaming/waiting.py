"""Requests that wait from one micro-batch to the next.

A stream that holds requests records per batch, in one write, what it decided,
which requests still wait and the time it has reached. The next batch starts
from that record alone, so its cost follows its own requests and those waiting,
however long the stream has run. A request that comes again after its decision
is simply decided again; readers keep one decision per opportunity.

Time is event time: the greatest ``received_ts`` delivered so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAITING = "waiting"
CLOCK = "clock"  # status of the row that holds the time reached, in first_seen_ts


def time_reached(batch: DataFrame, last: DataFrame) -> Column:
    """The greatest time of a batch's rows and of the record of the batch before it."""
    times = batch.select("received_ts").union(last.where(F.col("status") == CLOCK).select("first_seen_ts"))
    return F.lit(times.agg(F.max("received_ts")).first()[0]).cast("timestamp")


def clock_row(record: DataFrame, now: Column) -> DataFrame:
    """``record`` with the row that tells the next batch the time reached."""
    row = record.sparkSession.range(1).select(F.lit(CLOCK).alias("status"), now.alias("first_seen_ts"))
    return record.unionByName(row, allowMissingColumns=True)


def waiting_pool(fresh: DataFrame, last: DataFrame) -> DataFrame:
    """``opportunity_id, first_seen_ts`` of the new requests and of those that the last batch left waiting."""
    held = last.where(F.col("status") == WAITING)
    return (held.select("opportunity_id", "first_seen_ts").unionByName(fresh.select("opportunity_id", "first_seen_ts"))
            .groupBy("opportunity_id").agg(F.min("first_seen_ts").alias("first_seen_ts")))


def deadline(max_wait_seconds: int) -> Column:
    """When the wait of a request is over."""
    return F.col("first_seen_ts") + F.make_dt_interval(secs=F.lit(max_wait_seconds))
