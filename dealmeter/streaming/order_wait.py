"""Hold each streamed request until its order exists, or reject it after a maximum wait.

Time is event time: a request is first seen at the ``received_ts`` of its
winning change, an order exists from its ``created_ts``, and "now" is the
greatest ``received_ts`` the stream has delivered. A request is ready at
``greatest(first_seen, first order created)`` if that falls within
``max_wait`` of first sight and not after now; it is rejected as ``no_order``
once now passes ``first_seen + max_wait`` without an order. Because the rule
only compares event times, the outcome does not depend on how the stream
was cut into batches, and a replayed batch decides the same way. A deal won
again after its decision is decided anew from that later win; the decision on
its first sight is the one that counts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from dealmeter.functions.predicates import is_winning_change
from dealmeter.session import new_run_dir
from dealmeter.sinks.snapshots import BatchLog
from dealmeter.sources.tables import Tables, written
from dealmeter.streaming.batches import persisted_batch
from dealmeter.streaming.sources import change_stream
from dealmeter.streaming.waiting import WAITING, clock_row, deadline, time_reached, waiting_pool

OUTCOME = StructType([StructField("opportunity_id", StringType()), StructField("status", StringType()),
                      StructField("first_seen_ts", TimestampType()), StructField("decided_ts", TimestampType())])
OUTCOME_COLUMNS = OUTCOME.fieldNames()


def order_times(requests: DataFrame, opportunities: DataFrame, orders: DataFrame) -> DataFrame:
    """Per requested opportunity: when the first order of its primary quote was created.

    Opportunities and orders are met by the requests, a small side that is
    broadcast, so that neither table is shuffled.
    """
    quotes = opportunities.select("opportunity_id", F.col("primary_quote_id").alias("quote_id")).join(
        requests.select("opportunity_id"), "opportunity_id")
    return (orders.select("quote_id", "created_ts").join(quotes, "quote_id")
            .groupBy("opportunity_id").agg(F.min("created_ts").alias("order_ts")))


def decide(pool: DataFrame, order_ts: DataFrame, now: F.Column, max_wait_seconds: int) -> DataFrame:
    """Status of each waiting request: ready, no_order or waiting."""
    end = deadline(max_wait_seconds)
    ready_at = F.greatest("first_seen_ts", "order_ts")
    j = pool.join(order_ts, "opportunity_id", "left")
    is_ready = F.col("order_ts").isNotNull() & (ready_at <= end) & (ready_at <= now)
    status = (F.when(is_ready, F.lit("ready"))
              .when(now >= end, F.lit("no_order"))
              .otherwise(F.lit(WAITING)))
    decided_ts = F.when(is_ready, ready_at).when(now >= end, end)
    return j.select("opportunity_id", status.alias("status"), "first_seen_ts", decided_ts.alias("decided_ts"))


def start_order_wait(changes: DataFrame, t: Tables, root: str, max_wait_seconds: int,
                     available_now: bool = True):
    """Start the stream holding won requests under ``root`` until their order exists or the wait is over.

    A batch records its decisions, the requests still waiting and its clock in
    one write; the next batch starts from there. A replayed batch keeps that
    record, whatever orders have landed since.
    """
    log = BatchLog(t.spark, f"{root}/outcomes", OUTCOME)

    @persisted_batch
    def apply(batch: DataFrame, epoch_id: int) -> None:
        current, last = t.reopen(), log.read_batch(epoch_id - 1)
        now = time_reached(batch, last)
        fresh = (batch.where(is_winning_change())
                 .groupBy("opportunity_id").agg(F.min("received_ts").alias("first_seen_ts")))
        pool, wanted = written(waiting_pool(fresh, last), f"{root}/work/waiting-{uuid.uuid4().hex}")
        order_ts = order_times(wanted, current.opportunity, current.sales_order)
        log.write(clock_row(decide(pool, order_ts, now, max_wait_seconds), now), epoch_id)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Decided requests plus those still waiting, as (opportunity_id, status, first_seen_ts, decided_ts)."""
    log = BatchLog(spark, f"{root}/outcomes", OUTCOME)
    waiting = log.read_batch(max(log.batches(), default=0)).where(F.col("status") == WAITING)
    known = log.read().where(F.col("status").isin("ready", "no_order")).unionByName(waiting)
    first = F.min(F.struct("first_seen_ts", F.col("decided_ts").isNull().alias("open"), "decided_ts", "status"))
    return known.groupBy("opportunity_id").agg(first.alias("o")).select("opportunity_id", "o.*").select(*OUTCOME_COLUMNS)


def order_wait_stream(spark: SparkSession, data_dir: str, max_wait: dt.timedelta = dt.timedelta(days=10)) -> DataFrame:
    """Run the order wait over the landed change feed until caught up; returns every request's outcome."""
    root = new_run_dir(spark, "order_wait_stream")
    t = Tables(spark, data_dir)
    start_order_wait(change_stream(spark, data_dir), t, root, int(max_wait.total_seconds())).awaitTermination()
    return read_outcomes(spark, root)
