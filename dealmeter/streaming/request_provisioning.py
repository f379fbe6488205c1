"""Provision posted requests as they arrive.

Each micro-batch takes in its envelopes, adds the requests that earlier batches
left waiting, and carries them as far as the tables allow. Those that can be
priced get their commands in the outbox. Those that lack an order, or another
record that may still land, wait up to a maximum time and are then rejected for
good. A deal that the ledger holds already gets no commands.

What is written survives a stop at any point: intake and outcomes are one
complete write per batch, and the outbox skips commands that it has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from dealmeter.operators.progress import reject_reason
from dealmeter.plans.billing import provisioning_commands
from dealmeter.plans.context import Provisioning
from dealmeter.session import new_run_dir
from dealmeter.sinks.outbox import Outbox
from dealmeter.sources.tables import Tables, written
from dealmeter.streaming.batches import MergedTable, persisted_batch
from dealmeter.streaming.envelope_intake import intake_table, read_requests, take_in
from dealmeter.streaming.sources import envelope_stream
from dealmeter.streaming.waiting import CLOCK, WAITING, clock_row, deadline, time_reached, waiting_pool

PLANNED, RECORDED, NOT_USAGE = "planned", "recorded", "not_usage"
OUTCOME = StructType([StructField("opportunity_id", StringType()), StructField("outcome", StringType()),
                      StructField("price_points", LongType()), StructField("status", StringType()),
                      StructField("first_seen_ts", TimestampType()), StructField("batch", LongType())])
MAX_WAIT_SECONDS = 10 * 24 * 3600


def _latest(rows: DataFrame) -> DataFrame:
    """The outcome of each opportunity's last batch."""
    last = F.max_by(F.struct(*[c for c in OUTCOME.fieldNames() if c != "opportunity_id"]), "batch")
    return rows.groupBy("opportunity_id").agg(last.alias("o")).select("opportunity_id", "o.*")


class RequestProvisioning:
    """The tables of the stream under ``root``: ``intake``, ``outcomes`` and the ``outbox``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.intake = intake_table(spark, f"{root}/intake")
        self.outcomes = MergedTable(spark, f"{root}/outcomes", OUTCOME, _latest)
        self.outbox = Outbox(spark, f"{root}/outbox")

    def requests(self) -> DataFrame:
        """``opportunity_id, request_id, outcome, price_points``: how far each requested opportunity got."""
        return (read_requests(self.intake).select("opportunity_id", "request_id")
                .join(self.outcomes.read(), "opportunity_id")
                .select("opportunity_id", "request_id", "outcome", "price_points"))

    def rejects(self) -> DataFrame:
        """``opportunity_id, reason`` of the requests whose wait ended without what they lacked."""
        settled = (F.col("status") != WAITING) & (F.col("status") != CLOCK)
        return (self.outcomes.read().where(settled & ~F.col("outcome").isin(PLANNED, RECORDED, NOT_USAGE))
                .select("opportunity_id", F.col("outcome").alias("reason")))

    def provision(self, batch: DataFrame, epoch_id: int, t: Tables, max_wait_seconds: int) -> None:
        """Carry one micro-batch of envelopes, and the requests waiting, as far as the tables allow."""
        last = self.outcomes.log.read_batch(epoch_id - 1)
        now = time_reached(batch, last)
        take_in(batch, t.opportunity, self.intake, epoch_id)
        fresh = self.intake.log.read_batch(epoch_id).where(F.col("reason").isNull())
        pool, wanted = written(waiting_pool(fresh.withColumnRenamed("received_ts", "first_seen_ts"), last),
                               self._work("requests"))
        recorded = t.subscription_ledger.select("opportunity_id").join(wanted, "opportunity_id", "left_semi").distinct()
        progress = Provisioning(t, pool.join(recorded, "opportunity_id", "left_anti")).progress
        outcome = F.coalesce(reject_reason(), F.when(F.col("gated"), PLANNED).otherwise(NOT_USAGE))
        decided, _ = written(progress.select("opportunity_id", outcome.alias("outcome")), self._work("outcomes"))

        planned = Provisioning(t, decided.where(F.col("outcome") == PLANNED)).with_written_rate_card(self._work("rate_card"))
        self.outbox.write(provisioning_commands(planned))
        points = planned.price_points.where("valid").groupBy("opportunity_id").agg(F.count("*").alias("price_points"))

        settled = F.col("outcome").isin(PLANNED, RECORDED, NOT_USAGE) | (now >= deadline(max_wait_seconds))
        rows = (pool.join(decided, "opportunity_id", "left").join(points, "opportunity_id", "left")
                .withColumn("outcome", F.coalesce("outcome", F.lit(RECORDED)))
                .withColumn("price_points", F.coalesce("price_points", F.lit(0)))
                .withColumn("status", F.when(settled, "settled").otherwise(WAITING)))
        self.outcomes.append(clock_row(rows, now).withColumn("batch", F.lit(epoch_id).cast("long")), epoch_id)

    def _work(self, name: str) -> str:
        return f"{self.root}/work/{name}-{uuid.uuid4().hex}"


def start_request_provisioning(envelopes: DataFrame, t: Tables, stores: RequestProvisioning,
                               max_wait_seconds: int = MAX_WAIT_SECONDS, available_now: bool = True):
    """Start the stream that provisions ``envelopes`` into ``stores`` against the tables as they stand."""
    @persisted_batch
    def apply(batch: DataFrame, epoch_id: int) -> None:
        stores.provision(batch, epoch_id, t.reopen(), max_wait_seconds)

    writer = envelopes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{stores.root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def request_provisioning_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision all posted requests as a stream until caught up; returns every request's outcome."""
    stores = RequestProvisioning(spark, new_run_dir(spark, "request_provisioning_stream"))
    start_request_provisioning(envelope_stream(spark, data_dir), Tables(spark, data_dir), stores).awaitTermination()
    return stores.requests()
