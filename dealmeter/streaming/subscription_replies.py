"""Finish provisioning as replies to its commands arrive.

A deal is ready once its price-point commands, and the create-customer command
of a new account, are answered; a refused price point only loses its component.
Ready deals get one create-subscription command. Created subscriptions that the
ledger lacks are kept as ledger rows.

A command counts as ok as soon as one reply is, so neither the order of replies
nor their repeats matter. Each micro-batch looks only at the deals that its
replies concern.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from dealmeter.operators import subscriptions as subs
from dealmeter.plans.billing import append_rejects, read_rejects, subscription_commands_out
from dealmeter.session import new_run_dir
from dealmeter.sinks.outbox import Outbox
from dealmeter.sources.tables import Tables, written
from dealmeter.streaming.batches import MergedTable, persisted_batch
from dealmeter.streaming.request_provisioning import PLANNED, RequestProvisioning, start_request_provisioning
from dealmeter.streaming.sources import envelope_stream, reply_stream

ANSWER = StructType([StructField("command_id", StringType()), StructField("ok", BooleanType()),
                     StructField("received_ts", TimestampType()), StructField("result_id", LongType()),
                     StructField("remote_id", StringType())])
CREATED = StructType([StructField("opportunity_id", StringType()), StructField("reference", StringType()),
                      StructField("subscription_id", StringType()), StructField("received_ts", TimestampType()),
                      StructField("result_id", LongType())])


def _answers(rows: DataFrame) -> DataFrame:
    """Per command: whether any reply was ok, and the earliest id given."""
    given = F.when(F.col("remote_id").isNotNull(), F.struct("received_ts", "result_id", "remote_id"))
    return rows.groupBy("command_id").agg(F.max("ok").alias("ok"), F.min(given).alias("g")).select("command_id", "ok", "g.*")


def _earliest(rows: DataFrame) -> DataFrame:
    """Per deal: the subscription that was created first."""
    first = F.min(F.struct("received_ts", "result_id", "subscription_id", "reference"))
    return rows.groupBy("opportunity_id").agg(first.alias("f")).select("opportunity_id", "f.*")


class SubscriptionFollowUp:
    """The tables of the stream under ``root``.

    ``deals`` has ``opportunity_id, account_id``; ``needs`` the commands that each
    waits for: ``opportunity_id, command_id, product_name, component_id``, the last
    two null for its customer.
    """

    def __init__(self, spark: SparkSession, root: str, deals: DataFrame, needs: DataFrame):
        self.root, self.deals, self.needs = root, deals, needs
        self.answers = MergedTable(spark, f"{root}/answers", ANSWER, _answers)
        self.created = MergedTable(spark, f"{root}/created", CREATED, _earliest)
        self.outbox = Outbox(spark, f"{root}/outbox")

    def _progress(self, deals: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The given deals with their ``state``, and the answers to the commands that they wait for."""
        own = subs.subscription_command_id(F.col("opportunity_id"))
        needs = self.needs.join(deals.select("opportunity_id"), "opportunity_id", "left_semi")
        asked = needs.select("command_id").union(deals.select(own)).distinct()
        answers = self.answers.read(asked)
        needs = needs.join(answers.select("command_id", "ok", "remote_id"), "command_id", "left")
        open_needs = needs.groupBy("opportunity_id").agg(
            F.max(F.col("product_name").isNull() & ~F.col("ok")).alias("refused"), F.max(F.col("ok").isNull()).alias("open"))
        sent = answers.select("command_id", F.col("ok").alias("sub_ok"), F.col("remote_id").alias("subscription_id"),
                              "received_ts", "result_id")
        state = (F.when(F.col("subscription_id").isNotNull(), "created").when(F.col("refused"), "customer_failed")
                 .when(F.col("open"), "waiting").when(~F.col("sub_ok"), "subscription_failed").otherwise("sent"))
        rows = (deals.withColumn("command_id", own).join(sent, "command_id", "left")
                .join(open_needs, "opportunity_id", "left").na.fill(False, ["refused", "open"]))
        return rows.withColumn("state", state).drop("command_id", "sub_ok"), needs

    def states(self) -> DataFrame:
        """``opportunity_id, state, subscription_id`` of every deal."""
        return self._progress(self.deals)[0].select("opportunity_id", "state", "subscription_id")

    def rejects(self) -> DataFrame:
        """Deals whose customer could not be created when its reply came."""
        return read_rejects(self.deals.sparkSession, f"{self.root}/rejects")

    def ledger_rows(self) -> DataFrame:
        """Created subscriptions that the ledger lacks, as its rows."""
        return self.created.read().select(
            "reference", "subscription_id", F.lit(subs.PENDING_FLAG).alias("assoc_complete"), "opportunity_id")

    def follow(self, batch: DataFrame, epoch_id: int, ledger: DataFrame) -> None:
        """Take in one micro-batch of replies and carry on the deals that they concern (at first, all deals)."""
        ok = F.coalesce(F.col("status") == "ok", F.lit(False))
        self.answers.append(batch.select("command_id", ok.alias("ok"), *[
            F.when(ok & F.col("remote_id").isNotNull(), F.col(c)).alias(c) for c in ("received_ts", "result_id", "remote_id")]), epoch_id)
        deals = self.deals
        if epoch_id > 0:
            concerned = self.needs.select("opportunity_id", "command_id").union(
                deals.select("opportunity_id", subs.subscription_command_id(F.col("opportunity_id"))))
            deals = deals.join(concerned.join(batch, "command_id", "left_semi"), "opportunity_id", "left_semi")
        rows, needs = self._progress(deals)
        rows, _ = written(rows, f"{self.root}/work/deals-{uuid.uuid4().hex}")

        ready = rows.where("not refused and not open").select("opportunity_id", "account_id")
        accepted = needs.where("product_name is not null and ok").select(
            "opportunity_id", "product_name", "component_id", F.col("remote_id").cast("bigint").alias("price_point_id"))
        self.outbox.write(subscription_commands_out(subs.subscription_commands(ready, accepted)))
        append_rejects(rows.sparkSession, f"{self.root}/rejects", rows.where("state = 'customer_failed'").select(
            "opportunity_id", F.lit(None).cast("string").alias("product_name"), F.col("state").alias("reason")))
        created = rows.where("state = 'created'").withColumnRenamed("account_id", "reference")
        self.created.append(created.join(ledger.select("opportunity_id"), "opportunity_id", "left_anti")
                            .join(ledger.select("subscription_id"), "subscription_id", "left_anti"), epoch_id)


def planned_deals(stores: RequestProvisioning, t: Tables) -> tuple[DataFrame, DataFrame]:
    """The deals that request provisioning planned, and the commands it sent for each."""
    deals = stores.requests().where(F.col("outcome") == PLANNED).select("opportunity_id").join(
        t.opportunity.select("opportunity_id", "account_id"), "opportunity_id")
    commands = stores.outbox.read()
    point = F.from_json("payload", "opportunity_id string, product_name string, component_id string")
    points = commands.where("kind = 'create_price_point'").select("command_id", point.alias("p")).select(
        "p.opportunity_id", "command_id", "p.product_name", "p.component_id").join(deals, "opportunity_id", "left_semi")
    customers = deals.select("opportunity_id", subs.customer_command_id(F.col("account_id")).alias("command_id")).join(
        commands.where("kind = 'create_customer'"), "command_id", "left_semi")
    return deals, points.unionByName(customers, allowMissingColumns=True)


def start_reply_stream(replies: DataFrame, t: Tables, follow_up: SubscriptionFollowUp, available_now: bool = True):
    """Start the stream that follows up ``replies``."""
    @persisted_batch
    def apply(batch: DataFrame, epoch_id: int) -> None:
        follow_up.follow(batch, epoch_id, t.reopen().subscription_ledger)

    writer = replies.writeStream.foreachBatch(apply).option("checkpointLocation", f"{follow_up.root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def subscription_reply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision the posted requests, then follow up all replies; returns the state of every planned deal."""
    root, t = new_run_dir(spark, "subscription_reply_stream"), Tables(spark, data_dir)
    stores = RequestProvisioning(spark, f"{root}/requests")
    start_request_provisioning(envelope_stream(spark, data_dir), t, stores).awaitTermination()
    deals, needs = planned_deals(stores, t)
    follow_up = SubscriptionFollowUp(spark, f"{root}/replies", written(deals, f"{root}/deals")[0], written(needs, f"{root}/needs")[0])
    start_reply_stream(reply_stream(spark, data_dir), t, follow_up).awaitTermination()
    return follow_up.states()
