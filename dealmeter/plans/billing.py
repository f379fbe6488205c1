"""The provisioning flow as three idempotent phases around the outbox.

1. ``plan_provisioning``: create-customer and create-price-point commands,
   plus rejects with reasons.
2. ``plan_subscriptions``: once those commands have results, one
   create-subscription command per ready opportunity; a failed customer
   create rejects the opportunity (``customer_failed``), a failed price point
   only loses its component (``price_point_failed``).
3. ``record_subscriptions``: one ledger row per created subscription,
   appended as the next ledger snapshot, once per opportunity.

Each phase writes through the outbox (skipping command ids already there)
or a snapshot table, so rerunning any phase adds nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.operators import pricing
from dealmeter.operators import subscriptions as subs
from dealmeter.plans.context import Provisioning
from dealmeter.schemas import REJECTS, SUBSCRIPTION_LEDGER
from dealmeter.session import new_run_dir
from dealmeter.sinks.outbox import Outbox, command_rows
from dealmeter.sinks.snapshots import SnapshotTable
from dealmeter.sources.envelopes import parse_requests
from dealmeter.sources.tables import Tables, scan_table


@dataclass
class BillingStores:
    """Durable tables of the provisioning flow under one root."""

    outbox: Outbox
    rejects: str
    ledger: SnapshotTable
    root: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "BillingStores":
        root = root.rstrip("/")
        return cls(Outbox(spark, f"{root}/outbox"), f"{root}/rejects",
                   SnapshotTable(spark, f"{root}/ledger", SUBSCRIPTION_LEDGER), root)

    def scratch(self, name: str) -> str:
        """A fresh folder for an intermediate table of this run."""
        return f"{self.root}/work/{name}-{uuid.uuid4().hex}"


def append_rejects(spark: SparkSession, path: str, rejects: DataFrame) -> None:
    """Append rejects not yet recorded for the same (opportunity_id, product_name, reason)."""
    keys = ["opportunity_id", "product_name", "reason"]
    fresh = rejects.select(*keys).dropDuplicates(keys)
    existing = read_rejects(spark, path)
    cond = [fresh[k].eqNullSafe(existing[k]) for k in keys]
    fresh.join(existing, cond, "left_anti").write.mode("append").parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The reject table at ``path``; empty and well typed when nothing was written yet."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], REJECTS)
    return scan_table(spark, path, REJECTS)


def customer_commands_out(p: Provisioning) -> DataFrame:
    """Create-customer commands of new accounts as outbox rows."""
    c = p.customer_commands
    return command_rows(c, "create_customer", F.col("reference"))


def price_point_commands_out(p: Provisioning) -> DataFrame:
    """Valid price points with their tier list, as create-price-point commands."""
    cmd = (pricing.price_point_ladders(p.tiers, "opportunity_id").where(F.col("valid"))
           .withColumn("pricing_scheme", F.lit("volume"))
           .withColumn("use_site_exchange_rate", F.lit(False)))
    return command_rows(
        cmd, "create_price_point", F.concat(F.col("opportunity_id"), F.lit("|"), F.col("product_name")),
        ["opportunity_id", "product_name", "component_id", "name", "pricing_scheme",
         "use_site_exchange_rate", "prices"])


def provisioning_commands(p: Provisioning) -> DataFrame:
    """All phase-one commands: create-customer and create-price-point."""
    return customer_commands_out(p).unionByName(price_point_commands_out(p))


def provisioning_rejects(p: Provisioning) -> DataFrame:
    """Request rejects plus price points whose ladder cannot be sent (invalid_tiers)."""
    invalid = (p.price_points.where(~F.col("valid"))
               .select("opportunity_id", "product_name", F.lit("invalid_tiers").alias("reason")))
    return p.rejects.unionByName(invalid)


def plan_provisioning(p: Provisioning, stores: BillingStores) -> None:
    """Phase 1: record customer and price-point commands once, and the rejects."""
    spark = p.t.spark
    p = p.with_written_rate_card(stores.scratch("rate_card"))
    stores.outbox.write(provisioning_commands(p))
    append_rejects(spark, stores.rejects, provisioning_rejects(p))


@dataclass
class SubscriptionPlan:
    """Subscription commands of ready opportunities and the rejects of phase two."""
    commands: DataFrame
    rejects: DataFrame


def _answered_price_points(p: Provisioning, results: DataFrame) -> DataFrame:
    valid = p.price_points.where(F.col("valid")).withColumn(
        "command_id", subs.price_point_command_id(F.col("opportunity_id"), F.col("product_name")))
    return valid.join(results.select("command_id", "status"), "command_id", "left")


def ready_opportunities(p: Provisioning, results: DataFrame) -> DataFrame:
    """Priced opportunities whose customer exists or was created ok and whose valid price points all have a result."""
    readiness = subs.customer_readiness(p.priced, p.customer_matches, results)
    unanswered = _answered_price_points(p, results).where(F.col("status").isNull()).select("opportunity_id")
    return (readiness.where(F.col("customer_state").isin("existing", "created"))
            .join(unanswered, "opportunity_id", "left_anti"))


def plan_subscriptions(p: Provisioning, results: DataFrame) -> SubscriptionPlan:
    """Phase 2: subscription commands of ready opportunities, and their rejects."""
    readiness = subs.customer_readiness(p.priced, p.customer_matches, results)
    answered = _answered_price_points(p, results)
    ready = ready_opportunities(p, results)
    accepted = subs.created_price_points(p.price_points, results)
    commands = subs.subscription_commands(ready, accepted)
    failed_customer = (readiness.where(F.col("customer_state") == "failed")
                       .select("opportunity_id", F.lit(None).cast("string").alias("product_name"),
                               F.lit("customer_failed").alias("reason")))
    failed_pp = (answered.where(F.col("status") == "error")
                 .join(ready.select("opportunity_id"), "opportunity_id", "left_semi")
                 .select("opportunity_id", "product_name", F.lit("price_point_failed").alias("reason")))
    return SubscriptionPlan(commands, failed_customer.unionByName(failed_pp))


def subscription_commands_out(commands: DataFrame) -> DataFrame:
    """Create-subscription commands as outbox rows."""
    return command_rows(commands, "create_subscription", F.col("opportunity_id"))


def write_subscription_plan(p: Provisioning, stores: BillingStores, results: DataFrame) -> SubscriptionPlan:
    """Phase 2 with its writes: subscription commands to the outbox, rejects appended.

    The returned commands are read back from a written table, so later
    phases do not recompute the chain.
    """
    p = p.with_written_rate_card(stores.scratch("rate_card"))
    plan = plan_subscriptions(p, results)
    path = stores.scratch("subscription_commands")
    plan.commands.write.mode("errorifexists").parquet(path)
    plan = SubscriptionPlan(p.t.spark.read.parquet(path), plan.rejects)
    stores.outbox.write(subscription_commands_out(plan.commands))
    append_rejects(p.t.spark, stores.rejects, plan.rejects)
    return plan


def record_subscriptions(subscriptions: DataFrame, results: DataFrame, ledger: SnapshotTable) -> int:
    """Phase 3: append one ledger row per created subscription as the next snapshot.

    When every created subscription is already recorded, no snapshot is
    written and the current version is returned, so a rerun costs a read.
    """
    version = ledger.latest_version()
    current = ledger.read(version)
    rows = subs.ledger_rows(subscriptions, results)
    recorded = current.where(F.col("opportunity_id").isNotNull()).select("opportunity_id")
    if version is not None and rows.join(recorded, "opportunity_id", "left_anti").limit(1).count() == 0:
        return version
    return ledger.write(subs.append_ledger(current, rows))


def requests_from_feed_and_envelopes(t: Tables) -> DataFrame:
    """Requests of both entry points: won transitions and valid posted envelopes."""
    from dealmeter.operators.intake import won_requests

    posted = (parse_requests(t.request_envelope)
              .where(F.col("error").isNull()).select("opportunity_id"))
    return won_requests(t.opportunity_change).unionByName(posted).distinct()


def unrecorded_requests(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requests of opportunities that have no subscription in the ledger yet."""
    recorded = ledger.where(F.col("opportunity_id").isNotNull()).select("opportunity_id")
    return requests.select("opportunity_id").join(recorded, "opportunity_id", "left_anti")


def outbox_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the provisioning commands of the won requests into an empty outbox; returns the outbox."""
    root = new_run_dir(spark, "outbox_write")
    p = Provisioning.from_dir(spark, data_dir).with_written_rate_card(f"{root}/rate_card")
    outbox = Outbox(spark, f"{root}/outbox")
    outbox.write(provisioning_commands(p))
    return outbox.read()


def provisioning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan provisioning of all requests; returns commands and rejects as (kind, key, detail)."""
    t = Tables(spark, data_dir)
    p = Provisioning(t, requests_from_feed_and_envelopes(t))
    stores = BillingStores.under(spark, new_run_dir(spark, "provisioning_plan"))
    plan_provisioning(p, stores)
    commands = stores.outbox.read().select("kind", F.col("command_id").alias("key"), F.col("payload").alias("detail"))
    rejects = read_rejects(spark, stores.rejects).select(
        F.lit("reject").alias("kind"),
        F.concat_ws("|", "opportunity_id", "product_name").alias("key"),
        F.col("reason").alias("detail"))
    return commands.unionByName(rejects)
