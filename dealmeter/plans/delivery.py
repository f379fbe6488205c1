"""After the commands went out: what was delivered, what was lost, and what to send again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import NEW_LOGO, WON_STAGE
from dealmeter.operators import intake
from dealmeter.operators import reconcile as rec
from dealmeter.operators import replies as rep
from dealmeter.operators import subscriptions as subs
from dealmeter.operators.usage import adjust_late_usage, late_usage, monthly_usage, rate_usage
from dealmeter.plans.billing import ready_opportunities
from dealmeter.plans.context import Provisioning
from dealmeter.schemas import SUBSCRIPTION_LEDGER
from dealmeter.session import new_run_dir
from dealmeter.sinks.outbox import Outbox, command_rows
from dealmeter.sinks.snapshots import SnapshotTable
from dealmeter.sources.envelopes import parse_requests
from dealmeter.sources.tables import CatalogTables, Tables, written


def _patches(t: Tables, ledger: DataFrame) -> DataFrame:
    pending = rec.pending_ledger(ledger)
    return rec.contract_patches(rec.match_contracts(pending, t.core_contract, t.core_customer), pending)


def outbox_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per command kind: how many commands have an ok reply, an error, or none yet."""
    root = new_run_dir(spark, "outbox_delivery_status")
    p = Provisioning.from_dir(spark, data_dir).with_written_rate_card(f"{root}/rate_card")
    answers = rep.settled(p.t.command_result)
    patches = _patches(p.t, p.t.subscription_ledger)
    points = p.price_points.where("valid")
    ids = {
        "create_customer": p.customer_commands.select(subs.customer_command_id(F.col("reference"))),
        "create_price_point": points.select(subs.price_point_command_id(F.col("opportunity_id"), F.col("product_name"))),
        "create_subscription": ready_opportunities(p, answers).select(subs.subscription_command_id(F.col("opportunity_id"))),
        "patch_contract": patches.select(rep.patch_command_id(F.col("contract_id"), F.col("text_field2"))),
    }
    commands = None
    for kind, frame in ids.items():
        rows = frame.toDF("command_id").withColumn("kind", F.lit(kind))
        commands = rows if commands is None else commands.unionByName(rows)
    return rep.delivery_counts(commands, answers)


def billing_usage_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered usage per subscription, component and month, charged by the tiers of its deal."""
    t = Tables(spark, data_dir)
    deals = t.subscription_ledger.where("opportunity_id is not null")
    tiers = Provisioning(t, deals, usage_only=False).tiers
    return rate_usage(monthly_usage(t.usage_event), t.subscription_ledger, tiers)


def usage_late_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to charge or credit for usage that arrived after its month was billed.

    Only the deals with late usage are priced.
    """
    t = Tables(spark, data_dir)
    months, late = written(late_usage(t.usage_event), f"{new_run_dir(spark, 'usage_late_adjustments')}/months")
    deals = t.subscription_ledger.where("opportunity_id is not null").join(late, "subscription_id", "left_semi")
    tiers = Provisioning(t, deals, usage_only=False).tiers
    return adjust_late_usage(months, t.subscription_ledger, tiers)


def unbilled_won_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won usage deals that no subscription in the ledger bills, and where their hand-off broke."""
    t = Tables(spark, data_dir)
    won = t.opportunity.where((F.lower("stage_name") == WON_STAGE) & (F.lower("opportunity_type") == NEW_LOGO))
    deals = intake.usage_requests(won, t.crm_product, keep=("account_id",))
    posted = parse_requests(t.request_envelope).where("error is null")
    return rep.unbilled_deals(deals, t.subscription_ledger, rep.settled(t.command_result), posted,
                              intake.detect_won(t.opportunity_change))


def recover_subscriptions(t: Tables, ledger: SnapshotTable, quarantine: str) -> DataFrame:
    """Append subscriptions that billing created but the ledger lacks; returns the appended rows.

    Those without a known account are written to ``quarantine``. A second run appends nothing.
    """
    version = ledger.latest_version()
    current = ledger.read(version)
    path = f"{quarantine}/{new_run_dir(t.spark, 'found').rsplit('/', 1)[1]}"
    known = F.col("reference").isNotNull()
    rep.lost_subscriptions(t.command_result, current, t.opportunity).withColumn(
        "state", F.when(known, F.lit("recovered")).otherwise(F.lit("no_account"))).write.partitionBy("state").parquet(path)
    columns = "reference string, subscription_id string, assoc_complete string, opportunity_id string, state string"
    rows = t.spark.read.schema(columns).parquet(path).where("state = 'recovered'").drop("state")
    if not rows.isEmpty():
        ledger.write(current.unionByName(rows.withColumn("loaded_ts", F.current_timestamp())))
    return rows


def ledger_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lost subscriptions into a copy of the ledger; returns the rows it gained."""
    root = new_run_dir(spark, "ledger_recovery")
    t = Tables(spark, data_dir)
    ledger = SnapshotTable(spark, f"{root}/ledger", SUBSCRIPTION_LEDGER)
    ledger.seed(t.subscription_ledger)
    return recover_subscriptions(t, ledger, f"{root}/created")


@dataclass
class PatchFollowUp:
    """Outcome of each contract patch, the ledger with complete accounts, and the patches to send again."""
    outcomes: DataFrame
    ledger: SnapshotTable
    again: Outbox


def follow_up_patches(t: CatalogTables, root: str) -> PatchFollowUp:
    """Complete the accounts whose every patch was accepted, and queue the failed patches again under ``root``."""
    path = f"{root}/outcomes"
    rep.patch_outcomes(_patches(t, t.subscription_ledger), rep.settled(t.command_result)).write.parquet(path)
    outcomes = t.spark.read.parquet(path)
    marks = outcomes.where("account_complete").select("reference", F.lit("TRUE").alias("assoc_complete"))
    ledger = SnapshotTable(t.spark, f"{root}/ledger", SUBSCRIPTION_LEDGER)
    ledger.write(rec.merge_completion(t.subscription_ledger, marks))
    again = Outbox(t.spark, f"{root}/again")
    failed = outcomes.where("reply = 'error'").select("contract_id", "text_field2", "reference")
    again.write(command_rows(failed, "patch_contract", F.concat_ws("|", "contract_id", "text_field2")))
    return PatchFollowUp(outcomes, ledger, again)


def contract_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts that lost their account's subscription id although reconciliation is done with it.

    The ids are queued in an outbox for writing again. ``reply`` tells how the
    earlier write went: after ``ok`` the value was lost since.
    """
    root = new_run_dir(spark, "contract_link_repair")
    t = Tables(spark, data_dir)
    lost = rec.lost_links(t.subscription_ledger, t.core_contract, t.core_customer).withColumn(
        "command_id", rep.patch_command_id(F.col("contract_id"), F.col("text_field2")))
    repairs = lost.join(rep.settled(t.command_result).select("command_id", F.col("status").alias("reply")), "command_id", "left")
    repairs, _ = written(repairs.drop("command_id").na.fill("none", ["reply"]), f"{root}/repairs")
    Outbox(spark, f"{root}/again").write(command_rows(
        repairs, "patch_contract", F.concat_ws("|", "contract_id", "text_field2"), ["contract_id", "text_field2"]))
    return repairs


def name_ledger_deals(t: Tables, ledger: SnapshotTable, path: str) -> DataFrame:
    """Write the ledger anew with the deals found for rows that name none; returns what was found for each."""
    current = ledger.read()
    deals = intake.usage_requests(t.opportunity, t.crm_product, keep=("account_id",))
    found, names = written(rep.name_deals(rep.unnamed_subscriptions(current), current, t.command_result, deals,
                                          intake.detect_won(t.opportunity_change), t.opportunity), path)
    names = names.where("opportunity_id is not null").select("subscription_id", F.col("opportunity_id").alias("_deal"))
    ledger.write(current.join(names, "subscription_id", "left").withColumn(
        "opportunity_id", F.coalesce("opportunity_id", "_deal")))
    return found


def ledger_deal_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the deals behind older ledger rows in a copy of the ledger, so that they are not billed twice."""
    root = new_run_dir(spark, "ledger_deal_backfill")
    t = Tables(spark, data_dir)
    ledger = SnapshotTable(spark, f"{root}/ledger", SUBSCRIPTION_LEDGER)
    ledger.seed(t.subscription_ledger)
    return name_ledger_deals(t, ledger, f"{root}/found")
