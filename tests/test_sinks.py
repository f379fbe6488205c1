"""Snapshot tables, the outbox and rerun safety of the writing jobs."""

from pyspark.sql import functions as F

from dealmeter.plans import reconciliation
from dealmeter.plans.billing import BillingStores, plan_provisioning, provisioning_commands
from dealmeter.plans.context import Provisioning
from dealmeter.schemas import OUTBOX, SUBSCRIPTION_LEDGER
from dealmeter.sinks.outbox import Outbox
from dealmeter.sinks.snapshots import SnapshotTable
from dealmeter.sources.tables import Tables
from tests.minidata import ts


def test_snapshots_read_newest_complete_and_ignore_half_written(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/ledger", SUBSCRIPTION_LEDGER)
    assert table.read().count() == 0
    assert table.read().schema == SUBSCRIPTION_LEDGER
    v1 = table.write(spark.createDataFrame([("A1", "1", "FALSE", None, ts(0))], SUBSCRIPTION_LEDGER))
    v2 = table.write(spark.createDataFrame([("A1", "1", "TRUE", None, ts(0))], SUBSCRIPTION_LEDGER))
    assert (v1, v2) == (1, 2)
    # A folder without its completion marker, as a crashed write would leave it.
    crashed = f"{scratch}/ledger/v=000000000003-crashed"
    spark.createDataFrame([("A9", "9", "FALSE", None, ts(0))], SUBSCRIPTION_LEDGER).write.parquet(crashed + "/partial")
    assert table.latest_version() == 2
    assert table.read().first().assoc_complete == "TRUE"
    assert table.write(spark.createDataFrame([], SUBSCRIPTION_LEDGER), 2) == 2
    assert table.read().count() == 1
    # The crashed attempt is ignored, never removed; version 3 is written in a new folder.
    assert table.write(spark.createDataFrame([], SUBSCRIPTION_LEDGER)) == 3
    assert table.read().count() == 0
    assert spark.read.parquet(crashed + "/partial").count() == 1


def test_outbox_records_each_command_once(spark, scratch):
    box = Outbox(spark, f"{scratch}/outbox")
    cmds = spark.createDataFrame([("k:1", "k", "{}"), ("k:2", "k", "{}"), ("k:1", "k", "{}")], OUTBOX)
    box.write(cmds)
    box.write(cmds)
    box.write(spark.createDataFrame([("k:3", "k", "{}")], OUTBOX))
    assert sorted(r.command_id for r in box.read().collect()) == ["k:1", "k:2", "k:3"]


def test_provisioning_plan_rerun_adds_nothing(spark, sf0001, scratch):
    p = Provisioning.from_dir(spark, sf0001)
    stores = BillingStores.under(spark, scratch)
    plan_provisioning(p, stores)
    first = stores.outbox.read().count()
    plan_provisioning(Provisioning.from_dir(spark, sf0001), stores)
    assert stores.outbox.read().count() == first == provisioning_commands(p).count()


def test_reconcile_rerun_writes_nothing_new(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    stores = reconciliation.ReconcileStores.under(spark, scratch)
    stores.ledger.seed(t.subscription_ledger)
    first = reconciliation.reconcile(t, stores)
    n_patches = stores.outbox.read().count()
    assert n_patches == first.patches.count() > 0
    ledger_after = stores.ledger.read()
    assert ledger_after.count() == t.subscription_ledger.count()
    second = reconciliation.reconcile(t, stores)
    assert stores.outbox.read().count() == n_patches
    assert stores.staging.read(second.staging_version).count() == 0
    assert second.patches.count() == 0
    a = sorted(map(tuple, ledger_after.collect()), key=str)
    b = sorted(map(tuple, stores.ledger.read().collect()), key=str)
    assert a == b
    assert stores.ledger.read(0).where(F.lower("assoc_complete") == "false").count() > 0


def test_reconcile_with_replies_marks_only_fully_patched_accounts(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    stores = reconciliation.ReconcileStores.under(spark, scratch)
    stores.ledger.seed(t.subscription_ledger)
    # Replies to the patch commands, made up for the test: every third patch fails.
    patches = (reconciliation.rec.contract_patches(
        reconciliation.rec.match_contracts(reconciliation.rec.pending_ledger(t.subscription_ledger),
                                           t.core_contract, t.core_customer),
        reconciliation.rec.pending_ledger(t.subscription_ledger)))
    ids = patches.select(F.concat(F.lit("patch_contract:"), F.col("contract_id").cast("string"), F.lit("|"),
                                  F.col("text_field2")).alias("command_id"), "contract_id", "reference")
    results = ids.select("command_id", F.when(F.col("contract_id") % 3 == 0, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
                         F.lit(None).cast("long").alias("remote_id"), F.lit(None).cast("string").alias("error"))
    out = reconciliation.reconcile(t, stores, results)
    failed = {r.reference for r in ids.where(F.col("contract_id") % 3 == 0).collect()}
    marked = {r.reference for r in out.marks.collect()}
    assert marked and not (marked & failed)
    assert marked | failed == {r.reference for r in ids.collect()}
    assert stores.outbox.read().count() == ids.count()
