"""Reconciliation jobs: pending ledger rows, contract matches, patches and the ledger merge.

``reconcile`` is the scheduled run. It reads the newest complete ledger
snapshot, records one contract patch per matched contract in the outbox,
replaces the staging table with this run's completion marks, and writes the
merged ledger as the next snapshot. A rerun finds no marked account still
pending and writes nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.operators import reconcile as rec
from dealmeter.schemas import COMPLETION_MARK, SUBSCRIPTION_LEDGER
from dealmeter.session import broadcast_if_under, new_run_dir, path_bytes
from dealmeter.sinks.outbox import Outbox, command_rows
from dealmeter.sinks.snapshots import SnapshotTable
from dealmeter.sources.tables import Tables


@dataclass
class ReconcileStores:
    """Where one reconciliation keeps its durable tables."""

    ledger: SnapshotTable
    staging: SnapshotTable
    outbox: Outbox

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "ReconcileStores":
        root = root.rstrip("/")
        return cls(SnapshotTable(spark, f"{root}/ledger", SUBSCRIPTION_LEDGER),
                   SnapshotTable(spark, f"{root}/staging", COMPLETION_MARK),
                   Outbox(spark, f"{root}/outbox"))


@dataclass
class ReconcileResult:
    """What one reconciliation run produced and the snapshot versions it wrote."""
    patches: DataFrame
    marks: DataFrame
    ledger_version: int
    staging_version: int


def replace_staging(staging: SnapshotTable, marks: DataFrame) -> int:
    """Empty the staging table and load this run's marks: a new snapshot holding only them.

    An empty run writes an empty snapshot, so readers see an empty table.
    """
    return staging.write(marks.select("reference", "assoc_complete"))


def reconcile(t: Tables, stores: ReconcileStores, results: DataFrame | None = None) -> ReconcileResult:
    """One reconciliation run against the newest ledger snapshot (single writer).

    Without ``results`` every account with a matched contract is marked
    complete, as the writes are not awaited. With ``results`` (replies to the
    outbox's patch commands) an account is marked only when every one of its
    patches has an ``ok`` reply. A run that marks nothing leaves the ledger
    snapshot as it is.
    """
    version = stores.ledger.latest_version()
    ledger = stores.ledger.read(version)
    pending = rec.pending_ledger(ledger)
    matches = rec.match_contracts(pending, t.core_contract, t.core_customer)
    patches = rec.contract_patches(matches, pending)
    patch_key = F.concat_ws("|", F.col("contract_id").cast("string"), F.col("text_field2"))
    stores.outbox.write(command_rows(
        patches.select("contract_id", "text_field2", "reference"), "patch_contract", patch_key))
    if results is None:
        marks = rec.completion_marks(matches)
    else:
        sent = patches.select(F.concat(F.lit("patch_contract:"), patch_key).alias("command_id"), "reference")
        marks = rec.completion_marks(matches, sent, results)
    staging_version = replace_staging(stores.staging, marks)
    marks = stores.staging.read(staging_version)
    if marks.limit(1).count() == 0:
        return ReconcileResult(patches, marks, version, staging_version)
    # The marks were just written: their stored size decides whether the merge may broadcast them.
    marks_bytes = path_bytes(t.spark, stores.staging.version_path(staging_version))
    marks = broadcast_if_under(marks, marks_bytes, t.broadcast_max_bytes)
    new_version = stores.ledger.write(rec.merge_completion(ledger, marks))
    return ReconcileResult(patches, marks, new_version, staging_version)


def seeded_stores(spark: SparkSession, data_dir: str, label: str) -> tuple[Tables, ReconcileStores]:
    """Stores in a fresh run folder, the ledger seeded from the input ledger table."""
    t = Tables(spark, data_dir)
    stores = ReconcileStores.under(spark, new_run_dir(spark, label))
    stores.ledger.seed(t.subscription_ledger)
    return t, stores


def contract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reconciliation once; one row per matched contract with the subscription id written to it."""
    t, stores = seeded_stores(spark, data_dir, "contract_reconciliation")
    result = reconcile(t, stores)
    return result.patches.select("contract_id", "reference", F.col("text_field2").alias("text_field_2"))


def ledger_completion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger snapshot written by one reconciliation run."""
    t, stores = seeded_stores(spark, data_dir, "ledger_completion_run")
    result = reconcile(t, stores)
    return stores.ledger.read(result.ledger_version)


def staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after one run: exactly this run's completion marks."""
    t, stores = seeded_stores(spark, data_dir, "staging_replace")
    result = reconcile(t, stores)
    return stores.staging.read(result.staging_version)


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger read with its declared schema from the newest complete snapshot."""
    _, stores = seeded_stores(spark, data_dir, "ledger_scan")
    return stores.ledger.read()


def _pending_and_matches(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    pending = rec.pending_ledger(t.subscription_ledger)
    return t, pending, rec.match_contracts(pending, t.core_contract, t.core_customer)


def pending_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows not yet associated with contracts."""
    return rec.pending_ledger(Tables(spark, data_dir).subscription_ledger)


def register_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers of the usage-billing product line, with their contract counts."""
    return rec.filter_registers(Tables(spark, data_dir).core_contract)


def contract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage-register contracts whose account has a pending ledger row."""
    return _pending_and_matches(spark, data_dir)[2]


def contract_subscription_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched contract with each pending subscription of its account."""
    _, pending, matches = _pending_and_matches(spark, data_dir)
    return rec.pair_subscriptions(matches, pending)


def contract_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value each matched contract's text field ends up with, and its current value."""
    _, pending, matches = _pending_and_matches(spark, data_dir)
    return rec.contract_patches(matches, pending).select("contract_id", "text_field2", "previous")


def completion_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts to mark complete after reconciliation."""
    return rec.completion_marks(_pending_and_matches(spark, data_dir)[2])


def stale_pending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose pending rows no usage-register contract matches."""
    t, pending, matches = _pending_and_matches(spark, data_dir)
    return rec.stale_pending(pending, matches, t.core_customer)


def contract_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched account, the writes naive reconciliation would make."""
    _, pending, matches = _pending_and_matches(spark, data_dir)
    return rec.contract_fanout(matches, pending)
