"""Reconciliation: match pending ledger rows to contracts and decide what to write.

Pending rows are reduced to one greatest subscription id per account before
they meet the contracts, so the plan never builds the m x n pairs the naive
write loop walks through; ``pair_subscriptions`` exists only to size and
audit that fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.functions.predicates import USAGE_REGISTER, is_pending_flag, is_usage_register



def subscription_number(col: str = "subscription_id"):
    """Subscription ids are integers stored as text; order them as numbers."""
    return F.col(col).try_cast("decimal(38,0)")


def pending_ledger(ledger: DataFrame) -> DataFrame:
    """Rows whose flag lower-cased equals 'false' exactly; null is not pending."""
    return ledger.where(is_pending_flag("assoc_complete"))


def filter_registers(contracts: DataFrame, marker: str = USAGE_REGISTER) -> DataFrame:
    """Distinct registers whose name contains the marker ignoring case, with their contract counts."""
    return (contracts.where(is_usage_register("register_name", marker))
            .groupBy("register_id", "register_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("contracts")))


def usage_contracts(contracts: DataFrame, customers: DataFrame, marker: str = USAGE_REGISTER) -> DataFrame:
    """Contracts of usage registers with the account (customer_number) of their customer."""
    c = contracts.where(is_usage_register("register_name", marker)).select("contract_id", "customer_id", "text_field_2")
    cu = customers.select("customer_id", F.col("customer_number").alias("reference"))
    return c.join(cu, "customer_id", "inner")


def match_contracts(pending: DataFrame, contracts: DataFrame, customers: DataFrame,
                    marker: str = USAGE_REGISTER) -> DataFrame:
    """Usage-register contracts whose customer's account has a pending ledger row."""
    refs = pending.select("reference")
    return (usage_contracts(contracts, customers, marker)
            .join(refs, "reference", "left_semi")
            .select("reference", "contract_id", "customer_id", "text_field_2"))


def greatest_pending(pending: DataFrame) -> DataFrame:
    """Per account, the pending subscription id with the greatest integer value (text as stored).

    A partial aggregate: duplicate rows and hot accounts collapse map-side.
    """
    best = F.max(F.struct(subscription_number().alias("n"), F.col("subscription_id").alias("s")))
    return pending.groupBy("reference").agg(best["s"].alias("subscription_id"))


def pair_subscriptions(matches: DataFrame, pending: DataFrame) -> DataFrame:
    """Every matched contract with every distinct pending subscription of its account (m x n per account)."""
    subs = pending.select("reference", "subscription_id").distinct()
    return (matches.select("reference", "contract_id")
            .join(subs, "reference", "inner")
            .select("reference", "contract_id", "subscription_id"))


def contract_patches(matches: DataFrame, pending: DataFrame) -> DataFrame:
    """The value each matched contract ends up with: its account's greatest pending subscription id."""
    best = greatest_pending(pending)
    return (matches.join(best, "reference", "inner")
            .select("contract_id", F.col("subscription_id").alias("text_field2"),
                    F.col("text_field_2").alias("previous"), "reference"))


def completion_marks(matches: DataFrame, patches: DataFrame | None = None, results: DataFrame | None = None) -> DataFrame:
    """Accounts to mark complete: every account with a matched contract.

    With ``patches`` (command_id, reference) and ``results``, an account is
    marked only when every one of its patches has an ``ok`` result; a missing
    result counts as not ok.
    """
    if patches is None or results is None:
        return matches.select("reference").distinct().withColumn("assoc_complete", F.lit("TRUE"))
    ok = results.select("command_id", (F.col("status") == "ok").alias("ok"))
    per_ref = (patches.join(ok, "command_id", "left")
               .groupBy("reference")
               .agg(F.bool_and(F.coalesce(F.col("ok"), F.lit(False))).alias("all_ok")))
    return per_ref.where("all_ok").select("reference", F.lit("TRUE").alias("assoc_complete"))


def merge_completion(ledger: DataFrame, marks: DataFrame) -> DataFrame:
    """Update-only merge on reference: rows of marked accounts take the mark's flag; nothing added or removed."""
    m = marks.select("reference", F.col("assoc_complete").alias("_mark")).dropDuplicates(["reference"])
    merged = ledger.join(m, "reference", "left")
    return merged.select(*[F.coalesce("_mark", "assoc_complete").alias(c) if c == "assoc_complete" else F.col(c)
                           for c in ledger.columns])


def contract_fanout(matches: DataFrame, pending: DataFrame) -> DataFrame:
    """Per matched account: contracts m, pending rows n, pairs m*n and naive writes m*m*n."""
    m = matches.groupBy("reference").agg(F.count_distinct("contract_id").alias("contracts"))
    n = pending.groupBy("reference").agg(F.count(F.lit(1)).alias("pending_rows"))
    j = m.join(n, "reference", "inner")
    return j.select("reference", F.col("contracts").cast("bigint").alias("contracts"),
                    F.col("pending_rows").cast("bigint").alias("pending_rows"),
                    (F.col("contracts") * F.col("pending_rows")).cast("bigint").alias("pairs"),
                    (F.col("contracts") * F.col("contracts") * F.col("pending_rows")).cast("bigint").alias("naive_writes"))


def stale_pending(pending: DataFrame, matches: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts with pending rows but no matched contract: count, oldest load time, whether a customer exists.

    Rows are counted per account before any join, so a reseller is one row there.
    """
    accounts = pending.groupBy("reference").agg(F.count(F.lit(1)).alias("pending"), F.min("loaded_ts").alias("oldest"))
    agg = accounts.join(matches.select("reference"), "reference", "left_anti")
    known = customers.select(F.col("customer_number").alias("reference")).distinct().withColumn("_c", F.lit(True))
    return (agg.join(known, "reference", "left")
            .select("reference", F.col("pending").cast("bigint").alias("pending"), "oldest",
                    F.coalesce("_c", F.lit(False)).alias("has_customer")))


def settled_accounts(ledger: DataFrame) -> DataFrame:
    """Accounts without a pending ledger row, with their numerically greatest subscription id."""
    best = F.max(F.struct(subscription_number().alias("n"), F.col("subscription_id").alias("s")))
    accounts = ledger.groupBy("reference").agg(
        best["s"].alias("subscription_id"), F.count_if(is_pending_flag()).alias("pending"))
    return accounts.where("pending = 0").drop("pending")


def lost_links(ledger: DataFrame, contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage contracts of settled accounts that do not carry the account's subscription id, and what they carry."""
    linked = usage_contracts(contracts, customers).join(settled_accounts(ledger), "reference")
    return linked.where(~F.col("text_field_2").eqNullSafe(F.col("subscription_id"))).select(
        "contract_id", "reference", F.col("subscription_id").alias("text_field2"), F.col("text_field_2").alias("previous"))
