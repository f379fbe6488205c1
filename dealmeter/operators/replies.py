"""What the billing service and the contract system answered to commands.

A command may have been sent, and answered, several times. It counts as done
as soon as one reply is ``ok``, whatever came before or after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmeter.operators.subscriptions import PENDING_FLAG, subscription_command_id

COMMAND_KINDS = ("create_customer", "create_price_point", "create_subscription", "patch_contract")


def patch_command_id(contract_id: Column, subscription_id: Column) -> Column:
    """Command id of writing a subscription id onto a contract."""
    return F.concat(F.lit("patch_contract:"), contract_id.cast("string"), F.lit("|"), subscription_id)


def settled(replies: DataFrame) -> DataFrame:
    """One row per answered command: ``ok`` when any reply is, else ``error``, with the smallest id given."""
    ok = F.col("status") == "ok"
    return replies.groupBy("command_id").agg(
        F.when(F.max(F.coalesce(ok, F.lit(False))), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.min(F.when(ok, F.col("remote_id").try_cast("bigint"))).alias("remote_id"))


def delivery_counts(commands: DataFrame, answers: DataFrame) -> DataFrame:
    """Per kind: commands, and how many are ok, failed or without a reply; all kinds appear.

    ``commands`` has ``kind`` and ``command_id``; ``answers`` has one row per answered command.
    """
    state = commands.select("kind", "command_id").distinct().join(
        answers.select("command_id", "status"), "command_id", "left")
    counts = state.groupBy("kind").agg(
        F.count("*").alias("commands"), F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "error").alias("error"), F.count_if(F.col("status").isNull()).alias("waiting"))
    kinds = commands.sparkSession.createDataFrame([(k,) for k in COMMAND_KINDS], "kind string")
    return kinds.join(counts, "kind", "left").na.fill(0)


def patch_outcomes(patches: DataFrame, answers: DataFrame) -> DataFrame:
    """Each contract patch with its reply, and whether every patch of its account was accepted."""
    replied = (patches.withColumn("command_id", patch_command_id(F.col("contract_id"), F.col("text_field2")))
               .join(answers.select("command_id", "status"), "command_id", "left")
               .select("contract_id", "reference", "text_field2", F.coalesce("status", F.lit("none")).alias("reply")))
    accounts = replied.groupBy("reference").agg(F.bool_and(F.col("reply") == "ok").alias("account_complete"))
    return replied.join(accounts, "reference").select(
        "contract_id", "reference", "text_field2", "reply", "account_complete")


def lost_subscriptions(replies: DataFrame, ledger: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Subscriptions that the billing service created but the ledger does not hold, as ledger rows.

    One row per subscription; the earliest reply names its deal. ``reference`` is
    null where the deal or its account is unknown.
    """
    prefix = "create_subscription:"
    first = F.min_by("command_id", F.struct("received_ts", "result_id"))
    created = (replies.where(F.col("command_id").startswith(prefix) & (F.col("status") == "ok") & F.col("remote_id").isNotNull())
               .groupBy(F.col("remote_id").alias("subscription_id"))
               .agg(F.substring(first, F.lit(len(prefix) + 1), F.lit(2**31 - 1)).alias("opportunity_id")))
    accounts = opportunities.select("opportunity_id", F.col("account_id").alias("reference"))
    return (created.join(ledger.select("subscription_id"), "subscription_id", "left_anti")
            .join(accounts, "opportunity_id", "left")
            .select("reference", "subscription_id", F.lit(PENDING_FLAG).alias("assoc_complete"), "opportunity_id"))


def unbilled_deals(deals: DataFrame, ledger: DataFrame, answers: DataFrame, posted: DataFrame, wins: DataFrame) -> DataFrame:
    """Won usage deals without a subscription in the ledger, and the step at which the hand-off broke.

    ``deals`` has opportunity_id and account_id; ``posted`` the opportunity ids
    of valid envelopes; ``wins`` the winning changes. ``maybe_billed`` marks
    accounts with ledger rows that do not name their deal.
    """
    open_deals = deals.join(ledger.select("opportunity_id"), "opportunity_id", "left_anti")
    created = answers.where("status = 'ok'").select("command_id", F.lit(True).alias("_created"))
    envelopes = posted.select("opportunity_id").distinct().withColumn("_posted", F.lit(True))
    first_win = wins.groupBy("opportunity_id").agg(F.min("change_ts").alias("won_ts"))
    unnamed = (ledger.where("opportunity_id is null").select(F.col("reference").alias("account_id")).distinct()
               .withColumn("_unnamed", F.lit(True)))
    broke_at = (F.when(F.col("_created"), F.lit("not_recorded")).when(F.col("_posted"), F.lit("not_provisioned"))
                .when(F.col("won_ts").isNotNull(), F.lit("never_posted")).otherwise(F.lit("never_fired")))
    return (open_deals.withColumn("command_id", subscription_command_id(F.col("opportunity_id")))
            .join(created, "command_id", "left").join(envelopes, "opportunity_id", "left")
            .join(first_win, "opportunity_id", "left").join(unnamed, "account_id", "left")
            .select("opportunity_id", "account_id", broke_at.alias("broke_at"), "won_ts",
                    F.coalesce("_unnamed", F.lit(False)).alias("maybe_billed")))


def unnamed_subscriptions(ledger: DataFrame) -> DataFrame:
    """Subscriptions whose ledger rows name no deal: ``subscription_id, reference, loaded_ts``."""
    rows = ledger.groupBy("subscription_id").agg(
        F.min("reference").alias("reference"), F.min("loaded_ts").alias("loaded_ts"), F.count("opportunity_id").alias("named"))
    return rows.where("named = 0").drop("named")


def name_deals(unnamed: DataFrame, ledger: DataFrame, replies: DataFrame, deals: DataFrame, wins: DataFrame,
               opportunities: DataFrame) -> DataFrame:
    """The deal behind each unnamed subscription, and on what ``basis`` it is known.

    ``reply``: the billing service answered that deal's command with this id.
    ``only_deal``: of the account's usage deals won by then and not billed
    otherwise (``candidates``), it is the only one, and no other subscription could
    be meant. Otherwise ``ambiguous`` or ``none``. Deals and subscriptions of an
    account are counted in one pass over time, never paired with each other.
    """
    created = replies.where(F.col("status") == "ok").select("command_id", "remote_id", "received_ts", "result_id").join(
        opportunities.select("opportunity_id", subscription_command_id(F.col("opportunity_id")).alias("command_id")), "command_id")
    first = F.min_by("opportunity_id", F.struct("received_ts", "result_id"))
    answered = created.where(F.col("remote_id").isNotNull()).groupBy(F.col("remote_id").alias("subscription_id")).agg(
        first.alias("replied"))
    rows = unnamed.join(answered, "subscription_id", "left")

    first_win = wins.groupBy("opportunity_id").agg(F.min("change_ts").alias("at"))
    free = (deals.select("opportunity_id", F.col("account_id").alias("reference")).join(first_win, "opportunity_id")
            .join(ledger.select("opportunity_id"), "opportunity_id", "left_anti")
            .join(created.select("opportunity_id"), "opportunity_id", "left_anti"))
    over_time = free.select("reference", "at", "opportunity_id").unionByName(
        rows.where("replied is null").select("reference", F.col("loaded_ts").alias("at"), "subscription_id"),
        allowMissingColumns=True)
    so_far = Window.partitionBy("reference").orderBy("at", F.col("subscription_id").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = (over_time.withColumn("candidates", F.count("opportunity_id").over(so_far))
               .withColumn("candidate", F.first("opportunity_id", ignorenulls=True).over(so_far))
               .where(F.col("subscription_id").isNotNull()))
    rivals = F.count_if(F.col("candidates") > 0).over(Window.partitionBy("reference"))
    found = counted.withColumn("only", (F.col("candidates") == 1) & (rivals == 1)).select(
        "subscription_id", "candidates", "candidate", "only")
    basis = (F.when(F.col("replied").isNotNull(), "reply").when(F.col("only"), "only_deal")
             .when(F.col("candidates") > 0, "ambiguous").otherwise("none"))
    return rows.join(found, "subscription_id", "left").select(
        "subscription_id", "reference", F.coalesce("replied", F.when(F.col("only"), F.col("candidate"))).alias("opportunity_id"),
        basis.alias("basis"), F.coalesce("candidates", F.lit(0)).alias("candidates"))
