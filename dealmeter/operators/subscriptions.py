"""Subscriptions: accepted price points, subscription commands and ledger rows.

Remote ids come back from the billing service as rows of a result table
(command_id, status, remote_id, error); these operators join commands to
their results instead of calling anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCT_HANDLE = "monthly-usage"
PENDING_FLAG = "FALSE"


def customer_command_id(account_id: Column) -> Column:
    """Command id of the create-customer command of an account."""
    return F.concat(F.lit("create_customer:"), account_id)


def price_point_command_id(opportunity_id: Column, product_name: Column) -> Column:
    """Command id of the create-price-point command of (opportunity, product name)."""
    return F.concat(F.lit("create_price_point:"), opportunity_id, F.lit("|"), product_name)


def subscription_command_id(opportunity_id: Column) -> Column:
    """Command id of the create-subscription command of an opportunity."""
    return F.concat(F.lit("create_subscription:"), opportunity_id)


def ok_results(results: DataFrame) -> DataFrame:
    """Command ids with an ``ok`` reply and their remote ids."""
    return results.where(F.col("status") == F.lit("ok")).select("command_id", "remote_id")


def created_price_points(price_points: DataFrame, results: DataFrame) -> DataFrame:
    """Valid price points the service accepted, with price_point_id; failures give no row."""
    pp = (price_points.where(F.col("valid"))
          .withColumn("command_id", price_point_command_id(F.col("opportunity_id"), F.col("product_name"))))
    return (pp.join(ok_results(results), "command_id", "inner")
            .select("opportunity_id", "product_name", "component_id",
                    F.col("remote_id").cast("bigint").alias("price_point_id")))


def customer_readiness(priced: DataFrame, matches: DataFrame, results: DataFrame) -> DataFrame:
    """Per priced opportunity: 'existing', 'created', 'failed' or 'waiting' for its billing customer."""
    status = results.select("command_id", "status")
    p = (priced.select("opportunity_id", "account_id")
         .join(matches.select("account_id", "is_new"), "account_id", "left")
         .withColumn("command_id", customer_command_id(F.col("account_id")))
         .join(status, "command_id", "left"))
    return p.select(
        "opportunity_id", "account_id",
        F.when(~F.coalesce(F.col("is_new"), F.lit(True)), F.lit("existing"))
        .when(F.col("status") == F.lit("ok"), F.lit("created"))
        .when(F.col("status").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("waiting")).alias("customer_state"))


def subscription_commands(ready: DataFrame, accepted: DataFrame, handle: str = PRODUCT_HANDLE) -> DataFrame:
    """One command per ready opportunity listing its accepted components by product name.

    ``ready`` has opportunity_id and account_id. The component list is
    sorted by product name and may be empty; names sharing a component stay
    separate entries.
    """
    comp = F.struct(F.col("product_name"), F.col("component_id"), F.lit(True).alias("enabled"),
                    F.col("price_point_id"))
    lists = (accepted.groupBy("opportunity_id")
             .agg(F.array_sort(F.collect_list(comp)).alias("_c")))
    components = F.transform(
        F.coalesce(F.col("_c"), F.array().cast(lists.schema["_c"].dataType)),
        lambda c: F.struct(c["component_id"].alias("component_id"), c["enabled"].alias("enabled"),
                           c["price_point_id"].alias("price_point_id")))
    return (ready.select("opportunity_id", "account_id")
            .join(lists, "opportunity_id", "left")
            .select("opportunity_id", F.col("account_id").alias("customer_reference"),
                    F.lit(handle).alias("product_handle"), components.alias("components")))


def ledger_rows(subscriptions: DataFrame, results: DataFrame) -> DataFrame:
    """One ledger row per created subscription, id as base-10 text, flag 'FALSE'."""
    s = subscriptions.withColumn("command_id", subscription_command_id(F.col("opportunity_id")))
    return (s.join(ok_results(results), "command_id", "inner")
            .select(F.col("customer_reference").alias("reference"),
                    F.col("remote_id").cast("bigint").cast("string").alias("subscription_id"),
                    F.lit(PENDING_FLAG).alias("assoc_complete"), "opportunity_id"))


def append_ledger(ledger: DataFrame, rows: DataFrame, loaded_ts: Column | None = None) -> DataFrame:
    """The ledger plus each new row whose opportunity is not yet recorded; existing rows unchanged."""
    recorded = ledger.where(F.col("opportunity_id").isNotNull()).select("opportunity_id")
    ts = loaded_ts if loaded_ts is not None else F.current_timestamp()
    fresh = (rows.dropDuplicates(["opportunity_id"])
             .join(recorded, "opportunity_id", "left_anti")
             .withColumn("loaded_ts", ts))
    cols = ["reference", "subscription_id", "assoc_complete", "opportunity_id", "loaded_ts"]
    return ledger.select(*cols).unionByName(fresh.select(*cols))
