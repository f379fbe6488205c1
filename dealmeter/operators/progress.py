"""How far each request gets on its way to a priced order, in one pass over the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.functions.predicates import has_usage_marker

# The steps of the way, in order; each one needs all before it.
STEPS = ("found", "gated", "with_quote", "with_order", "with_account", "priced")


def _has(column: str) -> Column:
    return F.col(column).isNotNull()


def usage_progress(requests: DataFrame, opportunities: DataFrame, products: DataFrame) -> DataFrame:
    """The first steps: per request its account, primary quote, and whether it is ``found`` and ``gated``."""
    opp = opportunities.select("opportunity_id", "account_id", "primary_quote_id", "line_items", F.lit(1).alias("_found"))
    usage = products.where(has_usage_marker("product_code")).select(F.col("product_id").alias("_line"), F.lit(1).alias("_usage"))
    way = ["opportunity_id", "account_id", "primary_quote_id"]
    return (requests.select("opportunity_id").join(opp, "opportunity_id", "left")
            .select(*way, "_found", F.explode_outer("line_items").alias("_item"))
            .select(*way, "_found", F.col("_item.product_id").alias("_line"))
            .join(usage, "_line", "left")
            .groupBy(*way).agg(_has_any("_found").alias("found"), _has_any("_usage").alias("gated")))


def request_progress(gated: DataFrame, wanted: DataFrame, products: DataFrame, quotes: DataFrame,
                     orders: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per requested opportunity: ``opportunity_id``, ``account_id`` and a boolean per step.

    ``gated`` are the rows of ``usage_progress``; ``wanted`` the same rows as a
    join side. Quotes and orders are first reduced to the wanted ones, so that
    no other order is shuffled with its items. Tables are joined from the left: a
    request that stops early stays as a row. ``priced`` means that the first
    order of the primary quote has a complete rate-card row.
    """
    keys = wanted.where("gated").select("primary_quote_id")
    quote = quotes.select(F.col("quote_id").alias("primary_quote_id"), F.lit(1).alias("_quote")).join(
        keys, "primary_quote_id", "left_semi")
    order = orders.select(F.col("quote_id").alias("primary_quote_id"), "order_id", "items").join(
        keys, "primary_quote_id", "left_semi")
    way = ["opportunity_id", "account_id", "found", "gated"]
    ordered = (gated.join(quote, "primary_quote_id", "left").join(order, "primary_quote_id", "left")
               .groupBy(*way)
               .agg(_has_any("_quote").alias("_quoted"), F.min("order_id").alias("_order"),
                    F.min_by("items", "order_id").alias("_items")))
    account = accounts.select("account_id", "account_name", F.lit(1).alias("_account"))
    flags = (ordered.join(account, "account_id", "left")
             .withColumn("with_quote", F.col("gated") & F.col("_quoted"))
             .withColumn("with_order", F.col("with_quote") & _has("_order"))
             .withColumn("with_account", F.col("with_order") & _has("_account")))
    way = [*way, "with_quote", "with_order", "with_account"]
    rate = (rates.where(_has("schedule_id") & _has("rate_name") & _has("lower_bound") & _has("unit_price"))
            .select("order_item_id").distinct().withColumn("_rate", F.lit(1)))
    named = products.where(_has("product_name")).select("product_id", F.lit(1).alias("_named"))
    complete = F.col("with_account") & _has("account_name") & _has("_rate") & _has("_named")
    return (flags.select(*way, "account_name", F.explode_outer("_items").alias("_item"))
            .select(*way, "account_name", F.col("_item.order_item_id").alias("order_item_id"),
                    F.col("_item.product_id").alias("product_id"))
            .join(rate, "order_item_id", "left").join(named, "product_id", "left")
            .groupBy(*way).agg(F.coalesce(F.max(complete), F.lit(False)).alias("priced")))


def _has_any(column: str) -> Column:
    return F.max(column).isNotNull()


def reject_reason() -> Column:
    """Why a request cannot be provisioned, from its steps; null when it can, or when it is not a usage deal."""
    return (F.when(~F.col("found"), F.lit("no_opportunity"))
            .when(~F.col("gated"), F.lit(None))
            .when(~F.col("with_quote"), F.lit("no_quote"))
            .when(~F.col("with_order"), F.lit("no_order"))
            .when(~F.col("with_account"), F.lit("no_account"))
            .when(~F.col("priced"), F.lit("no_rates")))
