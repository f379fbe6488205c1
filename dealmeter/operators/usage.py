"""Rate metered usage with the volume tiers of its subscription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dealmeter.schemas import PRICE

AMOUNT = DecimalType(38, 6)
USAGE_KEYS = ("subscription_id", "component_id", "period_start")


def monthly_usage(events: DataFrame) -> DataFrame:
    """Usage per subscription, component and period; a redelivered ``usage_id`` counts once, a null quantity as 0."""
    once = events.select("usage_id", *USAGE_KEYS, "quantity").distinct()
    return once.groupBy(*USAGE_KEYS).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(28,4)").alias("quantity"))


def component_ladders(tiers: DataFrame) -> DataFrame:
    """Per opportunity and component: the ladder of its product, and how many product names have a valid one."""
    step = F.struct("starting_quantity", "tier_no", "unit_price")
    bad = F.col("ending_quantity") < F.col("starting_quantity")
    ladders = (tiers.groupBy("opportunity_id", "product_name")
               .agg(F.min("component_id").alias("component_id"), F.collect_list(step).alias("ladder"),
                    F.count_distinct("schedule_id").alias("schedules"), F.count_if(bad).alias("bad_tiers"))
               .where("schedules = 1 and bad_tiers = 0"))
    return ladders.groupBy("opportunity_id", "component_id").agg(
        F.count("*").alias("products"), F.min("product_name").alias("product_name"),
        F.min_by("ladder", "product_name").alias("ladder"))


def _with_ladders(usage: DataFrame, ledger: DataFrame, tiers: DataFrame) -> DataFrame:
    """Usage with the ladder that its subscription's deal has for the component, if any."""
    deals = ledger.groupBy("subscription_id").agg(F.min("opportunity_id").alias("opportunity_id"))
    return (usage.join(deals, "subscription_id", "left")
            .join(component_ladders(tiers), ["opportunity_id", "component_id"], "left"))


def _reached(quantity: str) -> Column:
    """The tier at which a quantity is charged; null under the first."""
    return F.array_max(F.filter("ladder", lambda s: s["starting_quantity"] <= F.col(quantity)))


def rate_usage(usage: DataFrame, ledger: DataFrame, tiers: DataFrame) -> DataFrame:
    """Charge each month's whole quantity at the tier it reaches (volume pricing).

    ``status`` says why a row has no amount: ``no_tiers``, ``ambiguous`` (several
    product names price the component) or ``below_first_tier``.
    """
    rows = _with_ladders(usage, ledger, tiers)
    status = (F.when(F.col("products").isNull(), F.lit("no_tiers")).when(F.col("products") > 1, F.lit("ambiguous"))
              .when(F.col("tier").isNull(), F.lit("below_first_tier")).otherwise(F.lit("rated")))
    rated = F.col("status") == "rated"
    return rows.withColumn("tier", _reached("quantity")).withColumn("status", status).select(
        *USAGE_KEYS, "quantity", F.when(F.col("products") == 1, F.col("product_name")).alias("product_name"),
        F.when(rated, F.col("tier.tier_no")).alias("tier_no"), F.when(rated, F.col("tier.unit_price")).alias("unit_price"),
        F.when(rated, F.col("quantity") * F.col("tier.unit_price")).cast(AMOUNT).alias("amount"), "status")


def late_usage(events: DataFrame) -> DataFrame:
    """Months with usage recorded after they were billed: ``billed_quantity`` without it, ``quantity`` with it.

    A month is billed when the next one begins (UTC).
    """
    billed_at = F.unix_date(F.add_months(F.trunc("period_start", "month"), 1)).cast("long") * 86_400_000_000
    once = events.select("usage_id", *USAGE_KEYS, "quantity", (F.unix_micros("recorded_ts") >= billed_at).alias("late")).distinct()
    months = once.groupBy(*USAGE_KEYS).agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("quantity"))), F.lit(0)).cast("decimal(28,4)").alias("billed_quantity"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(28,4)").alias("quantity"), F.max("late").alias("late"))
    return months.where("late").drop("late")


def adjust_late_usage(months: DataFrame, ledger: DataFrame, tiers: DataFrame) -> DataFrame:
    """What late usage changes in each month's charge: late units may reprice the whole month.

    Both quantities are charged whole at the tier they reach, at 0 under the
    first. Amounts are null where no ladder, or more than one, prices the component.
    """
    def charge(quantity: str) -> Column:
        price = F.coalesce(_reached(quantity)["unit_price"], F.lit(0).cast(PRICE))
        return F.when(F.col("products") == 1, F.col(quantity) * price).cast(AMOUNT)

    charged = _with_ladders(months, ledger, tiers).withColumn("billed_amount", charge("billed_quantity")).withColumn(
        "amount", charge("quantity"))
    return charged.select(*USAGE_KEYS, "billed_quantity", "quantity", "billed_amount", "amount",
                          (F.col("amount") - F.col("billed_amount")).cast(AMOUNT).alias("adjustment"))
