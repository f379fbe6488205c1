"""Jobs of the provisioning chain: from won requests to tiers, price points and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.operators import intake
from dealmeter.operators.progress import STEPS
from dealmeter.plans.context import Provisioning
from dealmeter.session import new_run_dir
from dealmeter.sources.tables import Tables


def volume_tier_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-price tiers each newly won, usage-billed opportunity should get, per mapped product name."""
    p = Provisioning.from_dir(spark, data_dir)
    return p.tiers.select(
        "opportunity_id", "product_name", "component_id", "tier_no", "starting_quantity",
        "ending_quantity", "unit_price", "schedule_id", "rate_id")


def won_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that newly reach the won stage for New Logo deals, one row per transition."""
    return intake.detect_won(Tables(spark, data_dir).opportunity_change)


def requested_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opportunity record of each distinct requested id."""
    p = Provisioning.from_dir(spark, data_dir)
    return p.found.select("opportunity_id", "account_id", "primary_quote_id")


def usage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requested opportunities are usage-billed, with their count of marked lines."""
    p = Provisioning.from_dir(spark, data_dir)
    return intake.gate_usage(p.found, p.t.crm_product)


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each won request cannot be provisioned, first failing reason only."""
    return Provisioning.from_dir(spark, data_dir).rejects


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per reason; every reason appears, with 0 when none."""
    rejects = Provisioning.from_dir(spark, data_dir).rejects
    reasons = spark.createDataFrame([(r,) for r in intake.REJECT_REASONS], "reason string")
    counts = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))
    return (reasons.join(counts, "reason", "left")
            .select("reason", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))


def provisioning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities reaching each step from won transitions to priced opportunities.

    Transitions are counted per opportunity, so the change feed is read once
    for both the transitions and the requests.
    """
    t = Tables(spark, data_dir)
    wins = intake.detect_won(t.opportunity_change).groupBy("opportunity_id").agg(F.count("*").alias("transitions"))
    # Written once, so that the feed is not read again for the requests.
    path = f"{new_run_dir(spark, 'provisioning_funnel')}/wins"
    wins.write.parquet(path)
    wins = spark.read.schema(wins.schema).parquet(path)
    progress = Provisioning(t, wins).progress
    feed = wins.agg(F.coalesce(F.sum("transitions"), F.lit(0)).alias("transitions"), F.count("*").alias("requests"))
    steps = progress.agg(*[F.count_if(step).alias(step) for step in STEPS])
    return feed.unpivot([], feed.columns, "step", "opportunities").unionByName(
        steps.unpivot([], steps.columns, "step", "opportunities"))


def quote_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each opportunity's primary quote and that quote's primary contact email."""
    t = Tables(spark, data_dir)
    return intake.resolve_contacts(t.opportunity, t.sales_quote)


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order used for pricing each opportunity: the smallest order of its primary quote."""
    t = Tables(spark, data_dir)
    opp = t.opportunity.where(F.col("primary_quote_id").isNotNull())
    return intake.first_order(opp, t.sales_order).drop("items")


def chosen_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each opportunity's chosen order expanded into its lines."""
    t = Tables(spark, data_dir)
    opp = t.opportunity.where(F.col("primary_quote_id").isNotNull())
    return intake.chosen_order_lines(intake.first_order(opp, t.sales_order))


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price point per priced product group of a won usage opportunity."""
    return Provisioning.from_dir(spark, data_dir).price_points


def customer_create_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """One create-customer command per new billing account among priced won opportunities."""
    return Provisioning.from_dir(spark, data_dir).customer_commands
