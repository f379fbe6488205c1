"""Data-quality and operations reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealmeter.operators import intake
from dealmeter.operators import quality as q
from dealmeter.plans.context import Provisioning
from dealmeter.sources.envelopes import parse_requests
from dealmeter.sources.tables import Tables


def envelope_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted envelopes per category: invalid, unknown, repeat, first."""
    t = Tables(spark, data_dir)
    return q.envelope_categories(parse_requests(t.request_envelope), t.opportunity)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reference to a parent record finds nothing, per check."""
    return q.orphan_counts(spark, Tables(spark, data_dir))


def shared_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing components carried by more than one product name."""
    return q.shared_components(Tables(spark, data_dir).crm_product)


def multi_order_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with more than one order and the items pricing ignores."""
    return q.multi_order_quotes(Tables(spark, data_dir).sales_order)


def duplicate_provisioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunities provisioned more than once according to the ledger."""
    return q.duplicate_provisioning(Tables(spark, data_dir).subscription_ledger)


def account_provisioning_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: won requests, ledger subscriptions and their association state."""
    p = Provisioning.from_dir(spark, data_dir)
    return q.account_status(p.found.select("opportunity_id", "account_id"), p.t.subscription_ledger)


def won_order_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each won opportunity's first win to its first order, to size the wait for orders."""
    t = Tables(spark, data_dir)
    return q.won_order_latency(intake.detect_won(t.opportunity_change), t.opportunity, t.sales_order)
