"""Customer jobs: billing emails, profiles, matches and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealmeter.operators import customers as cust
from dealmeter.sources.tables import Tables


def billing_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing email of each opportunity's account: account, else quote contact, else placeholder."""
    t = Tables(spark, data_dir)
    return cust.billing_emails(t.opportunity, t.crm_account, t.sales_quote)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing customer profile of each opportunity's account, defaults for missing fields."""
    t = Tables(spark, data_dir)
    return cust.customer_profiles(t.opportunity, t.crm_account, t.sales_quote)


def customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each account's billing customer exists, by exact reference."""
    t = Tables(spark, data_dir)
    return cust.match_customers(t.crm_account, t.billing_customer)


def customer_reference_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing customers whose reference matches an account only after trimming and lower-casing."""
    t = Tables(spark, data_dir)
    return cust.reference_mismatch(t.billing_customer, t.crm_account)


def customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and emails to send so that existing billing customers match their CRM accounts."""
    t = Tables(spark, data_dir)
    return cust.customer_updates(t.crm_account, t.billing_customer)
