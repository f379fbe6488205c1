"""Billing customers: emails, profiles, matches and create commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACEHOLDER_EMAIL = "noemail@example.com"

# Fill values for missing profile fields (only nulls are replaced).
PROFILE_DEFAULTS = {
    "street": "123 No St.",
    "city": "NoTown",
    "state": "NS",
    "zip": "55555",
    "country": "US",
    "phone": "555-555-5555",
}

# Constants of the create-customer command.
COMMAND_FIRST_NAME = "Accounts"
COMMAND_LAST_NAME = "Payable"
COMMAND_LOCALE = "en-US"
COMMAND_COUNTRY = "US"


def opportunity_accounts(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opportunities whose account_id matches an account, with the account's fields."""
    a = accounts.select("account_id", "account_name", F.col("email").alias("account_email"),
                        "street", "city", "state", "postal_code", "country", "phone")
    return opportunities.select("opportunity_id", "account_id", "primary_quote_id").join(a, "account_id", "inner")


def resolve_email(opp_accounts: DataFrame, quotes: DataFrame, placeholder: str = PLACEHOLDER_EMAIL) -> DataFrame:
    """Adds email and email_source: the account's, else the primary quote contact's, else a placeholder.

    Only null falls through; an empty string is kept.
    """
    q = quotes.select(F.col("quote_id").alias("primary_quote_id"),
                      F.col("primary_contact.email").alias("contact_email"))
    joined = opp_accounts.join(q, "primary_quote_id", "left")
    return (joined
            .withColumn("email", F.coalesce("account_email", "contact_email", F.lit(placeholder)))
            .withColumn("email_source",
                        F.when(F.col("account_email").isNotNull(), F.lit("account"))
                        .when(F.col("contact_email").isNotNull(), F.lit("contact"))
                        .otherwise(F.lit("placeholder"))))


def billing_emails(opportunities: DataFrame, accounts: DataFrame, quotes: DataFrame,
                   placeholder: str = PLACEHOLDER_EMAIL) -> DataFrame:
    """Billing email of each opportunity's account and which source applied."""
    return (resolve_email(opportunity_accounts(opportunities, accounts), quotes, placeholder)
            .select("opportunity_id", "account_id", "email", F.col("email_source").alias("source")))


def customer_profiles(opportunities: DataFrame, accounts: DataFrame, quotes: DataFrame,
                      placeholder: str = PLACEHOLDER_EMAIL, defaults: dict | None = None) -> DataFrame:
    """Billing customer profile of each opportunity's account, nulls filled with defaults."""
    d = dict(PROFILE_DEFAULTS, **(defaults or {}))
    e = resolve_email(opportunity_accounts(opportunities, accounts), quotes, placeholder)
    return e.select(
        "opportunity_id",
        F.col("account_id").alias("reference"),
        F.col("account_name").alias("organization"),
        "email",
        F.coalesce("street", F.lit(d["street"])).alias("street"),
        F.coalesce("city", F.lit(d["city"])).alias("city"),
        F.coalesce("state", F.lit(d["state"])).alias("state"),
        F.coalesce("postal_code", F.lit(d["zip"])).alias("zip"),
        F.coalesce("country", F.lit(d["country"])).alias("country"),
        F.coalesce("phone", F.lit(d["phone"])).alias("phone"),
    )


def match_customers(accounts: DataFrame, billing_customers: DataFrame) -> DataFrame:
    """Per account: the smallest billing customer id with exactly its reference, is_new, and matches.

    Billing customers are reduced per reference before the join, so an
    account never fans out.
    """
    per_ref = (billing_customers.where(F.col("reference").isNotNull())
               .groupBy("reference")
               .agg(F.min("billing_customer_id").alias("billing_customer_id"),
                    F.count(F.lit(1)).alias("matches")))
    return (accounts.select("account_id")
            .join(per_ref, F.col("account_id") == F.col("reference"), "left")
            .select("account_id", "billing_customer_id",
                    F.col("billing_customer_id").isNull().alias("is_new"),
                    F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches")))


def new_customer_deals(priced: DataFrame, billing_customers: DataFrame) -> DataFrame:
    """Per account without a billing customer of exactly its id: its smallest priced opportunity.

    Deals are reduced to one per account before anything is joined, so a
    reseller with many deals costs no more than any other account.
    """
    first = priced.groupBy("account_id").agg(F.min("opportunity_id").alias("opportunity_id"))
    known = billing_customers.select(F.col("reference").alias("account_id"))
    return first.join(known, "account_id", "left_anti")


def customer_commands(priced: DataFrame, profiles: DataFrame, matches: DataFrame, country: str | None = COMMAND_COUNTRY) -> DataFrame:
    """One create-customer command per new account, from its smallest priced opportunity.

    ``priced`` has opportunity_id and account_id; ``profiles`` is keyed by
    opportunity_id. The smallest id per account is a partial aggregate, so a
    reseller with many deals stays cheap. ``country=None`` keeps the profile's.
    """
    new_accounts = matches.where(F.col("is_new")).select("account_id")
    first = (priced.join(new_accounts, "account_id", "left_semi")
             .groupBy("account_id").agg(F.min("opportunity_id").alias("opportunity_id")))
    return create_commands(first.join(profiles, "opportunity_id", "inner"), country)


def create_commands(profiles: DataFrame, country: str | None = COMMAND_COUNTRY) -> DataFrame:
    """The create-customer command of each profile; ``country=None`` keeps the profile's own."""
    return profiles.select(
        "reference", "opportunity_id", "organization", "email", "street", "city", "state", "zip",
        (F.lit(country) if country is not None else F.col("country")).alias("country"),
        "phone",
        F.lit(COMMAND_FIRST_NAME).alias("first_name"),
        F.lit(COMMAND_LAST_NAME).alias("last_name"),
        F.lit(COMMAND_LOCALE).alias("locale"),
    )


def reference_mismatch(billing_customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Billing customers whose reference matches no account exactly but does after trimming and lower-casing."""
    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    bc = billing_customers.where(F.col("reference").isNotNull()).select("billing_customer_id", "reference")
    acc = accounts.select("account_id")
    unmatched = bc.join(acc, bc["reference"] == acc["account_id"], "left_anti")
    keyed = acc.select("account_id", norm(F.col("account_id")).alias("norm_key"))
    return (unmatched.withColumn("norm_key", norm(F.col("reference")))
            .join(keyed, "norm_key", "inner")
            .select("billing_customer_id", "reference", "account_id"))


def customer_updates(accounts: DataFrame, billing_customers: DataFrame) -> DataFrame:
    """What each account's billing customer lacks of the account's name and email; null where nothing changes.

    The account's customer is the one with the smallest id of exactly its
    reference. A null or empty value in the CRM is unknown and overwrites nothing.
    """
    present = F.struct("billing_customer_id", "organization", "email")
    first = (billing_customers.where(F.col("reference").isNotNull())
             .groupBy("reference").agg(F.min_by(present, "billing_customer_id").alias("c")))

    def new(value: str, old: str) -> F.Column:
        return F.when((F.col(value) != "") & ~F.col(value).eqNullSafe(F.col(old)), F.col(value))

    changed = accounts.select(F.col("account_id").alias("reference"), "account_name", "email").join(first, "reference").select(
        "c.billing_customer_id", "reference", new("account_name", "c.organization").alias("organization"),
        new("email", "c.email").alias("email"))
    return changed.where(F.col("organization").isNotNull() | F.col("email").isNotNull())
