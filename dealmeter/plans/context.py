"""The shared provisioning chain, built once per job and reused by its steps.

Requests come from won transitions (and, for the provisioning plan, from
posted envelopes). Each step of the chain is a lazy DataFrame; Catalyst
plans and prunes whatever a job actually uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.operators import customers as cust
from dealmeter.operators import intake, pricing
from dealmeter.operators.progress import reject_reason, request_progress, usage_progress
from dealmeter.session import new_run_dir
from dealmeter.sources.tables import Tables, written


class Provisioning:
    """Lazy frames of the provisioning chain for one set of requests."""

    def __init__(self, tables: Tables, requests: DataFrame | None = None, rate_card: DataFrame | None = None,
                 usage_only: bool = True):
        self.t = tables
        self._requests = requests
        self._rate_card = rate_card
        self.usage_only = usage_only

    def with_written_rate_card(self, path: str) -> "Provisioning":
        """Write the rate card once and return a chain that reads it back.

        Jobs with several outputs (commands, price points, rejects) then share
        one computation of the widest join instead of repeating it, and the
        lineage of later steps starts at the written table.
        """
        self.rate_card.write.mode("errorifexists").parquet(path)
        card = self.t.spark.read.parquet(path)
        return Provisioning(self.t, self._requests, card, self.usage_only)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Provisioning":
        """The chain over the won requests of the tables under ``data_dir``."""
        return cls(Tables(spark, data_dir))

    @cached_property
    def requests(self) -> DataFrame:
        """Distinct requested opportunity ids."""
        if self._requests is not None:
            return self._requests.select("opportunity_id").distinct()
        return intake.won_requests(self.t.opportunity_change)

    @cached_property
    def found(self) -> DataFrame:
        """Requests whose opportunity exists, with account, quote and lines."""
        return intake.lookup_opportunities(self.requests, self.t.opportunity,
                                           ("account_id", "primary_quote_id", "line_items"))

    @cached_property
    def gated(self) -> DataFrame:
        """Found requests that pass the usage gate (all of them unless ``usage_only``)."""
        if not self.usage_only:
            return self.found.drop("line_items")
        return intake.usage_requests(self.found, self.t.crm_product, keep=("account_id", "primary_quote_id"))

    @cached_property
    def quoted(self) -> DataFrame:
        """Gated requests whose primary quote exists."""
        return intake.filter_by_keys(self.gated, self.t.sales_quote, "primary_quote_id", "quote_id")

    @cached_property
    def first_orders(self) -> DataFrame:
        """Quoted requests with their chosen order and account_id."""
        return intake.first_order(self.quoted, self.t.sales_order, keep=("account_id",))

    @cached_property
    def rate_card(self) -> DataFrame:
        """Complete rate card of each request's chosen order, under the opportunity's account."""
        if self._rate_card is not None:
            return self._rate_card
        lines = intake.chosen_order_lines(self.first_orders, keep=("account_id",))
        return pricing.rate_card(lines, self.t.consumption_rate, self.t.crm_product, self.t.crm_account)

    @cached_property
    def priced(self) -> DataFrame:
        """Priced requests: opportunity_id, account_id."""
        return self.rate_card.select("opportunity_id", "account_id").distinct()

    @cached_property
    def tiers(self) -> DataFrame:
        """Tiers of the mapped product names, per (opportunity_id, product_name)."""
        mapped = pricing.map_components(self.rate_card, self.t.crm_product)
        return pricing.build_tiers(mapped, ("opportunity_id", "product_name"))

    @cached_property
    def price_points(self) -> DataFrame:
        """One price point per (opportunity, mapped product name)."""
        return pricing.price_points(self.tiers, "opportunity_id")

    @cached_property
    def progress(self) -> DataFrame:
        """How far each request gets: one row per request with a boolean per step.

        The requests with their primary quotes are written first, which reads
        the change feed once and tells how large they are.
        """
        gated, wanted = written(usage_progress(self.requests, self.t.opportunity, self.t.crm_product),
                                new_run_dir(self.t.spark, "requests"))
        return request_progress(gated, wanted, self.t.crm_product, self.t.sales_quote,
                                self.t.sales_order, self.t.crm_account, self.t.consumption_rate)

    @cached_property
    def rejects(self) -> DataFrame:
        """Why each request cannot be provisioned: first failing reason, product_name null."""
        return (self.progress.select("opportunity_id", F.lit(None).cast("string").alias("product_name"),
                                     reject_reason().alias("reason"))
                .where(F.col("reason").isNotNull()))

    # Customers

    @cached_property
    def customer_matches(self) -> DataFrame:
        """Billing-customer matches of the accounts of requested opportunities only.

        They are the priced ones where the rate card is written; else the found
        ones, a superset that does not evaluate the pricing chain again.
        """
        asked = self.found if self._rate_card is None else self.priced
        return cust.match_customers(intake.filter_by_keys(self.t.crm_account, asked, "account_id"),
                                    self.t.billing_customer)

    @cached_property
    def customer_commands(self) -> DataFrame:
        """Create-customer commands of new accounts among priced opportunities; evaluates the pricing chain once."""
        deals = cust.new_customer_deals(self.priced, self.t.billing_customer)
        quotes = self.t.opportunity.select("opportunity_id", "primary_quote_id")
        return cust.create_commands(cust.customer_profiles(
            deals.join(quotes, "opportunity_id"), self.t.crm_account, self.t.sales_quote))
