"""From the CRM change feed to provisioning requests and their parent records.

Covers won-transition detection, the opportunity lookup, the usage gate,
quote contacts, the choice of the order used for pricing, and the reasons a
request is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.functions.predicates import (
    NEW_LOGO,
    USAGE_MARKER,
    WON_STAGE,
    has_usage_marker,
    is_winning_change,
)

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("no_opportunity", "no_quote", "no_order", "no_account", "no_rates")



def detect_won(changes: DataFrame, stage: str = WON_STAGE, opportunity_type: str = NEW_LOGO) -> DataFrame:
    """One row per distinct change_id that newly reaches the won stage for the given type.

    Redelivered copies are identical rows sharing a change_id, so a plain
    ``distinct`` of the selected columns keeps one of each; it runs as a hash
    aggregate with map-side combining. The filter runs first, so only
    winning rows are shuffled, spread by change_id even when one
    opportunity dominates the feed.
    """
    return (changes
            .where(is_winning_change(stage, opportunity_type))
            .select("change_id", "change_ts", "opportunity_id")
            .distinct())


def won_requests(changes: DataFrame, stage: str = WON_STAGE, opportunity_type: str = NEW_LOGO) -> DataFrame:
    """Distinct opportunity ids of winning transitions (partial aggregation collapses hot ids map-side)."""
    return (changes
            .where(is_winning_change(stage, opportunity_type))
            .select("opportunity_id")
            .distinct())


def filter_by_keys(table: DataFrame, keys: DataFrame, on: str, key: str | None = None) -> DataFrame:
    """Rows of ``table`` whose ``on`` value is among ``keys[key]``.

    A semi join: repeated keys do not repeat rows and null keys match
    nothing. The key list never travels through the driver.
    """
    k = keys.select(F.col(key or on).alias(on))
    return table.join(k, on, "left_semi")


def lookup_opportunities(requests: DataFrame, opportunities: DataFrame, columns=("account_id", "primary_quote_id")) -> DataFrame:
    """The opportunity record of each requested id; unknown ids give no row."""
    opp = opportunities.select("opportunity_id", *columns)
    return requests.select("opportunity_id").join(opp, "opportunity_id", "inner")


def usage_lines(opportunities: DataFrame, products: DataFrame, marker: str = USAGE_MARKER) -> DataFrame:
    """Line elements of each opportunity whose product code carries the marker (case-sensitive).

    The catalogue is a lookup table (broadcast when its stored size is under
    the bound, see ``Tables``), so a product that sits on a large share of
    all lines does not skew the join.
    """
    lines = (opportunities
             .select("opportunity_id", F.explode("line_items").alias("line"))
             .select("opportunity_id", F.col("line.product_id").alias("product_id")))
    cash = products.where(has_usage_marker("product_code", marker)).select("product_id")
    return lines.join(cash, "product_id", "inner")


def gate_usage(opportunities: DataFrame, products: DataFrame, marker: str = USAGE_MARKER) -> DataFrame:
    """Per opportunity: passes (any line product code contains the marker) and cash_lines (matching elements)."""
    counts = usage_lines(opportunities, products, marker).groupBy("opportunity_id").agg(F.count(F.lit(1)).alias("cash_lines"))
    return (opportunities.select("opportunity_id")
            .join(counts, "opportunity_id", "left")
            .select("opportunity_id",
                    F.coalesce(F.col("cash_lines") > 0, F.lit(False)).alias("passes"),
                    F.coalesce(F.col("cash_lines"), F.lit(0)).cast("bigint").alias("cash_lines")))


def usage_requests(opportunities: DataFrame, products: DataFrame, marker: str = USAGE_MARKER,
                   keep=("account_id", "primary_quote_id")) -> DataFrame:
    """Keep the opportunities that pass the usage gate, with the ``keep`` columns.

    One pass: each opportunity's lines are exploded together with the kept
    columns, matched to marked products, and grouped back per opportunity,
    so the opportunity rows are read once rather than semi-joined to
    themselves.
    """
    cash = products.where(has_usage_marker("product_code", marker)).select(
        "product_id", F.lit(1).alias("_cash"))
    lines = opportunities.select("opportunity_id", *keep, F.explode("line_items").alias("line"))
    matched = lines.select("opportunity_id", *keep, F.col("line.product_id").alias("product_id")).join(
        cash, "product_id", "inner")
    return matched.groupBy("opportunity_id", *keep).agg(F.count(F.lit(1)).alias("cash_lines")).drop("cash_lines")


def resolve_contacts(opportunities: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each opportunity's primary quote and that quote's primary contact.

    Opportunities whose primary_quote_id matches no quote give no row; a quote
    without a contact record gives null contact columns.
    """
    q = quotes.select(F.col("quote_id"),
                      F.col("primary_contact.contact_id").alias("contact_id"),
                      F.col("primary_contact.email").alias("contact_email"))
    return (opportunities.select("opportunity_id", F.col("primary_quote_id").alias("quote_id"))
            .join(q, "quote_id", "inner")
            .select("opportunity_id", "quote_id", "contact_id", "contact_email"))


def first_order(opportunities: DataFrame, orders: DataFrame, keep=()) -> DataFrame:
    """The one order used for pricing each opportunity: the smallest order of its primary quote, with its items.

    Only orders of the given opportunities' quotes are grouped, and their
    items are carried along unexploded, so the orders are read once. ``keep``
    names opportunity columns carried along.
    """
    wanted = opportunities.select("opportunity_id", *keep, F.col("primary_quote_id").alias("quote_id"))
    return (wanted.join(orders.select("quote_id", "order_id", "items"), "quote_id", "inner")
            .groupBy("opportunity_id", *keep)
            .agg(F.min("order_id").alias("order_id"), F.count(F.lit(1)).cast("bigint").alias("order_count"),
                 F.min_by("items", "order_id").alias("items")))


def order_items(orders: DataFrame) -> DataFrame:
    """One row per element of each order's items list; empty or null lists give none."""
    return (orders.select("order_id", "account_id", F.inline("items"))
            .select("order_id", "account_id", "order_item_id", "product_id", "quantity"))


def chosen_order_lines(first_orders: DataFrame, keep=()) -> DataFrame:
    """Expand each opportunity's chosen order into its lines (``keep``: columns carried along)."""
    return (first_orders.select("opportunity_id", *keep, "order_id", F.inline("items"))
            .select("opportunity_id", *keep, "order_id", "order_item_id", "product_id", "quantity"))
