"""Data checks that size and explain the flow's silent drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import is_pending_flag

ENVELOPE_CATEGORIES = ("invalid", "unknown", "repeat", "first")


def envelope_categories(requests: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Decoded envelopes per category: invalid, unknown (id matches no opportunity), repeat or first.

    Envelopes are counted per id before the join, so each is decoded once and
    an opportunity posted very many times is one row there.
    """
    per_id = requests.groupBy("opportunity_id", F.col("error").isNotNull().alias("bad")).agg(F.count(F.lit(1)).alias("n"))
    known = opportunities.select("opportunity_id").withColumn("known", F.lit(True))
    good, known_id = ~F.col("bad"), F.coalesce("known", F.lit(False))
    counts = {"invalid": F.when(F.col("bad"), F.col("n")), "unknown": F.when(good & ~known_id, F.col("n")),
              "repeat": F.when(good & known_id, F.col("n") - 1), "first": F.when(good & known_id, F.lit(1))}
    totals = per_id.join(known, "opportunity_id", "left").agg(
        *[F.coalesce(F.sum(counts[c]), F.lit(0)).cast("bigint").alias(c) for c in ENVELOPE_CATEGORIES])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).alias("envelopes")) for c in ENVELOPE_CATEGORIES])))


def shared_components(products: DataFrame) -> DataFrame:
    """Components carried by two or more distinct product names, with their product rows."""
    return (products.where(F.col("component_id").isNotNull())
            .groupBy("component_id")
            .agg(F.count_distinct("product_name").cast("bigint").alias("names"),
                 F.count(F.lit(1)).cast("bigint").alias("products"))
            .where(F.col("names") >= 2))


def multi_order_quotes(orders: DataFrame) -> DataFrame:
    """Quotes with two or more orders: the chosen (smallest) order and the items of the others."""
    o = orders.where(F.col("quote_id").isNotNull()).select(
        "quote_id", "order_id", F.coalesce(F.size("items"), F.lit(0)).alias("n_items"))
    o = o.withColumn("n_items", F.when(F.col("n_items") < 0, F.lit(0)).otherwise(F.col("n_items")))
    agg = o.groupBy("quote_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_id").alias("chosen_order_id"),
        F.sum("n_items").alias("all_items"),
        F.min_by("n_items", "order_id").alias("chosen_items"))
    return (agg.where(F.col("orders") >= 2)
            .select("quote_id", F.col("orders").cast("bigint").alias("orders"), "chosen_order_id",
                    (F.col("all_items") - F.col("chosen_items")).cast("bigint").alias("ignored_items")))


def duplicate_provisioning(ledger: DataFrame) -> DataFrame:
    """Opportunities the ledger shows with two or more distinct subscription ids."""
    subs = (ledger.where(F.col("opportunity_id").isNotNull())
            .select("opportunity_id", "subscription_id").distinct())
    n = F.col("subscription_id").try_cast("decimal(38,0)")
    return (subs.groupBy("opportunity_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("subscriptions"),
                 F.min(F.struct(n.alias("n"), F.col("subscription_id").alias("s")))["s"].alias("min_subscription_id"),
                 F.max(F.struct(n.alias("n"), F.col("subscription_id").alias("s")))["s"].alias("max_subscription_id"))
            .where(F.col("subscriptions") >= 2))


def account_status(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per account: won requests, ledger subscriptions and their association state.

    ``requests`` has opportunity_id and account_id. Ledger rows are counted
    once per subscription_id (copies share it).
    """
    req = (requests.where(F.col("account_id").isNotNull())
           .groupBy("account_id").agg(F.count_distinct("opportunity_id").alias("requests")))
    subs = ledger.dropDuplicates(["subscription_id"])
    flag = F.lower("assoc_complete")
    led = (subs.groupBy(F.col("reference").alias("account_id"))
           .agg(F.count(F.lit(1)).alias("subscriptions"),
                F.count(F.when(is_pending_flag("assoc_complete"), 1)).alias("pending"),
                F.count(F.when(flag == F.lit("true"), 1)).alias("complete")))
    j = req.join(led, "account_id", "full_outer")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("account_id", z("requests").alias("requests"), z("subscriptions").alias("subscriptions"),
                    z("pending").alias("pending"), z("complete").alias("complete"),
                    (z("subscriptions") - z("pending") - z("complete")).alias("other"))


ORPHAN_CHECKS = ("opportunity_account", "opportunity_quote", "line_product", "order_quote",
                 "item_product", "rate_item", "contract_customer")


def orphan_counts(spark: SparkSession, t) -> DataFrame:
    """Rows or elements whose non-null reference to a parent finds nothing, per check.

    References are counted per value before the join, so a frequent one is one row there.
    """
    def orphans(child: DataFrame, col: str, parent: DataFrame, pcol: str, name: str) -> DataFrame:
        c = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        p = parent.select(F.col(pcol).alias("_k"))
        return c.join(p, "_k", "left_anti").select(F.lit(name).alias("check_name"), "n")

    lines = t.opportunity.select(F.explode("line_items").alias("l")).select(F.col("l.product_id").alias("product_id"))
    items = t.sales_order.select(F.inline("items")).select("order_item_id", "product_id")
    parts = [
        orphans(t.opportunity, "account_id", t.crm_account, "account_id", "opportunity_account"),
        orphans(t.opportunity, "primary_quote_id", t.sales_quote, "quote_id", "opportunity_quote"),
        orphans(lines, "product_id", t.crm_product, "product_id", "line_product"),
        orphans(t.sales_order, "quote_id", t.sales_quote, "quote_id", "order_quote"),
        orphans(items, "product_id", t.crm_product, "product_id", "item_product"),
        orphans(t.consumption_rate, "order_item_id", items, "order_item_id", "rate_item"),
        orphans(t.core_contract, "customer_id", t.core_customer, "customer_id", "contract_customer"),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("check_name").agg(F.sum("n").alias("orphans"))
    checks = spark.createDataFrame([(c,) for c in ORPHAN_CHECKS], "check_name string")
    return checks.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))


def won_order_latency(transitions: DataFrame, opportunities: DataFrame, orders: DataFrame) -> DataFrame:
    """Per won opportunity: first win, first order of its primary quote, and the seconds between.

    ``transitions`` are winning changes (change_ts, opportunity_id). The
    order time is the earliest ``created_ts`` among the orders of the
    opportunity's primary quote; without one, the order columns are null.
    A negative latency means the order existed before the win.
    """
    wins = transitions.groupBy("opportunity_id").agg(F.min("change_ts").alias("first_won_ts"))
    first = (orders.where(F.col("quote_id").isNotNull())
             .groupBy("quote_id").agg(F.min("created_ts").alias("first_order_ts")))
    opp = opportunities.select("opportunity_id", F.col("primary_quote_id").alias("quote_id"))
    j = wins.join(opp, "opportunity_id", "left").join(first, "quote_id", "left")
    latency = F.floor((F.unix_micros("first_order_ts") - F.unix_micros("first_won_ts")) / F.lit(1_000_000))
    return j.select("opportunity_id", "first_won_ts", "first_order_ts", latency.cast("bigint").alias("latency_seconds"))
