"""Order-level pricing jobs: rate cards, tiers, groups and price-point texts of every order.

These run over all orders, not only won requests, so pricing can be checked
and prepared before deals close. The key of every group is the order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.text import price_point_label
from dealmeter.operators import intake, pricing
from dealmeter.sources.tables import Tables

ORDER_KEYS = ("order_id", "product_name")


def order_rate_card(t: Tables) -> DataFrame:
    """Complete rate card of every order, under the order's own account."""
    lines = intake.order_items(t.sales_order)
    return pricing.rate_card(lines, t.consumption_rate, t.crm_product, t.crm_account)


def order_tiers(t: Tables, mapped_only: bool = False) -> DataFrame:
    """Tiers of every order's rate card, optionally only for mapped product names."""
    card = order_rate_card(t)
    if mapped_only:
        card = pricing.map_components(card, t.crm_product)
    return pricing.build_tiers(card, ORDER_KEYS)


def scheduled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line joined to its rates; lines without rates keep one row of nulls."""
    t = Tables(spark, data_dir)
    lines = intake.order_items(t.sales_order).select("order_id", "order_item_id", "product_id")
    return (pricing.join_rates(lines, t.consumption_rate, "left")
            .select("order_id", "order_item_id", "product_id", "schedule_id", "rate_id",
                    "rate_name", "lower_bound", "unit_price"))


def complete_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate card of every order, rows with a missing required value dropped."""
    return order_rate_card(Tables(spark, data_dir)).select(
        "order_id", "order_item_id", "product_id", "product_name", "schedule_id", "rate_id",
        "rate_name", "lower_bound", "unit_price", "account_id", "account_name")


def component_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced (order_id, product_name) mapped to its billing component by exact name."""
    t = Tables(spark, data_dir)
    rated = (intake.order_items(t.sales_order)
             .join(t.consumption_rate.select("order_item_id"), "order_item_id", "left_semi"))
    named = pricing.join_products(rated, t.crm_product, "inner").select("order_id", "product_name").distinct()
    cmap = pricing.component_map(t.crm_product)
    return named.join(cmap, "product_name", "inner").select("order_id", "product_name", "component_id")


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct priced product names of each order, with rate rows and distinct schedules."""
    g = pricing.product_groups(order_rate_card(Tables(spark, data_dir)), ("order_id",))
    return g.select("order_id", "product_name", F.col("rates").cast("bigint").alias("rates"),
                    F.col("schedules").cast("bigint").alias("schedules"))


def volume_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier ladder of every order and product name."""
    return order_tiers(Tables(spark, data_dir)).select(
        "order_id", "product_name", "tier_no", "starting_quantity", "ending_quantity", "unit_price", "rate_id")


def price_point_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier texts each price point sends, for mapped names, under the volume scheme."""
    tiers = pricing.tier_texts(order_tiers(Tables(spark, data_dir), mapped_only=True))
    return tiers.select("order_id", "product_name", "tier_no", "starting_text", "ending_text",
                        "price_text", "pricing_scheme")


def price_point_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic display name of each (order_id, product_name)."""
    t = Tables(spark, data_dir)
    items = intake.order_items(t.sales_order)
    named = pricing.join_products(items, t.crm_product, "inner")
    with_account = named.join(t.crm_account.select("account_id", "account_name"), "account_id", "inner")
    groups = with_account.groupBy("order_id", "product_name").agg(F.min("account_name").alias("account_name"))
    return groups.select("order_id", "product_name",
                         price_point_label("account_name", "order_id", "product_name").alias("name"))


def invalid_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups with several schedules under one name or a tier ending before it starts."""
    s = pricing.ladder_summary(order_tiers(Tables(spark, data_dir)), ORDER_KEYS)
    return (s.where(~F.col("valid"))
            .select("order_id", "product_name", F.col("schedules").cast("bigint").alias("schedules"),
                    F.col("bad_tiers").cast("bigint").alias("bad_tiers")))


def unmapped_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced product names without a billing component, with orders and rate rows affected."""
    t = Tables(spark, data_dir)
    card = order_rate_card(t)
    mapped = pricing.component_map(t.crm_product).select("product_name")
    unmapped = card.join(mapped, "product_name", "left_anti")
    return (unmapped.groupBy("product_name")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rates"))
            .select("product_name", F.col("orders").cast("bigint").alias("orders"),
                    F.col("rates").cast("bigint").alias("rates")))


def ladder_price_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ladders where a higher tier charges more per unit than the tier below it."""
    return pricing.price_inversions(order_tiers(Tables(spark, data_dir)), ORDER_KEYS)
