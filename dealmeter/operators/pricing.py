"""Rate cards, volume-price tiers and price points.

A rate card row is one consumption rate of one order line, with the line's
product name and the account name. Rows are grouped by product *name*
(several lines or products under one name form one ladder), always together
with the order or opportunity key so that two deals never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmeter.functions.text import decimal_text, price_point_label
from dealmeter.schemas import BOUND, PRICE

REQUIRED_RATE_CARD_COLUMNS = (
    "order_item_id", "product_id", "schedule_id", "rate_name", "lower_bound",
    "unit_price", "account_id", "account_name", "product_name",
)
RATE_COLUMNS = ("schedule_id", "rate_id", "rate_name", "lower_bound", "unit_price")



def join_rates(lines: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Each line to zero or more consumption rates by order_item_id."""
    r = rates.select("order_item_id", *RATE_COLUMNS)
    return lines.join(r, "order_item_id", how)


def join_products(rows: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Name each row's product (the catalogue is a size-checked lookup table)."""
    p = products.select("product_id", "product_name")
    return rows.join(p, "product_id", how)


def attach_account(rows: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Copy the account name onto every row by account_id.

    Accounts are broadcast while their stored size stays under the bound,
    otherwise joined by shuffle; a reseller owning many deals is then a
    skewed key that adaptive execution splits.
    """
    a = accounts.select("account_id", "account_name")
    return rows.join(a, "account_id", how)


def drop_incomplete(wide: DataFrame, required=REQUIRED_RATE_CARD_COLUMNS) -> DataFrame:
    """Drop a row when any required column is null.

    Written as ``isNotNull`` filters rather than ``dropna`` so the optimizer
    turns the preceding outer joins into inner joins and pushes the filters
    into the scans.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return wide.where(cond)


def rate_card(lines: DataFrame, rates: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    """Complete rate card of the given lines.

    ``lines`` carries its keys plus order_item_id, product_id and account_id.
    The joins are written as outer joins followed by the null drop, which is
    the rule; Catalyst plans them as inner joins.
    """
    wide = attach_account(join_products(join_rates(lines, rates), products), accounts)
    return drop_incomplete(wide)


def component_map(products: DataFrame) -> DataFrame:
    """Distinct (product_name, component_id) of catalogue rows with a component."""
    return (products.where(F.col("component_id").isNotNull())
            .select("product_name", "component_id").distinct())


def map_components(card: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose product name is mapped exactly; adds component_id.

    Unmapped names are skipped. Two names sharing one component stay apart.
    """
    return card.join(component_map(products), "product_name", "inner")


def build_tiers(card: DataFrame, keys=("order_id", "product_name")) -> DataFrame:
    """Volume tiers of each pricing group.

    Within each group rows are ordered by lower_bound, then rate_id as text.
    A tier starts at its lower bound and ends one below the next tier's lower
    bound (the step is 1 even for fractional bounds); the last tier is open.
    The window is partitioned by the full group key, so each ladder is sorted
    inside one task and ladders of different deals never mix.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("lower_bound").asc(), F.col("rate_id").asc())
    return (card
            .withColumn("tier_no", F.row_number().over(w).cast("bigint"))
            .withColumn("starting_quantity", F.col("lower_bound"))
            .withColumn("ending_quantity", (F.lead("lower_bound").over(w) - F.lit(1)).cast(BOUND)))


def ladder_summary(tiers: DataFrame, keys=("order_id", "product_name")) -> DataFrame:
    """Per group: tiers, distinct schedules, tiers ending below their start, and validity.

    Grouping on the window's keys reuses its partitioning, so no new shuffle.
    """
    bad = F.col("ending_quantity") < F.col("starting_quantity")
    return (tiers.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("tiers"),
                 F.count_distinct("schedule_id").alias("schedules"),
                 F.count(F.when(bad, F.lit(1))).alias("bad_tiers"))
            .withColumn("valid", (F.col("schedules") == 1) & (F.col("bad_tiers") == 0)))


def product_groups(card: DataFrame, keys=("order_id",)) -> DataFrame:
    """Distinct priced product names per key, with rate rows and distinct schedules."""
    return (card.groupBy(*keys, "product_name")
            .agg(F.count(F.lit(1)).alias("rates"), F.count_distinct("schedule_id").alias("schedules")))


def price_point_ladders(tiers: DataFrame, key: str = "opportunity_id") -> DataFrame:
    """One price point per (key, product_name): name, component, tier count, validity and its ordered ``prices``.

    ``tiers`` carries component_id and account_name. The name's suffix comes
    from an MD5 of key|product_name, so reruns agree. ``prices`` is the tier
    list as billing takes it, with bounds and prices as plain text.
    """
    tier = F.struct(F.col("tier_no"), F.col("starting_text").alias("starting_quantity"),
                    F.col("ending_text").alias("ending_quantity"), F.col("price_text").alias("unit_price"))
    summary = (tier_texts(tiers).groupBy(key, "product_name")
               .agg(F.min("component_id").alias("component_id"),
                    F.min("account_name").alias("account_name"),
                    F.count(F.lit(1)).alias("tiers"),
                    F.count_distinct("schedule_id").alias("schedules"),
                    F.count(F.when(F.col("ending_quantity") < F.col("starting_quantity"), F.lit(1))).alias("bad_tiers"),
                    F.array_sort(F.collect_list(tier)).alias("prices")))
    return summary.select(
        key, "product_name", "component_id",
        price_point_label("account_name", key, "product_name").alias("name"),
        F.col("tiers").cast("bigint").alias("tiers"),
        ((F.col("schedules") == 1) & (F.col("bad_tiers") == 0)).alias("valid"), "prices")


def price_points(tiers: DataFrame, key: str = "opportunity_id") -> DataFrame:
    """One price point per (key, product_name): name, component, tier count and validity."""
    return price_point_ladders(tiers, key).drop("prices")


def tier_texts(tiers: DataFrame) -> DataFrame:
    """Bounds and price as plain text without trailing zeros, under the volume scheme."""
    return (tiers
            .withColumn("starting_text", decimal_text("starting_quantity"))
            .withColumn("ending_text", decimal_text("ending_quantity"))
            .withColumn("price_text", decimal_text("unit_price"))
            .withColumn("pricing_scheme", F.lit("volume")))


def price_inversions(tiers: DataFrame, keys=("order_id", "product_name")) -> DataFrame:
    """Ladders whose unit price rises from one tier to the next, a volume discount running backwards.

    Per group: tiers, inversions (tiers priced above the tier before) and
    the largest such step. Uses the tier window's own partitioning.
    """
    w = Window.partitionBy(*keys).orderBy("tier_no")
    step = F.col("unit_price") - F.lag("unit_price").over(w)
    stepped = tiers.withColumn("_step", step)
    return (stepped.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("tiers"),
                 F.count(F.when(F.col("_step") > 0, F.lit(1))).cast("bigint").alias("inversions"),
                 F.max(F.when(F.col("_step") > 0, F.col("_step"))).cast(PRICE).alias("max_step_up"))
            .where(F.col("inversions") > 0))
