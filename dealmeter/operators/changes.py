"""The CRM change feed: de-duplication, lateness and current state.

Redelivered rows are exact copies sharing a change_id. Every per-opportunity
result here is an aggregate that Spark computes partially before the shuffle
(``max_by``, counts), because one opportunity can hold a large share of the
feed; a window over opportunity_id would put all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_AFTER_SECONDS = 3600


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id.

    Copies of a change are identical rows, so ``distinct`` over the row is
    exact; unlike ``dropDuplicates`` (which keeps ``first`` of each string
    column and so sorts), it runs as a hash aggregate.
    """
    return changes.distinct()


def lateness_seconds() -> F.Column:
    """received_ts minus change_ts in whole seconds, rounded down."""
    micros = F.unix_micros("received_ts") - F.unix_micros("change_ts")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def with_lateness(changes: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Adds lateness_seconds and is_late (lateness over ``late_after`` seconds)."""
    return (changes.withColumn("lateness_seconds", lateness_seconds())
            .withColumn("is_late", F.col("lateness_seconds") > F.lit(late_after)))


def change_states(changes: DataFrame) -> DataFrame:
    """Each change as the state it leads to, counted as one change."""
    return changes.select(
        "opportunity_id", "stage_name", "opportunity_type",
        F.coalesce(F.col("op") == "delete", F.lit(False)).alias("is_deleted"),
        F.col("change_ts").alias("last_change_ts"), F.col("change_id").alias("last_change_id"),
        F.lit(1).cast("bigint").alias("changes"))


def merge_states(states: DataFrame) -> DataFrame:
    """Per opportunity, the state with the latest (last_change_ts, last_change_id), and all changes added up.

    A late change never replaces a newer one. States may be merged in parts
    and the results merged again, as long as no change is counted in two parts.
    """
    cols = [c for c in states.columns if c not in ("opportunity_id", "changes")]
    latest = F.max_by(F.struct(*cols), F.struct("last_change_ts", "last_change_id"))
    return (states.groupBy("opportunity_id").agg(latest.alias("l"), F.sum("changes").alias("changes"))
            .select("opportunity_id", "l.*", "changes").select(*states.columns))


def current_state(changes: DataFrame) -> DataFrame:
    """Latest stage and type of every opportunity, with deletes flagged and distinct changes counted.

    ``changes`` must already be de-duplicated on change_id.
    """
    return merge_states(change_states(changes))


def utc_date(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_lateness(changes: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of change_ts: distinct changes, late ones and the greatest lateness."""
    d = with_lateness(dedup_changes(changes.select("change_id", "change_ts", "received_ts")), late_after)
    return (d.groupBy(utc_date("change_ts").alias("change_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("changes"),
                 F.count(F.when(F.col("is_late"), F.lit(1))).cast("bigint").alias("late"),
                 F.max("lateness_seconds").cast("bigint").alias("max_lateness_seconds")))


def flip_flops(transitions: DataFrame, min_wins: int = 2) -> DataFrame:
    """Opportunities with at least ``min_wins`` winning transitions, with their first and last win."""
    return (transitions.groupBy("opportunity_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("wins"),
                 F.min("change_ts").alias("first_won_ts"), F.max("change_ts").alias("last_won_ts"))
            .where(F.col("wins") >= min_wins))
