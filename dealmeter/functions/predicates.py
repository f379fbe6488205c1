"""Row predicates of the business rules, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WON_STAGE = "closed won"
NEW_LOGO = "new logo"
USAGE_MARKER = "CASH"
USAGE_REGISTER = "cashe"


def is_winning_change(stage: str = WON_STAGE, opportunity_type: str = NEW_LOGO) -> Column:
    """An update whose new stage and type match, ignoring case only, and whose old stage did not.

    Blanks are not trimmed. A null type never matches; a null old stage
    counts as "not won", so null -> won fires. Meant for ``where``, which
    drops null results; kept a plain conjunction so ``op = 'update'`` reaches
    the Parquet reader as a pushed filter.
    """
    stage = stage.lower()
    old = F.lower(F.col("old_stage_name"))
    return (
        (F.col("op") == F.lit("update"))
        & (F.lower(F.col("stage_name")) == F.lit(stage))
        & (F.lower(F.col("opportunity_type")) == F.lit(opportunity_type.lower()))
        & (old.isNull() | (old != F.lit(stage)))
    )


def is_pending_flag(flag: Column | str = "assoc_complete") -> Column:
    """Ledger flag lower-cased equals 'false' exactly; null is not pending."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.lower(flag) == F.lit("false"), F.lit(False))


def is_usage_register(name: Column | str = "register_name", marker: str = USAGE_REGISTER) -> Column:
    """Register name lower-cased contains the marker; a null name does not match."""
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.lower(name).contains(marker.lower()), F.lit(False))


def has_usage_marker(code: Column | str = "product_code", marker: str = USAGE_MARKER) -> Column:
    """Product code contains the marker, case-sensitive; a null code does not match."""
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(code.contains(marker), F.lit(False))
