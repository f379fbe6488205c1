"""Text renderings used in commands and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price-point name suffixes run from this first value over this many values.
LABEL_FIRST = 45205
LABEL_SPAN = 940274


def decimal_text(value: Column | str) -> Column:
    """A decimal in plain notation without trailing fractional zeros or a trailing point.

    10.5000 -> '10.5', 100.0000 -> '100', 0 -> '0'; the sign is kept.
    Decimals cast to text never use an exponent, unlike doubles.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def md5_prefix_number(text: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of the MD5 of ``text`` (UTF-8), as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def price_point_label(account_name: Column | str, key: Column | str, product_name: Column | str) -> Column:
    """``<account name>_<n>`` with n = 45205 + (first 8 hex digits of md5(key|name)) mod 940274.

    A deterministic stand-in for a random suffix, so reruns give the same
    name. A null account name gives a null label.
    """
    account_name = F.col(account_name) if isinstance(account_name, str) else account_name
    key = F.col(key) if isinstance(key, str) else key
    product_name = F.col(product_name) if isinstance(product_name, str) else product_name
    h = md5_prefix_number(F.concat(key, F.lit("|"), product_name), 8)
    suffix = (F.lit(LABEL_FIRST) + h % F.lit(LABEL_SPAN)).cast("string")
    return F.concat(account_name, F.lit("_"), suffix)
