"""Word rules and storage helpers shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.session import broadcast_if_under, new_run_dir, path_bytes
from dealmeter.sources.tables import BROADCAST_MAX_BYTES

# Words are what stands between ASCII blanks.
WORD = re.compile("[^\x20\x09-\x0d]+")


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only, so that the result depends on no Unicode version or locale."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def lower_words(text: str | None) -> list[str]:
    """The words of a whole text in lower case; none for a null text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes split at ASCII blanks only
    return b" ".join(words).decode("utf-8", "surrogatepass").split(" ") if words else []


def stored(df: DataFrame, label: str, lookup: bool = False) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Costly rows are then computed once, and a lost executor costs a re-read
    instead of the whole lineage. A ``lookup`` is broadcast to joins if its
    files prove small, so that a frequent key does not gather in one task.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    return broadcast_if_under(written, path_bytes(spark, path), BROADCAST_MAX_BYTES) if lookup else written


def row_key(df: DataFrame, columns: list[str]) -> Column:
    """A 64-bit key of a row's values, nulls included, under which equal rows are equal."""
    return F.xxhash64(*[F.coalesce(df[c].cast("string"), F.lit("\0")) for c in columns])


def without_rows(docs: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` of ``columns`` is in the column ``key`` of ``keys``."""
    rejected = keys.select(F.col("key").alias("__rejected")).distinct()
    return docs.join(rejected, row_key(docs, columns) == F.col("__rejected"), "left_anti")
