"""Exact duplicates: documents whose texts are equal but for white space.

A 128-bit hash of the text gathers likely copies. Inside a hash group the bytes
decide, so that two texts with one hash stay apart. Copies are counted where
they are read, before anything is shuffled: of a text with a million copies
each task passes on one.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.llm.words import row_key, stored

BLANKS = "\x20\t\n\x0b\x0c\r"


def _texts(docs: DataFrame, id_col: str, text_col: str, content_hash: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.length(text).cast("long").alias("chars"),
        F.translate(text, BLANKS, "").alias("content"), row_key(docs, [id_col, text_col]).alias("key"),
    ).withColumn("hash", content_hash(F.col("content")))


def _groups(texts: DataFrame) -> DataFrame:
    """One row per hash and content: its rows, the longest original text, and the least id with one that long."""
    # Longest text first, then least id, as one number: aggregates over numbers need no sorting of the texts.
    rank = F.col("chars").cast("decimal(38,0)") * F.lit(Decimal(2**64)) - F.col("doc_id")
    return texts.groupBy("hash", "content").agg(
        F.count("*").alias("group_size"), F.max_by("doc_id", rank.cast("decimal(38,0)")).alias("keep_id"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns one row per input row: ``doc_id``, ``keep_id`` (of the row that
    stays: the longest original text, then the smallest id), ``group_size``,
    ``kept``, ``text_sha256`` of the text without white space, and ``key``,
    which identifies the row by id and text. Null, empty and blank texts are
    equal. A row without an id stays only if no row of its group has one; then
    ``keep_id`` is null. Rows repeated under one id share its fate. An empty
    table gives an empty result.
    """
    texts = _texts(docs, id_col, text_col, content_hash)
    prints = stored(texts.select("doc_id", "key", "hash", F.sha2("content", 256).alias("text_sha256")), "text-hashes")
    groups = stored(_groups(texts).select("hash", "group_size", "keep_id"), "text-groups")
    shared = groups.groupBy("hash").count().where("count > 1").select("hash")
    found = prints.join(groups.where("group_size > 1"), "hash", "left")
    if not shared.isEmpty():  # different texts with one hash: match their rows by content
        shared = stored(shared, "shared-hashes", lookup=True)
        apart = texts.join(shared, "hash", "left_semi")
        apart = apart.join(_groups(apart), ["hash", "content"]).withColumn("text_sha256", F.sha2("content", 256))
        found = prints.join(shared, "hash", "left_anti").join(groups, "hash").select(found.columns).union(
            apart.select(found.columns))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256", "key")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and which document of each stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("key")
