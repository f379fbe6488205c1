"""Turn a folder of raw documents into packed training sequences.

Documents in unknown languages go first, then those of poor quality; of each
group of near copies one stays; what is left is cut into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealmeter.llm import language, packing, quality, simhash
from dealmeter.llm.words import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in a language that labelled documents have."""
    return language.documents_in_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source."""
    return quality.good_documents(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", distinct_texts),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
