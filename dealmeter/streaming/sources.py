"""Streaming readers of the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmeter.schemas import COMMAND_REPLY, OPPORTUNITY_CHANGE, REQUEST_ENVELOPE


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Stream the files at ``path``: a folder, or a pattern of files and folders of part files."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def change_stream(spark: SparkSession, folder: str, pattern: str = "opportunity_change*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed change feed as a stream."""
    return file_stream(spark, f"{folder}/{pattern}", OPPORTUNITY_CHANGE, max_files_per_trigger)


def envelope_stream(spark: SparkSession, folder: str, pattern: str = "request_envelope*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The posted request envelopes as a stream."""
    return file_stream(spark, f"{folder}/{pattern}", REQUEST_ENVELOPE, max_files_per_trigger)


def reply_stream(spark: SparkSession, folder: str, pattern: str = "command_result*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The replies to commands as a stream."""
    return file_stream(spark, f"{folder}/{pattern}", COMMAND_REPLY, max_files_per_trigger)
