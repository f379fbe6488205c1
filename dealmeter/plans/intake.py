"""The provisioning entry point: decode posted envelopes, keep good requests, quarantine the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.sources.envelopes import decode_envelopes
from dealmeter.session import new_run_dir
from dealmeter.sources.tables import Tables


@dataclass
class IntakePaths:
    """Folders of one intake run: decoded envelopes split by outcome, and counts."""

    root: str

    @property
    def decoded(self) -> str:
        return f"{self.root}/decoded"

    @property
    def requests(self) -> str:
        return f"{self.decoded}/outcome=request"

    @property
    def quarantine(self) -> str:
        return f"{self.decoded}/outcome=quarantine"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @classmethod
    def under(cls, root: str) -> "IntakePaths":
        return cls(root.rstrip("/"))


def run_intake(envelopes: DataFrame, paths: IntakePaths) -> None:
    """Decode every envelope once and write it under its outcome.

    Valid requests land in ``outcome=request``; invalid envelopes, with their
    reason and original value, in ``outcome=quarantine``. One partitioned
    write produces both, so each envelope is parsed a single time.
    """
    decoded = decode_envelopes(envelopes)
    outcome = F.when(F.col("error").isNull(), F.lit("request")).otherwise(F.lit("quarantine"))
    (decoded.select("request_id", "received_ts", "source", "opportunity_id", "error",
                    F.when(F.col("error").isNotNull(), F.col("value")).alias("value"), outcome.alias("outcome"))
     .write.mode("errorifexists").partitionBy("outcome").parquet(paths.decoded))



def intake_counts(spark: SparkSession, paths: IntakePaths) -> DataFrame:
    """Valid and invalid envelope counts of one intake run."""
    return (spark.read.schema("request_id string, outcome string").parquet(paths.decoded)
            .groupBy(F.when(F.col("outcome") == "request", F.lit("valid")).otherwise(F.lit("invalid")).alias("status"))
            .agg(F.count(F.lit(1)).alias("envelopes")))


def read_intake(spark: SparkSession, paths: IntakePaths) -> DataFrame:
    """Every envelope of the run: request_id, received_ts, opportunity_id or error."""
    schema = "request_id string, received_ts timestamp, opportunity_id string, error string, outcome string"
    return spark.read.schema(schema).parquet(paths.decoded).select("request_id", "received_ts", "opportunity_id", "error")


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode posted envelopes into requests and quarantine malformed ones; returns both."""
    paths = IntakePaths.under(new_run_dir(spark, "request_intake"))
    run_intake(Tables(spark, data_dir).request_envelope, paths)
    intake_counts(spark, paths).write.mode("errorifexists").parquet(paths.counts)
    return read_intake(spark, paths)
