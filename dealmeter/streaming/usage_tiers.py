"""Price each winning change as it streams in.

Every micro-batch turns its winning changes into requests, adds the
requests still waiting from earlier batches, and runs the provisioning
chain for just those opportunities against the current tables. The tiers of
the priced ones and the requests that still wait are recorded in one write.
A request waits while its opportunity record, order or rates are missing, up to
a maximum wait. The first pricing of an opportunity counts: later wins of it
add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from dealmeter.functions.predicates import is_winning_change
from dealmeter.plans.context import Provisioning
from dealmeter.session import new_run_dir
from dealmeter.schemas import BOUND, PRICE
from dealmeter.sinks.snapshots import BatchLog
from dealmeter.sources.tables import Tables, written
from dealmeter.streaming.batches import persisted_batch
from dealmeter.streaming.sources import change_stream
from dealmeter.streaming.waiting import WAITING, clock_row, deadline, time_reached, waiting_pool

MAX_WAIT_SECONDS = 10 * 24 * 3600

TIERS = StructType([
    StructField("opportunity_id", StringType()), StructField("product_name", StringType()),
    StructField("component_id", StringType()), StructField("tier_no", LongType()),
    StructField("starting_quantity", BOUND), StructField("ending_quantity", BOUND),
    StructField("unit_price", PRICE), StructField("schedule_id", StringType()), StructField("rate_id", StringType()),
])
# A batch's rows: the tiers of each opportunity it priced (one empty tier when it has none), those waiting, and
# those it gave up on.
OUTCOME = StructType([*TIERS.fields, StructField("status", StringType()), StructField("first_seen_ts", TimestampType()),
                      StructField("batch", LongType())])
PRICED, EXPIRED = "priced", "expired"


def read_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Every tier the stream has emitted under ``root``, of the first time each opportunity was priced."""
    priced = BatchLog(spark, f"{root}/outcomes", OUTCOME).read().where(F.col("status") == PRICED)
    first = priced.groupBy("opportunity_id").agg(F.min("batch").alias("batch"))
    return priced.where(F.col("tier_no").isNotNull()).join(first, ["opportunity_id", "batch"], "left_semi").select(
        *TIERS.fieldNames())


def read_expired(spark: SparkSession, root: str) -> DataFrame:
    """Opportunities that had no order or no rates when their wait was over, and were not priced since."""
    rows = BatchLog(spark, f"{root}/outcomes", OUTCOME).read()
    return (rows.where(F.col("status") == EXPIRED).select("opportunity_id").distinct()
            .join(rows.where(F.col("status") == PRICED), "opportunity_id", "left_anti"))


def start_usage_tiers(changes: DataFrame, t: Tables, root: str, max_wait_seconds: int = MAX_WAIT_SECONDS,
                      available_now: bool = True):
    """Price winning changes per micro-batch; ``root`` holds what each batch priced and left waiting."""
    log = BatchLog(t.spark, f"{root}/outcomes", OUTCOME)

    @persisted_batch
    def apply(batch: DataFrame, epoch_id: int) -> None:
        last = log.read_batch(epoch_id - 1)
        now = time_reached(batch, last)
        fresh = batch.where(is_winning_change()).select("opportunity_id", F.col("received_ts").alias("first_seen_ts"))
        pool, requests = written(waiting_pool(fresh, last), f"{root}/work/waiting-{uuid.uuid4().hex}")
        p = Provisioning(t.reopen(), requests).with_written_rate_card(f"{root}/work/rate_card-{uuid.uuid4().hex}")
        priced = p.priced.select("opportunity_id").join(p.tiers, "opportunity_id", "left").withColumn(
            "status", F.lit(PRICED))
        without_usage = p.found.select("opportunity_id").join(p.gated.select("opportunity_id"), "opportunity_id", "left_anti")
        still = (pool.join(p.priced.select("opportunity_id"), "opportunity_id", "left_anti")
                 .join(without_usage, "opportunity_id", "left_anti")
                 .withColumn("status", F.when(now >= deadline(max_wait_seconds), EXPIRED).otherwise(WAITING)))
        rows = clock_row(priced.unionByName(still, allowMissingColumns=True), now)
        log.write(rows.withColumn("batch", F.lit(epoch_id).cast("long")), epoch_id)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def usage_tier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pricing over the landed change feed until caught up; returns all emitted tiers."""
    root = new_run_dir(spark, "usage_tier_stream")
    t = Tables(spark, data_dir)
    start_usage_tiers(change_stream(spark, data_dir), t, root).awaitTermination()
    return read_tiers(spark, root)
