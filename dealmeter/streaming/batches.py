"""Tables that streams keep up to date, safe to replay.

``foreachBatch`` may run a batch again after a failure. Each batch appends its
rows in one complete write that a replay keeps, so whatever is derived from
them stays equal to applying every batch once.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmeter.sinks.snapshots import BatchLog, SnapshotTable


class MergedTable:
    """A table whose rows are merged when read: a batch writes only what it brings.

    ``merge`` reduces rows to the current ones, and may be applied again to
    its own result. ``fold`` is a job of its own, run now and then: it writes
    the merged rows as a snapshot, after which reads skip the batches in it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.columns = schema.fieldNames()
        self.merge = merge
        self.log = BatchLog(spark, f"{root}/batches", schema)
        self.folded = SnapshotTable(spark, f"{root}/folded", schema)

    def append(self, rows: DataFrame, epoch_id: int) -> None:
        """Add one micro-batch, reduced; a replayed batch is kept as first written."""
        self.log.write(self.merge(rows.select(*self.columns)), epoch_id)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The current rows of all batches, or of those with the keys in ``only``."""
        version = self.folded.latest_version()
        rows = self.log.read(since=version or 0)
        rows = rows if version is None else rows.unionByName(self.folded.read(version))
        return self.merge(rows if only is None else rows.join(only, only.columns, "left_semi"))

    def fold(self) -> None:
        """Write the current rows as a snapshot that stands for all batches so far."""
        last = max(self.log.batches(), default=None)
        if last is not None:
            self.folded.write(self.read(), last + 1)


def persisted_batch(apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Keep a micro-batch cached while ``apply`` reads it several times, then release it.

    A lost cached block is recomputed from the batch's source files, so an
    executor loss costs time, not correctness.
    """
    @functools.wraps(apply)
    def run(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(batch, epoch_id)
        finally:
            batch.unpersist()
    return run
