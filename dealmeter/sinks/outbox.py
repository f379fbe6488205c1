"""The outbox: each remote write a run decides on, recorded once.

Commands are appended to a Parquet folder. A command whose ``command_id`` is
already present is skipped, so rerunning a job adds nothing, and whatever
sends the commands can use ``command_id`` to detect its own repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.schemas import OUTBOX
from dealmeter.session import new_run_dir
from dealmeter.sinks.snapshots import _fs
from dealmeter.sources.tables import scan_table, written


def command_rows(commands: DataFrame, kind: str, key: F.Column, payload_cols: list[str] | None = None) -> DataFrame:
    """Commands as outbox rows: ``kind:<natural key>``, the kind, and the command as JSON text."""
    cols = payload_cols or [c for c in commands.columns]
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return commands.select(F.concat(F.lit(kind + ":"), key).alias("command_id"),
                           F.lit(kind).alias("kind"), payload.alias("payload"))


class Outbox:
    """Append-only command table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        """Whether anything was ever written to the outbox."""
        fs, p, _ = _fs(self.spark, self.root)
        return fs.exists(p)

    def read(self) -> DataFrame:
        """All recorded commands; empty and well typed for a new outbox."""
        if not self.exists():
            return self.spark.createDataFrame([], OUTBOX)
        return scan_table(self.spark, self.root, OUTBOX)

    def write(self, commands: DataFrame) -> None:
        """Append the commands not yet present, one row per command_id.

        The new rows are computed against the outbox as listed before the
        append, and written to a fresh file set inside the folder; existing
        files are never rewritten. The commands are written apart first: that
        tells how many there are, and of the recorded ids only theirs go on to
        the join, so a small run does not shuffle the whole history.
        """
        fresh = commands.select("command_id", "kind", "payload").dropDuplicates(["command_id"])
        if self.exists():
            fresh, wanted = written(fresh, new_run_dir(self.spark, "commands"))
            ids = wanted.select("command_id")
            known = self.read().select("command_id").join(ids, "command_id", "left_semi")
            fresh = fresh.join(known, "command_id", "left_anti")
        fresh.write.mode("append").parquet(self.root)
