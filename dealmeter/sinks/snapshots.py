"""Versioned snapshot tables and per-batch logs on plain Parquet.

Plain Parquet cannot MERGE, DELETE or overwrite a table while reading it, so
a table that changes (the ledger, the staging table, a current-state table)
is a folder of numbered snapshots. Each write creates a new attempt folder
``v=<version>-<attempt>``; an attempt counts once its ``_SUCCESS`` marker
exists, and the first complete attempt of a version is the version. Nothing
is ever overwritten or deleted: a crashed attempt is left as it is and
ignored, and the version is simply written again in a fresh folder. Readers
take the newest complete version. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmeter.sources.tables import scan_table

WIDTH = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def complete_attempts(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Per number, the path of its first complete attempt folder ``<prefix><n>-<attempt>`` under ``root``."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return {}
    found: dict[int, str] = {}
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(prefix)):
            continue
        number = name[len(prefix):].split("-", 1)[0]
        if not number.isdigit():
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.setdefault(int(number), st.getPath().toString())
    return found


def complete_attempt(spark: SparkSession, root: str, prefix: str, number: int) -> str | None:
    """The first complete attempt folder of one number, found without looking into the others."""
    fs, _, jvm = _fs(spark, root)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{prefix}{number:0{WIDTH}d}-*/_SUCCESS"))
    return min((st.getPath().getParent().toString() for st in found or []), default=None)


def new_attempt_path(root: str, prefix: str, number: int) -> str:
    """A fresh attempt folder for ``number``; never an existing path."""
    return f"{root}/{prefix}{number:0{WIDTH}d}-{uuid.uuid4().hex}"


class SnapshotTable:
    """A table kept as numbered, complete snapshots under ``root``."""

    PREFIX = "v="

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _complete(self) -> dict[int, str]:
        return complete_attempts(self.spark, self.root, self.PREFIX)

    def versions(self) -> list[int]:
        """Complete snapshot versions, ascending."""
        return sorted(self._complete())

    def version_path(self, version: int) -> str:
        """Folder holding the given complete version."""
        return self._complete()[version]

    def latest_version(self) -> int | None:
        """The newest complete version, or None for an empty table."""
        v = self.versions()
        return v[-1] if v else None

    def latest_before(self, version: int) -> int | None:
        """The newest complete version below ``version``."""
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def read(self, version: int | None = None) -> DataFrame:
        """The given or newest complete snapshot; an empty, well-typed frame when there is none."""
        if version is None:
            version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return scan_table(self.spark, self.version_path(version), self.schema)

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new snapshot and return its version.

        ``version`` defaults to one past the newest. Passing it explicitly
        (for example from a micro-batch id) makes a replayed write keep the
        version already complete instead of writing it again.
        """
        if version is None:
            latest = self.latest_version()
            version = 1 if latest is None else latest + 1
        elif version in self.versions():
            return version
        cols = [f.name for f in self.schema.fields]
        df.select(*cols).write.mode("errorifexists").parquet(new_attempt_path(self.root, self.PREFIX, version))
        return version

    def seed(self, df: DataFrame) -> int:
        """Write ``df`` as the first snapshot unless the table already has one."""
        latest = self.latest_version()
        if latest is not None:
            return latest
        return self.write(df, 0)


class BatchLog:
    """Rows appended once per micro-batch: each batch's rows in their own complete folder.

    A replayed batch whose folder is complete is skipped, so the log holds
    every batch exactly once.
    """

    PREFIX = "batch="

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def batches(self) -> dict[int, str]:
        """Per batch id, the folder of its first complete attempt."""
        return complete_attempts(self.spark, self.root, self.PREFIX)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Record ``df`` as batch ``batch_id`` unless that batch is already complete."""
        if complete_attempt(self.spark, self.root, self.PREFIX, batch_id):
            return
        cols = [f.name for f in self.schema.fields]
        df.select(*cols).write.mode("errorifexists").parquet(new_attempt_path(self.root, self.PREFIX, batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows of one batch; none when it is not complete."""
        path = complete_attempt(self.spark, self.root, self.PREFIX, batch_id)
        return scan_table(self.spark, path, self.schema) if path else self.spark.createDataFrame([], self.schema)

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Rows of all complete batches from ``since`` on (only those below ``before`` when given)."""
        paths = [p for b, p in sorted(self.batches().items()) if b >= since and (before is None or b < before)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
