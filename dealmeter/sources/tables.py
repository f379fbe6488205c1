"""Read input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealmeter.schemas import INPUT_SCHEMAS
from dealmeter.session import broadcast_if_under, path_bytes

# Lookup tables that joins may broadcast. Each is hinted only when its stored
# size is under the bound (Parquet grows several-fold in memory, and every
# executor holds a copy); the fact tables are always joined by shuffle.
DIMENSION_TABLES = ("crm_product", "crm_account", "billing_customer", "core_customer")
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def scan_table(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema.

    ``source`` is a path, or a catalog table name when ``fmt`` is ``"table"``.
    Columns are selected and cast to the declared types, so a file written
    with a narrower or wider type still yields the declared one.
    """
    if fmt == "table":
        raw = spark.table(source)
    else:
        raw = spark.read.schema(schema).format(fmt).load(source)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def written(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` to ``path`` once; returns its rows, and the same as a join side, broadcast if its files prove small."""
    df.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    rows = spark.read.schema(df.schema).parquet(path)
    return rows, broadcast_if_under(rows, path_bytes(spark, path), BROADCAST_MAX_BYTES)


def conform(records: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep and rename columns by ``mapping`` (source name -> our name); drop the rest."""
    return records.select([F.col(src).alias(dst) for src, dst in mapping.items()])


class Tables:
    """Lazy access to the input tables kept as ``<name>.parquet`` under one folder.

    A table's files are listed once, when it is first used. Each job opens its
    own instance, so it sees every file that has landed by then; a stream opens
    one per micro-batch.
    """

    def __init__(self, spark: SparkSession, data_dir: str, broadcast_max_bytes: int = BROADCAST_MAX_BYTES):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.broadcast_max_bytes = broadcast_max_bytes
        self._cache: dict[str, DataFrame] = {}

    def reopen(self) -> "Tables":
        """A new instance over the same folder, listing files afresh."""
        return Tables(self.spark, self.data_dir, self.broadcast_max_bytes)

    def path(self, name: str) -> str:
        """Location of a table under the folder."""
        return f"{self.data_dir}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._open(name)
        return self._cache[name]

    def _open(self, name: str) -> DataFrame:
        df = scan_table(self.spark, self.path(name), INPUT_SCHEMAS[name])
        if name in DIMENSION_TABLES:
            df = broadcast_if_under(df, path_bytes(self.spark, self.path(name)), self.broadcast_max_bytes)
        return df


class CatalogTables(Tables):
    """The same tables, found by name in the session's catalog.

    ``names`` gives the catalog name of a table where it differs from ours.
    Spark decides on broadcasts by the catalog's own statistics.
    """

    def __init__(self, spark: SparkSession, names: dict[str, str] | None = None):
        super().__init__(spark, "")
        self.names = names or {}

    def reopen(self) -> "CatalogTables":
        return CatalogTables(self.spark, self.names)

    def _open(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.names.get(name, name), INPUT_SCHEMAS[name], fmt="table")
