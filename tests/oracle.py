"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

from dealmeter.schemas import INPUT_SCHEMAS

SQL_DIRS = [Path(__file__).resolve().parent.parent / "dealmeter" / sub / "sql" for sub in ("plans", "streaming")]


def load_sql(name: str) -> str:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise FileNotFoundError(name)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_df, con, sql, limit=5):
    """Multiset difference of the two results; empty lists mean equal."""
    a = Counter(spark_rows(spark_df))
    b = Counter(duck_rows(con, sql))
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck, sum(a.values()), sum(b.values())
