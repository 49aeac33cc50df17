"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1)
_EPOCH_TZ = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return ("ts", (v - _EPOCH_TZ) // dt.timedelta(microseconds=1))
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("num", repr(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(Decimal(v).normalize()))
    return ("v", v)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with timestamps as epoch microseconds (zone-free)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        row = []
        for f, v in zip(df.schema.fields, r):
            if v is not None and isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
                row.append(("ts", v))
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm(v) for v in r) for r in res]


def _key(row):
    return tuple((t, "" if v is None else str(v), v is None) for t, v in row)


def assert_same(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert the multisets of rows agree; returns the row count."""
    a = sorted(spark_rows(df), key=_key)
    b = sorted(duck_rows(sql, data_dir), key=_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}")
    return len(a)
