"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return df.columns, rows


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        q = f'"{c}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}::TIMESTAMPTZ) AS {q}")
        elif t == "DATE":
            exprs.append(f"datediff('day', DATE '1970-01-01', {q}) AS {q}")
        else:
            exprs.append(q)
    con.execute(f"CREATE TEMP VIEW _result AS {sql}")
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM _result").fetchall()
    return cols, [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(df: DataFrame, base_dir: str, sql: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows; return the row count."""
    s_cols, s_rows = _spark_rows(df)
    d_cols, d_rows = _duck_rows(base_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; "
                             f"only in Spark: {only_s}; only in SQL: {only_d}")
    return len(s_rows)
