"""Run reference SQL in DuckDB over a data folder and compare with a job."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from tipster.sources.tables import TABLE_NAMES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def compare(df, sql: str, data_dir: str) -> tuple[bool, str]:
    cols, rows = duckdb_rows(sql, data_dir)
    spark_rows = [tuple(r) for r in df.select(*cols).collect()] if cols == df.columns else None
    if spark_rows is None:
        return False, f"columns differ: {cols} vs {df.columns}"
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in rows)
    if a == b:
        return True, f"{len(rows)} rows"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (f"spark {len(spark_rows)} rows, sql {len(rows)} rows; "
                   f"only in spark {only_spark}; only in sql {only_sql}")
