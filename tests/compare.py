"""Compare a Spark result with the rows DuckDB SQL expects, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["delivery_log", "delivery_log_redo", "stage_codes", "age_bands"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def multiset_diff(spark_cols, spark_rows, ref_cols, ref_rows, digits: int = 9):
    """(only in Spark, only in DuckDB) as Counters over rows with columns in spark order."""
    idx = [ref_cols.index(c) for c in spark_cols]
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(r[i], digits) for i in idx) for r in ref_rows)
    return a - b, b - a
