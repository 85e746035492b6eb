"""Helpers comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("demo", "drug", "reac", "outc", "rpsr", "ther", "indi", "search_requests", "api_payloads",
          "lay_synonyms", "extract_lines")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_key(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        f = Path(data_dir) / f"{t}.parquet"
        if f.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]
