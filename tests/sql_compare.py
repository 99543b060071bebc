"""Helpers that compare a Spark result with DuckDB SQL as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["listings", "scrape_files", "known_titles", "known_movies", "known_people",
          "known_genres"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def assert_same(df, tables_dir: str, sql: str) -> None:
    got, want = spark_rows(df), duckdb_rows(tables_dir, sql)
    assert got == want, (f"spark-only {list((got - want).items())[:3]} "
                         f"sql-only {list((want - got).items())[:3]}")
