"""Comparing a Spark result with a DuckDB reference query over the same feeds.

Rows are compared as multisets of Python values, so NULL and NaN stay
distinct; floating values are rounded to absorb summation-order noise.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEEDS = ("i94_arrivals", "city_demographics", "airport_codes", "state_temperatures")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", float(f"{f:.9g}"))
    if isinstance(v, dt.datetime):
        return ("d", v.date().isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("s", str(v))


def _key(row: tuple) -> str:
    return repr(row)


def differences(spark_df, expected_cols: list[str], expected_rows: list[tuple], limit: int = 5) -> list[str]:
    """Empty when the Spark result equals the expected rows as a multiset."""
    got_cols = spark_df.columns
    problems = []
    if list(got_cols) != list(expected_cols):
        problems.append(f"columns {list(got_cols)} != {list(expected_cols)}")
    common = [c for c in got_cols if c in set(expected_cols)]
    gi = [got_cols.index(c) for c in common]
    ei = [expected_cols.index(c) for c in common]
    a = sorted((tuple(norm(r[i]) for i in gi) for r in spark_df.collect()), key=_key)
    b = sorted((tuple(norm(r[i]) for i in ei) for r in expected_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    if a != b:
        sb, sa = set(b), set(a)
        problems.append(f"only in spark: {[r for r in a if r not in sb][:limit]}")
        problems.append(f"only in reference: {[r for r in b if r not in sa][:limit]}")
    return problems
