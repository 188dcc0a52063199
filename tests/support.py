"""Helpers to compare a Spark result with DuckDB reference SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else
                  (str(v) if v is not None else "")) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df: DataFrame, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], what: str = "") -> None:
    """Multiset equality with float tolerance; reports the first difference."""
    assert len(actual) == len(expected), f"{what}: {len(actual)} rows, expected {len(expected)}"
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"{what}: row {i} differs\n  spark:  {x}\n  oracle: {y}")


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str, what: str = "") -> None:
    con = duckdb_over(tables_dir)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = [tuple(_norm(v) for v in r) for r in result.fetchall()]
    assert set(names) == set(df.columns), f"{what}: columns {df.columns} vs oracle {names}"
    assert_same_rows(rows_of(df, names), expected, what)


def table(spark, name: str, rows: list[dict]):
    """A small input table with the declared schema of ``name``; absent fields are null."""
    from rotolake.sources.tables import declared_schema

    schema = declared_schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)
