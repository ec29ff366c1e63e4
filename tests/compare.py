"""Comparing Spark results with DuckDB results row by row."""

from __future__ import annotations

import math

import duckdb
import datetime
import decimal

RAW_AND_CATALOG = (
    "customers",
    "loan_data",
    "loan_with_region",
    "state_with_region",
    "loan_purposes",
    "loan_count_yearwise",
    "catalog_datasets",
    "catalog_columns",
    "quality_rules",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_AND_CATALOG:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    columns = spark_df.columns
    got = rows_of(spark_df.collect())
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    assert names == columns, (names, columns)
    want = rows_of(result.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        # Round floats for sorting so tiny sum-order differences do not
        # reorder rows.
        def sort_key(row):
            return tuple((v is None, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)

        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            missing = [r for r in want if r not in got][:5]
            extra = [r for r in got if r not in want][:5]
            raise AssertionError(f"first difference {g} != {w}; only in Spark {extra}; only in SQL {missing}")
