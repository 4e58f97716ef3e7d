"""Helpers that compare Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import Row


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


TABLES = ["corpus_lines", "corpus_files", "term_requests", "term_pair_labels"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 9, dict_is_map: bool = True):
    """Make Spark and DuckDB values comparable: rounded floats, plain tuples.

    Maps become sorted item tuples. DuckDB returns structs as dicts too; with
    ``dict_is_map`` false a dict is read as a struct (its values in order).
    """
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, Row):
        return tuple(norm(x, places, dict_is_map) for x in v)
    if isinstance(v, dict):
        if not dict_is_map:
            return tuple(norm(x, places, dict_is_map) for x in v.values())
        return tuple(
            sorted((norm(k, places), norm(x, places)) for k, x in v.items())
        )
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places, dict_is_map) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return norm(v.item(), places)
    return v


def spark_rows(df, places: int = 9) -> list:
    return [tuple(norm(x, places) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, places: int = 9) -> list:
    rel = con.sql(sql)
    is_map = ["MAP(" in str(t) for t in rel.types]
    return [
        tuple(norm(x, places, m) for x, m in zip(r, is_map)) for r in rel.fetchall()
    ]


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(actual: list, expected: list, ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a!r} != {e!r}"
