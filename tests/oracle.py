"""Comparison of Spark results with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from tensiolake.schemas import RAW_SCHEMAS

FLOAT_DIGITS = 6


def data_dir(name: str) -> str:
    """Folder of one data set (``sf0.01``, ``odd``...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``source_dir``."""
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        value = round(value, FLOAT_DIGITS)
        return int(value) if value == int(value) and abs(value) < 1e15 else value
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return normalize(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.sql(sql).fetchall())


def _key(row):
    return tuple((v is None, repr(type(v).__name__), repr(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                     tolerance: float = 1e-6) -> None:
    """Rows must match as a multiset (or in order), floats within ``tolerance``."""
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is ve, f"row {i}: {ra} != {re_}"
                else:
                    assert abs(va - ve) <= tolerance * max(1.0, abs(ve)), f"row {i}: {ra} != {re_}"
            else:
                assert va == ve, f"row {i}:\n  spark  {ra}\n  duckdb {re_}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark DataFrame holds the same columns and rows as the SQL result."""
    rel = con.sql(sql)
    assert df.columns == list(rel.columns), f"{df.columns} != {rel.columns}"
    assert_same_rows(spark_rows(df), normalize(rel.fetchall()), ordered=ordered)
