"""Comparing DataFrames with expected results as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import functools

import duckdb

TABLES = ("occurrences", "sighting_lines", "relative_lines")


def normalise(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.timestamp()
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in row) for row in df.collect())


@functools.lru_cache(maxsize=None)
def duckdb_for(data_dir: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], collections.Counter]:
    result = duckdb_for(data_dir).execute(sql)
    columns = [d[0] for d in result.description]
    return columns, collections.Counter(tuple(normalise(v) for v in row) for row in result.fetchall())


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    columns, expected = sql_rows(data_dir, sql)
    assert df.columns == columns
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
