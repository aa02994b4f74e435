"""Shared fixtures: one local session, the test-data folder and a DuckDB connection."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pytest

from zonelake.session import build_session

TABLES = [
    "registry",
    "submissions",
    "history_pages",
    "raw_filings",
    "scan_ledger",
    "findings",
    "grants",
    "suppression_rules",
    "ticker_map",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="zonelake-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return ("float", round(value, 9))
    if isinstance(value, decimal.Decimal):
        return ("float", round(float(value), 9))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def as_multiset(rows) -> list:
    return sorted((normalise(tuple(r)) for r in rows), key=repr)
