"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest


from sentinela.session import local_session

TABLES = ["post_lines", "incident_events", "event_categories", "app_config", "gazetteer"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    return local_session(8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def duck(base: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def duck_chain(base: str, steps: list[str], sql: str) -> list[tuple]:
    """Run `sql` after replacing the event table by the result of each step in turn."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    for i, step in enumerate(steps):
        con.execute(f"CREATE TABLE step_{i} AS {step}")
        con.execute("DROP VIEW IF EXISTS incident_events")
        con.execute(f"CREATE OR REPLACE VIEW incident_events AS SELECT * FROM step_{i}")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = norm_rows(actual), norm_rows(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
