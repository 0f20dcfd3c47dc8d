"""The history of the event table against the table ingested up to each moment."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

import duckdb
import pytest

from sentinela.operators.history import table_at
from sentinela.plans import event_table
from sentinela.plans import ingest as I
from tests.conftest import TABLES, assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_gives_the_table_of_any_moment(spark, scale):
    base = data_dir(scale)
    history = event_table.event_history(spark, base).cache()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {'all_lines' if name == 'post_lines' else name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    middle, = con.execute("SELECT received_at FROM all_lines ORDER BY received_at LIMIT 1 OFFSET (SELECT count(*) // 2 FROM all_lines)").fetchone()
    for moment in (dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc), middle, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)):
        con.execute(f"CREATE OR REPLACE VIEW post_lines AS SELECT * FROM all_lines WHERE received_at <= '{moment.isoformat()}'")
        assert_same_rows(table_at(history, moment).collect(), con.execute(I.INGEST_POSTS_SQL).fetchall())
    periods = {}
    for row in history.orderBy("version").collect():
        periods.setdefault((row.source_type, row.source_id), []).append(row)
    assert max(map(len, periods.values())) > 3
    for rows in periods.values():
        assert [r.version for r in rows] == [*range(1, len(rows) + 1)] and rows[-1].valid_to is None
        for a, b in pairwise(rows):
            assert a.valid_to == b.valid_from and a[:19] != b[:19] and (a.valid_from is None or a.valid_from < b.valid_from)
