"""The shared event table: labels, purges, delete notices and compaction. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from sentinela.plans import event_table as T
from sentinela.plans import ingest as I
from tests.conftest import TABLES, assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (T.ingest_enrich_report, T.INGEST_ENRICH_REPORT_SQL),
    (T.ingest_batch_append, I.INGEST_POSTS_SQL),
    (T.compact_event_store, I.INGEST_POSTS_SQL),
    (T.apply_delete_notices, T.APPLY_DELETE_NOTICES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base).collect(), duck(base, sql))


def test_purge_between_two_ingests(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    con.execute("ALTER TABLE post_lines RENAME TO all_lines")
    for lines in ("received_at < '2024-05-01 00:00:00+00'", "received_at >= '2024-05-01 00:00:00+00'"):
        con.execute(f"CREATE OR REPLACE VIEW post_lines AS SELECT * FROM all_lines WHERE {lines}")
        con.execute(f"CREATE OR REPLACE TABLE merged AS {I.INGEST_POSTS_SQL}")
        con.execute("CREATE OR REPLACE TABLE incident_events AS SELECT * FROM merged")
        if "<" in lines:
            con.execute("DELETE FROM incident_events WHERE event_desc LIKE '%acident%'")
    assert_same_rows(T.purge_event_store(spark, sf001).collect(), con.execute("FROM merged").fetchall())


def post(post_id, text, time, original=None, **more):
    record = {"id": post_id, "timestamp_ms": str(time), "lang": "pt", "text": text, **more}
    if original is not None:
        record["retweeted_status"] = {"id": original, "lang": "pt", "text": text}
    return json.dumps(record)


def notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id}, "timestamp_ms": "1"}})


def files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}
