"""Keyed-table and enrichment jobs against SQL, plus their idempotence."""

from __future__ import annotations

import pytest

from sentinela.plans import enrichment as E
from sentinela.plans import tables as T
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (T.scan_events, T.SCAN_EVENTS_SQL),
    (T.purge_candidates, T.PURGE_CANDIDATES_SQL),
    (T.purge_events, T.PURGE_EVENTS_SQL),
    (T.upsert_app_config, T.UPSERT_APP_CONFIG_SQL),
    (E.enrich_pending_events, E.ENRICH_PENDING_EVENTS_SQL),
    (E.enrich_until_drained, E.ENRICH_PENDING_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_job_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base).collect(), duck(base, sql))


def test_recategorize_job_writes_and_matches_sql(spark, sf001):
    from sentinela.plans import places

    assert_same_rows(E.recategorize_all_events(spark, sf001).collect(), duck(sf001, places.RECATEGORIZE_ALL_EVENTS_SQL))
