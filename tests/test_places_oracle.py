"""Categorisation and place-search jobs against the SQL that states their results."""

from __future__ import annotations

import pytest

from sentinela.plans import places as P
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.category_keywords, P.CATEGORY_KEYWORDS_SQL),
    (P.monitoring_keywords, P.MONITORING_KEYWORDS_SQL),
    (P.tokenize_events, P.TOKENIZE_EVENTS_SQL),
    (P.categorize_events, P.CATEGORIZE_EVENTS_SQL),
    (P.recategorize_all_events, P.RECATEGORIZE_ALL_EVENTS_SQL),
    (P.keyword_conflicts, P.KEYWORD_CONFLICTS_SQL),
    (P.keyword_hit_counts, P.KEYWORD_HIT_COUNTS_SQL),
    (P.location_phrases, P.LOCATION_PHRASES_SQL),
    (P.place_entities, P.PLACE_ENTITIES_SQL),
    (P.geocode_events, P.GEOCODE_EVENTS_SQL),
    (P.flatten_geocodes, P.FLATTEN_GEOCODES_SQL),
    (P.location_levels, P.LOCATION_LEVELS_SQL),
    (P.geocode_outcomes, P.GEOCODE_OUTCOMES_SQL),
    (P.enrichment_summary, P.ENRICHMENT_SUMMARY_SQL),
    (P.gazetteer_misses, P.GAZETTEER_MISSES_SQL),
    (P.place_query_counts, P.PLACE_QUERY_COUNTS_SQL),
    (P.retry_backlog, P.RETRY_BACKLOG_SQL),
    (P.pending_events, P.PENDING_EVENTS_SQL),
    (P.validate_event_snapshot, P.VALIDATE_EVENT_SNAPSHOT_SQL),
    (P.dictionary_lint, P.DICTIONARY_LINT_SQL),
    (P.validate_gazetteer, P.VALIDATE_GAZETTEER_SQL),
    (P.location_phrases_compat, P.LOCATION_PHRASES_COMPAT_SQL),
    (P.suggest_keywords, P.SUGGEST_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_place_job_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base).collect(), duck(base, sql))
