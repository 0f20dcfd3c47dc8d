"""Raw-line and ingest jobs against the SQL that states their results."""

from __future__ import annotations

import pytest

from sentinela.plans import ingest as P
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.read_post_line_pieces, P.READ_POST_LINES_SQL),
    (P.quarantine_bad_lines, P.QUARANTINE_BAD_LINES_SQL),
    (P.filter_language, P.FILTER_LANGUAGE_SQL),
    (P.unwrap_reposts, P.UNWRAP_REPOSTS_SQL),
    (P.posts_to_events, P.POSTS_TO_EVENTS_SQL),
    (P.latest_event_versions, P.LATEST_EVENT_VERSIONS_SQL),
    (P.ingest_posts, P.INGEST_POSTS_SQL),
    (P.changed_events, P.CHANGED_EVENTS_SQL),
    (P.duplicate_line_counts, P.DUPLICATE_LINE_COUNTS_SQL),
    (P.late_post_lines, P.LATE_POST_LINES_SQL),
    (P.language_mix, P.LANGUAGE_MIX_SQL),
    (P.repost_counts, P.REPOST_COUNTS_SQL),
    (P.viral_originals, P.VIRAL_ORIGINALS_SQL),
    (P.ingest_throughput, P.INGEST_THROUGHPUT_SQL),
    (P.quarantine_reasons_daily, P.QUARANTINE_REASONS_DAILY_SQL),
    (P.parse_posts, P.PARSE_POSTS_SQL),
    (P.track_keywords, P.TRACK_KEYWORDS_SQL),
    (P.lateness_histogram, P.LATENESS_HISTOGRAM_SQL),
    (P.coordinated_accounts, P.COORDINATED_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_job_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base).collect(), duck(base, sql))
