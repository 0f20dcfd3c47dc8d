"""Each report job against the SQL that states its result, run with DuckDB."""

from __future__ import annotations

import pytest

from sentinela.plans import reports as P
from tests.conftest import assert_same_rows, data_dir, duck

# (job, SQL, whether the row order is part of the result)
CASES = [
    (P.events_by_state, P.EVENTS_BY_STATE_SQL, True),
    (P.category_surges, P.CATEGORY_SURGES_SQL, False),
    (P.publish_open_incidents, P.PUBLISH_OPEN_INCIDENTS_SQL, False),
    (P.events_by_state_category, P.EVENTS_BY_STATE_CATEGORY_SQL, True),
    (P.daily_category_counts, P.DAILY_CATEGORY_COUNTS_SQL, True),
    (P.daily_category_counts_last_30_days, P.DAILY_CATEGORY_COUNTS_LAST_30_DAYS_SQL, True),
    (P.daily_category_counts_no_accidents, P.DAILY_CATEGORY_COUNTS_NO_ACCIDENTS_SQL, True),
    (P.category_series, P.CATEGORY_SERIES_SQL, False),
    (P.events_by_city_category, P.EVENTS_BY_CITY_CATEGORY_SQL, True),
    (P.distinct_categories, P.DISTINCT_CATEGORIES_SQL, False),
    (P.category_options, P.CATEGORY_OPTIONS_SQL, True),
    (P.sender_counts, P.SENDER_COUNTS_SQL, False),
    (P.top_senders, P.TOP_SENDERS_SQL, True),
    (P.top_cities, P.TOP_CITIES_SQL, True),
    (P.top_cities_per_category, P.TOP_CITIES_PER_CATEGORY_SQL, False),
    (P.top_senders_per_category, P.TOP_SENDERS_PER_CATEGORY_SQL, False),
    (P.sender_counts_by_id, P.SENDER_COUNTS_BY_ID_SQL, False),
    (P.events_by_neighborhood, P.EVENTS_BY_NEIGHBORHOOD_SQL, True),
    (P.location_level_distribution, P.LOCATION_LEVEL_DISTRIBUTION_SQL, False),
    (P.category_coverage, P.CATEGORY_COVERAGE_SQL, False),
    (P.city_daily_trend, P.CITY_DAILY_TREND_SQL, False),
    (P.hourly_category_profile, P.HOURLY_CATEGORY_PROFILE_SQL, False),
    (P.map_points_by_hour, P.MAP_POINTS_BY_HOUR_SQL, False),
    (P.map_point_labels, P.MAP_POINT_LABELS_SQL, False),
    (P.map_points_by_day, P.MAP_POINTS_BY_DAY_SQL, False),
    (P.map_point_density, P.MAP_POINT_DENSITY_SQL, False),
    (P.events_by_country, P.EVENTS_BY_COUNTRY_SQL, False),
    (P.state_spelling_variants, P.STATE_SPELLING_VARIANTS_SQL, False),
    (P.pending_backlog_by_day, P.PENDING_BACKLOG_BY_DAY_SQL, False),
    (P.category_share_by_state, P.CATEGORY_SHARE_BY_STATE_SQL, False),
    (P.approx_top_senders, P.APPROX_TOP_SENDERS_SQL, False),
    (P.category_reach, P.CATEGORY_REACH_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, ordered, scale):
    base = data_dir(scale)
    actual = job(spark, base).collect()
    expected = duck(base, sql)
    assert_same_rows(actual, expected, ordered)
