"""Report jobs over the stored event table, each with the SQL that states its result.

Every job reads `incident_events` from a base folder and returns a lazy
DataFrame. The SQL constants beside them say the same thing in plain SQL over
views named after the tables; the test suite runs them with DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators import incidents
from sentinela.operators import reports as R
from sentinela.operators.publishing import AREA, open_incidents
from sentinela.sources.tables import read_events

# Parameters the dashboard uses by default.
STATE_CATEGORY = "Tiroteio"
MAP_DAY = "2024-04-06"
MAP_FIRST_HOUR = 9
MAP_LAST_HOUR = 17
TREND_AS_OF = "2024-05-31"


def events_by_state(spark: SparkSession, base: str, category: str = STATE_CATEGORY) -> DataFrame:
    """Brazilian events of one category per state, both spellings merged, largest first."""
    return R.events_by_state(read_events(spark, base), category)


EVENTS_BY_STATE_SQL = """
SELECT count(*) AS total, replace(state, 'State of ', '') AS rep_state
FROM incident_events
WHERE country = 'Brazil' AND state IS NOT NULL AND category_name = 'Tiroteio'
GROUP BY rep_state
ORDER BY total DESC, rep_state
"""


def events_by_state_category(spark: SparkSession, base: str) -> DataFrame:
    """Brazilian events per state and category, accidents excluded, largest first."""
    return R.events_by_state_category(read_events(spark, base))


EVENTS_BY_STATE_CATEGORY_SQL = """
SELECT count(*) AS total, replace(state, 'State of ', '') AS rep_state, category_name
FROM incident_events
WHERE country = 'Brazil' AND state IS NOT NULL AND category_name IS NOT NULL
  AND category_name <> 'Acidente'
GROUP BY rep_state, category_name
ORDER BY total DESC, rep_state, category_name
"""


def daily_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Brazilian categorised events per UTC day and category over all history."""
    return R.daily_category_counts(read_events(spark, base))


_DAY = "strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m-%d')"

DAILY_CATEGORY_COUNTS_SQL = f"""
SELECT count(*) AS total, {_DAY} AS event_date, category_name
FROM incident_events
WHERE country = 'Brazil' AND category_name IS NOT NULL
GROUP BY event_date, category_name
ORDER BY event_date, category_name
"""


def daily_category_counts_last_30_days(spark: SparkSession, base: str, as_of: str = TREND_AS_OF) -> DataFrame:
    """The daily trend restricted to the 30 days ending on `as_of`."""
    first, last = R.last_days(as_of, 30)
    events = read_events(spark, base, days=(first, last))
    return R.daily_category_counts(events, first_day=first, last_day=last)


DAILY_CATEGORY_COUNTS_LAST_30_DAYS_SQL = f"""
SELECT count(*) AS total, {_DAY} AS event_date, category_name
FROM incident_events
WHERE country = 'Brazil' AND category_name IS NOT NULL
  AND {_DAY} BETWEEN '2024-05-02' AND '2024-05-31'
GROUP BY event_date, category_name
ORDER BY event_date, category_name
"""


def daily_category_counts_no_accidents(spark: SparkSession, base: str) -> DataFrame:
    """The daily trend used for analysis, accidents excluded."""
    return R.daily_category_counts(read_events(spark, base), exclude=R.ACCIDENTS)


DAILY_CATEGORY_COUNTS_NO_ACCIDENTS_SQL = f"""
SELECT count(*) AS total, {_DAY} AS event_date, category_name
FROM incident_events
WHERE country = 'Brazil' AND category_name IS NOT NULL AND category_name <> 'Acidente'
GROUP BY event_date, category_name
ORDER BY event_date, category_name
"""


def category_series(spark: SparkSession, base: str) -> DataFrame:
    """The daily trend as one date-ordered series per category."""
    return R.category_series(R.daily_category_counts(read_events(spark, base)))


CATEGORY_SERIES_SQL = f"""
WITH daily AS (
  SELECT count(*) AS total, {_DAY} AS event_date, category_name
  FROM incident_events
  WHERE country = 'Brazil' AND category_name IS NOT NULL
  GROUP BY event_date, category_name
)
SELECT category_name, list(event_date ORDER BY event_date) AS dates,
       list(total ORDER BY event_date) AS totals
FROM daily GROUP BY category_name
"""


def events_by_city_category(spark: SparkSession, base: str) -> DataFrame:
    """Brazilian events per city, state and category, accidents excluded, largest first."""
    return R.events_by_city_category(read_events(spark, base))


EVENTS_BY_CITY_CATEGORY_SQL = """
SELECT count(*) AS total, city, replace(state, 'State of ', '') AS state_name, category_name
FROM incident_events
WHERE country = 'Brazil' AND city IS NOT NULL AND category_name IS NOT NULL
  AND category_name <> 'Acidente'
GROUP BY city, state_name, category_name
ORDER BY total DESC, city, state_name NULLS LAST, category_name
"""


def distinct_categories(spark: SparkSession, base: str) -> DataFrame:
    """Categories in use, any country."""
    return R.distinct_categories(read_events(spark, base))


DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category_name FROM incident_events WHERE category_name IS NOT NULL
"""


def category_options(spark: SparkSession, base: str) -> DataFrame:
    """Sorted categories in use, as label and value."""
    return R.category_options(read_events(spark, base))


CATEGORY_OPTIONS_SQL = """
SELECT DISTINCT category_name AS label, category_name AS value
FROM incident_events WHERE category_name IS NOT NULL ORDER BY value
"""


def sender_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per sender display name; namesakes merge."""
    return R.sender_counts(read_events(spark, base))


SENDER_COUNTS_SQL = """
SELECT sender_name, count(*) AS cnt FROM incident_events GROUP BY sender_name
"""


def top_senders(spark: SparkSession, base: str) -> DataFrame:
    """The ten display names with the most events."""
    return R.top_senders(read_events(spark, base))


TOP_SENDERS_SQL = """
SELECT sender_name, count(*) AS cnt FROM incident_events GROUP BY sender_name
ORDER BY cnt DESC, sender_name NULLS LAST LIMIT 10
"""


def top_cities(spark: SparkSession, base: str, category: str = STATE_CATEGORY) -> DataFrame:
    """The ten Brazilian city and state pairs with the most events of one category."""
    return R.top_cities(read_events(spark, base), category)


TOP_CITIES_SQL = """
SELECT count(*) AS total, city AS cidade, replace(state, 'State of ', '') AS estado
FROM incident_events
WHERE country = 'Brazil' AND city IS NOT NULL AND category_name = 'Tiroteio'
GROUP BY cidade, estado
ORDER BY total DESC, cidade NULLS LAST, estado NULLS LAST LIMIT 10
"""


def top_cities_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Top ten Brazilian city and state pairs of every category at once."""
    return R.top_cities_per_category(read_events(spark, base))


TOP_CITIES_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT category_name, city AS cidade, replace(state, 'State of ', '') AS estado, count(*) AS total
  FROM incident_events
  WHERE country = 'Brazil' AND city IS NOT NULL AND category_name IS NOT NULL
  GROUP BY category_name, cidade, estado
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_name
         ORDER BY total DESC, cidade NULLS LAST, estado NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT category_name, rank, total, cidade, estado FROM r WHERE rank <= 10
"""


def top_senders_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Top ten display names of every category."""
    return R.top_senders_per_category(read_events(spark, base))


TOP_SENDERS_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT category_name, sender_name, count(*) AS cnt
  FROM incident_events WHERE category_name IS NOT NULL
  GROUP BY category_name, sender_name
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_name
         ORDER BY cnt DESC, sender_name NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT category_name, rank, sender_name, cnt FROM r WHERE rank <= 10
"""


def sender_counts_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Events per sender account, with the display names it used."""
    return R.sender_counts_by_id(read_events(spark, base))


SENDER_COUNTS_BY_ID_SQL = """
SELECT sender_id, count(*) AS cnt,
       coalesce(list_sort(list_distinct(list(sender_name))), []) AS names,
       max(sender_influence) AS max_influence
FROM incident_events GROUP BY sender_id
"""


def events_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Brazilian events per neighbourhood, city and category, largest first."""
    return R.events_by_neighborhood(read_events(spark, base))


EVENTS_BY_NEIGHBORHOOD_SQL = """
SELECT count(*) AS total, neighborhood, city, category_name
FROM incident_events
WHERE country = 'Brazil' AND neighborhood IS NOT NULL AND category_name IS NOT NULL
GROUP BY neighborhood, city, category_name
ORDER BY total DESC, neighborhood, city NULLS LAST, category_name
"""


def location_level_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Stored events per location level, pending included."""
    return R.location_level_distribution(read_events(spark, base))


LOCATION_LEVEL_DISTRIBUTION_SQL = """
SELECT location_level, count(*) AS events, count(category_name) AS with_category
FROM incident_events GROUP BY location_level
"""


def category_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the share of events with a category and how many are located or pending."""
    return R.category_coverage(read_events(spark, base))


CATEGORY_COVERAGE_SQL = f"""
SELECT {_DAY} AS event_date, count(*) AS events, count(category_name) AS categorised,
       count(*) FILTER (WHERE location_level BETWEEN 0 AND 4) AS located,
       count(*) FILTER (WHERE location_level IS NULL) AS pending,
       count(category_name)::DOUBLE / count(*) AS categorised_share
FROM incident_events GROUP BY event_date
"""


def city_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts per Brazilian city and category."""
    return R.city_daily_trend(read_events(spark, base))


CITY_DAILY_TREND_SQL = f"""
SELECT {_DAY} AS event_date, city, replace(state, 'State of ', '') AS state_name, category_name,
       count(*) AS total
FROM incident_events
WHERE country = 'Brazil' AND city IS NOT NULL AND category_name IS NOT NULL
GROUP BY event_date, city, state_name, category_name
"""


def hourly_category_profile(spark: SparkSession, base: str) -> DataFrame:
    """Brazilian categorised events per category and UTC hour of day."""
    return R.hourly_category_profile(read_events(spark, base))


HOURLY_CATEGORY_PROFILE_SQL = """
SELECT category_name, CAST(hour(make_timestamp(timestamp_ms * 1000)) AS INTEGER) AS hour_of_day,
       count(*) AS total
FROM incident_events
WHERE country = 'Brazil' AND category_name IS NOT NULL
GROUP BY category_name, hour_of_day
"""


def map_points_by_hour(
    spark: SparkSession, base: str, day: str = MAP_DAY, first_hour: int = MAP_FIRST_HOUR, last_hour: int = MAP_LAST_HOUR
) -> DataFrame:
    """Map points of one day in an inclusive hour range."""
    return R.map_points_by_hour(read_events(spark, base, days=(day, day)), day, first_hour, last_hour)


_MAP_HOUR_FILTER = """
country = 'Brazil' AND latitude IS NOT NULL AND longitude IS NOT NULL AND category_name IS NOT NULL
  AND timestamp_ms >= epoch_ms(TIMESTAMP '2024-04-06 09:00:00')
  AND timestamp_ms < epoch_ms(TIMESTAMP '2024-04-06 18:00:00')
"""

MAP_POINTS_BY_HOUR_SQL = f"""
SELECT category_name, event_desc, CAST(hour(make_timestamp(timestamp_ms * 1000)) AS VARCHAR) AS hour_of_day,
       latitude, longitude
FROM incident_events
WHERE {_MAP_HOUR_FILTER}
"""


def map_point_labels(spark: SparkSession, base: str) -> DataFrame:
    """The hourly map points with their hover label."""
    return R.map_point_labels(map_points_by_hour(spark, base))


MAP_POINT_LABELS_SQL = f"""
SELECT category_name, event_desc, CAST(hour(make_timestamp(timestamp_ms * 1000)) AS VARCHAR) AS hour_of_day,
       latitude, longitude,
       category_name || '(' || CAST(hour(make_timestamp(timestamp_ms * 1000)) AS VARCHAR) || 'h) Texto: '
         || event_desc AS label
FROM incident_events
WHERE {_MAP_HOUR_FILTER}
"""


def map_points_by_day(spark: SparkSession, base: str, day: str = MAP_DAY) -> DataFrame:
    """One day's mapped events, accidents excluded, in time order."""
    return R.map_points_by_day(read_events(spark, base, days=(day, day)), day)


MAP_POINTS_BY_DAY_SQL = """
SELECT strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m-%d %H:%M') AS event_time,
       latitude, longitude, category_name
FROM incident_events
WHERE country = 'Brazil' AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND category_name IS NOT NULL AND category_name <> 'Acidente'
  AND strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m-%d') = '2024-04-06'
ORDER BY timestamp_ms
"""


def map_point_density(spark: SparkSession, base: str) -> DataFrame:
    """Mapped events per 0.1-degree cell and category."""
    return R.map_point_density(read_events(spark, base))


MAP_POINT_DENSITY_SQL = """
SELECT CAST(floor(latitude * 10) AS INTEGER) AS lat_cell, CAST(floor(longitude * 10) AS INTEGER) AS lng_cell,
       category_name, count(*) AS total
FROM incident_events
WHERE country = 'Brazil' AND latitude IS NOT NULL AND longitude IS NOT NULL AND category_name IS NOT NULL
GROUP BY lat_cell, lng_cell, category_name
"""


def events_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Stored events per country, with how many are located."""
    return R.events_by_country(read_events(spark, base))


EVENTS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS events, count(*) FILTER (WHERE location_level BETWEEN 0 AND 4) AS located
FROM incident_events GROUP BY country
"""


def state_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw state spellings merged into each cleaned state, with event counts."""
    return R.state_spelling_variants(read_events(spark, base))


STATE_SPELLING_VARIANTS_SQL = """
SELECT replace(state, 'State of ', '') AS rep_state, list_sort(list_distinct(list(state))) AS variants,
       count(*) AS events
FROM incident_events WHERE state IS NOT NULL GROUP BY rep_state
"""


def approx_distinct_senders_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct reporting accounts per Brazilian state."""
    return R.approx_distinct_senders_by_state(read_events(spark, base))


def approx_influence_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of sender followers per category."""
    return R.approx_influence_quantiles(read_events(spark, base))


def approx_top_senders(spark: SparkSession, base: str) -> DataFrame:
    """Display names holding at least 1% of all events."""
    return R.heavy_senders(read_events(spark, base), 0.01)


def pending_backlog_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The enrichment queue per day of the events waiting in it."""
    return R.pending_backlog_by_day(read_events(spark, base))


PENDING_BACKLOG_BY_DAY_SQL = f"""
SELECT {_DAY} AS event_date, count(*) AS pending, count(category_name) AS pending_categorised
FROM incident_events WHERE location_level IS NULL GROUP BY event_date
"""


def category_share_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Each category's share of a Brazilian state's categorised events."""
    return R.category_share_by_state(read_events(spark, base))


CATEGORY_SHARE_BY_STATE_SQL = """
WITH c AS (
  SELECT replace(state, 'State of ', '') AS rep_state, category_name, count(*) AS total
  FROM incident_events
  WHERE country = 'Brazil' AND state IS NOT NULL AND category_name IS NOT NULL
  GROUP BY rep_state, category_name
)
SELECT rep_state, category_name, total, total::DOUBLE / sum(total) OVER (PARTITION BY rep_state) AS share FROM c
"""


APPROX_TOP_SENDERS_SQL = """
SELECT sender_name, count(*) AS cnt FROM incident_events GROUP BY sender_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM incident_events)
"""


def category_surges(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a Brazilian state has at least three times its usual events of a category."""
    return R.category_surges(read_events(spark, base))


CATEGORY_SURGES_SQL = """
WITH counted AS (
  SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, replace(state, 'State of ', '') AS rep_state, category_name, count(*) AS total
  FROM incident_events
  WHERE country = 'Brazil' AND state IS NOT NULL AND category_name IS NOT NULL AND timestamp_ms IS NOT NULL
  GROUP BY ALL
),
past AS (
  SELECT *, (SELECT coalesce(sum(b.total), 0) FROM counted b WHERE b.rep_state = a.rep_state
             AND b.category_name = a.category_name AND b.day BETWEEN a.day - 14 AND a.day - 1) AS past
  FROM counted a
)
SELECT strftime(day, '%Y-%m-%d') AS event_date, rep_state, category_name, total, past / 14 AS daily_mean
FROM past
WHERE total >= 3 AND 14 * total >= 3 * past AND day >= (SELECT min(day) FROM counted) + 14
"""


def group_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Events grouped into incidents: same category, within 2 km and 12 hours of each other."""
    return incidents.group_incidents(read_events(spark, base))


def publish_open_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Monthly incident counts for publication, each in the finest area with at least five reporting accounts."""
    return open_incidents(read_events(spark, base))


def _level_sql(depth: int, parts: tuple[str, ...] = AREA) -> str:
    """The cells of one area level, and the rows that go on to the level above."""
    key = ", ".join(("month", "category_name", *parts[:depth]))
    same = " AND ".join(f"c.{name} = r.{name}" for name in ("month", "category_name", *parts[:depth]))
    here, above = f"rows_{depth}", f"rows_{depth - 1}"
    return f"""
cells_{depth} AS (
  SELECT {key}, count(*) AS events, count(DISTINCT sender_id) AS senders FROM {here}
  WHERE {parts[depth - 1]} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT sender_id) >= 5
),
{above} AS (
  SELECT r.* REPLACE (NULL AS {parts[depth - 1]}) FROM {here} r WHERE NOT EXISTS (FROM cells_{depth} c WHERE {same})
)"""


PUBLISH_OPEN_INCIDENTS_SQL = f"""
WITH named AS (
  SELECT strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m') AS month, category_name, country,
         replace(state, 'State of ', '') AS rep_state, city, neighborhood, sender_id
  FROM incident_events
  WHERE category_name IS NOT NULL AND country IS NOT NULL AND sender_id IS NOT NULL AND timestamp_ms IS NOT NULL
),
rows_4 AS (
  SELECT * REPLACE (CASE WHEN rep_state IS NOT NULL THEN city END AS city,
                    CASE WHEN rep_state IS NOT NULL AND city IS NOT NULL THEN neighborhood END AS neighborhood)
  FROM named
),{",".join(_level_sql(depth) for depth in (4, 3, 2, 1))}
SELECT month, category_name, country, rep_state, city, neighborhood, events, senders
FROM ({" UNION ALL BY NAME ".join(f"SELECT * FROM cells_{depth}" for depth in (4, 3, 2, 1))})
"""


def category_reach(spark: SparkSession, base: str) -> DataFrame:
    """Events, distinct reporting accounts and summed followers per category."""
    return R.category_reach(read_events(spark, base))


CATEGORY_REACH_SQL = """
SELECT category_name, count(*) AS events, count(DISTINCT sender_id) AS senders,
       CAST(sum(sender_influence) AS BIGINT) AS reach
FROM incident_events WHERE category_name IS NOT NULL GROUP BY category_name
"""


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """One refresh of the dashboard: reread the table and recompute its five reports.

    The five results are returned as one tagged table (report, payload as JSON)
    so a caller can fetch them with a single action.
    """
    from pyspark.sql import functions as F

    events = read_events(spark, base)
    parts = {
        "events_by_state": R.events_by_state(events, STATE_CATEGORY),
        "daily_category_counts": R.daily_category_counts(events),
        "top_cities": R.top_cities(events, STATE_CATEGORY),
        "map_points_by_hour": R.map_points_by_hour(
            read_events(spark, base, days=(MAP_DAY, MAP_DAY)), MAP_DAY, MAP_FIRST_HOUR, MAP_LAST_HOUR
        ),
        "distinct_categories": R.distinct_categories(events),
    }
    out = None
    for name, df in parts.items():
        tagged = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("payload"))
        out = tagged if out is None else out.unionByName(tagged)
    return out
