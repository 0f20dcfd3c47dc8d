"""Categorisation and place-search jobs over the stored event table.

Each job returns one row per stored event (or per dictionary entry) with the
intermediate result a user inspects when tuning the dictionary or the
gazetteer. The SQL constants state the same results for DuckDB, with the same
regular expressions (RE2 and Java agree on them for the texts involved).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions import geocode as G
from sentinela.functions.text import ENTITY_PATTERN, PHRASE_ANY_LANGUAGE, TOKEN_PATTERN, phrase_pattern, tokens
from sentinela.operators import categories as C
from sentinela.operators import geo
from sentinela.operators import quality as Q
from sentinela.schemas import EVENT_KEY
from sentinela.sources.tables import language_setting, read_categories, read_events, read_gazetteer, read_settings


def category_keywords(spark: SparkSession, base: str) -> DataFrame:
    """One row per category and keyword, with the category's priority."""
    return C.category_keywords(read_categories(spark, base))


_KEYWORDS_CTE = r"""
cats AS (
  SELECT category_name, CAST(rank() OVER (ORDER BY category_name) AS INTEGER) AS priority
  FROM event_categories WHERE category_name IS NOT NULL
),
kw AS (
  SELECT DISTINCT c.category_name, p.priority,
         regexp_replace(t.k, '^\s+|\s+$', '', 'g') AS keyword
  FROM event_categories c, unnest(string_split(c.keywords, ',')) AS t(k), cats p
  WHERE p.category_name = c.category_name AND regexp_replace(t.k, '^\s+|\s+$', '', 'g') <> ''
)"""

CATEGORY_KEYWORDS_SQL = f"""
WITH {_KEYWORDS_CTE}
SELECT category_name, priority, keyword FROM kw
"""


def monitoring_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The comma-separated keyword list the post relay tracks."""
    return C.monitoring_keywords(read_categories(spark, base))


MONITORING_KEYWORDS_SQL = """
SELECT coalesce(string_agg(keywords, ',' ORDER BY category_name), '') AS keywords
FROM event_categories WHERE keywords IS NOT NULL
"""


def tokenize_events(spark: SparkSession, base: str) -> DataFrame:
    """Word tokens of every event text."""
    return read_events(spark, base).select(*EVENT_KEY, tokens(F.col("event_desc")).alias("tokens"))


TOKENIZE_EVENTS_SQL = f"""
SELECT source_type, source_id, regexp_extract_all(event_desc, '{TOKEN_PATTERN}') AS tokens
FROM incident_events
"""


def categorize_events(spark: SparkSession, base: str) -> DataFrame:
    """Each event's category after matching its words against the dictionary."""
    out = C.categorize_events(read_events(spark, base), read_categories(spark, base))
    return out.select(*EVENT_KEY, "category_name")


CATEGORIZE_EVENTS_SQL = f"""
WITH {_KEYWORDS_CTE},
ev AS (
  SELECT source_type, source_id, category_name,
         regexp_extract_all(event_desc, '{TOKEN_PATTERN}') AS toks
  FROM incident_events
),
best AS (
  SELECT e.source_type, e.source_id, max_by(k.category_name, k.priority) AS cat
  FROM ev e JOIN kw k ON list_contains(e.toks, k.keyword)
  GROUP BY e.source_type, e.source_id
)
SELECT e.source_type, e.source_id, coalesce(b.cat, e.category_name) AS category_name
FROM ev e LEFT JOIN best b ON b.source_type = e.source_type AND b.source_id = e.source_id
"""


def recategorize_all_events(spark: SparkSession, base: str) -> DataFrame:
    """Old and new category of every event under the current dictionary."""
    return C.recategorize_all_events(read_events(spark, base), read_categories(spark, base))


RECATEGORIZE_ALL_EVENTS_SQL = f"""
WITH {_KEYWORDS_CTE},
ev AS (
  SELECT source_type, source_id, category_name,
         regexp_extract_all(event_desc, '{TOKEN_PATTERN}') AS toks
  FROM incident_events
),
best AS (
  SELECT e.source_type, e.source_id, max_by(k.category_name, k.priority) AS cat
  FROM ev e JOIN kw k ON list_contains(e.toks, k.keyword)
  GROUP BY e.source_type, e.source_id
)
SELECT e.source_type, e.source_id, e.category_name AS old_category, b.cat AS new_category,
       e.category_name IS DISTINCT FROM b.cat AS changed
FROM ev e LEFT JOIN best b ON b.source_type = e.source_type AND b.source_id = e.source_id
"""


def keyword_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Events whose words match two or more categories, with the category that wins."""
    return C.keyword_conflicts(read_events(spark, base), read_categories(spark, base))


KEYWORD_CONFLICTS_SQL = f"""
WITH {_KEYWORDS_CTE},
ev AS (
  SELECT source_type, source_id, regexp_extract_all(event_desc, '{TOKEN_PATTERN}') AS toks
  FROM incident_events
),
hits AS (
  SELECT e.source_type, e.source_id, list_sort(list_distinct(list(k.category_name))) AS categories
  FROM ev e JOIN kw k ON list_contains(e.toks, k.keyword)
  GROUP BY e.source_type, e.source_id
)
SELECT source_type, source_id, categories, categories[-1] AS chosen
FROM hits WHERE len(categories) >= 2
"""


def keyword_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many events each dictionary keyword matches."""
    return C.keyword_hit_counts(read_events(spark, base), read_categories(spark, base))


KEYWORD_HIT_COUNTS_SQL = f"""
WITH {_KEYWORDS_CTE},
ev AS (SELECT regexp_extract_all(event_desc, '{TOKEN_PATTERN}') AS toks FROM incident_events)
SELECT k.category_name, k.keyword,
       (SELECT count(*) FROM ev WHERE list_contains(ev.toks, k.keyword)) AS events
FROM kw k
"""


def dictionary_lint(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary entries that can never match or match ambiguously."""
    return C.dictionary_lint(read_categories(spark, base))


_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

DICTIONARY_LINT_SQL = f"""
WITH parts AS (
  SELECT c.category_name, c.keywords, u.k AS keyword, {_TRIM.format("u.k")} AS trimmed
  FROM event_categories c, unnest(string_split(c.keywords, ',')) AS u(k)
),
filled AS (SELECT * FROM parts WHERE trimmed <> ''),
owners AS (SELECT trimmed, count(DISTINCT category_name) AS n FROM filled GROUP BY trimmed),
spellings AS (SELECT lower(trimmed) AS folded, count(DISTINCT trimmed) AS n FROM filled GROUP BY 1),
problems AS (
  SELECT category_name, CAST(NULL AS VARCHAR) AS keyword, 'no_keywords' AS problem FROM event_categories
  WHERE category_name NOT IN (SELECT category_name FROM filled)
  UNION ALL SELECT category_name, keyword, 'empty' FROM parts WHERE trimmed = ''
  UNION ALL SELECT category_name, keyword, 'padded' FROM filled WHERE keyword <> trimmed
  UNION ALL SELECT category_name, keyword, 'multi_word' FROM filled WHERE regexp_matches(trimmed, '\\s')
  UNION ALL SELECT f.category_name, f.keyword, 'shared' FROM filled f JOIN owners o USING (trimmed) WHERE o.n > 1
  UNION ALL SELECT f.category_name, f.keyword, 'case_variant' FROM filled f
    JOIN spellings s ON s.folded = lower(f.trimmed) WHERE s.n > 1
)
SELECT DISTINCT category_name, keyword, problem FROM problems
"""

VALIDATE_GAZETTEER_SQL = f"""
WITH per_key AS (SELECT query_key, count(*) AS n, max(response) AS response FROM gazetteer GROUP BY query_key),
parsed AS (
  SELECT *, coalesce(try(json_valid(response) AND json_type(response) = 'OBJECT'), false) AS ok FROM per_key
),
fields AS (
  SELECT *, CASE WHEN ok THEN json_extract_string(response, '$.status') END AS status,
         CASE WHEN ok THEN json_array_length(json_extract(response, '$.results')) END AS results
  FROM parsed
),
problems AS (
  SELECT query_key, 'duplicate' AS problem FROM fields WHERE n > 1
  UNION ALL SELECT query_key, 'untidy_key' FROM fields
    WHERE query_key <> regexp_replace(lower({_TRIM.format("query_key")}), '\\s+', ' ', 'g')
  UNION ALL SELECT query_key, 'bad_json' FROM fields WHERE NOT ok
  UNION ALL SELECT query_key, 'error_status' FROM fields WHERE status IS NULL OR status NOT IN ('OK', 'ZERO_RESULTS')
  UNION ALL SELECT query_key, 'ok_without_results' FROM fields WHERE status = 'OK' AND coalesce(results, 0) = 0
)
SELECT DISTINCT query_key, problem FROM problems
"""


def location_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The place phrase of every event text."""
    return geo.with_place_query(read_events(spark, base)).select(*EVENT_KEY, "phrase")


_PHRASE_EXPR = f"""CASE WHEN lang = 'pt'
  THEN nullif(regexp_extract(event_desc, '{phrase_pattern("pt")}', 1), '')
  ELSE nullif(regexp_extract(event_desc, '{PHRASE_ANY_LANGUAGE}', 1), '') END"""

LOCATION_PHRASES_SQL = f"""
SELECT source_type, source_id, {_PHRASE_EXPR} AS phrase FROM incident_events
"""


def location_phrases_compat(spark: SparkSession, base: str) -> DataFrame:
    """The legacy place-phrase capture, kept to compare older results with the corrected phrase."""
    return geo.with_place_query(read_events(spark, base), compat=True).select(*EVENT_KEY, "phrase")


LOCATION_PHRASES_COMPAT_SQL = r"""
SELECT source_type, source_id,
  CASE WHEN lang = 'pt'
    THEN nullif(regexp_extract(event_desc, '(?m)^.*[aemno|]\s([A-Z][a-z]+.*)', 1), '')
    ELSE nullif(regexp_extract(event_desc, '(?m)^.*\s([A-Z][a-z]+.*)', 1), '') END AS phrase
FROM incident_events
"""


def place_entities(spark: SparkSession, base: str) -> DataFrame:
    """Capitalised runs of the place phrase and the query built from them."""
    return geo.with_place_query(read_events(spark, base)).select(*EVENT_KEY, "entities", "place_query")


_ENTITIES_CTE = f"""
ph AS (SELECT *, {_PHRASE_EXPR} AS phrase FROM incident_events),
en AS (SELECT *, regexp_extract_all(phrase, '{ENTITY_PATTERN}') AS entities FROM ph),
q AS (
  SELECT *, CASE WHEN len(entities) > 0 THEN array_to_string(entities, ' ') END AS place_query FROM en
)"""

PLACE_ENTITIES_SQL = f"""
WITH {_ENTITIES_CTE}
SELECT source_type, source_id, entities, place_query FROM q
"""


def geocode_events(spark: SparkSession, base: str) -> DataFrame:
    """Each event's place query and the stored answer for it, if any."""
    g = geo.geocoded(read_events(spark, base), read_gazetteer(spark, base), keep_response=True)
    return g.select(*EVENT_KEY, "place_query", "response")


_GAZETTEER_CTE = """
gz AS (SELECT DISTINCT query_key, response FROM gazetteer),
valid AS (SELECT query_key, response FROM gz WHERE json_valid(response) AND json_type(response) = 'OBJECT'),
parsed AS (
  SELECT query_key,
         json_extract_string(response, '$.status') AS status,
         from_json(json_extract(response, '$.results[0].address_components'),
                   '[{"long_name": "VARCHAR", "types": ["VARCHAR"]}]') AS comps,
         json_extract(response, '$.results[0].geometry.location') AS loc
  FROM valid
),
ans AS (SELECT gz.query_key, gz.response, p.status, p.comps, p.loc FROM gz LEFT JOIN parsed p USING (query_key))"""

GEOCODE_EVENTS_SQL = f"""
WITH {_ENTITIES_CTE}, {_GAZETTEER_CTE}
SELECT q.source_type, q.source_id, q.place_query, ans.response
FROM q LEFT JOIN ans ON ans.query_key = lower(q.place_query)
"""


def flatten_geocodes(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates and address parts of every event whose stored answer is OK."""
    return geo.flatten_geocodes(read_events(spark, base), read_gazetteer(spark, base))


def _part_sql(kind: str) -> str:
    return f"list_filter(comps, lambda c: list_contains(c.types, '{kind}'))[-1].long_name"


_LEVEL_SQL = "greatest(-1, " + ", ".join(
    f"CASE WHEN len(list_filter(comps, lambda c: list_contains(c.types, '{kind}'))) > 0 THEN {level} END"
    for _, kind, level in G.ADDRESS_PARTS
) + ")"

FLATTEN_GEOCODES_SQL = f"""
WITH {_ENTITIES_CTE}, {_GAZETTEER_CTE}
SELECT q.source_type, q.source_id,
       CAST(json_extract(ans.loc, '$.lat') AS DOUBLE) AS latitude,
       CAST(json_extract(ans.loc, '$.lng') AS DOUBLE) AS longitude,
       {', '.join(f"{_part_sql(kind)} AS {name}" for name, kind, _ in G.ADDRESS_PARTS)}
FROM q JOIN ans ON ans.query_key = lower(q.place_query)
WHERE ans.status = 'OK'
"""


def location_levels(spark: SparkSession, base: str) -> DataFrame:
    """The most precise address level of every event whose stored answer is OK."""
    g = geo.geocoded(read_events(spark, base), read_gazetteer(spark, base))
    return g.where(F.col("_status") == F.lit(G.STATUS_OK)).select(
        *EVENT_KEY, F.col("_level").cast("int").alias("location_level")
    )


LOCATION_LEVELS_SQL = f"""
WITH {_ENTITIES_CTE}, {_GAZETTEER_CTE}
SELECT q.source_type, q.source_id, CAST({_LEVEL_SQL} AS INTEGER) AS location_level
FROM q JOIN ans ON ans.query_key = lower(q.place_query)
WHERE ans.status = 'OK'
"""


def geocode_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each event's place-search outcome and the level it gives."""
    g = geo.geocoded(read_events(spark, base), read_gazetteer(spark, base))
    return g.select(*EVENT_KEY, "outcome", F.col("new_level").alias("location_level"))


_OUTCOME_SQL = """CASE WHEN q.phrase IS NULL THEN 'no_phrase'
  WHEN q.place_query IS NULL THEN 'no_entity'
  WHEN ans.query_key IS NULL THEN 'not_found'
  WHEN ans.status = 'OK' THEN 'located'
  WHEN ans.status = 'ZERO_RESULTS' THEN 'not_found'
  ELSE 'retry' END"""

GEOCODE_OUTCOMES_SQL = f"""
WITH {_ENTITIES_CTE}, {_GAZETTEER_CTE},
o AS (
  SELECT q.source_type, q.source_id, {_OUTCOME_SQL} AS outcome, {_LEVEL_SQL} AS lvl
  FROM q LEFT JOIN ans ON ans.query_key = lower(q.place_query)
)
SELECT source_type, source_id, outcome,
       CAST(CASE WHEN outcome = 'located' THEN lvl WHEN outcome = 'retry' THEN NULL ELSE -1 END AS INTEGER)
         AS location_level
FROM o
"""


def enrichment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes of one enrichment run over the pending events."""
    g = geo.geocoded(read_events(spark, base).where(F.col("location_level").isNull()), read_gazetteer(spark, base))
    return g.groupBy("outcome").agg(F.count(F.lit(1)).alias("total"))


ENRICHMENT_SUMMARY_SQL = f"""
WITH {_ENTITIES_CTE}, {_GAZETTEER_CTE}
SELECT {_OUTCOME_SQL} AS outcome, count(*) AS total
FROM q LEFT JOIN ans ON ans.query_key = lower(q.place_query)
WHERE q.location_level IS NULL
GROUP BY outcome
"""


def gazetteer_misses(spark: SparkSession, base: str) -> DataFrame:
    """Place queries the gazetteer cannot answer, most frequent first."""
    events = geo.with_place_query(read_events(spark, base))
    queries = events.where(F.col("place_query").isNotNull()).groupBy(
        F.lower(F.col("place_query")).alias("query_key")
    ).agg(F.count(F.lit(1)).alias("events"))
    keys = read_gazetteer(spark, base).select("query_key").distinct()
    return queries.join(keys, on="query_key", how="left_anti").orderBy(F.desc("events"), F.asc("query_key"))


GAZETTEER_MISSES_SQL = f"""
WITH {_ENTITIES_CTE}
SELECT lower(place_query) AS query_key, count(*) AS events
FROM q
WHERE place_query IS NOT NULL AND lower(place_query) NOT IN (SELECT query_key FROM gazetteer)
GROUP BY 1
ORDER BY events DESC, query_key
"""


def place_query_counts(spark: SparkSession, base: str) -> DataFrame:
    """Demand per lower-cased place query and what the gazetteer answers for it."""
    events = geo.with_place_query(read_events(spark, base))
    queries = events.where(F.col("place_query").isNotNull()).groupBy(
        F.lower(F.col("place_query")).alias("query_key")
    ).agg(F.count(F.lit(1)).alias("events"))
    answers = geo.prepare_gazetteer(read_gazetteer(spark, base)).select("query_key", "_matched", "_status")
    joined = queries.join(answers, on="query_key", how="left")
    status = F.when(F.col("_matched").isNull(), F.lit("MISSING")).otherwise(F.col("_status"))
    return joined.select("query_key", "events", status.alias("status"))


PLACE_QUERY_COUNTS_SQL = f"""
WITH {_ENTITIES_CTE}, {_GAZETTEER_CTE},
d AS (SELECT lower(place_query) AS query_key, count(*) AS events FROM q WHERE place_query IS NOT NULL GROUP BY 1)
SELECT d.query_key, d.events, CASE WHEN ans.query_key IS NULL THEN 'MISSING' ELSE ans.status END AS status
FROM d LEFT JOIN ans ON ans.query_key = d.query_key
"""


def retry_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Pending events whose stored answer is a transient error."""
    from sentinela.operators.enrich import retry_backlog as backlog

    return backlog(read_events(spark, base), read_gazetteer(spark, base))


RETRY_BACKLOG_SQL = f"""
WITH {_ENTITIES_CTE}, {_GAZETTEER_CTE}
SELECT q.source_type, q.source_id, q.place_query, ans.status
FROM q LEFT JOIN ans ON ans.query_key = lower(q.place_query)
WHERE q.location_level IS NULL AND ({_OUTCOME_SQL}) = 'retry'
"""


def pending_events(spark: SparkSession, base: str) -> DataFrame:
    """The whole enrichment work queue."""
    return read_events(spark, base).where(F.col("location_level").isNull())


PENDING_EVENTS_SQL = "SELECT * FROM incident_events WHERE location_level IS NULL"


def validate_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    """Problems of the gazetteer: repeated or untidy keys, bad answers, error statuses."""
    return Q.validate_gazetteer(read_gazetteer(spark, base))


def validate_event_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Stored values that break the event table's own rules."""
    return Q.validate_event_snapshot(read_events(spark, base), read_categories(spark, base))


VALIDATE_EVENT_SNAPSHOT_SQL = """
WITH checks AS (
  SELECT source_type, source_id, 'level_out_of_range' AS problem FROM incident_events
    WHERE location_level IS NOT NULL AND location_level NOT BETWEEN -1 AND 4
  UNION ALL SELECT source_type, source_id, 'bad_coordinates' FROM incident_events
    WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
  UNION ALL SELECT source_type, source_id, 'half_coordinates' FROM incident_events
    WHERE (latitude IS NULL) <> (longitude IS NULL)
  UNION ALL SELECT source_type, source_id, 'located_without_coordinates' FROM incident_events
    WHERE location_level BETWEEN 0 AND 4 AND (latitude IS NULL OR longitude IS NULL)
  UNION ALL SELECT source_type, source_id, 'missing_time' FROM incident_events WHERE timestamp_ms IS NULL
  UNION ALL SELECT source_type, source_id, 'missing_text' FROM incident_events WHERE event_desc IS NULL
  UNION ALL SELECT source_type, source_id, 'unknown_category' FROM incident_events
    WHERE category_name IS NOT NULL
      AND category_name NOT IN (SELECT category_name FROM event_categories WHERE category_name IS NOT NULL)
)
SELECT DISTINCT source_type, source_id, problem FROM checks
"""


def suggest_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Words of events that no keyword matches, to extend the dictionary."""
    return C.suggest_keywords(read_events(spark, base), read_categories(spark, base), language_setting(read_settings(spark, base)))


SUGGEST_KEYWORDS_SQL = f"""
WITH {_KEYWORDS_CTE},
own AS (
  SELECT regexp_extract_all(event_desc, '{TOKEN_PATTERN}') AS tokens FROM incident_events
  WHERE event_desc IS NOT NULL AND lang = (SELECT config_value FROM app_config WHERE config_key = 'TWITTER_LANG_FILTER')
),
marked AS (SELECT tokens, list_has_any(tokens, (SELECT list(keyword) FROM kw)) AS hit FROM own),
words AS (
  SELECT word, count(*) FILTER (WHERE NOT hit) AS unmatched, count(*) FILTER (WHERE hit) AS matched
  FROM (SELECT hit, unnest(list_distinct(list_transform(tokens, lambda t: lower(t)))) AS word FROM marked)
  GROUP BY word
)
SELECT word, unmatched, matched FROM words
WHERE unmatched >= 5 AND unmatched * (SELECT count(*) FROM marked WHERE hit) >= 5 * matched * (SELECT count(*) FROM marked WHERE NOT hit)
ORDER BY unmatched DESC, word
"""
