"""Jobs over the raw relay lines: parsing, quarantine, ingest and line statistics.

`ingest_posts` is the batch ingest: it parses the relay lines once, writes the
pieces that are not posts to a quarantine table, merges the accepted posts with
the stored event table as versions (highest version per key wins) and writes the
merged table as a new snapshot. Replaying the same lines changes nothing,
because a replayed version never outranks the version it repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.operators import keyed as K
from sentinela.operators import lines as L
from sentinela.operators import posts as PO
from sentinela.functions.text import TOKEN_PATTERN
from sentinela.schemas import EVENT_COLUMNS, EVENT_READ_SCHEMA
from sentinela.sources.tables import (
    language_setting,
    read_categories,
    read_events,
    read_post_lines,
    read_event_snapshot,
    read_settings,
    write_event_snapshot,
)
from sentinela.workspace import new_location


def _lang(spark: SparkSession, base: str) -> str | None:
    return language_setting(read_settings(spark, base))


def read_post_line_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every newline-separated piece of every received value, blanks included."""
    return PO.read_lines(read_post_lines(spark, base))


def parse_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every non-blank piece, flagged as post or not, with its outer fields."""
    return PO.parse_posts(read_post_lines(spark, base))


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Pieces that yield no post, with the reason."""
    return PO.quarantine(PO.parsed_lines(read_post_lines(spark, base)))


def filter_language(spark: SparkSession, base: str) -> DataFrame:
    """Posts in the configured language: outer id, time and language."""
    kept = PO.filter_language(PO.posts(read_post_lines(spark, base)), _lang(spark, base))
    p = F.col("post")
    return kept.select(
        p.getField("id").alias("id"), PO.post_time_ms(p).alias("timestamp_ms"), p.getField("lang").alias("lang")
    )


def unwrap_reposts(spark: SparkSession, base: str) -> DataFrame:
    """Posts in the configured language with reposts replaced by their originals."""
    kept = PO.filter_language(PO.posts(read_post_lines(spark, base)), _lang(spark, base))
    o = F.col("original")
    return PO.unwrap_reposts(kept).select(
        "outer_id",
        "is_repost",
        o.getField("id").alias("source_id"),
        o.getField("user").getField("id").alias("sender_id"),
        o.getField("lang").alias("lang"),
        "timestamp_ms",
    )


def posts_to_events(spark: SparkSession, base: str) -> DataFrame:
    """One event version per accepted post, no collapsing."""
    return PO.event_versions(read_post_lines(spark, base), _lang(spark, base))


def latest_event_versions(spark: SparkSession, base: str) -> DataFrame:
    """The event versions of the relay lines collapsed to one row per key."""
    return K.latest_versions(posts_to_events(spark, base))


def track_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Posts that mention a tracked dictionary term, any language."""
    kept = PO.track_keywords(PO.posts(read_post_lines(spark, base)), read_categories(spark, base))
    p = F.col("post")
    return kept.select(p.getField("id").alias("id"), PO.post_time_ms(p).alias("timestamp_ms"))


def merge_versions(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored rows and new versions collapsed to the winning row per key."""
    return K.latest_versions(stored.select(*EVENT_COLUMNS).unionByName(versions.select(*EVENT_COLUMNS)))


@dataclass
class IngestRun:
    """Where one ingest run wrote its outputs."""

    events: str
    quarantine: str
    versions: str


def run_ingest(
    spark: SparkSession, post_lines: DataFrame, lang: str | None, stored: DataFrame, location: str
) -> IngestRun:
    """Parse once, quarantine bad pieces, merge posts into the event table, write both.

    One pass over the relay lines writes a staged table partitioned by kind: the
    quarantine, delete notices and the new event versions. The merge then reads the versions
    back, so the lines are parsed once, nothing is cached, and a lost executor
    costs at most a retry of its own tasks.
    """
    run = IngestRun(events=f"{location}/events", quarantine=f"{location}/staged/kind=quarantine",
                    versions=f"{location}/staged/kind=version")
    PO.staged_pieces(post_lines, lang).write.mode("errorifexists").partitionBy("kind").parquet(f"{location}/staged")
    # A run without accepted posts has no folder of versions, so the whole staged table is read by kind.
    staged = spark.read.schema(T.StructType([*EVENT_READ_SCHEMA.fields, T.StructField("kind", T.StringType())])).parquet(f"{location}/staged")
    versions = staged.where(F.col("kind") == "version").drop("kind")
    write_event_snapshot(merge_versions(stored, versions), run.events)
    return run


def ingest_posts(spark: SparkSession, base: str) -> DataFrame:
    """Batch-ingest the relay lines into a new snapshot of the event table and read it back."""
    run = run_ingest(
        spark, read_post_lines(spark, base), _lang(spark, base), read_events(spark, base), new_location(spark, "ingest")
    )
    return read_event_snapshot(spark, run.events)


def changed_events(spark: SparkSession, base: str) -> DataFrame:
    """The rows one ingest of the relay lines would insert or update."""
    return K.merge_changes(read_events(spark, base), posts_to_events(spark, base))


def duplicate_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pieces received more than once."""
    return L.duplicate_line_counts(read_post_lines(spark, base))


def late_post_lines(spark: SparkSession, base: str) -> DataFrame:
    """Posts received more than an hour after their own time."""
    return L.late_post_lines(read_post_lines(spark, base))


def language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Posts per outer and reposted language."""
    return L.language_mix(read_post_lines(spark, base))


def repost_counts(spark: SparkSession, base: str) -> DataFrame:
    """Reposts, distinct reposters and last repost time per original."""
    return L.repost_counts(read_post_lines(spark, base))


def viral_originals(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most reposted originals."""
    return L.viral_originals(read_post_lines(spark, base))


def ingest_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Pieces received and posts accepted per 10-second window of arrival time."""
    return L.ingest_throughput(read_post_lines(spark, base), _lang(spark, base))


def quarantine_reasons_daily(spark: SparkSession, base: str) -> DataFrame:
    """Pieces without a post per UTC arrival day and reason, to watch the relay's health."""
    return L.quarantine_reasons_daily(read_post_lines(spark, base))


def lateness_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Posts by 10-minute bucket of arrival delay, to size stream watermarks."""
    return L.lateness_histogram(read_post_lines(spark, base))


def coordinated_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of accounts that keep reposting the same originals within an hour of each other."""
    return L.coordinated_accounts(read_post_lines(spark, base))


def rank_influential_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts by how far others pass on their posts, directly and through further accounts."""
    return L.influential_accounts(read_post_lines(spark, base))


# The SQL below states the same results for DuckDB over views named after the tables.

_PIECES_CTE = r"""
raw AS (SELECT unnest(string_split(value, chr(10))) AS line, received_at FROM post_lines),
pieces AS (
  SELECT regexp_replace(line, '\r$', '') AS line, received_at FROM raw
  WHERE NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')
),
cls AS (
  SELECT line, received_at,
         coalesce(try(json_valid(line) AND json_type(line) = 'OBJECT'), false) AS is_obj
  FROM pieces
),
objs AS (
  SELECT line, received_at,
         try(CASE WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(line, '$.id') AS BIGINT) END) AS id,
         try(CASE WHEN json_type(line, '$.timestamp_ms') = 'VARCHAR'
                  THEN json_extract_string(line, '$.timestamp_ms') END) AS ts_text,
         try(json_extract_string(line, '$.lang')) AS lang,
         try(json_extract_string(line, '$.text')) AS text,
         try(json_type(line, '$.retweeted_status') = 'OBJECT') AS is_repost,
         line AS j
  FROM cls WHERE is_obj
),
posts AS (
  SELECT *, CAST(ts_text AS BIGINT) AS timestamp_ms FROM objs
  WHERE id IS NOT NULL AND regexp_full_match(coalesce(ts_text, ''), '[0-9]+')
    AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
)"""

READ_POST_LINES_SQL = """
SELECT unnest(string_split(value, chr(10))) AS line, received_at FROM post_lines
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {_PIECES_CTE}
SELECT line, received_at, 'not_json' AS reason FROM cls WHERE NOT is_obj
UNION ALL
SELECT line, received_at, CASE WHEN id IS NULL THEN 'not_post' ELSE 'bad_time' END
FROM objs
WHERE id IS NULL OR NOT regexp_full_match(coalesce(ts_text, ''), '[0-9]+') OR TRY_CAST(ts_text AS BIGINT) IS NULL
"""

FILTER_LANGUAGE_SQL = f"""
WITH {_PIECES_CTE}
SELECT id, timestamp_ms, lang FROM posts
WHERE lang = (SELECT config_value FROM app_config WHERE config_key = 'TWITTER_LANG_FILTER')
"""

_ORIGINAL_CTE = """
accepted AS (
  SELECT * FROM posts
  WHERE lang = (SELECT config_value FROM app_config WHERE config_key = 'TWITTER_LANG_FILTER')
),
orig AS (
  SELECT id AS outer_id, coalesce(is_repost, false) AS is_repost, timestamp_ms,
         CASE WHEN is_repost THEN json_extract(j, '$.retweeted_status') ELSE j END AS o
  FROM accepted
),
versions AS (
  SELECT 'twitter' AS source_type,
         TRY_CAST(json_extract(o, '$.id') AS BIGINT) AS source_id,
         TRY_CAST(json_extract(o, '$.user.id') AS BIGINT) AS sender_id,
         json_extract_string(o, '$.user.name') AS sender_name,
         TRY_CAST(json_extract(o, '$.user.followers_count') AS INTEGER) AS sender_influence,
         CAST(NULL AS VARCHAR) AS category_name,
         json_extract_string(o, '$.text') AS event_desc,
         json_extract_string(o, '$.lang') AS lang,
         TRY_CAST(json_extract(o, '$.retweet_count') AS INTEGER) AS reference_count,
         TRY_CAST(json_extract(o, '$.favorite_count') AS INTEGER) AS favorite_count,
         CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude,
         CAST(NULL AS VARCHAR) AS street, CAST(NULL AS VARCHAR) AS neighborhood,
         CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS country,
         CAST(NULL AS INTEGER) AS location_level, timestamp_ms
  FROM orig
)"""

UNWRAP_REPOSTS_SQL = f"""
WITH {_PIECES_CTE}, {_ORIGINAL_CTE}
SELECT outer_id, is_repost, TRY_CAST(json_extract(o, '$.id') AS BIGINT) AS source_id,
       TRY_CAST(json_extract(o, '$.user.id') AS BIGINT) AS sender_id,
       json_extract_string(o, '$.lang') AS lang, timestamp_ms
FROM orig
"""

POSTS_TO_EVENTS_SQL = f"""
WITH {_PIECES_CTE}, {_ORIGINAL_CTE}
SELECT * FROM versions
"""

_LATEST = """
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_type, source_id
    ORDER BY timestamp_ms DESC NULLS LAST, (location_level IS NOT NULL) DESC, (category_name IS NOT NULL) DESC,
             reference_count DESC NULLS LAST, favorite_count DESC NULLS LAST,
             sender_id DESC NULLS LAST, sender_name DESC NULLS LAST, sender_influence DESC NULLS LAST,
             category_name DESC NULLS LAST, event_desc DESC NULLS LAST, lang DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST, street DESC NULLS LAST,
             neighborhood DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
             country DESC NULLS LAST, location_level DESC NULLS LAST) AS rn
  FROM candidates WHERE source_type IS NOT NULL AND source_id IS NOT NULL
)"""

_EVENT_LIST = ", ".join(EVENT_COLUMNS)

LATEST_EVENT_VERSIONS_SQL = f"""
WITH {_PIECES_CTE}, {_ORIGINAL_CTE},
candidates AS (SELECT * FROM versions), {_LATEST}
SELECT {_EVENT_LIST} FROM ranked WHERE rn = 1
"""

INGEST_POSTS_SQL = f"""
WITH {_PIECES_CTE}, {_ORIGINAL_CTE},
candidates AS (SELECT * FROM versions UNION ALL SELECT {_EVENT_LIST} FROM incident_events), {_LATEST}
SELECT {_EVENT_LIST} FROM ranked WHERE rn = 1
"""

CHANGED_EVENTS_SQL = f"""
WITH {_PIECES_CTE}, {_ORIGINAL_CTE},
candidates AS (SELECT * FROM versions UNION ALL SELECT {_EVENT_LIST} FROM incident_events), {_LATEST},
merged AS (SELECT {_EVENT_LIST} FROM ranked WHERE rn = 1)
SELECT m.*, CASE WHEN s.source_id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM merged m LEFT JOIN incident_events s ON s.source_type = m.source_type AND s.source_id = m.source_id
WHERE s.source_id IS NULL OR ROW({", ".join("m." + c for c in EVENT_COLUMNS)})
      IS DISTINCT FROM ROW({", ".join("s." + c for c in EVENT_COLUMNS)})
"""

DUPLICATE_LINE_COUNTS_SQL = f"""
WITH {_PIECES_CTE}
SELECT line, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM pieces GROUP BY line HAVING count(*) > 1
"""

LATE_POST_LINES_SQL = f"""
WITH {_PIECES_CTE}
SELECT id, timestamp_ms, received_at, epoch_ms(received_at) - timestamp_ms AS delay_ms
FROM posts WHERE epoch_ms(received_at) - timestamp_ms > 3600000
"""

LANGUAGE_MIX_SQL = f"""
WITH {_PIECES_CTE}
SELECT lang AS outer_lang,
       CASE WHEN is_repost THEN json_extract_string(j, '$.retweeted_status.lang') END AS inner_lang,
       count(*) AS posts
FROM posts GROUP BY ALL
"""

_REPOSTS_CTE = """
reposts AS (
  SELECT TRY_CAST(json_extract(j, '$.retweeted_status.id') AS BIGINT) AS source_id,
         TRY_CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id, timestamp_ms
  FROM posts WHERE is_repost
),
counts AS (
  SELECT source_id, count(*) AS reposts, count(DISTINCT user_id) AS reposters,
         max(timestamp_ms) AS last_repost_ms
  FROM reposts WHERE source_id IS NOT NULL GROUP BY source_id
)"""

REPOST_COUNTS_SQL = f"""
WITH {_PIECES_CTE}, {_REPOSTS_CTE}
SELECT * FROM counts
"""

VIRAL_ORIGINALS_SQL = f"""
WITH {_PIECES_CTE}, {_REPOSTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY reposts DESC, source_id) AS INTEGER) AS rank,
       source_id, reposts, reposters, last_repost_ms
FROM counts ORDER BY reposts DESC, source_id LIMIT 20
"""

INGEST_THROUGHPUT_SQL = f"""
WITH {_PIECES_CTE},
flag AS (
  SELECT c.received_at,
         coalesce(p.line IS NOT NULL
           AND p.lang = (SELECT config_value FROM app_config WHERE config_key = 'TWITTER_LANG_FILTER'), false)
           AS accepted
  FROM cls c LEFT JOIN (SELECT DISTINCT line, lang FROM posts) p ON p.line = c.line
)
SELECT time_bucket(INTERVAL 10 SECOND, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS received, count(*) FILTER (WHERE accepted) AS accepted
FROM flag GROUP BY window_start
"""

QUARANTINE_REASONS_DAILY_SQL = f"""
WITH {_PIECES_CTE},
bad AS (
  SELECT received_at, 'not_json' AS reason FROM cls WHERE NOT is_obj
  UNION ALL
  SELECT received_at, CASE WHEN id IS NULL THEN 'not_post' ELSE 'bad_time' END
  FROM objs
  WHERE id IS NULL OR NOT regexp_full_match(coalesce(ts_text, ''), '[0-9]+') OR TRY_CAST(ts_text AS BIGINT) IS NULL
)
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS arrival_date, reason, count(*) AS pieces
FROM bad GROUP BY ALL
"""

PARSE_POSTS_SQL = f"""
WITH {_PIECES_CTE},
fields AS (
  SELECT line,
         try(CASE WHEN json_type(line, '$.lang') = 'VARCHAR' THEN json_extract_string(line, '$.lang') END) AS lang,
         try(CASE WHEN json_type(line, '$.text') = 'VARCHAR' THEN json_extract_string(line, '$.text') END) AS text,
         try(CASE WHEN json_type(line, '$.user.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(line, '$.user.id') AS BIGINT) END) AS user_id,
         try(CASE WHEN json_type(line, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(line, '$.retweeted_status.id') AS BIGINT) END) AS retweeted_id
  FROM cls WHERE is_obj
)
SELECT c.line, c.received_at,
       coalesce(o.id IS NOT NULL AND regexp_full_match(coalesce(o.ts_text, ''), '[0-9]+')
                AND TRY_CAST(o.ts_text AS BIGINT) IS NOT NULL, false) AS is_post,
       o.id,
       CASE WHEN regexp_full_match(coalesce(o.ts_text, ''), '[0-9]+') THEN TRY_CAST(o.ts_text AS BIGINT) END
         AS timestamp_ms,
       f.lang, f.text, f.user_id, f.retweeted_id
FROM cls c
LEFT JOIN (SELECT DISTINCT line, id, ts_text FROM objs) o ON o.line = c.line
LEFT JOIN (SELECT DISTINCT * FROM fields) f ON f.line = c.line
"""

TRACK_KEYWORDS_SQL = f"""
WITH {_PIECES_CTE},
terms AS (
  SELECT DISTINCT string_split_regex(t, '\\s+') AS words
  FROM (
    SELECT lower(regexp_replace(k, '^\\s+|\\s+$', '', 'g')) AS t
    FROM event_categories, unnest(string_split(keywords, ',')) AS u(k)
  ) WHERE t <> ''
),
toks AS (
  SELECT id, timestamp_ms,
         list_transform(
           list_concat(coalesce(regexp_extract_all(text, '{TOKEN_PATTERN}'), []),
                       coalesce(regexp_extract_all(CASE WHEN is_repost
                                  THEN json_extract_string(j, '$.retweeted_status.text') END, '{TOKEN_PATTERN}'), [])),
           lambda x: lower(x)) AS tokens
  FROM posts
)
SELECT id, timestamp_ms FROM toks
WHERE EXISTS (SELECT 1 FROM terms WHERE list_has_all(toks.tokens, terms.words))
"""

LATENESS_HISTOGRAM_SQL = f"""
WITH {_PIECES_CTE},
d AS (SELECT epoch_ms(received_at) - timestamp_ms AS delay_ms FROM posts)
SELECT CAST(floor(delay_ms / 600000) * 10 AS BIGINT) AS delay_bucket_min, count(*) AS posts,
       max(delay_ms) AS max_delay_ms
FROM d GROUP BY 1
"""

COORDINATED_ACCOUNTS_SQL = f"""
WITH {_PIECES_CTE}, {_REPOSTS_CTE},
own AS (SELECT DISTINCT * FROM reposts WHERE source_id IS NOT NULL AND user_id IS NOT NULL),
shared AS (
  SELECT DISTINCT a.user_id AS account_a, b.user_id AS account_b, source_id
  FROM own a JOIN own b USING (source_id) WHERE a.user_id < b.user_id AND abs(a.timestamp_ms - b.timestamp_ms) <= 3600000
)
SELECT account_a, account_b, count(*) AS shared FROM shared GROUP BY ALL HAVING count(*) >= 3
"""
