"""Jobs over one shared event table: each reads what the one before it wrote.

The table is a `VersionStore`: ingest appends event versions, enrichment appends the rows it
completed, and reports read the current rows. Nothing already stored is rewritten, so the
cost of a job follows the new lines and the pending rows. Purges, delete notices and
compaction work on the same table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.operators import enrich as EN
from sentinela.operators import history as H
from sentinela.operators import posts as PO
from sentinela.operators import reports as R
from sentinela.plans.ingest import _EVENT_LIST, _LATEST, _ORIGINAL_CTE, _PIECES_CTE
from sentinela.plans.reports import EVENTS_BY_STATE_SQL, STATE_CATEGORY
from sentinela.plans.tables import PURGE_PATTERN
from sentinela.sources.tables import language_setting, read_events, read_post_lines, read_settings, table_path
from sentinela.streaming.jobs import _enriched_cte, enrich_pending
from sentinela.streaming.store import ENRICHED_SCHEMA, VersionStore
from sentinela.workspace import new_location

# When the purge of `purge_event_store` runs: lines received later are ingested after it.
PURGE_TIME = datetime(2024, 5, 1, tzinfo=timezone.utc)


def new_table(spark: SparkSession, base: str, honour_deletes: bool = False) -> VersionStore:
    """A shared event table of its own that starts as the stored events."""
    location, stored = new_location(spark, "event-table"), table_path(base, "incident_events")
    return VersionStore(spark, location, stored, honour_deletes=honour_deletes).initialise()


def ingest(store: VersionStore, base: str, label: str, lines: DataFrame | None = None) -> None:
    """Append the relay lines as the batch `label`, which counts once."""
    lang = language_setting(read_settings(store.spark, base))
    store.append_lines(read_post_lines(store.spark, base) if lines is None else lines, lang, label)


def enrich(store: VersionStore, base: str) -> DataFrame:
    """Enrich all pending rows of the table; return how many had which outcome."""
    label = f"run-{uuid.uuid4().hex}"
    enrich_pending(store, base, label)
    written = store.spark.read.schema(ENRICHED_SCHEMA).parquet(store.enriched_dir)
    return EN.enrichment_summary(written.where(F.col("batch") == label))


def ingest_enrich_report(spark: SparkSession, base: str, category: str = STATE_CATEGORY) -> DataFrame:
    """Ingest the relay lines, enrich what is pending and count a category's events per state, on one table."""
    store = new_table(spark, base)
    ingest(store, base, "lines")
    enrich(store, base)
    return R.events_by_state(store.current(), category)


def ingest_batch_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the relay lines twice under one label, which counts once; return the current table."""
    store = new_table(spark, base)
    ingest(store, base, "load")
    ingest(store, base, "load")
    return store.current()


def compact_event_store(spark: SparkSession, base: str) -> DataFrame:
    """Append the relay lines as one batch per UTC day of arrival, fold the table, and return it."""
    store = new_table(spark, base)
    day = F.date_format(F.to_utc_timestamp("received_at", F.current_timezone()), "yyyy-MM-dd")
    store.append_lines(read_post_lines(spark, base), language_setting(read_settings(spark, base)), day)
    return store.compact().current()


def purge_event_store(spark: SparkSession, base: str, pattern: str = PURGE_PATTERN, at: datetime = PURGE_TIME) -> DataFrame:
    """Purge and compact the table between two ingest runs, of the lines received before and since `at`."""
    store, lines = new_table(spark, base), read_post_lines(spark, base)
    ingest(store, base, "before", lines.where(F.col("received_at") < F.lit(at)))
    store.purge(pattern)
    store.compact()
    reopened = VersionStore(spark, store.location, store.base).initialise()
    ingest(reopened, base, "since", lines.where(F.col("received_at") >= F.lit(at)))
    return reopened.current()


def apply_delete_notices(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the relay lines without the posts that a delete notice names, and return the new snapshot.

    The notices stay with the table, so deleted posts stay away when lines are replayed.
    """
    store = new_table(spark, base, honour_deletes=True)
    ingest(store, base, "lines")
    return store.compact().current()


def event_history(spark: SparkSession, base: str) -> DataFrame:
    """Store every past state of the event table while the relay lines arrived, and return it."""
    lang = language_setting(read_settings(spark, base))
    posts = PO.unwrap_reposts(PO.filter_language(PO.posts(read_post_lines(spark, base)), lang))
    history = H.event_history(read_events(spark, base), PO.posts_to_events(posts, keep=("received_at",)))
    location = new_location(spark, "event-history")
    history.write.parquet(location)
    return spark.read.schema(history.schema).parquet(location)


INGEST_ENRICH_REPORT_SQL = f"WITH {_enriched_cte()} {EVENTS_BY_STATE_SQL.replace('incident_events', 'enriched')}"

APPLY_DELETE_NOTICES_SQL = f"""
WITH {_PIECES_CTE},
deleted AS (
  SELECT DISTINCT TRY_CAST(json_extract(line, '$.delete.status.id') AS BIGINT) AS id FROM cls
  WHERE is_obj AND try(json_type(line, '$.delete.status.id')) IN ('BIGINT', 'UBIGINT')
),
kept AS (
  SELECT * FROM posts WHERE id NOT IN (FROM deleted)
    AND coalesce(TRY_CAST(json_extract(j, '$.retweeted_status.id') AS BIGINT), id) NOT IN (FROM deleted)
),
{_ORIGINAL_CTE.replace("FROM posts", "FROM kept")},
candidates AS (
  SELECT * FROM versions UNION ALL
  SELECT {_EVENT_LIST} FROM incident_events WHERE source_type <> 'twitter' OR source_id NOT IN (FROM deleted)
), {_LATEST}
SELECT {_EVENT_LIST} FROM ranked WHERE rn = 1
"""
