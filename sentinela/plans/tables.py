"""Keyed-table jobs: scanning, purging and upserting, each writing a new snapshot.

Parquet files are immutable, so a change to a keyed table is written as a new
snapshot folder; the old one stays readable until the caller switches over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators import keyed as K
from sentinela.schemas import SETTINGS_SCHEMA
from sentinela.sources.tables import read_event_snapshot, read_events, read_settings, write_event_snapshot
from sentinela.workspace import new_location

PURGE_PATTERN = "%acident%"

# Settings written by the upsert job: a new language and an application name.
SETTING_UPDATES = [("TWITTER_LANG_FILTER", "es"), ("APP_NAME", "Monitor")]


def scan_events(spark: SparkSession, base: str, view: str = "incident_events", cache: bool = False) -> DataFrame:
    """The keyed event table, one row per key, registered as a view for ad hoc SQL."""
    events = K.latest_versions(read_events(spark, base))
    if cache:
        events = events.cache()
    events.createOrReplaceTempView(view)
    return events


def purge_candidates(spark: SparkSession, base: str, pattern: str = PURGE_PATTERN) -> DataFrame:
    """Keys of the events whose text matches the purge pattern."""
    return K.purge_candidates(read_events(spark, base), pattern)


PURGE_CANDIDATES_SQL = """
SELECT source_id, source_type FROM incident_events WHERE event_desc LIKE '%acident%'
"""


def purge_events(spark: SparkSession, base: str, pattern: str = PURGE_PATTERN) -> DataFrame:
    """Write the table without any version of a purged key, and read the new snapshot back."""
    location = new_location(spark, "purge")
    write_event_snapshot(K.purge_versions(read_events(spark, base), pattern), location)
    return read_event_snapshot(spark, location)


PURGE_EVENTS_SQL = """
SELECT * FROM incident_events WHERE event_desc IS NULL OR event_desc NOT LIKE '%acident%'
"""


def upsert_app_config(spark: SparkSession, base: str, updates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Replace or add settings by key, write the settings table as a new snapshot, read it back."""
    rows = updates if updates is not None else SETTING_UPDATES
    changes = spark.createDataFrame(rows, SETTINGS_SCHEMA)
    location = new_location(spark, "app_config")
    K.upsert_by_key(read_settings(spark, base), changes, ["config_key"]).write.mode("errorifexists").parquet(location)
    return spark.read.schema(SETTINGS_SCHEMA).parquet(location)


UPSERT_APP_CONFIG_SQL = """
SELECT config_key, config_value FROM app_config WHERE config_key NOT IN ('TWITTER_LANG_FILTER', 'APP_NAME')
UNION ALL SELECT 'TWITTER_LANG_FILTER', 'es'
UNION ALL SELECT 'APP_NAME', 'Monitor'
"""

SCAN_EVENTS_SQL = "SELECT DISTINCT * FROM incident_events"


