"""Read the engine's tables with explicit schemas.

Each table is one Parquet dataset named after the table under a base folder.
Reads declare their schema so that projection and filter pushdown reach the
scan and a drifting file fails loudly instead of being inferred differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.timecols import event_date
from sentinela.schemas import EVENT_COLUMNS, EVENT_READ_SCHEMA, TABLE_SCHEMAS

# Partition column of event snapshots: the UTC day of timestamp_ms.
EVENT_DAY = "event_day"

LANGUAGE_SETTING = "TWITTER_LANG_FILTER"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load table `name` from folder `base` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def read_events(
    spark: SparkSession, base: str, days: tuple[str, str] | None = None
) -> DataFrame:
    """The stored event table, with its 19 columns.

    A table written as a snapshot by this package is partitioned by the UTC day
    of its events (`event_day`); `days`, a first and last UTC day, then prunes
    the partitions read. Callers still filter on `timestamp_ms` for the exact
    range, so a table without day partitions gives the same result.
    """
    events = read_table(spark, base, "incident_events")
    if days is not None and EVENT_DAY in events.columns:
        events = events.where(F.col(EVENT_DAY).between(days[0], days[1]))
    events = events.select(*EVENT_COLUMNS)
    return events


def write_event_snapshot(events: DataFrame, path: str, extra: tuple[str, ...] = ()) -> str:
    """Write event rows (19 columns plus `extra`) as a new snapshot partitioned by UTC day.

    Rows are rebalanced by day before the write: a task writes whole days rather than
    a piece of each, and adaptive execution splits a day with many events over several
    tasks. Unlike range partitioning this takes no sample, so each row is evaluated once.
    """
    rows = events.select(*EVENT_COLUMNS, *extra).withColumn(EVENT_DAY, event_date(F.col("timestamp_ms")))
    clustered = rows.hint("rebalance", F.col(EVENT_DAY))
    clustered.write.mode("errorifexists").partitionBy(EVENT_DAY).parquet(path)
    return path


def read_event_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot written by `write_event_snapshot`, with the event table's 19 columns."""
    return spark.read.schema(EVENT_READ_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def read_post_lines(spark: SparkSession, base: str) -> DataFrame:
    """The relay lines."""
    return read_table(spark, base, "post_lines")


def read_categories(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_categories")


def read_settings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_config")


def read_gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gazetteer")


def setting(settings: DataFrame, key: str, default: str | None = None) -> str | None:
    """One setting's value. The settings table is keyed, so at most one row is fetched."""
    rows = settings.where(F.col("config_key") == F.lit(key)).select("config_value").limit(1).collect()
    return rows[0][0] if rows else default


def language_setting(settings: DataFrame) -> str | None:
    """The language posts must carry to be ingested."""
    return setting(settings, LANGUAGE_SETTING)
