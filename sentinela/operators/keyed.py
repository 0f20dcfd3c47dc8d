"""Keyed-table semantics on immutable Parquet snapshots.

The event table is keyed on (source_type, source_id). Writers never update rows
in place: they add versions, and a read keeps the highest version per key. The
version order makes the result independent of arrival order and replays:

    (timestamp_ms, location_level is not null, category_name is not null,
     reference_count, favorite_count, then every column in stored order)

with nulls lowest. The winner is picked by `max` over a struct of that order,
which Spark aggregates partially before the shuffle, so a hot key (a viral post
reposted millions of times) is reduced to one row per map task instead of being
sorted whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.schemas import EVENT_COLUMNS, EVENT_KEY

_VERSION = "_version"


def version_struct(columns: Sequence[str] = EVENT_COLUMNS) -> Column:
    """The comparable version of an event row; `max` of it picks the winner."""
    order = [
        F.col("timestamp_ms").alias("_v_time"),
        F.col("location_level").isNotNull().alias("_v_located"),
        F.col("category_name").isNotNull().alias("_v_categorised"),
        F.col("reference_count").alias("_v_refs"),
        F.col("favorite_count").alias("_v_favs"),
    ]
    return F.struct(*order, *[F.col(c) for c in columns])


def latest_versions(versions: DataFrame, keys: Sequence[str] = EVENT_KEY, keep: Sequence[str] = ()) -> DataFrame:
    """One row per key: the highest version, with its `keep` columns. Rows with a null key part are not events."""
    valid = versions
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    columns = [*EVENT_COLUMNS, *keep]
    winners = valid.groupBy(*keys).agg(F.max(version_struct(columns)).alias(_VERSION))
    return winners.select(*[F.col(f"{_VERSION}.{c}").alias(c) for c in columns])


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows of `current` whose key appears in `updates`, and add new keys.

    `updates` must hold one row per key. Only the key columns of `updates` take
    part in the anti join, so Spark can broadcast them when the update set is
    small and stream `current` through without shuffling it.
    """
    keys = list(keys)
    kept = current.join(updates.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*current.columns))


def like_match(text: Column, pattern: str) -> Column:
    """SQL LIKE, case-sensitive; a null text never matches."""
    return F.coalesce(text.like(pattern), F.lit(False))


def purge_candidates(events: DataFrame, pattern: str = "%acident%") -> DataFrame:
    """Keys of the events whose text matches `pattern`."""
    return events.where(like_match(F.col("event_desc"), pattern)).select("source_id", "source_type")


def purge_events(events: DataFrame, pattern: str = "%acident%") -> DataFrame:
    """Every event except those whose text matches `pattern`; idempotent."""
    return events.where(~like_match(F.col("event_desc"), pattern))


def purge_versions(versions: DataFrame, pattern: str = "%acident%") -> DataFrame:
    """Remove every stored version of a purged key, so an older version cannot come back."""
    doomed = versions.where(like_match(F.col("event_desc"), pattern)).select(*EVENT_KEY).distinct()
    return versions.join(doomed, on=EVENT_KEY, how="left_anti")


def merge_changes(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows a merge of `versions` into `stored` inserts or changes, with `change`.

    The winner and the stored row of each key come out of the same aggregation,
    so the stored table is shuffled once. `stored` holds one row per key.
    """
    tagged = stored.select(*EVENT_COLUMNS, F.lit(True).alias("_stored")).unionByName(
        versions.select(*EVENT_COLUMNS, F.lit(False).alias("_stored"))
    )
    for k in EVENT_KEY:
        tagged = tagged.where(F.col(k).isNotNull())
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    per_key = tagged.groupBy(*EVENT_KEY).agg(
        F.max(version_struct()).alias(_VERSION),
        F.max(F.when(F.col("_stored"), row)).alias("_before"),
    )
    now = F.struct(*[F.col(f"{_VERSION}.{c}").alias(c) for c in EVENT_COLUMNS])
    change = F.when(F.col("_before").isNull(), F.lit("insert")).when(~now.eqNullSafe(F.col("_before")), F.lit("update"))
    out = per_key.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select(*[F.col(f"{_VERSION}.{c}").alias(c) for c in EVENT_COLUMNS], "change")
