"""Enrichment jobs: categorise and locate pending events and write the table back.

`run_enrichment` evaluates every row once and writes one snapshot that holds the
19 event columns plus the run's `outcome` per row; the outcome counts are read
from that snapshot, so reporting them costs a column scan, not a second
evaluation. Readers of the event table declare the 19-column schema and never
see the extra column.

`enrich_until_drained` works like a resubmission loop: rounds of at most
`round_size` pending rows, oldest first, each written back as a file of its own,
until no untried pending row remains. The queue is sorted and numbered once, so
every row is in exactly one round, and a row left pending by a transient error is
not taken again. Because each row's enrichment depends only on that row, no round
has to wait for the one before: a task writes its rounds in turn, and tasks work
side by side. The final table equals one `run_enrichment` pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.geocode import STATUS_OK
from sentinela.operators import enrich as EN
from sentinela.operators import geo
from sentinela.operators import keyed as K
from sentinela.operators import categories as C
from sentinela.operators.categories import Dictionary
from sentinela.operators.geo import Gazetteer
from sentinela.operators.spelling import nearest_spellings
from sentinela.plans.places import _ENTITIES_CTE, _GAZETTEER_CTE, _KEYWORDS_CTE, _LEVEL_SQL, _OUTCOME_SQL
from sentinela.functions.text import TOKEN_PATTERN
from sentinela.schemas import EVENT_COLUMNS, EVENT_KEY, EVENT_READ_SCHEMA, LOCATION_COLUMNS
from sentinela.sources.tables import (
    read_categories,
    read_event_snapshot,
    read_events,
    read_gazetteer,
    write_event_snapshot,
)
from sentinela.workspace import new_location

LOG = logging.getLogger(__name__)
_LONG_MIN = -(2**63)
# monotonically_increasing_id counts a partition's rows in its lower 33 bits.
_PIECE_BITS = 33


def run_enrichment(
    events: DataFrame, categories: DataFrame | Dictionary, gazetteer: DataFrame | Gazetteer, location: str
) -> str:
    """Enrich every pending row once and write the table, with each row's outcome, to `location`."""
    return write_event_snapshot(EN.enrich_with_outcome(events, categories, gazetteer), location, extra=(EN.OUTCOME,))


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """An event snapshot with the event table's 19 columns."""
    return read_event_snapshot(spark, location)


def read_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Outcome counts of the run that wrote `location`."""
    return EN.enrichment_summary(spark.read.parquet(location).select(EN.OUTCOME))


def enrich_pending_events(spark: SparkSession, base: str) -> DataFrame:
    """Enrich the stored table's pending rows, write the new snapshot, log its outcome counts and read it back."""
    location = run_enrichment(
        read_events(spark, base),
        read_categories(spark, base),
        read_gazetteer(spark, base),
        new_location(spark, "enrich"),
    )
    LOG.info("enriched %s: %s", location, {r.outcome: r.total for r in read_outcomes(spark, location).collect()})
    return read_snapshot(spark, location)


def _with_round(queue: DataFrame, round_size: int, location: str) -> DataFrame:
    """Number the rounds of `round_size` rows that the queue makes, oldest rows first, as `round`.

    The sorted queue is written to `location`. Each of its pieces numbers its own rows, so
    only the number of rows in the pieces before it is added.
    """
    oldest_first = [F.coalesce(F.col("timestamp_ms"), F.lit(_LONG_MIN)), "source_id", "source_type"]
    queue.orderBy(*oldest_first).withColumn("_place", F.monotonically_increasing_id()).write.parquet(location)
    schema = T.StructType([*EVENT_READ_SCHEMA.fields, T.StructField("_place", T.LongType())])
    placed = queue.sparkSession.read.schema(schema).parquet(location).withColumn("_piece", F.shiftright("_place", _PIECE_BITS))
    sizes = placed.groupBy("_piece").agg(F.count("*").alias("_rows"))
    before = sizes.select("_piece", (F.sum("_rows").over(Window.orderBy("_piece")) - F.col("_rows")).alias("_before"))
    place = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << _PIECE_BITS) - 1))
    return placed.join(F.broadcast(before), "_piece").select(*EVENT_COLUMNS, F.floor(place / round_size).alias("round"))


def enrich_in_rounds(
    spark: SparkSession,
    events: DataFrame,
    categories: DataFrame,
    gazetteer: DataFrame,
    location: str,
    round_size: int = 100,
) -> DataFrame:
    """Enrich pending rows in rounds of `round_size`, writing each round back; return the final table.

    Each file of `location`/rounds holds one round, with its rows' outcomes.
    """
    queue = _with_round(events.where(EN.is_pending()).select(*EVENT_COLUMNS), round_size, f"{location}/queue")
    enriched = EN.enrich_with_outcome(queue, categories, gazetteer, keep=("round",))
    # Every round but the last is full, and the last comes last in its task, so a new file starts with each round.
    in_turn = enriched.repartition("round").sortWithinPartitions("round")
    in_turn.write.option("maxRecordsPerFile", round_size).parquet(f"{location}/rounds")
    untouched = events.where(~EN.is_pending()).select(*EVENT_COLUMNS)
    return K.latest_versions(untouched.unionByName(read_snapshot(spark, f"{location}/rounds")))


def enrich_until_drained(spark: SparkSession, base: str, round_size: int = 100) -> DataFrame:
    """Rounds of 100 pending rows, oldest first, until none untried remains."""
    return enrich_in_rounds(
        spark,
        read_events(spark, base),
        read_categories(spark, base),
        read_gazetteer(spark, base),
        new_location(spark, "enrich-rounds"),
        round_size,
    )


def recategorize_all_events(spark: SparkSession, base: str) -> DataFrame:
    """Write the table recategorised with the current dictionary; return old and new categories.

    Each row is evaluated once: the snapshot also holds the old category, and the result is read from it.
    """
    found = C.with_new_category(read_events(spark, base), read_categories(spark, base))
    renamed = found.withColumnsRenamed({"category_name": "old_category", "_new_category": "category_name"})
    location = write_event_snapshot(renamed, new_location(spark, "recategorize"), extra=("old_category",))
    written = spark.read.schema("source_type string, source_id bigint, old_category string, category_name string").parquet(location)
    return written.select(
        *EVENT_KEY,
        "old_category",
        F.col("category_name").alias("new_category"),
        (~F.col("old_category").eqNullSafe(F.col("category_name"))).alias("changed"),
    )


def relocate_misspelt_events(spark: SparkSession, base: str) -> DataFrame:
    """Locate events whose place the gazetteer knows in another spelling, write the table, and return them.

    Each row is evaluated once: the snapshot also holds what was found for it.
    """
    gazetteer = Gazetteer(read_gazetteer(spark, base))
    answers = gazetteer.answers
    lost = F.coalesce(F.col("location_level"), F.lit(-1)) == -1
    asked = geo.geocoded(read_events(spark, base), gazetteer, only=lost)
    missed = F.when(F.col("_matched").isNull(), F.col("place_query"))
    events = asked.select(*EVENT_COLUMNS, missed.alias("place_query"))
    located = answers.where(F.col("_status") == STATUS_OK)
    places = {name: F.col(f"_{name}") for name in LOCATION_COLUMNS} | {"location_level": F.col("_level")}
    found = nearest_spellings(events, located).join(located, "query_key").select(
        "place_query", "query_key", "distance", F.struct(*[c.alias(name) for name, c in places.items()]).alias("_place"))
    # Rows without a missed query have a key of their own, so that they don't gather in one task.
    own = F.concat(F.lit("\u0000"), F.col("source_type"), F.lit(":"), F.col("source_id"))
    joined = events.withColumn("_asked", F.coalesce("place_query", own)).join(found.withColumnRenamed("place_query", "_asked"), "_asked", "left")
    replaced = {name: F.when(F.col("query_key").isNotNull(), F.col(f"_place.{name}")).otherwise(F.col(name)) for name in places}
    extra = ("place_query", "query_key", "distance")
    location = write_event_snapshot(joined.withColumns(replaced), new_location(spark, "relocate"), extra=extra)
    written = spark.read.schema(T.StructType([*EVENT_READ_SCHEMA.fields, *joined.select(*extra).schema.fields])).parquet(location)
    return written.where("query_key IS NOT NULL").select(*EVENT_KEY, *extra, *places)


ENRICH_PENDING_EVENTS_SQL = f"""
WITH {_KEYWORDS_CTE}, {_ENTITIES_CTE}, {_GAZETTEER_CTE},
best AS (
  SELECT e.source_type, e.source_id, max_by(k.category_name, k.priority) AS cat
  FROM incident_events e JOIN kw k ON list_contains(regexp_extract_all(e.event_desc, '{TOKEN_PATTERN}'), k.keyword)
  WHERE e.location_level IS NULL
  GROUP BY e.source_type, e.source_id
),
o AS (
  SELECT q.*, ans.query_key AS ans_key, ans.status, ans.comps, ans.loc,
         {_OUTCOME_SQL} AS outcome, {_LEVEL_SQL} AS lvl,
         b.cat
  FROM q LEFT JOIN ans ON ans.query_key = lower(q.place_query)
         LEFT JOIN best b ON b.source_type = q.source_type AND b.source_id = q.source_id
)
SELECT source_type, source_id, sender_id, sender_name, sender_influence,
  CASE WHEN location_level IS NULL THEN coalesce(cat, category_name) ELSE category_name END AS category_name,
  event_desc, lang, reference_count, favorite_count,
  CASE WHEN location_level IS NULL AND outcome = 'located'
       THEN coalesce(CAST(json_extract(loc, '$.lat') AS DOUBLE), latitude) ELSE latitude END AS latitude,
  CASE WHEN location_level IS NULL AND outcome = 'located'
       THEN coalesce(CAST(json_extract(loc, '$.lng') AS DOUBLE), longitude) ELSE longitude END AS longitude,
  {", ".join(
      f"CASE WHEN location_level IS NULL AND outcome = 'located' THEN coalesce("
      f"list_filter(comps, lambda c: list_contains(c.types, '{kind}'))[-1].long_name, {name}) ELSE {name} END AS {name}"
      for name, kind in [("street", "route"), ("neighborhood", "sublocality"), ("city", "locality"),
                         ("state", "administrative_area_level_1"), ("country", "country")]
  )},
  CAST(CASE WHEN location_level IS NOT NULL THEN location_level
            WHEN outcome = 'located' THEN lvl WHEN outcome = 'retry' THEN NULL ELSE -1 END AS INTEGER)
    AS location_level,
  timestamp_ms
FROM o
"""
