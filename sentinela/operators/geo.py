"""Place search: from event text to a stored geocoder answer and an address.

1. A place phrase is cut out of the text after a place preposition.
2. Runs of capitalised words in it become the place query.
3. The lower-cased query is looked up in the gazetteer of stored answers.
4. The first result gives coordinates, address parts and a location level.
5. Each event gets an outcome: no_phrase, no_entity, located, not_found or retry.

The gazetteer is deduplicated and every answer is parsed once per distinct
query, before the join, so the event side never parses JSON. The prepared
gazetteer is joined by key; Spark broadcasts it when its size statistics are
under the broadcast threshold (the event table then streams through a hash
lookup with no shuffle) and shuffles both sides otherwise, with the many events
that have no query spread over all partitions rather than on one null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions import geocode as G
from sentinela.functions.text import location_phrase, place_entities, place_query
from sentinela.schemas import EVENT_KEY

NO_PHRASE = "no_phrase"
NO_ENTITY = "no_entity"
LOCATED = "located"
NOT_FOUND = "not_found"
RETRY = "retry"

ANSWER_COLUMNS = [
    "_matched",
    "_status",
    "_parses",
    "_latitude",
    "_longitude",
    "_street",
    "_neighborhood",
    "_city",
    "_state",
    "_country",
    "_level",
]


def with_place_query(events: DataFrame, compat: bool = False, only: Column | None = None) -> DataFrame:
    """Adds `phrase`, `entities` and `place_query`. With `only`, other rows get nulls."""
    capture = location_phrase(F.col("event_desc"), F.col("lang"), compat=compat)
    if only is not None:
        capture = F.when(only, capture)
    staged = events.withColumn("_capture", capture)
    out = staged.withColumn("phrase", F.nullif(F.col("_capture"), F.lit(""))).drop("_capture")
    out = out.withColumn("entities", place_entities(F.col("phrase")))
    return out.withColumn("place_query", place_query(F.col("entities")))


def prepare_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One row per query key with its answer parsed (once) and flattened."""
    distinct = gazetteer.dropDuplicates(["query_key"])
    parsed = distinct.withColumn("_answer", G.parse_answer(F.col("response"))).withColumn(
        "_parses", G.answer_parses(F.col("response"))
    )
    answer = F.col("_answer")
    flat = G.flattened_answer_columns(answer)
    names = ["latitude", "longitude"] + [p for p, _, _ in G.ADDRESS_PARTS]
    return parsed.select(
        F.col("query_key"),
        F.col("response"),
        F.lit(True).alias("_matched"),
        F.when(F.col("_parses"), answer.getField("status")).alias("_status"),
        F.col("_parses"),
        *[c.alias("_" + name) for c, name in zip(flat, names)],
        G.location_level(answer).alias("_level"),
    )


def lookup_answers(with_query: DataFrame, answers: DataFrame, keep_response: bool = False) -> DataFrame:
    """Left-join each row's lower-cased `place_query` to the prepared gazetteer.

    Spark broadcasts the prepared gazetteer when its estimated size is under the
    broadcast threshold and shuffles both sides otherwise. Rows without a query
    join on a per-row key that no gazetteer key can equal (it starts with a NUL
    character), so in a shuffled join they spread over all partitions instead of
    piling up on the null key, and the event table is scanned once.
    """
    cols = ["query_key"] + (["response"] if keep_response else []) + ANSWER_COLUMNS
    side = answers.select(*cols)
    no_match = F.concat(F.lit("\u0000"), F.col("source_type"), F.lit(":"), F.col("source_id").cast("string"))
    keyed = with_query.withColumn("_query_key", F.coalesce(F.lower(F.col("place_query")), no_match))
    joined = keyed.join(side, keyed["_query_key"] == side["query_key"], "left")
    return joined.drop("query_key", "_query_key")


def outcome() -> Column:
    """Route of a row after lookup, checked in this order."""
    status = F.col("_status")
    return (
        F.when(F.col("phrase").isNull(), F.lit(NO_PHRASE))
        .when(F.col("place_query").isNull(), F.lit(NO_ENTITY))
        .when(F.col("_matched").isNull(), F.lit(NOT_FOUND))
        .when(status == F.lit(G.STATUS_OK), F.lit(LOCATED))
        .when(status == F.lit(G.STATUS_ZERO), F.lit(NOT_FOUND))
        .otherwise(F.lit(RETRY))
    )


def outcome_level() -> Column:
    """Location level an outcome gives: the answer's level, -1, or null to retry."""
    o = F.col("outcome")
    return F.when(o == F.lit(LOCATED), F.col("_level")).when(o != F.lit(RETRY), F.lit(-1)).cast("int")


class Gazetteer:
    """A gazetteer prepared for lookups: deduplicated and parsed once per query key."""

    def __init__(self, gazetteer: DataFrame):
        self.answers = prepare_gazetteer(gazetteer)


def geocoded(
    events: DataFrame,
    gazetteer: DataFrame | Gazetteer,
    compat: bool = False,
    only: Column | None = None,
    keep_response: bool = False,
) -> DataFrame:
    """Events with phrase, entities, place_query, the looked-up answer, `outcome` and `new_level`."""
    g = gazetteer if isinstance(gazetteer, Gazetteer) else Gazetteer(gazetteer)
    looked = lookup_answers(with_place_query(events, compat, only), g.answers, keep_response)
    out = looked.withColumn("outcome", outcome())
    if only is not None:
        out = out.withColumn("outcome", F.when(only, F.col("outcome")))
    return out.withColumn("new_level", outcome_level())


def flatten_geocodes(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates and address parts of every event whose answer has status OK."""
    g = geocoded(events, gazetteer)
    return g.where(F.col("_status") == F.lit(G.STATUS_OK)).select(
        *EVENT_KEY,
        F.col("_latitude").alias("latitude"),
        F.col("_longitude").alias("longitude"),
        *[F.col("_" + name).alias(name) for name, _, _ in G.ADDRESS_PARTS],
    )
