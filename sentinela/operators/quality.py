"""Checks run before reports or enrichment trust a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions import geocode as G
from sentinela.schemas import EVENT_KEY


def validate_event_snapshot(events: DataFrame, categories: DataFrame) -> DataFrame:
    """(source_type, source_id, problem) for every stored value that breaks the table's rules.

    One pass over the events: the category check joins the (small) list of
    dictionary names, and each row's problems are exploded from one array.
    """
    known = (
        categories.where(F.col("category_name").isNotNull())
        .select("category_name")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    checked = events.join(known, on="category_name", how="left")
    lat, lng, level = F.col("latitude"), F.col("longitude"), F.col("location_level")
    checks = {
        "level_out_of_range": level.isNotNull() & ~level.between(-1, 4),
        "bad_coordinates": ~lat.between(-90, 90) | ~lng.between(-180, 180),
        "half_coordinates": lat.isNull() != lng.isNull(),
        "located_without_coordinates": level.between(0, 4) & (lat.isNull() | lng.isNull()),
        "missing_time": F.col("timestamp_ms").isNull(),
        "missing_text": F.col("event_desc").isNull(),
        "unknown_category": F.col("category_name").isNotNull() & F.col("_known").isNull(),
    }
    problems = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    )
    return checked.select(*EVENT_KEY, F.explode(problems).alias("problem")).distinct()


def tidy_key(key: F.Column) -> F.Column:
    """Lower case, trimmed, inner white-space runs reduced to one space."""
    return F.regexp_replace(F.lower(F.regexp_replace(key, r"^\s+|\s+$", "")), r"\s+", " ")


def validate_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """(query_key, problem): repeated keys, untidy keys, unparseable answers, error statuses."""
    per_key = gazetteer.groupBy("query_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("response").alias("response")
    )
    answer = G.parse_answer(F.col("response"))
    parses = G.answer_parses(F.col("response"))
    status = F.when(parses, answer.getField("status"))
    results = answer.getField("results")
    checks = {
        "duplicate": F.col("_rows") > 1,
        "untidy_key": F.col("query_key") != tidy_key(F.col("query_key")),
        "bad_json": F.col("response").isNull() | ~parses,
        "error_status": status.isNull() | ~status.isin(G.STATUS_OK, G.STATUS_ZERO),
        "ok_without_results": (status == F.lit(G.STATUS_OK)) & F.coalesce(F.size(results) <= 0, F.lit(True)),
    }
    problems = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    )
    return per_key.select("query_key", F.explode(problems).alias("problem"))
