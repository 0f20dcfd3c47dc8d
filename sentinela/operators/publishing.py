"""Incident counts as open data, in areas that are large enough to hide single accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.text import clean_state
from sentinela.workspace import new_location

AREA = ("country", "rep_state", "city", "neighborhood")


def open_incidents(events: DataFrame, least: int = 5) -> DataFrame:
    """(month, category_name, country, rep_state, city, neighborhood, events, senders): cells with at least `least` accounts.

    A cell is a month (UTC), a category and an area. Events count in their neighbourhood if
    enough accounts report there; the events of all other neighbourhoods join those that are
    known by city only, and so on up to the country, where cells still too small are withheld.
    Every event counts at most once. Parts of an area below a missing part are ignored;
    events without category, country, account or time are left out.
    """
    spark, folder = events.sparkSession, new_location(events.sparkSession, "open-incidents")
    known = events.where("category_name IS NOT NULL AND country IS NOT NULL AND sender_id IS NOT NULL AND timestamp_ms IS NOT NULL")
    rows = known.select(
        F.date_format(F.to_utc_timestamp(F.timestamp_millis("timestamp_ms"), F.current_timezone()), "yyyy-MM").alias("month"),
        "category_name", "country", clean_state(F.col("state")).alias("rep_state"), "city", "neighborhood", "sender_id")
    for above, part in zip(AREA, AREA[1:]):
        rows = rows.withColumn(part, F.when(F.col(above).isNotNull(), F.col(part)))
    cell = ["month", "category_name", *AREA]
    rows = rows.groupBy(*cell, "sender_id").agg(F.count("*").alias("events"))
    published = None
    for depth in range(len(AREA), 0, -1):
        # Each level is stored once, since it is both counted and passed on.
        rows.write.parquet(f"{folder}/{depth}")
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/{depth}")
        part, key = AREA[depth - 1], ["month", "category_name", *AREA[:depth]]
        here = rows.where(F.col(part).isNotNull())
        cells = here.groupBy(*key, "sender_id").agg(F.sum("events").alias("events")).groupBy(*key).agg(F.sum("events").alias("events"), F.count("*").alias("senders"))
        large = cells.where(F.col("senders") >= least)
        missing = {name: F.lit(None).cast("string") for name in AREA[depth:]}
        found = large.withColumns(missing).select(*cell, "events", "senders") if missing else large
        published = found if published is None else published.unionByName(found)
        small = here.join(large.select(*key), key, "left_anti").withColumn(part, F.lit(None).cast("string"))
        rows = rows.where(F.col(part).isNull()).unionByName(small)
    return published
