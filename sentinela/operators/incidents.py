"""Incidents: events of one category that lie near each other in place and time.

Events at exactly the same place within the same half day are linked with each other, so they
are first merged into one spot: however many posts report an accident, it is one row. Spots
are then joined through a grid over space and time. The grid cuts the globe's surface in
three dimensions, so it has no seam at 180 degrees and no narrow cells near the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.operators.graph import connected_components
from sentinela.schemas import EVENT_KEY

EARTH_KM = 6371.0
_SPOT = ("category_name", "latitude", "longitude", "half")


def _surface(degrees_north: Column, degrees_east: Column) -> dict[str, Column]:
    """Kilometres from the globe's centre along three axes."""
    north, east = F.radians(degrees_north), F.radians(degrees_east)
    return {"x": EARTH_KM * F.cos(north) * F.cos(east), "y": EARTH_KM * F.cos(north) * F.sin(east), "z": EARTH_KM * F.sin(north)}


def _cells(value: Column, reach: float, width: float) -> Column:
    """The grid cells within `reach` of a value."""
    return F.explode(F.sequence(F.floor((value - reach) / width), F.floor((value + reach) / width)))


def group_incidents(events: DataFrame, km: float = 2.0, hours: int = 12) -> DataFrame:
    """One row per incident: its least event's key, category_name, reports, senders, first_ms and last_ms.

    Two events are linked when their categories are equal, their times at most `hours` and
    their places at most `km` apart; links connect an incident's events directly or through
    others. Only events with a category, a time, a valid place and a neighbourhood or street
    (location_level 3 or 4) take part. Events without links are incidents of their own.
    """
    span = hours * 3_600_000
    located = events.where(
        F.col("category_name").isNotNull() & F.col("timestamp_ms").isNotNull() & F.col("location_level").isin(3, 4)
        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    key = F.struct(*EVENT_KEY)
    # Any two events of one half are less than `hours` apart.
    staged = located.withColumn("half", F.floor(F.col("timestamp_ms") / span)).groupBy(*_SPOT, "sender_id").agg(
        F.min(key).alias("id"), F.count("*").alias("reports"), F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms"))
    spots = staged.groupBy(*_SPOT).agg(F.min("id").alias("id"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    spots = spots.withColumns(_surface(F.col("latitude"), F.col("longitude")))
    # The straight line through the globe that belongs to `km` along its surface.
    chord = 2 * EARTH_KM * math.sin(km / (2 * EARTH_KM))
    width = 2 * km
    home = spots.select("category_name", *[F.floor(F.col(c) / width).alias(f"c{c}") for c in "xyz"], F.floor(F.col("half") / 2).alias("ct"),
                        F.struct("id", *"xyz", "first_ms", "last_ms").alias("b"))
    visits = spots.withColumn("a", F.struct("id", *"xyz", "first_ms", "last_ms"))
    for axis in "xyz":
        visits = visits.withColumn(f"c{axis}", _cells(F.col(axis), chord, width))
    visits = visits.withColumn("ct", _cells(F.col("half"), 1, 2)).select("category_name", "cx", "cy", "cz", "ct", "a")
    apart = sum(((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in "xyz"), F.lit(0.0))
    # Spots of following halves are linked when the last event of one is near the first of the other.
    gap = F.greatest(F.col("a.first_ms") - F.col("b.last_ms"), F.col("b.first_ms") - F.col("a.last_ms"))
    links = visits.join(home, ["category_name", "cx", "cy", "cz", "ct"]).where(
        (F.col("a.id") < F.col("b.id")) & (apart <= chord * chord) & (gap <= span))
    roots = connected_components(links.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    named = spots.select(*_SPOT, F.col("id").alias("node")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return (
        staged.join(named.select(*_SPOT, "root"), list(_SPOT))
        # First per sender, so that no task gets all senders of a large incident.
        .groupBy("root", "category_name", "sender_id").agg(
            F.sum("reports").alias("reports"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        .groupBy("root", "category_name").agg(
            F.sum("reports").alias("reports"), F.count("sender_id").alias("senders"),
            F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        .select("root.*", "category_name", "reports", "senders", "first_ms", "last_ms")
    )
