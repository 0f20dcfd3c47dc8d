"""Every past state of the event table, as periods in which a row stayed the same.

A version becomes an event's row if it beats all that arrived before it. A viral post can have
a large share of all versions, so no task goes through all of an event's: they are cut into
hours of arrival. The best version and the number of changes of each hour are carried on from
hour to hour, and the versions of one hour are compared with what was carried to it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.operators.keyed import version_struct
from sentinela.schemas import EVENT_COLUMNS, EVENT_KEY
from sentinela.workspace import new_location

_HOUR = [*EVENT_KEY, "hour"]


def event_history(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """The 19 event columns with version, valid_from and valid_to, one row per event and unbroken period.

    `versions` are event versions with received_at; `stored` is the table before the first of
    them, whose rows have a null valid_from. The current row has a null valid_to. Versions
    received at the same moment take effect together; repeated and lesser ones change nothing.
    """
    arrived = stored.select(*EVENT_COLUMNS, F.lit(None).cast("timestamp").alias("received_at")).unionByName(
        versions.select(*EVENT_COLUMNS, "received_at"))
    arrived = arrived.where("source_type IS NOT NULL AND source_id IS NOT NULL")
    rows = arrived.groupBy(*EVENT_KEY, "received_at").agg(F.max(version_struct()).alias("row"))
    # Stored rows come before the first hour.
    rows = rows.withColumn("hour", F.coalesce(F.floor(F.unix_seconds("received_at") / 3600), F.lit(-(2**62))))
    hours, within = Window.partitionBy(*EVENT_KEY).orderBy("hour"), Window.partitionBy(*_HOUR).orderBy("received_at")
    earlier = (Window.unboundedPreceding, -1)

    best = rows.groupBy(*_HOUR).agg(F.max("row").alias("best"))
    carried = best.select(*_HOUR, F.max("best").over(hours.rowsBetween(*earlier)).alias("carried"))
    before = F.greatest("carried", F.max("row").over(within.rowsBetween(*earlier)))
    changes = rows.join(carried, _HOUR).withColumn("before", before).where("before IS NULL OR row > before").drop("before", "carried")
    # Stored, since the changes are both counted and returned.
    location = new_location(stored.sparkSession, "event-changes")
    changes.write.parquet(location)
    changes = stored.sparkSession.read.schema(changes.schema).parquet(location)

    counts = changes.groupBy(*_HOUR).agg(F.count("*").alias("changes"), F.min("received_at").alias("first"))
    counts = counts.select(*_HOUR, F.coalesce(F.sum("changes").over(hours.rowsBetween(*earlier)), F.lit(0)).alias("passed"),
                           F.lead("first").over(hours).alias("following"))
    return changes.join(counts, _HOUR).select(
        *[F.col(f"row.{name}").alias(name) for name in EVENT_COLUMNS],
        (F.col("passed") + F.row_number().over(within)).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(within), F.col("following")).alias("valid_to"),
    )


def table_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The event table as it was at a moment."""
    at = F.lit(moment)
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select(*EVENT_COLUMNS)
