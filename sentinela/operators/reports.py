"""Dashboard and analysis reports over the keyed event table.

Every report is a filter pushed into the Parquet scan, a grouping with map-side
partial aggregation (so a city or sender holding a large share of the rows is
reduced before the shuffle), and, where the report is ordered, a sort or a
per-group top-k that Spark runs as a partial limit before the exchange.

"Brazilian" means country equal to the `country` argument, 'Brazil' by default.
A state's two spellings ('State of X' and 'X') merge by removing 'State of '
before grouping. Day and hour are taken in UTC unless a zone is given.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions import timecols as tc
from sentinela.functions.text import clean_state

BRAZIL = "Brazil"
ACCIDENTS = ("Acidente",)


def _count() -> F.Column:
    return F.count(F.lit(1))


def national(events: DataFrame, country: str = BRAZIL) -> DataFrame:
    return events.where(F.col("country") == F.lit(country))


def _exclude(events: DataFrame, exclude: Sequence[str]) -> DataFrame:
    if not exclude:
        return events
    return events.where(~F.col("category_name").isin(list(exclude)))


def events_by_state(events: DataFrame, category: str = "Tiroteio", country: str = BRAZIL) -> DataFrame:
    """(total, rep_state): events of one category per cleaned state, largest first."""
    rows = national(events, country).where(
        F.col("state").isNotNull() & (F.col("category_name") == F.lit(category))
    )
    counts = rows.groupBy(clean_state(F.col("state")).alias("rep_state")).agg(_count().alias("total"))
    return counts.select("total", "rep_state").orderBy(F.desc("total"), F.asc("rep_state"))


def events_by_state_category(
    events: DataFrame, exclude: Sequence[str] = ACCIDENTS, country: str = BRAZIL
) -> DataFrame:
    """(total, rep_state, category_name) for every category but the excluded ones."""
    rows = _exclude(
        national(events, country).where(F.col("state").isNotNull() & F.col("category_name").isNotNull()), exclude
    )
    counts = rows.groupBy(clean_state(F.col("state")).alias("rep_state"), "category_name").agg(
        _count().alias("total")
    )
    return counts.select("total", "rep_state", "category_name").orderBy(
        F.desc("total"), F.asc("rep_state"), F.asc("category_name")
    )


def daily_category_counts(
    events: DataFrame,
    exclude: Sequence[str] = (),
    first_day: str | None = None,
    last_day: str | None = None,
    country: str = BRAZIL,
    tz: str = tc.UTC,
) -> DataFrame:
    """(total, event_date, category_name): categorised events per day, oldest first.

    An optional day range is applied to the raw millisecond column, so it is
    pushed into the scan; empty days are absent.
    """
    rows = _exclude(national(events, country).where(F.col("category_name").isNotNull()), exclude)
    if first_day is not None or last_day is not None:
        bounds = tc.day_range_ms(first_day or "1970-01-01", last_day or "9999-12-30", tz)
        rows = rows.where(tc.in_range(F.col("timestamp_ms"), bounds))
    counts = rows.groupBy(tc.event_date(F.col("timestamp_ms"), tz).alias("event_date"), "category_name").agg(
        _count().alias("total")
    )
    return counts.select("total", "event_date", "category_name").orderBy(
        F.asc_nulls_last("event_date"), F.asc("category_name")
    )


def last_days(as_of: str, days: int = 30) -> tuple[str, str]:
    """First and last day of the `days`-day window ending on `as_of`, inclusive."""
    import datetime as dt

    end = dt.date.fromisoformat(as_of)
    return (end - dt.timedelta(days=days - 1)).isoformat(), end.isoformat()


def category_series(daily: DataFrame) -> DataFrame:
    """(category_name, dates, totals): one date-ordered series per category.

    Each category's series has at most one entry per day, so the collected
    arrays are bounded by the number of days covered.
    """
    series = daily.groupBy("category_name").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("event_date").isNull().alias("_undated"), "event_date", "total"))
        ).alias("_s")
    )
    return series.select(
        "category_name",
        F.transform("_s", lambda s: s.getField("event_date")).alias("dates"),
        F.transform("_s", lambda s: s.getField("total")).alias("totals"),
    )


def events_by_city_category(
    events: DataFrame, exclude: Sequence[str] = ACCIDENTS, country: str = BRAZIL
) -> DataFrame:
    """(total, city, state_name, category_name), largest first, no limit."""
    rows = _exclude(
        national(events, country).where(F.col("city").isNotNull() & F.col("category_name").isNotNull()), exclude
    )
    counts = rows.groupBy("city", clean_state(F.col("state")).alias("state_name"), "category_name").agg(
        _count().alias("total")
    )
    return counts.select("total", "city", "state_name", "category_name").orderBy(
        F.desc("total"), F.asc("city"), F.asc_nulls_last("state_name"), F.asc("category_name")
    )


def distinct_categories(events: DataFrame) -> DataFrame:
    """Categories in use, any country."""
    return events.where(F.col("category_name").isNotNull()).select("category_name").distinct()


def category_options(events: DataFrame) -> DataFrame:
    """(label, value): sorted categories in use, for a selection control."""
    cats = distinct_categories(events)
    return cats.select(F.col("category_name").alias("label"), F.col("category_name").alias("value")).orderBy(
        "value"
    )


def sender_counts(events: DataFrame, limit: int | None = None) -> DataFrame:
    """(sender_name, cnt): events per display name, namesakes merged, null a group."""
    counts = events.groupBy("sender_name").agg(_count().alias("cnt"))
    if limit is not None:
        counts = counts.orderBy(F.desc("cnt"), F.asc_nulls_last("sender_name")).limit(limit)
    return counts


def top_senders(events: DataFrame, k: int = 10) -> DataFrame:
    """The `k` display names with the most events; ties by name, null last."""
    return sender_counts(events).orderBy(F.desc("cnt"), F.asc_nulls_last("sender_name")).limit(k)


def top_cities(events: DataFrame, category: str = "Tiroteio", k: int = 10, country: str = BRAZIL) -> DataFrame:
    """(total, cidade, estado): the `k` city and state pairs with most events of one category."""
    rows = national(events, country).where(F.col("city").isNotNull() & (F.col("category_name") == F.lit(category)))
    counts = rows.groupBy(F.col("city").alias("cidade"), clean_state(F.col("state")).alias("estado")).agg(
        _count().alias("total")
    )
    return (
        counts.select("total", "cidade", "estado")
        .orderBy(F.desc("total"), F.asc_nulls_last("cidade"), F.asc_nulls_last("estado"))
        .limit(k)
    )


def _top_per_group(counts: DataFrame, group: str, order: list, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_cities_per_category(events: DataFrame, k: int = 10, country: str = BRAZIL) -> DataFrame:
    """(category_name, rank, total, cidade, estado): top `k` city pairs of every category."""
    rows = national(events, country).where(F.col("city").isNotNull() & F.col("category_name").isNotNull())
    counts = rows.groupBy(
        "category_name", F.col("city").alias("cidade"), clean_state(F.col("state")).alias("estado")
    ).agg(_count().alias("total"))
    top = _top_per_group(
        counts, "category_name", [F.desc("total"), F.asc_nulls_last("cidade"), F.asc_nulls_last("estado")], k
    )
    return top.select("category_name", F.col("rank").cast("int"), "total", "cidade", "estado")


def top_senders_per_category(events: DataFrame, k: int = 10) -> DataFrame:
    """(category_name, rank, sender_name, cnt): top `k` display names of every category."""
    rows = events.where(F.col("category_name").isNotNull())
    counts = rows.groupBy("category_name", "sender_name").agg(_count().alias("cnt"))
    top = _top_per_group(counts, "category_name", [F.desc("cnt"), F.asc_nulls_last("sender_name")], k)
    return top.select("category_name", F.col("rank").cast("int"), "sender_name", "cnt")


def sender_counts_by_id(events: DataFrame) -> DataFrame:
    """(sender_id, cnt, names, max_influence): events per account, with the names it used."""
    return events.groupBy("sender_id").agg(
        _count().alias("cnt"),
        F.array_sort(F.collect_set("sender_name")).alias("names"),
        F.max("sender_influence").alias("max_influence"),
    )


def events_by_neighborhood(events: DataFrame, country: str = BRAZIL) -> DataFrame:
    """(total, neighborhood, city, category_name), largest first."""
    rows = national(events, country).where(F.col("neighborhood").isNotNull() & F.col("category_name").isNotNull())
    counts = rows.groupBy("neighborhood", "city", "category_name").agg(_count().alias("total"))
    return counts.select("total", "neighborhood", "city", "category_name").orderBy(
        F.desc("total"), F.asc("neighborhood"), F.asc_nulls_last("city"), F.asc("category_name")
    )


def location_level_distribution(events: DataFrame) -> DataFrame:
    """(location_level, events, with_category): rows per level, pending (null) included."""
    return events.groupBy("location_level").agg(
        _count().alias("events"), F.count("category_name").alias("with_category")
    )


def _located() -> F.Column:
    return F.col("location_level").between(0, 4)


def category_coverage(events: DataFrame, tz: str = tc.UTC) -> DataFrame:
    """Per day: events, categorised, located, pending and the categorised share."""
    counts = events.groupBy(tc.event_date(F.col("timestamp_ms"), tz).alias("event_date")).agg(
        _count().alias("events"),
        F.count("category_name").alias("categorised"),
        F.count_if(_located()).alias("located"),
        F.count_if(F.col("location_level").isNull()).alias("pending"),
    )
    return counts.withColumn("categorised_share", F.col("categorised").cast("double") / F.col("events"))


def city_daily_trend(events: DataFrame, country: str = BRAZIL, tz: str = tc.UTC) -> DataFrame:
    """(event_date, city, state_name, category_name, total) for Brazilian cities."""
    rows = national(events, country).where(F.col("city").isNotNull() & F.col("category_name").isNotNull())
    return rows.groupBy(
        tc.event_date(F.col("timestamp_ms"), tz).alias("event_date"),
        "city",
        clean_state(F.col("state")).alias("state_name"),
        "category_name",
    ).agg(_count().alias("total"))


def hourly_category_profile(events: DataFrame, country: str = BRAZIL, tz: str = tc.UTC) -> DataFrame:
    """(category_name, hour_of_day, total): time-of-day profile over all dates."""
    rows = national(events, country).where(F.col("category_name").isNotNull())
    return rows.groupBy(
        "category_name", tc.hour_of_day(F.col("timestamp_ms"), tz).cast("int").alias("hour_of_day")
    ).agg(_count().alias("total"))


def _mapped(events: DataFrame, country: str) -> DataFrame:
    return national(events, country).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("category_name").isNotNull()
    )


def map_points_by_hour(
    events: DataFrame, day: str, first_hour: int, last_hour: int, country: str = BRAZIL, tz: str = tc.UTC
) -> DataFrame:
    """Map points of one day between two hours, inclusive, compared as numbers."""
    bounds = (tc.epoch_ms(day, first_hour, tz), tc.epoch_ms(day, last_hour + 1, tz))
    rows = _mapped(events, country).where(tc.in_range(F.col("timestamp_ms"), bounds))
    return rows.select(
        "category_name",
        "event_desc",
        tc.hour_of_day(F.col("timestamp_ms"), tz).cast("string").alias("hour_of_day"),
        "latitude",
        "longitude",
    )


def map_point_labels(points: DataFrame) -> DataFrame:
    """Adds the hover label '<category>(<hour>h) Texto: <text>'."""
    label = F.concat(
        F.col("category_name"), F.lit("("), F.col("hour_of_day"), F.lit("h) Texto: "), F.col("event_desc")
    )
    return points.withColumn("label", label)


def map_points_by_day(
    events: DataFrame, day: str, exclude: Sequence[str] = ACCIDENTS, country: str = BRAZIL, tz: str = tc.UTC
) -> DataFrame:
    """One day's mapped events but the excluded categories, in time order."""
    rows = _exclude(_mapped(events, country), exclude).where(
        tc.in_range(F.col("timestamp_ms"), tc.day_range_ms(day, tz=tz))
    )
    return rows.orderBy("timestamp_ms").select(
        tc.event_minute(F.col("timestamp_ms"), tz).alias("event_time"), "latitude", "longitude", "category_name"
    )


def map_point_density(events: DataFrame, cell_degrees: float = 0.1, country: str = BRAZIL) -> DataFrame:
    """(lat_cell, lng_cell, category_name, total) on a grid of `cell_degrees` cells."""
    scale = F.lit(1.0 / cell_degrees)
    rows = _mapped(events, country)
    return rows.groupBy(
        F.floor(F.col("latitude") * scale).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * scale).cast("int").alias("lng_cell"),
        "category_name",
    ).agg(_count().alias("total"))


def events_by_country(events: DataFrame) -> DataFrame:
    """(country, events, located): rows per country, null included."""
    return events.groupBy("country").agg(_count().alias("events"), F.count_if(_located()).alias("located"))


def state_spelling_variants(events: DataFrame) -> DataFrame:
    """(rep_state, variants, events): raw spellings merged into each cleaned state.

    The set of spellings of one state is tiny, so collecting it per group is bounded.
    """
    rows = events.where(F.col("state").isNotNull())
    return rows.groupBy(clean_state(F.col("state")).alias("rep_state")).agg(
        F.array_sort(F.collect_set("state")).alias("variants"), _count().alias("events")
    )


def approx_distinct_senders_by_state(events: DataFrame, rsd: float = 0.01, country: str = BRAZIL) -> DataFrame:
    """(rep_state, senders): HyperLogLog++ estimate of distinct accounts per state."""
    rows = national(events, country).where(F.col("state").isNotNull())
    return rows.groupBy(clean_state(F.col("state")).alias("rep_state")).agg(
        F.approx_count_distinct("sender_id", rsd).cast("double").alias("senders")
    )


def approx_influence_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(category_name, n, p50, p90, p99) of sender followers, by mergeable sketches."""
    rows = events.where(F.col("category_name").isNotNull() & F.col("sender_influence").isNotNull())
    q = F.percentile_approx("sender_influence", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("category_name").agg(_count().alias("n"), q.alias("_q"))
    return out.select(
        "category_name",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_senders(events: DataFrame, share: float = 0.01) -> DataFrame:
    """(sender_name, cnt): display names holding at least `share` of all events, null counted as a name.

    One pass: each task keeps a frequent-items sketch of bounded size, and only these are
    merged. An estimate is never below the true count and less than a tenth of `share` above
    it, so no heavy name is missed and none that appears holds much less.
    """
    tracked = 2 ** math.ceil(math.log2(40 / share))
    # The sketch leaves nulls out, so they get a text that no marked name equals.
    name = F.coalesce(F.concat(F.lit("="), "sender_name"), F.lit("null"))
    sketch = F.call_function("approx_top_k", F.col("name"), F.lit(math.ceil(2 / share)), F.lit(tracked))
    found = events.select(name.alias("name")).agg(sketch.alias("top"), _count().alias("total"))
    rows = found.select("total", F.inline("top"))
    return rows.where(F.col("count") >= share * F.col("total")).select(
        F.when(F.col("item").startswith("="), F.substring("item", 2, 2**31 - 1)).alias("sender_name"), F.col("count").alias("cnt"))


def category_surges(events: DataFrame, country: str = BRAZIL, days: int = 14, factor: int = 3, least: int = 3, tz: str = tc.UTC) -> DataFrame:
    """(event_date, rep_state, category_name, total, daily_mean): days with far more events than the days before.

    A day counts with at least `least` events and `factor` times the daily mean of the
    `days` calendar days before it, on which absent days count as zero. The first `days`
    days of the whole table have too little before them and give none.
    """
    counted = events.where((F.col("country") == F.lit(country)) & F.col("state").isNotNull() & F.col("category_name").isNotNull() & F.col("timestamp_ms").isNotNull())
    daily = counted.groupBy(tc.event_date(F.col("timestamp_ms"), tz).alias("event_date"), clean_state(F.col("state")).alias("rep_state"), "category_name").agg(_count().alias("total"))
    daily = daily.withColumn("day", F.unix_date(F.to_date("event_date")))
    before = Window.partitionBy("rep_state", "category_name").orderBy("day").rangeBetween(-days, -1)
    first = daily.select(F.min("day")).scalar()
    rows = daily.withColumn("past", F.coalesce(F.sum("total").over(before), F.lit(0)))
    surge = (F.col("total") >= least) & (days * F.col("total") >= factor * F.col("past")) & (F.col("day") >= first + days)
    return rows.where(surge).select("event_date", "rep_state", "category_name", "total", (F.col("past") / days).alias("daily_mean"))


def pending_backlog_by_day(events: DataFrame, tz: str = tc.UTC) -> DataFrame:
    """(event_date, pending, pending_categorised): the enrichment queue by the events' day."""
    pending = events.where(F.col("location_level").isNull())
    return pending.groupBy(tc.event_date(F.col("timestamp_ms"), tz).alias("event_date")).agg(
        _count().alias("pending"), F.count("category_name").alias("pending_categorised")
    )


def category_share_by_state(events: DataFrame, country: str = BRAZIL) -> DataFrame:
    """(rep_state, category_name, total, share): each category's share of a state's categorised events.

    The per-state total comes from a window over the already aggregated counts,
    so only one row per (state, category) reaches it.
    """
    rows = national(events, country).where(F.col("state").isNotNull() & F.col("category_name").isNotNull())
    counts = rows.groupBy(clean_state(F.col("state")).alias("rep_state"), "category_name").agg(
        _count().alias("total")
    )
    state_total = F.sum("total").over(Window.partitionBy("rep_state"))
    return counts.withColumn("share", F.col("total").cast("double") / state_total)


def category_reach(events: DataFrame) -> DataFrame:
    """(category_name, events, senders, reach): events, distinct accounts and summed followers per category.

    Distinct accounts are counted after a first grouping by (category, account),
    so an account posting a large share of a category spreads no work onto one task.
    """
    rows = events.where(F.col("category_name").isNotNull())
    per_account = rows.groupBy("category_name", "sender_id").agg(
        _count().alias("_n"), F.sum("sender_influence").alias("_reach")
    )
    return per_account.groupBy("category_name").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.count("sender_id").alias("senders"),
        F.sum("_reach").cast("bigint").alias("reach"),
    )
