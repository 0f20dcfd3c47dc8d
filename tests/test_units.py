"""Operators on small hand-built rows, including the odd cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sentinela.functions import timecols as tc
from sentinela.operators import geo
from sentinela.operators import keyed as K
from sentinela.operators import posts as PO
from sentinela.operators import reports as R
from sentinela.plans import ingest
from sentinela.schemas import EVENT_READ_SCHEMA, GAZETTEER_SCHEMA, POST_LINES_SCHEMA

# Texts, expected phrase, entities and the compatible capture ('' = none).
PLACE_CASES = [
    ("tiros na Niteroixx", "Niteroixx", ["Niteroixx"], "Niteroixx"),
    ("tiros em Niterói agora", "Niterói agora", ["Niterói"], "Niterói agora"),
    ("assalto no Rio de Janeiro", "Rio de Janeiro", ["Rio de Janeiro"], "Janeiro"),
    ("roubo em São Paulo", "São Paulo", ["São Paulo"], "Paulo"),
    ("tiros na Rua Augusta", "Rua Augusta", ["Rua Augusta"], "Augusta"),
    ("vi o Pedro", "", None, "Pedro"),
    ("tiros em casa", "", None, ""),
    ("tiros em SP", "SP", ["SP"], ""),
    ("Tiros, #assalto! guarda-chuva", "", None, ""),
    ("roubo em Santos e tiros em Recife", "Santos e tiros em Recife", ["Santos", "Recife"], "Recife"),
    ("tiros em\nRecife", "Recife", ["Recife"], "Recife"),
    ("roubo em Santos\ntiros em Recife", "Santos", ["Santos"], "Santos"),
]


def event_rows(spark, rows):
    """Events from dicts of the columns given; the rest are null."""
    full = [tuple(r.get(f.name) for f in EVENT_READ_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, EVENT_READ_SCHEMA)


def ev(i, **kw):
    base = {"source_type": "twitter", "source_id": i, "lang": "pt"}
    base.update(kw)
    return base


def test_place_phrases_entities_and_compat(spark):
    events = event_rows(spark, [ev(i, event_desc=t) for i, (t, *_rest) in enumerate(PLACE_CASES)])
    got = {r.source_id: r for r in geo.with_place_query(events).collect()}
    compat = {r.source_id: r.phrase for r in geo.with_place_query(events, compat=True).collect()}
    for i, (text, phrase, entities, compat_phrase) in enumerate(PLACE_CASES):
        assert got[i].phrase == (phrase or None), text
        assert got[i].entities == entities, text
        assert got[i].place_query == (" ".join(entities) if entities else None), text
        assert compat[i] == (compat_phrase or None), text


def test_other_language_needs_no_preposition(spark):
    events = event_rows(spark, [ev(1, lang="en", event_desc="shooting near Central Park"), ev(2, lang=None, event_desc="x")])
    got = {r.source_id: r.phrase for r in geo.with_place_query(events).collect()}
    assert got == {1: "Central Park", 2: None}


# Relay values made up for the test: a post, a repost, notices and broken pieces.
def _post(i, ts="1709302560202", lang="pt", text="tiros em Recife", user=True, rt=None):
    p = {"id": i, "timestamp_ms": ts, "lang": lang, "text": text, "retweet_count": 0, "favorite_count": 0}
    p["user"] = {"id": 7, "name": "Ana", "followers_count": 3} if user else None
    if rt is not None:
        p["retweeted_status"] = rt
    return json.dumps(p)


def test_piece_classification(spark):
    import datetime as dt

    at = dt.datetime(2024, 3, 1)
    inner = {"id": 2**62 + 5, "text": "roubo em Santos", "lang": "es", "retweet_count": 5, "favorite_count": 1,
             "user": {"id": 9, "name": "Bia", "followers_count": 10}}
    values = [
        _post(2**62 + 1) + "\r\n\n   ",
        '{"limit": {"track": 5}}\n{"delete": {"status": {"id": 1}}}',
        '{"id": 3, "text": "trunc',
        _post(4, ts="NaN"),
        _post(5, user=False, text="emoji 🚨 'aspas' \"x\"\nlinha"),
        _post(2**62 + 6, rt=inner),
        _post(7, lang=None),
    ]
    lines = spark.createDataFrame([(v, at) for v in values], POST_LINES_SCHEMA)
    parsed = {(r.line[:30]): r.reason for r in PO.parsed_lines(lines).collect()}
    reasons = sorted((r or "post") for r in parsed.values())
    assert reasons == ["bad_time", "not_json", "not_post", "not_post", "post", "post", "post", "post"]
    events = {r.source_id: r for r in PO.event_versions(lines, "pt").collect()}
    assert set(events) == {2**62 + 1, 5, 2**62 + 5}
    repost = events[2**62 + 5]
    assert (repost.lang, repost.sender_name, repost.reference_count, repost.timestamp_ms) == ("es", "Bia", 5, 1709302560202)
    assert events[5].sender_id is None and events[5].event_desc.endswith("\nlinha")


def test_latest_versions_ignore_order_and_repeats(spark):
    rows = [
        ev(1, timestamp_ms=10, location_level=2, category_name="Roubo", event_desc="old"),
        ev(1, timestamp_ms=20, event_desc="newer repost"),
        ev(1, timestamp_ms=5, event_desc="late old repost"),
        ev(2, timestamp_ms=10, reference_count=1),
        ev(2, timestamp_ms=10, reference_count=3),
        ev(2, timestamp_ms=10, reference_count=3),
        ev(3, timestamp_ms=None, event_desc="no time"),
    ]
    expected = None
    for order in (rows, rows[::-1], rows[2:] + rows[:2] + rows[:3]):
        got = {r.source_id: r for r in K.latest_versions(event_rows(spark, order)).collect()}
        summary = {k: (v.timestamp_ms, v.location_level, v.reference_count) for k, v in got.items()}
        expected = expected or summary
        assert summary == expected
    assert expected == {1: (20, None, None), 2: (10, None, 3), 3: (None, None, None)}


def _answer(status="OK", results=None):
    return json.dumps({"status": status, "results": results if results is not None else []})


def _result(lat, lng, comps):
    return {"geometry": {"location": {"lat": lat, "lng": lng}},
            "address_components": [{"long_name": n, "short_name": n, "types": t} for n, t in comps]}


def test_geocoder_answers(spark):
    # Geocoder answers made up for the test, one of them deliberately truncated.
    gaz = spark.createDataFrame(
        [
            ("recife", _answer(results=[_result(-8.0, -34.9, [("Recife", ["locality"]), ("Pernambuco", ["administrative_area_level_1"])]),
                                        _result(1.0, 1.0, [("Other", ["route"])])])),
            ("santos", _answer(results=[_result(-23.9, -46.3, [("A", ["locality"]), ("B", ["locality", "political"])])])),
            ("bairro novo", _answer(results=[_result(1.5, 2.5, [("Bairro Novo", ["sublocality", "political"])])])),
            ("cep", _answer(results=[_result(3.0, 4.0, [("01000", ["postal_code"])])])),
            ("limite", _answer(status="OVER_QUERY_LIMIT")),
            ("vazio", _answer(status="ZERO_RESULTS")),
            ("quebrado", '{"results": [{"geometry": {"loc'),
            ("recife", _answer(results=[])),
        ][:-1],
        GAZETTEER_SCHEMA,
    )
    texts = {1: "tiros em Recife", 2: "roubo em Santos", 3: "assalto no Bairro Novo", 4: "tiros em Cep",
             5: "tiros em Limite", 6: "tiros em Vazio", 7: "tiros em Quebrado", 8: "tiros em X",
             9: "tiros agora", 10: "tiros em Nenhures"}
    events = event_rows(spark, [ev(i, event_desc=t) for i, t in texts.items()])
    g = {r.source_id: r for r in geo.geocoded(events, gaz).collect()}
    assert {i: g[i].outcome for i in texts} == {
        1: "located", 2: "located", 3: "located", 4: "located", 5: "retry", 6: "not_found",
        7: "retry", 8: "no_entity", 9: "no_phrase", 10: "not_found",
    }
    assert (g[1]._city, g[1]._state, g[1]._street, g[1].new_level) == ("Recife", "Pernambuco", None, 2)
    assert (g[2]._city, g[2].new_level) == ("B", 2)
    assert (g[3]._neighborhood, g[3]._city, g[3].new_level) == ("Bairro Novo", None, 3)
    assert (g[4]._latitude, g[4]._longitude, g[4].new_level) == (3.0, 4.0, -1)
    assert g[5].new_level is None and g[7].new_level is None


def test_purge_is_case_sensitive_and_idempotent(spark):
    events = event_rows(spark, [ev(1, event_desc="acidente feio"), ev(2, event_desc="Acidente"),
                                ev(3, event_desc=None), ev(4, event_desc="ACIDENTE"), ev(5, event_desc="acidentes")])
    once = K.purge_events(events)
    assert sorted(r.source_id for r in once.collect()) == [2, 3, 4]
    assert sorted(K.purge_events(once).collect()) == sorted(once.collect())


def test_upsert_replaces_and_adds(spark):
    from sentinela.schemas import SETTINGS_SCHEMA

    current = spark.createDataFrame([("A", "1"), ("B", "2")], SETTINGS_SCHEMA)
    updates = spark.createDataFrame([("B", "3"), ("C", "4")], SETTINGS_SCHEMA)
    once = K.upsert_by_key(current, updates, ["config_key"])
    assert sorted(once.collect()) == [("A", "1"), ("B", "3"), ("C", "4")]
    assert sorted(K.upsert_by_key(once, updates, ["config_key"]).collect()) == sorted(once.collect())


def test_map_hour_range_is_inclusive_and_numeric(spark):
    day = "2024-01-15"
    start = tc.epoch_ms(day, 9)
    times = {1: start - 1, 2: start, 3: start + 2 * 3_600_000 - 1, 4: start + 2 * 3_600_000}
    events = event_rows(spark, [ev(i, timestamp_ms=t, country="Brazil", latitude=1.0, longitude=2.0,
                                   category_name="Roubo", event_desc=f"e{i}") for i, t in times.items()])
    got = sorted((r.event_desc, r.hour_of_day) for r in R.map_points_by_hour(events, day, 9, 10).collect())
    assert got == [("e2", "9"), ("e3", "10")]


def test_dates_in_a_given_zone(spark):
    events = event_rows(spark, [ev(1, timestamp_ms=1512092430961, country="Brazil", category_name="Roubo")])
    utc = R.daily_category_counts(events).collect()[0].event_date
    sp = R.daily_category_counts(events, tz="America/Sao_Paulo").collect()[0].event_date
    assert (utc, sp) == ("2017-12-01", "2017-11-30")


def test_top_k_ties_break_on_keys(spark):
    rows = [ev(i, sender_name=f"n{i % 12:02d}") for i in range(24)] + [ev(100, sender_name=None),
                                                                       ev(101, sender_name=None)]
    top = [r.sender_name for r in R.top_senders(event_rows(spark, rows)).collect()]
    assert top == [f"n{i:02d}" for i in range(10)]
    cities = [ev(200 + i, country="Brazil", category_name="Tiroteio", city=c, state=s)
              for i, (c, s) in enumerate([("Rio", "State of Rio"), ("Rio", "Rio"), ("Rio", None), ("Ana", "X")])]
    got = [(r.total, r.cidade, r.estado) for r in R.top_cities(event_rows(spark, cities)).collect()]
    assert got == [(2, "Rio", "Rio"), (1, "Ana", "X"), (1, "Rio", None)]


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_heavy_senders_are_exact_above_the_share(spark, sf001, share):
    from sentinela.sources.tables import read_events

    events = read_events(spark, sf001)
    n = events.count()
    exact = {r.sender_name: r.cnt for r in R.sender_counts(events).collect()}
    got = {r.sender_name: r.cnt for r in R.heavy_senders(events, share).collect()}
    assert {k for k, v in exact.items() if v >= share * n} == set(got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_sketches_within_their_bounds(spark, sf001):
    from sentinela.sources.tables import read_events

    events = read_events(spark, sf001)
    brazil = events.where((F.col("country") == "Brazil") & F.col("state").isNotNull())
    exact = {r[0]: r[1] for r in brazil.groupBy(F.replace("state", F.lit("State of "), F.lit(""))).agg(
        F.countDistinct("sender_id")).collect()}
    approx = {r.rep_state: r.senders for r in R.approx_distinct_senders_by_state(events).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    rows = events.where(F.col("category_name").isNotNull() & F.col("sender_influence").isNotNull())
    values = {}
    for r in rows.select("category_name", "sender_influence").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in R.approx_influence_quantiles(events).collect():
        v = sorted(values[r.category_name])
        assert r.n == len(v)
        tol = max(1, 0.01 * len(v))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * len(v)) for k in ranks) <= tol + 1


def test_ingest_without_accepted_posts_keeps_the_table(spark, tmp_path):
    stored = event_rows(spark, [ev(1), ev(2)])
    # Made-up relay lines: a notice and a post in another language.
    notice, foreign = '{"limit": {"track": 1}}', json.dumps({"id": 9, "lang": "en"})
    lines = spark.createDataFrame([(notice, None), (foreign, None)], "value string, received_at timestamp")
    run = ingest.run_ingest(spark, lines, "pt", stored, f"{tmp_path}/run")
    assert sorted(r.source_id for r in spark.read.parquet(run.events).collect()) == [1, 2]


def test_surges_count_absent_days_and_exact_ties(spark):
    day = 86_400_000

    def on(date, times, state="Bahia"):
        return [(date, state)] * times

    # Day 20 has exactly three times the mean of 1 a day; day 40 stands alone; day 13 comes too early; day 60 has one too few.
    days = [*on(0, 1, "Acre"), *on(13, 9, "Acre"), *on(6, 7), *on(19, 7), *on(20, 3), *on(40, 2), *on(40, 1, "State of Bahia"), *on(60, 2)]
    rows = [ev(i, country="Brazil", state=state, category_name="Roubo", timestamp_ms=(19_000 + date) * day + i) for i, (date, state) in enumerate(days)]
    found = {(r.event_date, r.rep_state, r.total, r.daily_mean) for r in R.category_surges(event_rows(spark, rows)).collect()}
    dates = [str(dt.date(1970, 1, 1) + dt.timedelta(19_000 + date)) for date in (19, 20, 40)]
    assert found == {(dates[0], "Bahia", 7, 0.5), (dates[1], "Bahia", 3, 1.0), (dates[2], "Bahia", 3, 0.0)}


def test_heavy_senders_count_null_as_a_name_and_shuffle_no_names(spark):
    names = [None] * 300 + ["null"] * 200 + ["="] * 150 + [""] * 110 + [f"user {i}" for i in range(9240)]
    events = event_rows(spark, [ev(i, sender_name=name) for i, name in enumerate(names)]).repartition(8)
    found = R.heavy_senders(events)
    assert {r.sender_name: r.cnt for r in found.collect()} == pytest.approx({None: 300, "null": 200, "=": 150, "": 110}, abs=50)
    assert R.heavy_senders(events.limit(0)).count() == 0
    assert "hashpartitioning(sender_name" not in found._jdf.queryExecution().executedPlan().toString()
