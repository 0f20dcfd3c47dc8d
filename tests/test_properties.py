"""Laws of the keyed table and its operators, over generated rows."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentinela.operators import keyed as K
from sentinela.operators import reports as R
from sentinela.schemas import EVENT_READ_SCHEMA

TEXTS = [None, "tiros em Recife", "roubo na Rua Augusta", "assalto", "acidente em Santos", "Tiros em casa"]
STATES = [None, "Pernambuco", "State of Pernambuco", "Bahia"]
CATEGORIES = [None, "Tiroteio", "Roubo", "Acidente"]

version = st.fixed_dictionaries(
    {
        "source_id": st.integers(1, 4),
        "timestamp_ms": st.one_of(st.none(), st.integers(1, 3)),
        "location_level": st.one_of(st.none(), st.integers(-1, 4)),
        "category_name": st.sampled_from(CATEGORIES),
        "reference_count": st.one_of(st.none(), st.integers(0, 2)),
        "event_desc": st.sampled_from(TEXTS),
        "state": st.sampled_from(STATES),
        "country": st.sampled_from([None, "Brazil", "Portugal"]),
    }
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    full = [tuple({"source_type": "twitter", "lang": "pt", **r}.get(f.name) for f in EVENT_READ_SCHEMA.fields)
            for r in rows]
    return spark.createDataFrame(full, EVENT_READ_SCHEMA)


@SETTINGS
@given(rows=st.lists(version, min_size=1, max_size=12), seed=st.integers(0, 1000))
def test_merge_ignores_order_and_repeats(spark, rows, seed):
    shuffled = rows + rows[: seed % (len(rows) + 1)]
    random.Random(seed).shuffle(shuffled)
    a = sorted(K.latest_versions(frame(spark, rows)).collect())
    b = sorted(K.latest_versions(frame(spark, shuffled)).collect())
    assert a == b
    assert len(a) == len({r["source_id"] for r in rows})


@SETTINGS
@given(rows=st.lists(version, min_size=1, max_size=10))
def test_purge_and_upsert_are_idempotent(spark, rows):
    table = K.latest_versions(frame(spark, rows))
    once = K.purge_events(table)
    assert sorted(K.purge_events(once).collect()) == sorted(once.collect())
    updates = table.limit(2)
    up = K.upsert_by_key(table, updates, ["source_type", "source_id"])
    assert sorted(K.upsert_by_key(up, updates, ["source_type", "source_id"]).collect()) == sorted(up.collect())


@SETTINGS
@given(rows=st.lists(version, min_size=1, max_size=12))
def test_state_report_is_the_category_cut(spark, rows):
    table = frame(spark, rows)
    one = sorted((r.rep_state, r.total) for r in R.events_by_state(table, "Roubo").collect())
    cut = R.events_by_state_category(table, exclude=()).where(F.col("category_name") == "Roubo")
    assert one == sorted((r.rep_state, r.total) for r in cut.collect())
