"""Misspelt places against a comparison of every query with every key."""

from __future__ import annotations

import random
import unicodedata

import pytest

from sentinela.operators.spelling import nearest_spellings
from sentinela.plans import enrichment, places
from sentinela.sources.tables import read_events, read_gazetteer
from tests.conftest import data_dir


def fold(text):
    return " ".join("".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c)).split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def every_key(queries, keys):
    found = {}
    for query in queries:
        near = min(((edits(fold(query), fold(key)), key) for key in keys if abs(len(fold(key)) - len(fold(query))) <= 2), default=(9, ""))
        if near[0] <= 2 and 4 * near[0] <= len(fold(query)):
            found[query] = (near[1], near[0])
    return found


def test_nearest_keys_match_a_full_comparison(spark):
    rng = random.Random(1)
    keys = ["".join(rng.choices("abcé ", k=rng.randrange(0, 12))) for _ in range(120)] + ["rua das flores do campo grande", "Recife", "recife ", "x", ""]
    queries = []
    for _ in range(200):
        word = list(rng.choice(keys))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", "a", "É", "b"])
        queries.append("".join(word))
    queries += ["Recifee", "ua das flores do campo grandee", "as flores do campo grande", ""]
    asked = spark.createDataFrame([(q,) for q in [*queries, queries[0], None]], "place_query string")
    known = spark.createDataFrame([(k,) for k in [*keys, keys[0], None]], "query_key string")
    found = {r.place_query: (r.query_key, r.distance) for r in nearest_spellings(asked, known).collect()}
    assert found == every_key(set(queries), set(keys))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_misspelt_events_are_located(spark, scale):
    base = data_dir(scale)
    queries = {(r.source_type, r.source_id): r.place_query for r in places.geocode_events(spark, base).where("response is null and place_query is not null").collect()}
    lost = {(r.source_type, r.source_id) for r in read_events(spark, base).where("coalesce(location_level, -1) = -1").collect()}
    ok = {r.query_key for r in read_gazetteer(spark, base).where("get_json_object(response, '$.status') = 'OK'").collect()}
    near = every_key({q for k, q in queries.items() if k in lost}, ok)
    rows = enrichment.relocate_misspelt_events(spark, base).collect()
    assert rows and {(r.source_type, r.source_id): (r.place_query, r.query_key, r.distance) for r in rows} == {
        k: (q, *near[q]) for k, q in queries.items() if k in lost and q in near}
    assert all(r.location_level is not None for r in rows)
