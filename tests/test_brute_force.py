"""Jobs without SQL, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest
import regex

from sentinela.functions.text import TOKEN_PATTERN
from sentinela.plans import ingest, places
from sentinela.sources.tables import read_categories, read_gazetteer, read_post_lines
from tests.conftest import assert_same_rows, data_dir

_SPACE = " \t\n\x0b\f\r"
SCALES = ["sf0.01", "odd"]


def _pieces(spark, base):
    for r in read_post_lines(spark, base).collect():
        for raw in r.value.split("\n"):
            line = raw[:-1] if raw.endswith("\r") else raw
            if line.strip(_SPACE):
                yield line, r.received_at


def _as_post(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if not isinstance(obj.get("id"), int) or isinstance(obj.get("id"), bool) or not -(2**63) <= obj["id"] < 2**63:
        return "not_post", obj
    ts = obj.get("timestamp_ms")
    if not isinstance(ts, str) or not re.fullmatch(r"[0-9]+", ts) or int(ts) >= 2**63:
        return "bad_time", obj
    return None, obj


@pytest.mark.parametrize("scale", SCALES)
def test_parse_posts(spark, scale):
    base = data_dir(scale)
    expected = []
    for line, at in _pieces(spark, base):
        reason, obj = _as_post(line)
        obj = obj or {}
        user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
        rt = obj.get("retweeted_status") if isinstance(obj.get("retweeted_status"), dict) else {}
        ts = obj.get("timestamp_ms")
        expected.append((
            line, at, reason is None,
            obj.get("id") if isinstance(obj.get("id"), int) else None,
            int(ts) if isinstance(ts, str) and re.fullmatch(r"[0-9]+", ts) else None,
            obj.get("lang") if isinstance(obj.get("lang"), str) else None,
            obj.get("text") if isinstance(obj.get("text"), str) else None,
            user.get("id") if isinstance(user.get("id"), int) else None,
            rt.get("id") if isinstance(rt.get("id"), int) else None,
        ))
    assert_same_rows(ingest.parse_posts(spark, base).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_track_keywords(spark, scale):
    base = data_dir(scale)
    terms = set()
    for r in read_categories(spark, base).collect():
        for part in (r.keywords or "").split(","):
            t = part.strip(_SPACE).lower()
            if t:
                terms.add(tuple(t.split()))
    expected = []
    for line, _ in _pieces(spark, base):
        reason, obj = _as_post(line)
        if reason is not None:
            continue
        texts = [obj.get("text")]
        if isinstance(obj.get("retweeted_status"), dict):
            texts.append(obj["retweeted_status"].get("text"))
        toks = {t.lower() for x in texts if isinstance(x, str) for t in regex.findall(TOKEN_PATTERN, x)}
        if any(all(w in toks for w in term) for term in terms):
            expected.append((obj["id"], int(obj["timestamp_ms"])))
    assert_same_rows(ingest.track_keywords(spark, base).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_dictionary_lint(spark, scale):
    base = data_dir(scale)
    rows = [(r.category_name, r.keywords) for r in read_categories(spark, base).collect()]
    owners = defaultdict(set)
    spellings = defaultdict(set)
    for name, kws in rows:
        for part in (kws or "").split(",") if kws is not None else []:
            t = part.strip(_SPACE)
            if t:
                owners[t].add(name)
                spellings[t.lower()].add(t)
    expected = set()
    for name, kws in rows:
        parts = kws.split(",") if kws is not None else []
        if not any(p.strip(_SPACE) for p in parts):
            expected.add((name, None, "no_keywords"))
        for p in parts:
            t = p.strip(_SPACE)
            if not t:
                expected.add((name, p, "empty"))
                continue
            if p != t:
                expected.add((name, p, "padded"))
            if re.search(r"[ \t\n\x0b\f\r]", t):
                expected.add((name, p, "multi_word"))
            if owners[t] - {name}:
                expected.add((name, p, "shared"))
            if len(spellings[t.lower()]) > 1:
                expected.add((name, p, "case_variant"))
    assert_same_rows(places.dictionary_lint(spark, base).collect(), sorted(expected, key=repr))


@pytest.mark.parametrize("scale", SCALES)
def test_validate_gazetteer(spark, scale):
    base = data_dir(scale)
    rows = [(r.query_key, r.response) for r in read_gazetteer(spark, base).collect()]
    counts = Counter(k for k, _ in rows)
    expected = set()
    for key, response in rows:
        if counts[key] > 1:
            expected.add((key, "duplicate"))
        if key != re.sub(r"[ \t\n\x0b\f\r]+", " ", key.strip(_SPACE).lower()):
            expected.add((key, "untidy_key"))
        try:
            obj = json.loads(response) if response is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected.add((key, "bad_json"))
            obj = {}
        status = obj.get("status")
        if status not in ("OK", "ZERO_RESULTS"):
            expected.add((key, "error_status"))
        if status == "OK" and not obj.get("results"):
            expected.add((key, "ok_without_results"))
    assert_same_rows(places.validate_gazetteer(spark, base).collect(), sorted(expected))


def test_track_keywords_join_path_equals_inline_path(spark, sf001):
    from sentinela.operators import posts as PO

    lines = read_post_lines(spark, sf001)
    cats = read_categories(spark, sf001)
    inline = PO.track_keywords(PO.posts(lines), cats).select("post.id").collect()
    joined = PO.track_keywords(PO.posts(lines), cats, max_inline_terms=1).select("post.id").collect()
    assert sorted(inline) == sorted(joined) and inline


def test_terms_of_several_words_match_alike_at_any_list_size(spark):
    from sentinela.operators import posts as PO

    kind = "id int, post struct<text: string, retweeted_status: struct<text: string>>"
    # Posts made up for this test; a no-break space is part of a term's word and never of a token.
    texts = ["Falta de LUZ", "luz falta de novo", "falta luz", None, "", "rua alagada", "falta de luz", "sem agua"]
    rows = [(i, (text, None)) for i, text in enumerate(texts)] + [(8, ("veja", ("Rua alagada hoje",)))]
    posts = spark.createDataFrame(rows, kind)
    terms = spark.createDataFrame([("a", " falta \t de luz,,sem\u00a0agua"), ("b", "ALAGADA"), ("c", None)], "category_name string, keywords string")
    for largest in (100, 1):
        found = PO.track_keywords(posts, terms, max_inline_terms=largest)
        assert found.columns == posts.columns
        assert sorted(r.id for r in found.collect()) == [0, 1, 5, 6, 8]
