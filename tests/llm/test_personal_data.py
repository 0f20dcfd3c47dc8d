"""Personal data against plain patterns, and the tagger on held-out texts. All names and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sentinela.llm import personal_data as P
from sentinela.llm.span_tagger import SpanTagger, classes

PATTERNS = {
    P.EMAIL: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    P.IP: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    P.CARD: r"[0-9]([\x20-]?[0-9])+",
    P.PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, found string, spans int"


def passes(kind, text):
    digits = [int(d) for d in re.sub("[^0-9]", "", text)]
    if kind == P.IP:
        return all(int(part) <= 255 for part in text.split("."))
    if kind == P.CARD:
        twice = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == P.EMAIL or 9 <= len(digits) <= 15


def plain(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if passes(kind, m[0])]


def test_rules_match_plain_patterns():
    rng = random.Random(4)
    pieces = ["a@b.co", "@", ".", "-", "+", " ", "1", "22", "192.168.0.1", "4111 1111 1111 1111", "+55 (11) 5555-0100", "x", "é", "256", "\n", "(", "%"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert list(map(tuple, P.rule_spans(text))) == plain(text), text


def test_rules_take_linear_time_on_very_long_words():
    for text in ("x" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "a@" * 500_000, "+1" + " " * 1_000_000, "x@y." * 250_000):
        P.rule_spans(text)


def word(rng):
    return "".join(rng.choices("abcdeilnorst", k=rng.randint(2, 9)))


def private(rng, kind):
    def digits(count):
        return "".join(rng.choices("0123456789", k=count))

    if kind == P.EMAIL:
        return f"{word(rng)}.{digits(2)}@{word(rng)}.com"
    if kind == P.IP:
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == P.PHONE:
        return f"+1 ({digits(3)}) 555-{digits(4)}"
    return next(c for c in iter(lambda: "4" + digits(15), None) if passes(kind, c))


def sentence(rng, inside):
    return " ".join([*(word(rng) for _ in range(9)), inside, *(word(rng) for _ in range(9))])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    texts = [sentence(rng, private(rng, rng.choice(P.KINDS)) if i % 5 else rng.choice(["version 2.0", "cc 4.0", "in 2024"])) for i in range(1500)]
    return P.fit_tagger(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA))


def test_tagger_finds_other_spellings_in_held_out_texts(spark, tagger):
    rng, rows, expected = random.Random(2), [], []
    for i in range(400):
        kind = rng.choice(P.KINDS)
        shown = P._rewritten(kind, private(rng, kind), rng)
        text = sentence(rng, shown)
        rows.append((i, text, "", 0))
        expected.append((kind, text.index(shown), text.index(shown) + len(shown), False))
    clean = [(400 + i, sentence(rng, f"in {1900 + i} at 7.5"), "", 0) for i in range(100)]
    table = spark.createDataFrame(rows + clean, SCHEMA)
    found = {r.doc_id: list(map(tuple, r.data)) for r in table.select("doc_id", P.personal_data("text", tagger).alias("data")).collect()}
    assert np.mean([found[i] == [span] for i, span in enumerate(expected)]) >= 0.9
    assert sum(bool(found[400 + i]) for i in range(100)) <= 5


def test_rule_spans_stay_whatever_the_tagger_adds(spark, tagger):
    rng = random.Random(3)
    texts = [None, "", " ", "@", "7", "é" * 70 + "ana@example.com", "x" * 3000, "1" * 3000, "1.2.3.4 " * 20_000]
    texts += [" ".join(private(rng, rng.choice(P.KINDS)) for _ in range(30)) for _ in range(20)] * 2
    table = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    for model in (tagger, None):
        for row in table.select("text", P.personal_data("text", model).alias("data")).collect():
            spans = [tuple(s) for s in row.data]
            assert [s[:3] for s in spans if s[3]] == plain(row.text)
            assert spans == sorted(spans, key=lambda s: (P.KINDS.index(s[0]), s[1]))
            assert model or all(s[3] for s in spans)


def test_no_texts_give_no_tagger(spark):
    empty = spark.createDataFrame([(1, None, "", 0), (2, "abc", "", 0)], SCHEMA)
    assert P.fit_tagger(empty) is None and P.fit_tagger(empty.limit(0)) is None
    assert empty.limit(0).select(P.personal_data("text", None)).count() == 0


def test_gradients_match_differences():
    tagger, rng = SpanTagger(3), np.random.default_rng(1)
    codes, tags = classes("ab1.2@ c")[None], np.array([[0, 0, 1, 2, 2, 0, 1, 0]])

    def loss():
        scores = tagger._read(codes)[0][0] @ tagger.output + tagger.bias
        paths = np.array(np.meshgrid(*[range(3)] * 8, indexing="ij")).reshape(8, -1).T
        totals = scores[np.arange(8), paths].sum(axis=1) + tagger.follow[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        own = scores[np.arange(8), tags[0]].sum() + tagger.follow[tags[0, :-1], tags[0, 1:]].sum()
        assert tuple(tagger.decode(codes)[0]) == tuple(paths[totals.argmax()])
        return np.log(np.exp(totals - totals.max()).sum()) + totals.max() - own

    names = ["inputs", "recurrent", "output", "bias", "follow"]
    for name in names:
        setattr(tagger, name, getattr(tagger, name).astype(np.float64))
    for name, gradient in zip(names, tagger._gradients(codes, tags)):
        weights = getattr(tagger, name)
        for _ in range(5):
            at = tuple(rng.integers(n) for n in weights.shape)
            weights[at] += 1e-3
            high = loss()
            weights[at] -= 2e-3
            slope = (high - loss()) / 2e-3
            weights[at] += 1e-3
            assert gradient[at] == pytest.approx(slope, rel=0.02, abs=2e-3)
