"""Ranks of accounts against plain power iteration."""

from __future__ import annotations

import json
import random

import pytest

from sentinela.operators.graph import _passed_on, link_ranks


def plain_ranks(links):
    links = {(a, b) for a, b in links if None not in (a, b) and a != b}
    nodes = {n for link in links for n in link}
    leads = {n: [b for a, b in links if a == n] for n in nodes}
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        idle = sum(score[n] for n in nodes if not leads[n])
        new = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for n in nodes:
            for b in leads[n]:
                new[b] += 0.85 * score[n] / len(leads[n])
        score = new
    return {n: (score[n], sum(b == n for _, b in links)) for n in nodes}


def assert_ranks(rows, links):
    expected = plain_ranks(links)
    assert len(rows) == len(expected) and sum(r[1] for r in rows) == pytest.approx(1)
    for node, score, followers in rows:
        assert (pytest.approx(score, rel=1e-4), followers) == expected[node]


def test_ranks_match_power_iteration(spark):
    rng = random.Random(3)
    links = [(rng.randrange(40), min(rng.randrange(60), rng.randrange(60))) for _ in range(150)]
    links += [(100, 101), (101, 100), (102, 100), (5, 5), (None, 3), (3, None), (100, 101)]
    assert_ranks(link_ranks(spark.createDataFrame(links, "a long, b long")).collect(), links)


def test_nothing_has_no_ranks(spark):
    assert link_ranks(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_gains_do_not_pass_through_the_driver(spark, capsys):
    shares = spark.createDataFrame([(1, 2, 0.85)], "a long, b long, share double")
    gains = spark.createDataFrame([(1, 0, 2.0)], "node long, followers long, gain double")
    passed = _passed_on(shares, gains)
    assert [tuple(r) for r in passed.collect()] == [(2, 0, 1.7)]
    passed.explain()
    assert "Broadcast" not in capsys.readouterr().out
