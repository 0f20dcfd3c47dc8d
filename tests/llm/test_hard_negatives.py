"""Hard negatives against a comparison of all pairs, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentinela.llm import hard_negatives
from sentinela.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double"


def vectors(count: int, width: int, seed: int = 1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    found = []
    for i in range(count):
        vector = centres[i % 6] + rng.normal(size=width) * 0.8
        found.append((i, [float(np.float32(x)) for x in vector / np.linalg.norm(vector)], int(rng.integers(4)), "x", 0.5))
    return found


ODD = [
    (1000, None, 1, "x", 0.5),
    (1002, [0.5] * 10, None, "x", 0.5),
    (1004, [0.5] * 9 + [None], 1, "x", 0.5),
    (1006, [0.5] * 9 + [math.inf], 1, "x", 0.5),
    (1008, [0.5] * 9 + [math.nan], 1, "x", 0.5),
    (1010, [0.5] * 3, 1, "x", 0.5),
    (1012, [0.0] * 10, 2, "x", 0.5),
]


def all_pairs(rows, every):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in whole:
        if i % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if len(w) == len(v) and j != i)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and 30 * -score <= -100 * s[0] <= 90 * -score][:10]
            found += [(i, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("pairs", [1 << 21, 1])
def test_negatives_match_a_comparison_of_all_pairs(spark, monkeypatch, pairs):
    monkeypatch.setattr(hard_negatives, "PAIRS", pairs)
    rows = vectors(700, 10)
    # Copies of one vector, whose scores are all equal.
    rows += [(700 + i, rows[12][1], i % 3, "x", 0.5) for i in range(150)] + ODD
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    expected = all_pairs(rows, 20)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_anchors_are_dealt_to_groups(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_GROUP", 7)
    rows = vectors(400, 6, seed=2)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, 10)


def test_no_vectors_and_no_anchors(spark):
    table = spark.createDataFrame(vectors(20, 4), SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") > 100).count() == 0
