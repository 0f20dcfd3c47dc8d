"""Incidents and components against comparisons of all pairs."""

from __future__ import annotations

import math
import random

import duckdb
import pytest

from sentinela.operators.graph import connected_components
from sentinela.operators.incidents import group_incidents
from sentinela.plans import reports
from tests.conftest import data_dir

COLUMNS = ["source_type", "source_id", "category_name", "latitude", "longitude", "timestamp_ms", "sender_id", "location_level"]
SCHEMA = "source_type string, source_id long, category_name string, latitude double, longitude double, timestamp_ms long, sender_id long, location_level int"
HOUR = 3_600_000


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def kilometres(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[4] - b[4]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def all_pairs(rows):
    rows = [r for r in rows if None not in (r[2], r[3], r[4], r[5]) and r[7] in (3, 4) and abs(r[3]) <= 90 and abs(r[4]) <= 180]
    links = [(a[:2], b[:2]) for i, a in enumerate(rows) for b in rows[:i]
             if a[2] == b[2] and abs(a[5] - b[5]) <= 12 * HOUR and abs(a[3] - b[3]) < 0.02 and kilometres(a, b) <= 2]
    found = {}
    root = roots([r[:2] for r in rows], links)
    for row in rows:
        found.setdefault(root[row[:2]], []).append(row)
    return sorted((*key, group[0][2], len(group), len({r[6] for r in group} - {None}), min(r[5] for r in group), max(r[5] for r in group))
                  for key, group in found.items())


def test_components_match_plain_union(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100)] + [(rng.randrange(200, 900), rng.randrange(200, 900)) for _ in range(400)]
    links += [(1000, i) for i in range(1001, 1400)] + [(5, 5), (7, 6), (6, 7)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    nodes = {n for a, b in links for n in (a, b) if a != b}
    expected = roots(nodes, links)
    assert len(found) == len(expected) and {r.node: r.root for r in found} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_incidents_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    # Places on both sides of 180 degrees, next to a pole, on the equator and in a city.
    centres = [(0.0, 180.0), (0.0, -180.0), (89.99, 10.0), (89.99, -170.0), (-90.0, 0.0), (-23.55, -46.63), (0.0, 0.0)]
    rows = []
    for i in range(700):
        north, east = rng.choice(centres)
        place = (north + rng.uniform(-0.04, 0.04), east + rng.uniform(-0.04, 0.04))
        rows.append(("twitter", i, rng.choice("ab"), *place, rng.randrange(200) * HOUR, rng.choice([None, 1, 2, 3]), rng.choice([2, 3, 4, None])))
    # Exactly 12 hours apart, and a chain; a crowded spot; odd rows.
    rows += [("twitter", 1000 + i, "c", 10.0, 10.0, i * 12 * HOUR, i, 4) for i in range(5)] + [("twitter", 1010, "c", 10.0, 10.0, 60 * HOUR + 1, 9, 4)]
    rows += [("other", 2000 + i, "d", 1.0, 1.0, i, i % 7, 3) for i in range(300)]
    rows += [("twitter", 3000, None, 1.0, 1.0, 1, 1, 4), ("twitter", 3001, "a", None, 1.0, 1, 1, 4), ("twitter", 3002, "a", math.nan, 1.0, 1, 1, 4), ("twitter", 3003, "a", 1.0, 1.0, None, 1, 4)]
    assert sorted(map(tuple, group_incidents(spark.createDataFrame(rows, SCHEMA)).collect())) == all_pairs(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_events_match_a_comparison_of_all_pairs(spark, scale):
    base = data_dir(scale)
    rows = duckdb.execute(f"SELECT DISTINCT {', '.join(COLUMNS)} FROM read_parquet('{base}/incident_events.parquet')").fetchall()
    assert sorted(map(tuple, reports.group_incidents(spark, base).collect())) == all_pairs(rows)
