"""Ranked search against plain Python and SQL that score every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from sentinela.llm import ranked_search
from sentinela.llm.ranked_search import BENCHMARK_SEARCH_SQL, benchmark_search, rank_documents
from tests.conftest import data_dir

WORDS = ["ba", "co", "di", "fu", "ge", "hi", "é", "漢字", "x1", "7", "lan", "mer", "nos", "pit"]


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def every_score(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs if i is not None and terms(t)}
    total = sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, held in counts.items():
            length = 10 + 90 * sum(held.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * length))
                        for t in set(terms(text)) if t in held)
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("first_read,shard,block", [(64, 4_000_000, 20_000), (1, 50, 3)])
def test_ranks_match_the_scores_of_every_document(spark, monkeypatch, first_read, shard, block):
    monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
    monkeypatch.setattr(ranked_search, "SHARD_ENTRIES", shard)
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", block)
    rng = random.Random(3)
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(WORDS, range(1, 15), k=rng.randrange(1, 40)))) for i in range(300)]
    docs += [(300 + i, docs[5][1].upper()) for i in range(40)]
    docs += [(400, None), (401, ""), (402, " .,\n"), (None, "ba co"), (403, "ba " * 50_000)]
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 9)))) for i in range(12)] + [(20, None), (21, "unknown"), (22, "!")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, terms string, score int")
    found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == every_score(docs, items, 7)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "ba")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ba")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_benchmark_search_matches_sql(spark, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    assert sorted(map(tuple, benchmark_search(spark, base).collect())) == sorted(con.execute(BENCHMARK_SEARCH_SQL).fetchall())
