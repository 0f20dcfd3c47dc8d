"""Enrichment in rounds, on events made up for the tests."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from sentinela.plans.enrichment import enrich_in_rounds
from sentinela.schemas import CATEGORIES_SCHEMA, EVENT_COLUMNS, EVENT_READ_SCHEMA, GAZETTEER_SCHEMA


def event(number, **fields):
    made_up = {"source_type": "twitter", "source_id": number, "event_desc": "tiroteio em Lapa", "lang": "pt", "timestamp_ms": 1000 - number // 2}
    return tuple((made_up | fields).get(name) for name in EVENT_COLUMNS)


@pytest.fixture
def enrich(spark, tmp_path):
    def run(rows, size, status="ZERO_RESULTS"):
        events = spark.createDataFrame(rows, EVENT_READ_SCHEMA).repartition(3)
        categories = spark.createDataFrame([("disparos", "tiroteio")], CATEGORIES_SCHEMA)
        gazetteer = spark.createDataFrame([("lapa", json.dumps({"status": status, "results": []}))], GAZETTEER_SCHEMA)
        location = f"{tmp_path}/{uuid.uuid4().hex}"
        return enrich_in_rounds(spark, events, categories, gazetteer, location, size), location

    return run


def test_each_round_is_one_file_of_the_next_oldest_rows(spark, enrich):
    done, location = enrich([event(n) for n in range(47)] + [event(99, location_level=2)], 5)
    levels = {r.source_id: r.location_level for r in done.collect()}
    assert levels == dict.fromkeys(range(47), -1) | {99: 2}
    files = spark.read.parquet(f"{location}/rounds").groupBy(F.input_file_name()).agg(F.collect_list("source_id").alias("ids")).collect()
    queue = sorted(range(47), key=lambda n: (1000 - n // 2, n))
    assert sorted(sorted(f.ids) for f in files) == sorted(sorted(queue[i:i + 5]) for i in range(0, 47, 5))


def test_number_of_jobs_does_not_grow_with_the_rounds(spark, enrich):
    def jobs(size):
        group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group, "rounds")
        try:
            enrich([event(n) for n in range(40)], size)
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert jobs(2) <= jobs(20) + 2


def test_a_row_to_retry_keeps_its_new_category(enrich):
    done, _ = enrich([event(1, category_name="outros")], 5, status="OVER_QUERY_LIMIT")
    assert [(r.category_name, r.location_level) for r in done.collect()] == [("disparos", None)]


def test_no_pending_rows_leave_the_table_as_it_is(enrich):
    done, _ = enrich([event(1, location_level=0)], 5)
    assert [tuple(r) for r in done.collect()] == [event(1, location_level=0)]
