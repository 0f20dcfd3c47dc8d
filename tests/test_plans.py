"""Physical plans: no Python row evaluation, no Cartesian products, filters in the scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from sentinela.plans import ingest, places, reports

WRITES = {"ingest_posts", "recategorize_all_events"}


def _jobs():
    for module in (reports, places, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not name.startswith("_")
            if public and fn.__module__ == module.__name__ and params[:2] == ["spark", "base"] and name not in WRITES:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = dict(_jobs())


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_rows_and_no_cartesian(spark, sf001, name):
    plan = plan_text(JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_report_filters_reach_the_scan(spark, sf001):
    plan = plan_text(reports.events_by_state(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all(f in pushed[0] for f in ("EqualTo(country,Brazil)", "EqualTo(category_name,Tiroteio)"))


def test_time_ranges_reach_the_scan(spark, sf001):
    plan = plan_text(reports.map_points_by_hour(spark, sf001))
    assert "GreaterThanOrEqual(timestamp_ms," in plan and "LessThan(timestamp_ms," in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(reports.events_by_state(spark, sf001))
    assert "ReadSchema: struct<category_name:string,state:string,country:string>" in plan


def test_top_k_is_a_partial_limit(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(reports.top_senders(spark, sf001))
    assert "WindowGroupLimit" in plan_text(reports.top_cities_per_category(spark, sf001))


def test_categorising_needs_no_shuffle(spark, sf001):
    plan = plan_text(places.categorize_events(spark, sf001))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_gazetteer_lookup_is_broadcast_when_small(spark, sf001):
    plan = plan_text(places.geocode_outcomes(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_day_partitioned_snapshots_prune_and_agree(spark, sf001, tmp_path):
    from sentinela.sources.tables import read_events, table_path, write_event_snapshot

    base = str(tmp_path)
    write_event_snapshot(read_events(spark, sf001), table_path(base, "incident_events"))
    for job in (reports.map_points_by_hour, reports.map_points_by_day, reports.daily_category_counts_last_30_days,
                reports.events_by_state):
        partitioned, flat = job(spark, base), job(spark, sf001)
        assert partitioned.columns == flat.columns
        assert sorted(partitioned.collect()) == sorted(flat.collect())
    plan = plan_text(reports.map_points_by_hour(spark, base))
    assert "PartitionFilters: [isnotnull(event_day" in plan


def test_snapshot_files_stay_near_one_per_day(spark, sf001, tmp_path):
    import os

    from pyspark.sql import functions as F

    from sentinela.functions.timecols import event_date
    from sentinela.sources.tables import read_events, write_event_snapshot

    # Rows spread over many tasks, as after a keyed merge.
    events = read_events(spark, sf001).repartition(16, "source_id")
    days = events.select(event_date(F.col("timestamp_ms"))).distinct().count()
    out = str(tmp_path / "snapshot")
    write_event_snapshot(events, out)
    files = sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(out))
    assert files <= days + int(spark.conf.get("spark.sql.shuffle.partitions"))
