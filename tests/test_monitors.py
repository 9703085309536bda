"""Micro-batch steps of the monitors on small batches made up for the test."""

import datetime

from frames import assert_same_rows
from ragtrace.plans.workspace import new_run_dir
from ragtrace.sources.schema import STAGING
from ragtrace.streaming import monitors


def at(hour, minute=0):
    return datetime.datetime(2026, 3, 1, hour, minute, tzinfo=datetime.timezone.utc)


def test_hours_close_once_and_late_rows_are_dropped(spark):
    schema = "timestamp_start timestamp, graph_version string, graph_latency_ms double, total_latency_ms double, loaded_at timestamp"
    before = spark.createDataFrame([], monitors.HOURLY)
    batches = [
        [(at(1, 5), "a", 1000.0, None, at(6)), (None, "a", 1.0, 1.0, at(6))],
        [],
        [(at(1, 50), "a", None, 2000.0, at(12)), (at(8), None, 1.0, 1.0, at(12))],
        [(at(1, 55), "a", 1.0, 1.0, at(18))],
    ]
    expected = [
        [(at(1), "a", 1, "open")],
        [(at(1), "a", 1, "open")],
        [(at(1), "a", 2, "closed"), (at(8), None, 1, "open")],
        [(at(1), "a", 1, "dropped"), (at(8), None, 1, "open")],
    ]
    for rows, windows in zip(batches, expected, strict=True):
        out = monitors.hourly_latency_batch(spark.createDataFrame(rows, schema), before).select(*before.columns)
        assert_same_rows(out, windows, ["window_start", "graph_version", "turns", "status"])
        before = spark.createDataFrame(out.collect(), monitors.HOURLY)


def test_success_totals_are_carried_past_loads_without_answers(spark):
    schema = "loaded_at timestamp, graph_version string, evaluations array<struct<node_name string, overall_success boolean>>"
    rag = "generate_answer_with_rag"
    before = spark.createDataFrame([], monitors.SUCCESS)
    batches = [
        [(at(0), None, [(rag, True), (rag, None), ("router", False)]), (at(6), None, [(rag, False)])],
        [(at(12), None, None), (at(12), "a", [])],
        [(at(18), None, [(rag, True)])],
    ]
    expected = [[(at(0), 1, 1, 0, 0), (at(6), 1, 0, 1, 1)], [], [(at(18), 1, 1, 2, 1)]]
    for rows, counts in zip(batches, expected, strict=True):
        out = monitors.success_batch(spark.createDataFrame(rows, schema), before).select(*before.columns)
        assert_same_rows(out.where("loaded_at is not null"), counts, ["loaded_at", "judged", "passed", "earlier_judged", "earlier_passed"])
        before = spark.createDataFrame(out.collect(), monitors.SUCCESS)


def test_cost_totals_keep_one_state_partition_across_a_restart(spark):
    root, partitions = new_run_dir(spark, "cost-totals-test"), spark.conf.get("spark.sql.shuffle.partitions")
    for load in (1, 2):
        row = dict.fromkeys(STAGING.names) | {"timestamp_start": at(load), "graph_version": "a", "loaded_at": at(6 * load)}
        spark.createDataFrame([tuple(row.values())] * load, STAGING).coalesce(1).write.parquet(f"{root}/loads/{load}")
        query = monitors.start_cost_totals(monitors.staging_stream(spark, f"{root}/loads/*"), f"{root}/totals", f"{root}/checkpoint")
        query.awaitTermination()
        assert [s["numShufflePartitions"] for s in query.recentProgress[0]["stateOperators"]] == [1]
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert_same_rows(spark.read.parquet(f"{root}/totals"), [(at(0).date(), "a", 3, 0, None)], ["date", "graph_version", "query_count", "priced_count", "total_cost"])
