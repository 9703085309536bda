"""The drill-down table equals a full build, whatever the steps in which loads arrive."""

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from frames import assert_same_rows
from ragtrace.plans import overview
from ragtrace.plans.maintenance import Warehouse
from ragtrace.plans.workspace import new_run_dir
from ragtrace.sources.schema import STAGING
from ragtrace.sources.tables import FACT_PARTITION, read_named, read_table

ANSWERS = ("generate_answer_with_rag", "generate_simple_response")


def expected_rows(path):
    """Newest version of every turn, computed row by row; cost is left out."""
    low = lambda v: (v is not None, v)
    newest = {}
    for r in pq.read_table(path).to_pylist():
        key = (r["run_id"], r["thread_id"], r["turn_index"])
        order = tuple(low(r[c]) for c in overview.VERSION)
        if key not in newest or order > newest[key][0]:
            newest[key] = (order, r)
    for _, r in newest.values():
        evals, docs = r["evaluations"] or [], r["retrieved_docs"] or []
        judged = {e["overall_success"] for e in evals if e and e["node_name"] in ANSWERS} - {None}
        failed = sorted({e["node_name"] for e in evals if e and e["overall_success"] is False and e["node_name"] is not None})
        best = max((d["score"] for d in docs if d and d["score"] is not None), default=None)
        yield (
            r["run_id"], r["thread_id"], None if r["turn_index"] is None else r["turn_index"] + 1, r["graph_version"], r["timestamp_start"], r["query"], r["response"],
            r["total_latency_ms"], len(docs), best, len(evals), False not in judged if judged else None, tuple(failed),
        )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overview_equals_newest_versions(spark, folder):
    staging = read_named(spark, f"{data_root()}/{folder}", "turn_log")
    table = overview.refresh_overview(spark, staging, Warehouse(new_run_dir(spark, "overview-test")), loads_per_update=40)
    assert_same_rows(table, list(expected_rows(f"{data_root()}/{folder}/turn_log.parquet")), [c for c in overview.COLUMNS if c != "cost"])


def test_turn_moves_between_days_and_replay_changes_nothing(spark):
    at = lambda day, hour=0: datetime.datetime(2026, 3, day, hour, tzinfo=datetime.timezone.utc)
    blank = dict.fromkeys(STAGING.names)
    # Made up for the test: a turn sent again with a later start, one without a thread, and one without a start.
    turn = lambda thread, start, load, text: blank | {"run_id": "r", "thread_id": thread, "turn_index": 0, "timestamp_start": start, "loaded_at": load, "source_file": "f", "response": text}
    rows = [turn("a", at(1, 23), at(2), "old"), turn(None, None, at(2), "undated"), turn("a", at(2, 1), at(3), "new"), turn(None, at(5), at(6), "dated")]
    staging = spark.createDataFrame([tuple(r[c] for c in STAGING.names) for r in rows], STAGING)
    wh = Warehouse(new_run_dir(spark, "overview-test"))
    expected = [("a", at(2, 1), "new"), (None, at(5), "dated")]
    columns = ["thread_id", "timestamp_start", "response"]
    assert_same_rows(overview.refresh_overview(spark, staging, wh), expected, columns)
    overview.update_overview(spark, staging.where("response in ('old', 'undated')"), wh)
    table = read_table(spark, wh.path(overview.TABLE))
    assert_same_rows(table, expected, columns)
    assert {r[0] for r in table.select(FACT_PARTITION).collect()} == {datetime.date(2026, 3, 2), datetime.date(2026, 3, 5)}


def test_an_update_works_out_each_row_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(text):
        seen.add(1)
        return text

    at = lambda day: datetime.datetime(2026, 3, day, tzinfo=datetime.timezone.utc)
    row = lambda n, day: dict.fromkeys(STAGING.names) | {"run_id": str(n), "timestamp_start": at(day), "loaded_at": at(day + 1), "source_file": "f", "response": "made up"}
    staging = spark.createDataFrame([tuple(row(n, day).values()) for day in (1, 2) for n in range(5)], STAGING)
    wh = Warehouse(new_run_dir(spark, "overview-test"))
    overview.update_overview(spark, staging.where("day(loaded_at) = 2"), wh)
    overview.update_overview(spark, staging.where("day(loaded_at) = 3").withColumn("response", F.udf(counted)("response")), wh)
    assert seen.value == 5
