"""Batch incremental maintenance equals applying staging loads one by one."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import load_by_load as ref
import staged_frames as sf
from data_folders import data_root
from frames import assert_same_rows, rows_of
from ragtrace.operators import incremental
from ragtrace.operators.facts import NODE_EVAL_COLUMNS, RETRIEVED_DOC_COLUMNS, TURN_COLUMNS
from ragtrace.operators.marts import COSTS_COLUMNS, PERFORMANCE_COLUMNS, SUCCESS_COLUMNS
from ragtrace.plans import incremental_jobs, maintenance
from ragtrace.sources.tables import read_named


@pytest.fixture(scope="module")
def expected():
    path = os.path.join(data_root(), "sf0.001", "turn_log.parquet")
    st = sf.staging_frame(path)
    loads = sorted(st["loaded_at"].unique())
    turns = ref.replay_fact(sf.by_load(sf.turn_rows(st), loads), ref.TURN_KEY)
    evals = ref.replay_fact(sf.by_load(sf.eval_rows(st), loads), ref.TURN_KEY + ["node_name"])
    docs = ref.replay_fact(sf.by_load(sf.doc_rows(st), loads), ref.TURN_KEY)
    perf = ref.replay_mart(turns, lambda d: ref.utc_date(d["timestamp_start"]), ["conversation_date", "graph_version"], ref.performance_mart, 3)
    costs = ref.replay_mart(turns, lambda d: ref.utc_date(d["timestamp_start"]), ["date", "graph_version"], ref.costs_mart, 3)
    success = ref.replay_mart(
        evals,
        lambda d: ref.utc_date(d["timestamp"]),
        ["evaluation_date", "graph_version", "execution_path", "evaluator_name"],
        ref.success_mart,
        1,
        row_filter=lambda d: d["graph_version"].fillna("").str.startswith("i1") & d["graph_version"].notna(),
    )
    return {
        "conversation_turns": turns[-1],
        "node_evals": evals[-1],
        "retrieved_docs": docs[-1],
        "conversation_performance_daily": perf,
        "costs_per_query": costs,
        "evaluation_success_daily": success,
    }


COLUMNS = {
    "conversation_turns": TURN_COLUMNS,
    "node_evals": NODE_EVAL_COLUMNS,
    "retrieved_docs": RETRIEVED_DOC_COLUMNS,
    "conversation_performance_daily": PERFORMANCE_COLUMNS,
    "costs_per_query": COSTS_COLUMNS,
    "evaluation_success_daily": SUCCESS_COLUMNS,
}


@pytest.mark.parametrize("loads_per_batch", [None, 9])
def test_batches_equal_load_by_load(spark, expected, loads_per_batch):
    staging = read_named(spark, os.path.join(data_root(), "sf0.001"), "turn_log")
    wh = maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-"))
    tables = maintenance.refresh_incremental(spark, staging, wh, loads_per_batch)
    for name, cols in COLUMNS.items():
        assert_same_rows(tables[name], expected[name], cols, digits=9)


def test_replaying_processed_loads_changes_nothing(spark):
    staging = read_named(spark, os.path.join(data_root(), "sf0.001"), "turn_log")
    wh = maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-"))
    first = {k: rows_of(v, v.columns) for k, v in maintenance.refresh_incremental(spark, staging, wh).items()}
    again = {k: rows_of(v, v.columns) for k, v in maintenance.refresh_incremental(spark, staging, wh).items()}
    assert first == again


STOPS = [("record_changes", 1), ("overwrite_partitions", 1), ("drop_partitions", 1), ("overwrite_partitions", 4)]


@pytest.mark.parametrize("step, call", STOPS)
def test_a_stopped_run_resumes_without_losing_turns(spark, expected, monkeypatch, step, call):
    """Stop before, inside and between the writes of a batch; the next run ends like a clean one."""
    staging = read_named(spark, os.path.join(data_root(), "sf0.001"), "turn_log")
    wh = maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-"))
    work, calls = getattr(maintenance, step), []

    def stopped(*args, **kwargs):
        calls.append(step)
        if len(calls) == call:
            raise KeyboardInterrupt
        return work(*args, **kwargs)

    monkeypatch.setattr(maintenance, step, stopped)
    with pytest.raises(KeyboardInterrupt):
        maintenance.refresh_incremental(spark, staging, wh, 12)
    monkeypatch.setattr(maintenance, step, work)
    tables = maintenance.refresh_incremental(spark, staging, wh, 12)
    for name, cols in COLUMNS.items():
        assert_same_rows(tables[name], expected[name], cols, digits=9)


def _costs_rows(df):
    return {
        (r["date"], r["graph_version"]): (r["query_count"], r["total_daily_cost"])
        for r in (df.to_dict("records") if hasattr(df, "to_dict") else [x.asDict() for x in df.collect()])
    }


def test_mart_drift_lists_stale_groups(spark, expected):
    out = incremental_jobs.mart_drift_vs_rebuild(spark, os.path.join(data_root(), "sf0.001")).collect()
    inc = _costs_rows(expected["costs_per_query"])
    reb = _costs_rows(ref.costs_mart(expected["conversation_turns"]))
    norm = lambda k: tuple(None if (x is None or (isinstance(x, float) and x != x)) else x for x in k)
    inc = {norm(k): v for k, v in inc.items()}
    reb = {norm(k): v for k, v in reb.items()}

    def same(a, b):
        if a[0] != b[0]:
            return False
        x, y = a[1], b[1]
        if x is None or x != x:
            return y is None or y != y
        return y is not None and y == y and abs(x - y) <= 1e-9 * max(abs(x), abs(y))

    want = {}
    for k in set(inc) | set(reb):
        if k not in reb:
            want[k] = "only_incremental"
        elif k not in inc:
            want[k] = "only_rebuild"
        elif not same(inc[k], reb[k]):
            want[k] = "stale"
    assert {(r["date"], r["graph_version"]): r["status"] for r in out} == want


def test_data_quality_checks_match_replayed_facts(spark, expected):
    out = {(r["check_name"], r["table_name"]): r["failing_rows"] for r in incremental_jobs.data_quality_checks(spark, os.path.join(data_root(), "sf0.001")).collect()}
    t, e, d = expected["conversation_turns"], expected["node_evals"], expected["retrieved_docs"]
    key = ["run_id", "thread_id", "turn_index"]
    tkeys = set(ref._key_tuple(t, key))
    full = t.dropna(subset=key)
    lat = ["total_latency_ms", "graph_latency_ms", "time_to_first_token_ms", "evaluation_latency_ms"]
    assert out[("null_key", "conversation_turns")] == int(t[key].isna().any(axis=1).sum())
    assert out[("duplicate_key", "conversation_turns")] == len(full) - len(set(ref._key_tuple(full, key)))
    assert out[("orphan", "node_evals")] == int((~ref._key_tuple(e, key).isin(tkeys)).sum())
    assert out[("orphan", "retrieved_docs")] == int((~ref._key_tuple(d, key).isin(tkeys)).sum())
    assert out[("end_before_start", "conversation_turns")] == int((t["timestamp_end"] < t["timestamp_start"]).sum())
    assert out[("negative_latency", "conversation_turns")] == int((t[lat] < 0).any(axis=1).sum())
    assert out[("unpriced", "conversation_turns")] == int(ref.cost(t).isna().sum())
    assert out[("null_timestamp", "node_evals")] == int(e["timestamp"].isna().sum())


def test_rows_stay_in_place_when_a_key_comes_again(spark):
    """Facts have wide rows; a key written twice must not send all of them through a shuffle."""
    key_rows = lambda rows: spark.createDataFrame(rows, "run_id string, text string, loaded_at int, _load_no long")
    accepted = incremental.Accepted(key_rows([("a", "new", 1, 1), ("b", "old", 1, 1), ("b", "new", 3, 3), (None, "old", 1, 1), (None, "new", 2, 2)]), None)
    existing = spark.createDataFrame([("a", "before"), ("c", "before")], "run_id string, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        versions = incremental.fact_versions(accepted, ["run_id"], existing).rows
        assert "Exchange hashpartitioning" not in versions._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    never = incremental.NEVER
    expected = {("a", "before", 0, 1), ("c", "before", 0, never), ("a", "new", 1, never), ("b", "old", 1, 3), ("b", "new", 3, never), (None, "old", 1, 2), (None, "new", 2, never)}
    assert {tuple(r) for r in versions.collect()} == expected


def test_refreshed_mart_groups_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(version):
        computed.add(1)
        return True

    others = [F.lit(1).alias(c) for c in COSTS_COLUMNS if c not in ("date", "graph_version")]
    groups = lambda n: spark.range(n).select(F.lit("2026-03-01").cast("date").alias("date"), F.col("id").cast("string").alias("graph_version"), *others)
    change = maintenance.mart_change("costs_per_query", groups(3).where(counted("graph_version")), groups(5))
    assert change.rows.count() == 5
    assert computed.value == 3
