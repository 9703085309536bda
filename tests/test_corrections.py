"""First runs, price changes, repairs and deletions against load-by-load replays in pandas."""

import os
import tempfile

import pandas as pd
import pytest

import load_by_load as ref
import staged_frames as sf
from data_folders import data_root
from frames import assert_same_rows, rows_of
from ragtrace.operators.marts import COSTS_COLUMNS
from ragtrace.plans import corrections, incremental_jobs, maintenance
from ragtrace.plans.builds import COVERED, FACT_TABLES, MART_LAYOUT
from ragtrace.sources.retention import write_staging
from ragtrace.sources.tables import read_named, read_table

CHANGE = pd.Timestamp("2026-03-16", tz="UTC")
NEW = {"i1.0.0": (0.3, 0.3, 1.2, 1.2), "i1.0.1": (0.1, 0.03, 0.4, 0.1)}
DAY = lambda d: ref.utc_date(d["timestamp_start"])
FACTS = {"conversation_turns": (sf.turn_rows, ref.TURN_KEY), "node_evals": (sf.eval_rows, ref.TURN_KEY + ["node_name"]), "retrieved_docs": (sf.doc_rows, ref.TURN_KEY)}
MARTS = {
    "conversation_performance_daily": ("conversation_turns", DAY, ["conversation_date", "graph_version"], ref.performance_mart, 3, None),
    "costs_per_query": ("conversation_turns", DAY, ["date", "graph_version"], ref.costs_mart, 3, None),
    "evaluation_success_daily": (
        "node_evals",
        lambda d: ref.utc_date(d["timestamp"]),
        ["evaluation_date", "graph_version", "execution_path", "evaluator_name"],
        ref.success_mart,
        1,
        lambda d: d["graph_version"].fillna("").str.startswith("i1") & d["graph_version"].notna(),
    ),
}


@pytest.fixture(scope="module")
def staged():
    return sf.staging_frame(os.path.join(data_root(), "sf0.001", "turn_log.parquet"))


@pytest.fixture
def folder():
    return os.path.join(data_root(), "sf0.001")


def loads_of(staged, rows):
    return sf.by_load(rows(staged), sorted(staged["loaded_at"].unique()))


def is_early(loaded_at):
    return pd.Timestamp(loaded_at).tz_localize("UTC") < CHANGE if pd.Timestamp(loaded_at).tz is None else pd.Timestamp(loaded_at) < CHANGE


def counted(frame, day, covered=None):
    """Rows per day and what they cover."""
    days = day.astype(object).where(day.notna(), None)
    groups = frame.assign(_day=days, _covered=1 if covered is None else frame[covered]).groupby("_day", dropna=False)["_covered"]
    return {(None if pd.isna(d) else d): (len(g), int(g.sum())) for d, g in groups}


def test_first_run_and_later_loads(spark, staged, folder):
    early = sum(map(is_early, sorted(staged["loaded_at"].unique())))
    states, expected = {}, {}
    for name, (rows, key) in FACTS.items():
        loads = loads_of(staged, rows)
        states[name] = ref.replay_fact([pd.concat(loads[:early], ignore_index=True), *loads[early:]], key)
        expected[name] = counted(states[name][-1], DAY(states[name][-1]))
    for name, (fact, date_of, key, build, lookback, only) in MARTS.items():
        mart = ref.replay_mart(states[fact], date_of, key, build, lookback, only)
        expected[name] = counted(mart, mart[key[0]], COVERED[name])
    found = incremental_jobs.refresh_all(spark, folder).collect()
    assert {(r.table_name, r.day): (r.row_count, r.covered) for r in found} == {(name, day): n for name, days in expected.items() for day, n in days.items()}


@pytest.fixture(scope="module")
def clean(spark):
    """The tables after a first run that nothing stopped."""
    staging = read_named(spark, os.path.join(data_root(), "sf0.001"), "turn_log")
    tables = maintenance.refresh(spark, staging, maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-")), CHANGE.to_pydatetime())
    return {name: rows_of(df, df.columns) for name, df in tables.items()}


@pytest.mark.parametrize("step, call", [("record_changes", 1), ("write_mart", 2)])
def test_a_stopped_first_run_resumes(spark, clean, folder, monkeypatch, step, call):
    staging = read_named(spark, folder, "turn_log")
    wh, work, calls = maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-")), getattr(maintenance, step), []

    def stopped(*args, **kwargs):
        calls.append(step)
        if len(calls) == call:
            raise KeyboardInterrupt
        return work(*args, **kwargs)

    monkeypatch.setattr(maintenance, step, stopped)
    with pytest.raises(KeyboardInterrupt):
        maintenance.refresh(spark, staging, wh, CHANGE.to_pydatetime())
    monkeypatch.setattr(maintenance, step, work)
    for _ in range(2):  # the second run finds no new loads
        again = maintenance.refresh(spark, staging, wh, CHANGE.to_pydatetime())
        for name, rows in clean.items():
            assert_same_rows(again[name], rows, again[name].columns, digits=9)


def test_price_change(spark, staged, folder, monkeypatch):
    loads = loads_of(staged, sf.turn_rows)
    early = sum(map(is_early, sorted(staged["loaded_at"].unique())))
    refreshes = []

    def priced(rows):
        refreshes.append(1)
        with monkeypatch.context() as patch:
            if len(refreshes) > early:
                patch.setattr(ref, "cost", lambda df: cost_at(df, NEW))
            return ref.costs_mart(rows)

    states = ref.replay_fact(loads, ref.TURN_KEY)
    expected = ref.replay_mart(states, DAY, ["date", "graph_version"], priced, 3)
    assert len(refreshes) == len(states)
    assert_same_rows(incremental_jobs.costs_after_price_change(spark, folder), expected, COSTS_COLUMNS, digits=9)


def cost_at(df, prices):
    columns = ["graph_total_prompt_tokens", "eval_total_prompt_tokens", "graph_total_completion_tokens", "eval_total_completion_tokens"]
    out = pd.Series(float("nan"), index=df.index)
    for version, price in prices.items():
        own = df["graph_version"] == version
        out[own] = sum(df[c].astype(float) / 1e6 * p for c, p in zip(columns, price, strict=True))[own]
    return out


def test_repair(spark, staged, folder):
    wh, staging = maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-")), read_named(spark, folder, "turn_log")
    maintenance.refresh_incremental(spark, staging, wh)
    last = staged.groupby(ref.TURN_KEY, dropna=False)["loaded_at"].transform("max")
    latest = staged[staged["loaded_at"] == last]
    assert len(latest) < len(staged)
    for _ in range(2):  # repairing again changes nothing
        tables = corrections.repair_from_staging(spark, staging, wh)
        for name, (rows, _) in FACTS.items():
            assert_same_rows(tables[name], rows(latest), tables[name].columns, digits=9)
        assert_same_rows(tables["costs_per_query"], ref.costs_mart(sf.turn_rows(latest)), COSTS_COLUMNS, digits=9)
    report = incremental_jobs.repair_dropped_turns(spark, folder).collect()
    assert sum(r.query_count_after or 0 for r in report) == len(latest)


def test_erased_threads_leave_no_trace(spark, staged, folder):
    wh, staging = maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-")), read_named(spark, folder, "turn_log")
    write_staging(staging, wh.path(maintenance.STAGED))
    maintenance.refresh(spark, staging, wh)
    other = staged["thread_id"].dropna().value_counts().index[-1]
    gone = staged["thread_id"].isin([incremental_jobs.PROBE_THREAD, other])
    rest = staging.where(~staging["thread_id"].isin(incremental_jobs.PROBE_THREAD, other) | staging["thread_id"].isNull())
    clean = maintenance.refresh(spark, rest, maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-")))
    for _ in range(2):
        tables = corrections.erase_threads(spark, wh, [incremental_jobs.PROBE_THREAD, other])
        for name, df in clean.items():
            assert_same_rows(tables[name], rows_of(df, df.columns), df.columns, digits=9)
    assert read_table(spark, wh.path(maintenance.STAGED)).count() == (~gone).sum()
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    for name in (maintenance.STAGED, "conversation_turns", "node_evals", "retrieved_docs"):
        for path in (wh.path(name), wh.path(f"_pending/{name}")):
            held = files.schema("thread_id string").parquet(path)
            assert held.where(held["thread_id"].isin(incremental_jobs.PROBE_THREAD, other)).isEmpty()


def test_erasure_report(spark, staged, folder):
    rows = {(r.table_name, r.day): (r.count_before, r.count_after) for r in incremental_jobs.erase_threads(spark, folder).collect()}
    before, after = (counted(x, DAY(x)) for x in (staged, staged[staged["thread_id"] != incremental_jobs.PROBE_THREAD]))
    changed = {day: (n[1], after.get(day, (0, 0))[1]) for day, n in before.items() if n != after.get(day)}
    for name in ("daily_load", "conversation_turns", "conversation_performance_daily", "costs_per_query"):
        assert {day: n for (table, day), n in rows.items() if table == name} == changed
    assert {table for table, _ in rows} == {"daily_load", *FACT_TABLES, *MART_LAYOUT}


def test_latest_rows_leave_staged_rows_in_place(spark):
    """Staged rows hold whole answers; finding the few turns sent again must not shuffle them."""
    rows = [("r", "t", 0, 1, "old"), ("r", "t", 0, 2, "new"), ("r", None, 0, 1, "only"), ("r", "u", 1, 2, "twice"), ("r", "u", 1, 2, "twice")]
    staging = spark.createDataFrame(rows, "run_id string, thread_id string, turn_index int, loaded_at int, response string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = corrections.latest_rows(staging)
        assert "Exchange hashpartitioning" not in latest._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.response for r in latest.collect()) == ["new", "only", "twice", "twice"]
