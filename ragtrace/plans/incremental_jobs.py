"""Jobs that replay the staging loads of a data folder through incremental maintenance.

Each starts from an empty warehouse in a fresh run folder, applies every load of
``turn_log`` in ``loaded_at`` order, and returns the maintained table (or a report on
it). See ``ragtrace.plans.maintenance`` for how loads are applied.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtrace.operators import marts
from ragtrace.operators.quality import data_quality_checks as quality_report
from ragtrace.operators.quality import mart_drift
from ragtrace.operators.common import join_on_keys
from ragtrace.plans import corrections
from ragtrace.plans.builds import daily_sizes, staging
from ragtrace.plans.maintenance import STAGED, Warehouse, cost_history, refresh, refresh_incremental, sizes
from ragtrace.plans.workspace import new_run_dir
from ragtrace.sources.retention import write_staging
from ragtrace.sources.tables import read_table


def _replay(spark: SparkSession, data_dir: str, job: str, facts: tuple[str, ...], mart_names: tuple[str, ...]):
    wh = Warehouse(new_run_dir(spark, job))
    tables = refresh_incremental(spark, staging(spark, data_dir), wh, facts_to_refresh=facts, marts_to_refresh=mart_names)
    return wh, tables


def incremental_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turn fact after replaying every staging load with the strict high-water rule."""
    return _replay(spark, data_dir, "incremental_conversation_turns", ("conversation_turns",), ())[1]["conversation_turns"]


def incremental_node_evals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation fact after replaying every staging load, with its own mark."""
    return _replay(spark, data_dir, "incremental_node_evals", ("node_evals",), ())[1]["node_evals"]


def incremental_retrieved_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retrieval fact after replaying every staging load, with its own mark."""
    return _replay(spark, data_dir, "incremental_retrieved_docs", ("retrieved_docs",), ())[1]["retrieved_docs"]


def incremental_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The performance mart refreshed after every load with a three-day lookback."""
    name = "conversation_performance_daily"
    return _replay(spark, data_dir, "incremental_performance_daily", (), (name,))[1][name]


def incremental_costs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost mart refreshed after every load with a three-day lookback."""
    return _replay(spark, data_dir, "incremental_costs_daily", (), ("costs_per_query",))[1]["costs_per_query"]


def incremental_eval_success_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The success mart refreshed after every load with a one-day lookback."""
    name = "evaluation_success_daily"
    return _replay(spark, data_dir, "incremental_eval_success_daily", (), (name,))[1][name]


def refresh_all_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run over every load: facts then marts, with final table sizes."""
    wh = Warehouse(new_run_dir(spark, "refresh_all_incremental"))
    refresh_incremental(spark, staging(spark, data_dir), wh)
    return sizes(spark, wh)


def mart_drift_vs_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-mart groups whose incremental values went stale against a rebuild from the
    same incrementally maintained turn fact."""
    _, tables = _replay(spark, data_dir, "mart_drift_vs_rebuild", ("conversation_turns",), ("costs_per_query",))
    rebuilt = marts.costs_daily(tables["conversation_turns"])
    return mart_drift(tables["costs_per_query"], rebuilt)


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health report over the incrementally maintained facts."""
    _, t = _replay(spark, data_dir, "data_quality_checks", ("conversation_turns", "node_evals", "retrieved_docs"), ())
    return quality_report(t["conversation_turns"], t["node_evals"], t["retrieved_docs"])


MID_MONTH = datetime.datetime(2026, 3, 16, tzinfo=datetime.timezone.utc)


def refresh_all(spark: SparkSession, data_dir: str, first_until: datetime.datetime = MID_MONTH) -> DataFrame:
    """A first run over the loads before ``first_until``, then the later loads one by one in
    effect; rows per table and day at the end."""
    wh = Warehouse(new_run_dir(spark, "refresh_all"))
    return daily_sizes(refresh(spark, staging(spark, data_dir), wh, first_until))


#: Dollars per million tokens after the price change.
NEW_PRICES = {
    "i1.0.0": {"graph_prompt": 0.3, "eval_prompt": 0.3, "graph_completion": 1.2, "eval_completion": 1.2},
    "i1.0.1": {"graph_prompt": 0.1, "eval_prompt": 0.03, "graph_completion": 0.4, "eval_completion": 0.1},
}


def costs_after_price_change(spark: SparkSession, data_dir: str, change_at: datetime.datetime = MID_MONTH, new_prices: Mapping = NEW_PRICES) -> DataFrame:
    """The cost mart when refreshes from ``change_at`` on use new prices: groups that a refresh
    recomputes take its prices, older groups keep theirs."""
    wh, staged, mart = Warehouse(new_run_dir(spark, "costs_after_price_change")), staging(spark, data_dir), ("costs_per_query",)
    refresh_incremental(spark, staged.where(F.col("loaded_at") < F.lit(change_at)), wh, facts_to_refresh=(), marts_to_refresh=mart)
    return refresh_incremental(spark, staged, wh, facts_to_refresh=(), marts_to_refresh=mart, prices=new_prices)[mart[0]]


def repair_dropped_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incrementally maintained tables from staging, and show how each day's cost changes."""
    wh, staged = Warehouse(new_run_dir(spark, "repair_dropped_turns")), staging(spark, data_dir)
    key, figures = marts.COSTS_KEY, ("query_count", "total_daily_cost")
    of = lambda mart, side: mart.select(*key, *[F.col(c).alias(f"{c}_{side}") for c in figures])
    before = of(refresh_incremental(spark, staged, wh)["costs_per_query"], "before").checkpoint(eager=True)
    after = of(corrections.repair_from_staging(spark, staged, wh)["costs_per_query"], "after")
    both = before.unionByName(after, allowMissingColumns=True)
    # One row per group and side.
    return both.groupBy(*key).agg(*[F.max(f"{c}_{side}").alias(f"{c}_{side}") for c in figures for side in ("before", "after")])


#: A monitoring probe that asks the same two questions all month.
PROBE_THREAD = "5eed0000-0000-4000-8000-00000000feed"


def erase_threads(spark: SparkSession, data_dir: str, thread_ids: Sequence[str] = (PROBE_THREAD,)) -> DataFrame:
    """Delete conversation threads from staging, facts and marts; rows per table and day before and after."""
    wh = Warehouse(new_run_dir(spark, "erase_threads"))
    write_staging(staging(spark, data_dir), wh.path(STAGED))
    counted = lambda tables: daily_sizes({STAGED: read_table(spark, wh.path(STAGED)), **tables}).select("table_name", "day", "covered")
    before = counted(refresh(spark, staging(spark, data_dir), wh)).checkpoint(eager=True)
    after = counted(corrections.erase_threads(spark, wh, thread_ids))
    both = join_on_keys(before.withColumnRenamed("covered", "count_before"), after.withColumnRenamed("covered", "count_after"), ("table_name", "day"))
    # Deletion adds no day, so every day is on the left side.
    return both.withColumn("count_after", F.coalesce("count_after", F.lit(0))).where("count_before != count_after")


def cost_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published state of the incrementally maintained cost mart and how long it held."""
    wh = Warehouse(new_run_dir(spark, "cost_mart_history"))
    refresh_incremental(spark, staging(spark, data_dir), wh, facts_to_refresh=(), marts_to_refresh=("costs_per_query",), keep_history=True)
    return cost_history(spark, wh)
