"""The three daily marts, aggregated from the facts.

Each is one ``groupBy().agg()`` with partial aggregation before the shuffle, so the
shuffle carries one row per group and map task, not one per turn.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragtrace.functions.columns import (
    SUCCESS_MART_FLAGS,
    count_true,
    execution_path,
    in_version_family,
    ms_to_seconds,
    true_share_pct,
    turn_cost,
    utc_date,
)
from ragtrace.operators.common import join_on_keys
from ragtrace.operators.quantiles import approx_percentiles

PERFORMANCE_COLUMNS = (
    "conversation_date",
    "graph_version",
    "total_conversations",
    "unique_threads",
    "graph_latency_p50",
    "graph_latency_p90",
    "graph_latency_p99",
    "ttft_p50",
    "ttft_p90",
    "ttft_p99",
    "slow_responses_count",
    "slow_ttft_count",
)
COSTS_COLUMNS = ("date", "graph_version", "avg_cost_per_query", "total_daily_cost", "query_count")
SUCCESS_COLUMNS = (
    ("evaluation_date", "graph_version", "execution_path", "evaluator_name", "total_evaluations")
    + tuple(c for _, c, _ in SUCCESS_MART_FLAGS)
    + tuple(p for _, _, p in SUCCESS_MART_FLAGS)
)

PERFORMANCE_KEY = ("conversation_date", "graph_version")
COSTS_KEY = ("date", "graph_version")
SUCCESS_KEY = ("evaluation_date", "graph_version", "execution_path", "evaluator_name")


def latency_seconds(turns: DataFrame) -> DataFrame:
    """Adds the four latency measures in seconds."""
    return turns.withColumns(
        {
            "total_latency_s": ms_to_seconds("total_latency_ms"),
            "graph_latency_s": ms_to_seconds("graph_latency_ms"),
            "evaluation_latency_s": ms_to_seconds("evaluation_latency_ms"),
            "time_to_first_token_s": ms_to_seconds("time_to_first_token_ms"),
        }
    )


def with_turn_cost(turns: DataFrame, prices: Mapping | None = None) -> DataFrame:
    """Adds ``cost_per_query_total``, the dollar cost of each turn."""
    return turns.withColumn("cost_per_query_total", turn_cost(prices))


def performance_daily(
    turns: DataFrame, slow_s: float = 30.0, slow_ttft_s: float = 5.0, accuracy: int = 10_000
) -> DataFrame:
    """Turn volume, distinct threads, latency percentiles and slow counts per day and version.

    Percentiles come from a quantile sketch with rank error at most n / ``accuracy``;
    graph latency feeds the percentiles while the slow count uses total latency.
    """
    t = latency_seconds(turns).withColumn("conversation_date", utc_date("timestamp_start"))
    groups = ("conversation_date", "graph_version")
    # Counted on their own: beside a distinct count the sketches would be built per thread.
    threads = t.groupBy(*groups).agg(F.count_distinct("thread_id").alias("unique_threads"))
    measures = (
        t.groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("total_conversations"),
            *approx_percentiles("graph_latency_s", [0.5, 0.9, 0.99], ["graph_latency_p50", "graph_latency_p90", "graph_latency_p99"], accuracy),
            *approx_percentiles("time_to_first_token_s", [0.5, 0.9, 0.99], ["ttft_p50", "ttft_p90", "ttft_p99"], accuracy),
            F.count(F.when(F.col("total_latency_s") > F.lit(slow_s), F.lit(1))).alias("slow_responses_count"),
            F.count(F.when(F.col("time_to_first_token_s") > F.lit(slow_ttft_s), F.lit(1))).alias("slow_ttft_count"),
        )
    )
    return join_on_keys(measures, threads, groups).select(*PERFORMANCE_COLUMNS)


def costs_daily(turns: DataFrame, prices: Mapping | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Average and total turn cost and turn count per day and version (and columns ``by``).

    Unpriced turns still count in ``query_count``, so average times count need not
    equal the total.
    """
    t = with_turn_cost(turns, prices).withColumn("date", utc_date("timestamp_start"))
    return (
        t.groupBy(*by, "date", "graph_version")
        .agg(
            F.avg("cost_per_query_total").alias("avg_cost_per_query"),
            F.sum("cost_per_query_total").alias("total_daily_cost"),
            F.count(F.lit(1)).alias("query_count"),
        )
        .select(*by, *COSTS_COLUMNS)
    )


def success_rows(evals: DataFrame, version_prefix: str = "i1") -> DataFrame:
    """Evaluations of one version family with their evaluation date and execution path."""
    return (
        evals.where(in_version_family("graph_version", version_prefix))
        .withColumn("evaluation_date", utc_date("timestamp"))
        .withColumn("execution_path", execution_path("node_name"))
    )


def eval_success_daily(evals: DataFrame, version_prefix: str = "i1") -> DataFrame:
    """Pass counts and pass percentages of seven flags per day, version, path and evaluator.

    A percentage divides by the flag's non-null count, not by all evaluations.
    """
    rows = success_rows(evals, version_prefix)
    aggs = [F.count(F.lit(1)).alias("total_evaluations")]
    aggs += [count_true(f).alias(c) for f, c, _ in SUCCESS_MART_FLAGS]
    aggs += [true_share_pct(f).alias(p) for f, _, p in SUCCESS_MART_FLAGS]
    return rows.groupBy(*SUCCESS_KEY).agg(*aggs).select(*SUCCESS_COLUMNS)
