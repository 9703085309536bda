"""Health checks over the maintained tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragtrace.functions.columns import LATENCY_COLUMNS, TURN_KEY, turn_cost
from ragtrace.operators.common import join_on_keys, union_all


def _check(df: DataFrame, check: str, table: str, failing) -> DataFrame:
    """One report row: a failing-row count and the table's greatest ``timestamp_start``."""
    return df.agg(
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        failing.cast("long").alias("failing_rows"),
        F.max("timestamp_start").alias("latest_at"),
    )


def data_quality_checks(turns: DataFrame, evals: DataFrame, docs: DataFrame) -> DataFrame:
    """Failing-row counts per check over the three facts, with each table's latest start.

    Every check is one aggregation; orphans are child rows whose turn key (NULL equal
    to NULL) has no row in the turn fact, found with a left join to its distinct keys.
    """
    keys = list(TURN_KEY)
    null_key = F.col("run_id").isNull() | F.col("thread_id").isNull() | F.col("turn_index").isNull()
    negative = F.lit(False)
    for c in LATENCY_COLUMNS:
        negative = negative | (F.col(c) < 0)
    duplicates = F.count(F.when(~null_key, F.lit(1))) - F.count_distinct(F.when(~null_key, F.struct(*keys)))
    turn_keys = turns.select(*keys).distinct().withColumn("_in_turns", F.lit(True))

    def orphans(child: DataFrame) -> DataFrame:
        return join_on_keys(child.select(*keys, "timestamp_start"), turn_keys, keys, "left")

    is_orphan = F.count(F.when(F.col("_in_turns").isNull(), F.lit(1)))
    return union_all(
        [
            _check(turns, "null_key", "conversation_turns", F.count(F.when(null_key, F.lit(1)))),
            _check(turns, "duplicate_key", "conversation_turns", duplicates),
            _check(orphans(evals), "orphan", "node_evals", is_orphan),
            _check(orphans(docs), "orphan", "retrieved_docs", is_orphan),
            _check(turns, "end_before_start", "conversation_turns", F.count(F.when(F.col("timestamp_end") < F.col("timestamp_start"), F.lit(1)))),
            _check(turns, "negative_latency", "conversation_turns", F.count(F.when(negative, F.lit(1)))),
            _check(turns, "unpriced", "conversation_turns", F.count(F.when(turn_cost().isNull(), F.lit(1)))),
            _check(evals, "null_timestamp", "node_evals", F.count(F.when(F.col("timestamp").isNull(), F.lit(1)))),
        ]
    )


def mart_drift(incremental: DataFrame, rebuilt: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Cost-mart groups whose incrementally kept values differ from a rebuild."""
    inc = incremental.select(
        F.col("date").alias("_di"), F.col("graph_version").alias("_vi"), F.col("query_count").alias("inc_query_count"),
        F.col("total_daily_cost").alias("inc_total_daily_cost"), F.lit(True).alias("_in_inc"),
    )
    reb = rebuilt.select(
        F.col("date").alias("_dr"), F.col("graph_version").alias("_vr"), F.col("query_count").alias("reb_query_count"),
        F.col("total_daily_cost").alias("reb_total_daily_cost"), F.lit(True).alias("_in_reb"),
    )
    cond = F.col("_di").eqNullSafe(F.col("_dr")) & F.col("_vi").eqNullSafe(F.col("_vr"))
    j = inc.join(reb, cond, "full_outer")
    a, b = F.col("inc_total_daily_cost"), F.col("reb_total_daily_cost")
    totals_equal = (a.isNull() & b.isNull()) | (
        a.isNotNull() & b.isNotNull() & (F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    )
    status = (
        F.when(F.col("_in_reb").isNull(), F.lit("only_incremental"))
        .when(F.col("_in_inc").isNull(), F.lit("only_rebuild"))
        .when(~F.col("inc_query_count").eqNullSafe(F.col("reb_query_count")) | ~totals_equal, F.lit("stale"))
    )
    return j.select(
        F.when(F.col("_in_inc"), F.col("_di")).otherwise(F.col("_dr")).alias("date"),
        F.when(F.col("_in_inc"), F.col("_vi")).otherwise(F.col("_vr")).alias("graph_version"),
        status.alias("status"),
        "inc_query_count",
        "reb_query_count",
        "inc_total_daily_cost",
        "reb_total_daily_cost",
    ).where(F.col("status").isNotNull())
