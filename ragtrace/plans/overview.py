"""The drill-down table behind the dashboards: one wide row per turn, kept current load by load.

The table is partitioned by the UTC day of the turn's start. An update replaces only the
days that receive rows or held an older version of a turn, so a turn that moves to another
day leaves nothing behind. The newest version of a turn wins in whatever order loads are
applied, so applying a load again changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtrace.functions.columns import TURN_KEY, turn_cost
from ragtrace.operators.answers import ANSWER_NODES
from ragtrace.operators.common import array_len, join_on_keys
from ragtrace.operators.facts import one_based_turn_index
from ragtrace.plans.corrections import replaced_days
from ragtrace.plans.maintenance import Change, Warehouse, finish_stopped_batch, processed_through, publish, record_changes
from ragtrace.plans.workspace import new_run_dir
from ragtrace.sources.tables import FACT_PARTITION, read_named, read_table, with_fact_partition

TABLE = "turn_overview"

COLUMNS = (
    *TURN_KEY, "graph_version", "timestamp_start", "query", "response", "total_latency_ms",
    "cost", "documents", "best_score", "evaluations", "answer_success", "failed_nodes",
)

#: The greatest of these is a turn's newest version; NULLs are lowest.
VERSION = ("loaded_at", "timestamp_start", "source_file", "response")


def overview_rows(staging: DataFrame) -> DataFrame:
    """One wide row per staged row, with the columns that order a turn's versions."""
    answers = F.filter("evaluations", lambda e: e["node_name"].isin(*ANSWER_NODES))
    any_is = lambda value: F.coalesce(F.exists(answers, lambda e: e["overall_success"].eqNullSafe(F.lit(value))), F.lit(False))
    failed = F.filter("evaluations", lambda e: ~e["overall_success"] & e["node_name"].isNotNull())
    return staging.select(
        "run_id",
        "thread_id",
        one_based_turn_index(),
        "graph_version",
        "timestamp_start",
        "query",
        "response",
        "total_latency_ms",
        turn_cost().alias("cost"),
        array_len("retrieved_docs").cast("long").alias("documents"),
        F.array_max(F.transform("retrieved_docs", lambda d: d["score"])).alias("best_score"),
        array_len("evaluations").cast("long").alias("evaluations"),
        F.when(any_is(False), False).when(any_is(True), True).alias("answer_success"),
        F.coalesce(F.array_sort(F.array_distinct(F.transform(failed, lambda e: e["node_name"]))), F.array().cast("array<string>")).alias("failed_nodes"),
        "loaded_at",
        "source_file",
    )


def newest_versions(rows: DataFrame) -> DataFrame:
    """The newest version of every turn (NULL keys are equal)."""
    newest = F.max_by(F.struct(*rows.columns), F.struct(*VERSION)).alias("_newest")
    return rows.groupBy(*TURN_KEY).agg(newest).select("_newest.*")


def update_overview(spark: SparkSession, loads: DataFrame, wh: Warehouse) -> None:
    """Bring the table up to date with the staged rows of one or more loads.

    A stop at any point is repaired by the next update: changes are written beside the
    table first and put in place from there.
    """
    finish_stopped_batch(spark, wh)
    # Both are read several times: for keys, for days and for the write.
    new = with_fact_partition(newest_versions(overview_rows(loads))).persist(StorageLevel.MEMORY_AND_DISK)
    merged = None
    if wh.has(spark, TABLE):
        table = read_table(spark, wh.path(TABLE), merge_schema=False)
        older = join_on_keys(table.select(*TURN_KEY, FACT_PARTITION), new.select(*TURN_KEY), TURN_KEY, "left_semi")
        # Days form a calendar-sized list.
        days = [r[0] for r in older.select(FACT_PARTITION).union(new.select(FACT_PARTITION)).distinct().collect()]
        on_days = replaced_days(table, FACT_PARTITION, days).rows
        merged = with_fact_partition(newest_versions(on_days.unionByName(new))).persist(StorageLevel.MEMORY_AND_DISK)
        change = replaced_days(merged, FACT_PARTITION, days)
    else:
        change = Change(new, True)
    record_changes(spark, wh, {TABLE: change}, loads.select("loaded_at").distinct())
    for kept in (new, merged):
        if kept is not None:
            kept.unpersist()
    publish(spark, wh)


def refresh_overview(spark: SparkSession, staging: DataFrame, wh: Warehouse, loads_per_update: int = 1) -> DataFrame:
    """Apply the loads that the table has not seen yet, oldest first, and return the table."""
    finish_stopped_batch(spark, wh)
    seen = processed_through(spark, wh)
    pending = staging if seen is None else staging.where(F.col("loaded_at") > F.lit(seen))
    loads = [r[0] for r in pending.select("loaded_at").distinct().orderBy("loaded_at").collect()]  # a few a day
    for i in range(0, len(loads), loads_per_update):
        first, last = loads[i], loads[min(i + loads_per_update, len(loads)) - 1]
        update_overview(spark, staging.where(F.col("loaded_at").between(first, last)), wh)
    return read_table(spark, wh.path(TABLE), merge_schema=False).select(*COLUMNS)


def turn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drill-down table after all staging loads, four loads (a day's worth) to an update."""
    return refresh_overview(spark, read_named(spark, data_dir, "turn_log"), Warehouse(new_run_dir(spark, TABLE)), loads_per_update=4)
