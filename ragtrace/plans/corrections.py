"""Corrections of maintained tables: turns that the high-water rule dropped, and deletion requests.

Both compute the new content of the day partitions that change, record it beside the
tables and then put it in place, like any scheduled batch, so a run can stop at any point
and be repeated. Days that lose all their rows are emptied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtrace.functions.columns import TURN_KEY, utc_date
from ragtrace.operators.common import join_few, join_on_keys
from ragtrace.plans.builds import FACT_TABLES, MART_LAYOUT, MART_TABLES, fact_from_staging, mart_from_facts
from ragtrace.plans.maintenance import MART_SOURCES, STAGED, Change, Warehouse, finish_stopped_batch, publish, record_changes, tables
from ragtrace.sources.retention import LOAD_DATE
from ragtrace.sources.tables import FACT_PARTITION, read_table, with_fact_partition

NO_LOADS = "loaded_at timestamp"


def _on_days(rows: DataFrame, day: str, days: Sequence) -> DataFrame:
    """Rows on the given days (a calendar-sized list, None for undated rows)."""
    dated = [F.lit(d) for d in days if d is not None]
    there = F.col(day).isin(dated) if dated else F.lit(False)
    return rows.where(there | F.col(day).isNull() if None in days else there)


def replaced_days(wanted: DataFrame, day: str, days: Sequence) -> Change:
    """Replace the content of some day partitions by the wanted rows on them; the others stay."""
    rows = _on_days(wanted, day, days)
    kept = {r[0] for r in rows.select(day).distinct().collect()}
    return Change(rows, False, tuple(d for d in days if d not in kept))


def differing_days(old: DataFrame, new: DataFrame, day: str) -> list:
    """Days on which two versions of a table hold different rows, by count and checksum.

    The rows are reduced to one per day before anything is shuffled.
    """
    columns = [c for c in old.columns if c != day]
    digest = F.xxhash64(*columns).cast("decimal(20,0)")
    signed = old.select(day, F.lit(1).alias("n"), digest.alias("digest")).unionAll(new.select(day, F.lit(-1).alias("n"), (-digest).alias("digest")))
    sums = signed.groupBy(day).agg(F.sum("n").alias("n"), F.sum("digest").alias("digest"))
    return [r[0] for r in sums.where("n != 0 or digest != 0").collect()]


def latest_rows(staging: DataFrame) -> DataFrame:
    """Staged rows of the last load that holds their turn key (NULL equal to NULL).

    Only keys that came in more than one load are joined back, which are few.
    """
    loads = staging.groupBy(*TURN_KEY).agg(F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    marked = join_few(staging, loads.where("_first < _last").drop("_first"), TURN_KEY)
    return marked.where(F.col("_last").isNull() | (F.col("loaded_at") == F.col("_last"))).drop("_last")


def repair_from_staging(spark: SparkSession, staging: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Bring the facts in line with staging, and the marts in line with the facts.

    Afterwards the facts hold, for every turn key in staging, exactly what the last load with
    that key brought, however late the turn started. Turns that staging no longer holds stay
    as they are. Only days that differ are rewritten; the marts are built anew.
    """
    finish_stopped_batch(spark, wh)
    latest = latest_rows(staging)
    staged_keys = staging.select("run_id", "thread_id", (F.col("turn_index") + 1).alias("turn_index")).distinct()
    wanted, changes = {}, {}
    for name in FACT_TABLES:
        old = read_table(spark, wh.path(name))
        gone = join_on_keys(old.select(*TURN_KEY).distinct(), staged_keys, TURN_KEY, "left_anti")
        kept = join_few(old, gone, TURN_KEY, "left_semi")
        new = with_fact_partition(fact_from_staging(name, latest))
        # Compared, written and aggregated below.
        wanted[name] = kept.unionByName(new, allowMissingColumns=True).select(*old.columns).checkpoint(eager=True)
        changes[name] = replaced_days(wanted[name], FACT_PARTITION, differing_days(old, wanted[name], FACT_PARTITION))
    for name in MART_TABLES:
        changes[name] = Change(mart_from_facts(name, wanted["conversation_turns"], wanted["node_evals"]), True)
    record_changes(spark, wh, changes, spark.createDataFrame([], NO_LOADS))
    publish(spark, wh)
    return tables(spark, wh)


def _evaluated_on() -> Column:
    return utc_date("timestamp")


def erase_threads(spark: SparkSession, wh: Warehouse, thread_ids: Sequence[str]) -> dict[str, DataFrame]:
    """Delete all rows of some conversation threads from staging and facts, and recompute the marts.

    Staging is the table ``daily_load`` of the warehouse. Only partitions that hold such a
    row are rewritten, which removes their old files, and only mart groups on the dates of
    deleted rows are recomputed. The records of earlier batches are replaced as well, so no
    file under the warehouse keeps a deleted row.
    """
    finish_stopped_batch(spark, wh)
    erased = F.coalesce(F.col("thread_id").isin(list(thread_ids)), F.lit(False))
    rest, days, changes = {}, {}, {}
    for name in (STAGED, *FACT_TABLES):
        day = LOAD_DATE if name == STAGED else FACT_PARTITION
        table = read_table(spark, wh.path(name))
        rest[name] = table.where(~erased)
        days[name] = [r[0] for r in table.where(erased).select(day).distinct().collect()]  # calendar-sized
        changes[name] = replaced_days(rest[name], day, days[name])
    evals = read_table(spark, wh.path("node_evals"))
    evaluated = [r[0] for r in evals.where(erased).select(_evaluated_on()).distinct().collect()]
    turns = _on_days(rest["conversation_turns"], FACT_PARTITION, days["conversation_turns"])
    evals = _on_days(rest["node_evals"].withColumn("_day", _evaluated_on()), "_day", evaluated)
    for name in MART_TABLES:
        on = days["conversation_turns"] if MART_SOURCES[name][0] == "conversation_turns" else evaluated
        changes[name] = replaced_days(mart_from_facts(name, turns, evals), MART_LAYOUT[name][0], on)
    record_changes(spark, wh, changes, spark.createDataFrame([], NO_LOADS))
    publish(spark, wh)
    return tables(spark, wh)
