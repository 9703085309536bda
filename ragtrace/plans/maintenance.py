"""Scheduled incremental maintenance of the six tables in a warehouse folder.

``refresh_incremental`` is the six-hourly job: it finds the staging loads that the
warehouse has not processed yet (a small ledger table records processed loads), applies
them in ``loaded_at`` order to the three facts and then the three marts, and appends the
loads to the ledger. A batch first records all its changes beside the tables and then puts
them in place, so a run may stop at any point: the next one completes a recorded batch or
starts an unrecorded one anew. A processed load is never applied twice.

Facts live in day partitions: a batch rewrites only the days it touches (days of new
rows and days of rows it replaces) with dynamic partition overwrite, and clears days it
empties, so a turn that moves to another day leaves no copy behind. Marts are rewritten
only on the dates of the groups they recompute.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragtrace.functions.columns import TURN_KEY, execution_path, in_version_family, utc_date
from ragtrace.operators import facts, incremental, marts
from ragtrace.operators.common import join_on_keys
from ragtrace.plans.builds import FACT_COLUMNS, FACT_TABLES, MART_LAYOUT, MART_TABLES, fact_from_staging, mart_from_facts, table_sizes
from ragtrace.sources.retention import LOAD_DATE
from ragtrace.sources.tables import (
    FACT_PARTITION,
    drop_partitions,
    exists,
    overwrite_partitions,
    read_fact,
    read_mart,
    read_table,
    with_fact_partition,
    write_fact,
    write_mart,
)

LEDGER = "_processed_loads"
PENDING = "_pending"
STAGED = "daily_load"
COST_HISTORY = "costs_per_query_history"
HISTORY_PARTITION = "recorded_with"
PLAN_TABLE = "plan"
PLAN = "table string, whole boolean, emptied array<date>, loaded_at timestamp"
_DAY_DIR = re.compile(r"/start_day=([0-9]{4}-[0-9]{2}-[0-9]{2})/")

# Upsert key of each fact: the turn key, plus the node for evaluations.
FACT_KEYS = {
    "conversation_turns": TURN_KEY,
    "node_evals": TURN_KEY + ("node_name",),
    "retrieved_docs": TURN_KEY,
}

_FACT_BUILDERS = {
    "conversation_turns": lambda s: facts.conversation_turns(s, carry=("loaded_at",)),
    "node_evals": lambda s: facts.node_evals(s, carry=("loaded_at",)),
    "retrieved_docs": lambda s: facts.retrieved_docs(s, carry=("loaded_at",)),
}

# Mart -> (source fact, how the mart is refreshed from it)
MART_SOURCES = {
    "conversation_performance_daily": (
        "conversation_turns",
        incremental.MartSpec(
            date_col="conversation_date",
            key=marts.PERFORMANCE_KEY,
            date_of=lambda df: utc_date("timestamp_start"),
            aggregate=marts.performance_daily,
            lookback_days=3,
        ),
    ),
    "costs_per_query": (
        "conversation_turns",
        incremental.MartSpec(
            date_col="date",
            key=marts.COSTS_KEY,
            date_of=lambda df: utc_date("timestamp_start"),
            aggregate=marts.costs_daily,
            lookback_days=3,
        ),
    ),
    "evaluation_success_daily": (
        "node_evals",
        incremental.MartSpec(
            date_col="evaluation_date",
            key=marts.SUCCESS_KEY,
            date_of=lambda df: utc_date("timestamp"),
            aggregate=marts.eval_success_daily,
            lookback_days=1,
            row_filter=lambda df: in_version_family("graph_version"),
            derived=lambda df: df.withColumn("execution_path", execution_path("node_name")),
        ),
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """A folder holding the six tables and the ledger of processed loads."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def has(self, spark: SparkSession, table: str) -> bool:
        return exists(spark, self.path(table))


def _existing_mart(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame | None:
    return read_mart(spark, wh.path(name), MART_LAYOUT[name][2]) if wh.has(spark, name) else None


@dataclass(frozen=True)
class Change:
    """New content of a table: all of it (``whole``), or the partitions in ``rows``, and days to empty."""

    rows: DataFrame
    whole: bool
    emptied: tuple[datetime.date | None, ...] = ()


def fact_change(versions: incremental.FactVersions, existed: bool) -> Change:
    """The fact state after a batch; of an existing fact only the affected day partitions."""
    if not existed:
        return Change(with_fact_partition(versions.current()), True)
    rows = versions.rows.withColumn(FACT_PARTITION, utc_date("timestamp_start"))
    affected = rows.where((F.col(incremental.VALID_FROM) > 0) | (F.col(incremental.VALID_TO) != F.lit(incremental.NEVER)))
    days = affected.select(FACT_PARTITION).distinct()
    # Days form a calendar-sized table.
    out = (
        rows.where(F.col(incremental.VALID_TO) == F.lit(incremental.NEVER))
        .join(F.broadcast(days), rows[FACT_PARTITION].eqNullSafe(days[FACT_PARTITION]), "left_semi")
        .drop(incremental.VALID_FROM, incremental.VALID_TO)
    )
    # Days the batch emptied: a calendar-sized list.
    kept = {r[0] for r in out.select(FACT_PARTITION).distinct().collect()}
    return Change(out, False, tuple(r[0] for r in days.collect() if r[0] not in kept))


def mart_change(name: str, recomputed: DataFrame, existing: DataFrame | None) -> Change:
    """The mart with recomputed groups upserted; of an existing mart only their date partitions."""
    date_col, _, columns = MART_LAYOUT[name]
    recomputed = recomputed.select(*columns)
    if existing is None:
        return Change(recomputed, True)
    # Read three times below; a mart is small, the rows it is computed from are not.
    recomputed = recomputed.checkpoint(eager=True)
    # Dates of recomputed groups: a calendar-sized table.
    dates = recomputed.select(date_col).distinct()
    on_dates = existing.join(F.broadcast(dates), existing[date_col].eqNullSafe(dates[date_col]), "left_semi")
    return Change(incremental.merge_groups(on_dates, recomputed, list(MART_SOURCES[name][1].key)), False)


def record_changes(spark: SparkSession, wh: Warehouse, changes: dict[str, Change], loads: DataFrame) -> None:
    """Write everything a batch will change beside the tables, the plan of the batch last.

    Until the plan is complete no table has been touched; from then on ``publish`` can put
    the changes in place any number of times.
    """
    for name, change in changes.items():
        change.rows.write.mode("overwrite").parquet(wh.path(f"{PENDING}/{name}"))
    steps = spark.createDataFrame([(name, c.whole, list(c.emptied), None) for name, c in changes.items()], PLAN)
    batch = loads.select(F.lit(None).cast("string").alias("table"), F.lit(None).cast("boolean").alias("whole"), F.lit(None).cast("array<date>").alias("emptied"), "loaded_at")
    steps.unionByName(batch).write.mode("overwrite").parquet(wh.path(f"{PENDING}/{PLAN_TABLE}"))


def publish(spark: SparkSession, wh: Warehouse) -> None:
    """Put the recorded changes in place, then note the batch's loads as processed."""
    plan = spark.read.schema(PLAN).parquet(wh.path(f"{PENDING}/{PLAN_TABLE}"))
    for step in plan.where("table is not null").collect():  # one row per table
        name, path = step["table"], wh.path(step["table"])
        rows = spark.read.parquet(wh.path(f"{PENDING}/{name}"))
        if name in MART_LAYOUT:
            date_col, cluster_by, _ = MART_LAYOUT[name]
            if step["whole"]:
                write_mart(rows, path, date_col, cluster_by)
            else:
                overwrite_partitions(rows.repartition(F.col(date_col)).sortWithinPartitions(date_col, *cluster_by), path, date_col)
                drop_partitions(spark, path, rows, date_col, step["emptied"])
        elif name == COST_HISTORY:
            overwrite_partitions(rows, path, HISTORY_PARTITION)
        elif step["whole"]:
            write_fact(rows, path)
        else:
            day_col = LOAD_DATE if name == STAGED else FACT_PARTITION
            overwrite_partitions(rows, path, day_col)
            drop_partitions(spark, path, rows, day_col, step["emptied"])
    plan.where("table is null").select("loaded_at").write.mode("append").parquet(wh.path(LEDGER))
    # An empty plan: nothing is left to put in place.
    spark.createDataFrame([], PLAN).coalesce(1).write.mode("overwrite").parquet(wh.path(f"{PENDING}/{PLAN_TABLE}"))


def finish_stopped_batch(spark: SparkSession, wh: Warehouse) -> None:
    """Publish a batch whose plan is complete but has not been put in place."""
    if wh.has(spark, f"{PENDING}/{PLAN_TABLE}/_SUCCESS") and not spark.read.schema(PLAN).parquet(wh.path(f"{PENDING}/{PLAN_TABLE}")).isEmpty():
        publish(spark, wh)


def processed_through(spark: SparkSession, wh: Warehouse):
    """Latest processed load, or None when the warehouse has processed none."""
    if not wh.has(spark, LEDGER):
        return None
    return read_table(spark, wh.path(LEDGER)).agg(F.max("loaded_at")).first()[0]


def fact_days(spark: SparkSession, path: str) -> list[datetime.date]:
    """Dated day partitions of a fact, from its file listing (no data is read)."""
    days = set()
    for f in spark.read.parquet(path).inputFiles():
        m = _DAY_DIR.search(f)
        if m:
            days.add(datetime.date.fromisoformat(m.group(1)))
    return sorted(days)


def start_mark(spark: SparkSession, path: str) -> DataFrame:
    """One-row frame with the fact's greatest start, read from its newest day partition."""
    days = fact_days(spark, path)
    if not days:
        return spark.range(1).select(F.lit(None).cast("timestamp").alias("_load_max"))
    newest = read_table(spark, path).where(F.col(FACT_PARTITION) == F.lit(days[-1].isoformat()).cast("date"))
    return newest.agg(F.max("timestamp_start").alias("_load_max"))


EVERYTHING = "everything"


def lookback_floor(spark: SparkSession, wh: Warehouse, mart: str):
    """Earliest date the mart's next refresh can recompute: its latest date minus the
    lookback, or ``EVERYTHING`` when the mart has not been built (or holds no date)."""
    existing = _existing_mart(spark, wh, mart)
    if existing is None:
        return EVERYTHING
    latest = existing.agg(F.max(MART_LAYOUT[mart][0])).first()[0]
    if latest is None:
        return EVERYTHING
    return latest - datetime.timedelta(days=MART_SOURCES[mart][1].lookback_days)


def touched_rows(
    spark: SparkSession,
    path: str,
    accepted: incremental.Accepted,
    keys: tuple[str, ...],
    day_floor=None,
    evaluated_floor=None,
) -> DataFrame:
    """Rows of an existing fact that a batch can change or re-aggregate.

    These are the rows of every day that holds a key the batch writes or that receives
    new rows, plus rows dated on or after ``day_floor`` (by start day, pruning partitions)
    or evaluated on or after ``evaluated_floor`` (by evaluation timestamp, pushed down to
    the Parquet scan). Finding the days of written keys scans only the key columns.
    """
    fact = read_table(spark, path)
    if EVERYTHING in (day_floor, evaluated_floor):
        return fact.drop(FACT_PARTITION)
    written = accepted.rows.select(*keys).distinct()
    key_days = join_on_keys(fact.select(*keys, FACT_PARTITION), written, list(keys), "left_semi").select(FACT_PARTITION)
    new_days = accepted.rows.select(utc_date("timestamp_start").alias(FACT_PARTITION))
    # Days of a batch: a calendar-sized list.
    days = [r[0] for r in key_days.union(new_days).distinct().collect()]
    dated = [d.isoformat() for d in days if d is not None]
    cond = F.col(FACT_PARTITION).isin([F.lit(d).cast("date") for d in dated]) if dated else F.lit(False)
    if None in days:
        cond = cond | F.col(FACT_PARTITION).isNull()
    if day_floor is not None:
        cond = cond | (F.col(FACT_PARTITION) >= F.lit(day_floor.isoformat()).cast("date"))
    if evaluated_floor is not None:
        cond = cond | (F.col("timestamp") >= F.lit(f"{evaluated_floor.isoformat()}T00:00:00Z").cast("timestamp"))
    return fact.where(cond).drop(FACT_PARTITION)


def _floors(spark: SparkSession, wh: Warehouse, fact: str, mart_names: tuple[str, ...]):
    """Lookback floors the refreshed marts impose on a fact: (by start day, by evaluation)."""

    def combine(floors):
        if not floors:
            return None
        return EVERYTHING if EVERYTHING in floors else min(floors)

    by_day, by_evaluation = [], []
    for mart in mart_names:
        source, spec = MART_SOURCES[mart]
        if source == fact:
            target = by_evaluation if spec.date_col == "evaluation_date" else by_day
            target.append(lookback_floor(spark, wh, mart))
    return combine(by_day), combine(by_evaluation)


def apply_batch(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    loads: DataFrame,
    fact_names: tuple[str, ...] = FACT_TABLES,
    mart_names: tuple[str, ...] = MART_TABLES,
    prices: Mapping | None = None,
    keep_history: bool = False,
) -> None:
    """Apply one batch of staging loads to the facts, then to the marts built on them.

    Only the rows of each fact that the batch can touch are read: the whole fact is
    never scanned or shuffled.
    """
    versions = {}
    for name in fact_names:
        path = wh.path(name)
        existed = wh.has(spark, name)
        accepted = incremental.accept(_FACT_BUILDERS[name](batch), loads, start_mark(spark, path) if existed else None)
        existing = None
        if existed:
            # Read three times below (written keys, new days, versions): materialise once.
            accepted = incremental.Accepted(accepted.rows.checkpoint(eager=True), accepted.marks)
            day_floor, evaluated_floor = _floors(spark, wh, name, mart_names)
            existing = touched_rows(spark, path, accepted, FACT_KEYS[name], day_floor, evaluated_floor)
        v = incremental.fact_versions(accepted, FACT_KEYS[name], existing)
        # Read by the fact write and the mart refresh.
        versions[name] = incremental.FactVersions(v.rows.checkpoint(eager=True), v.marks)
    recomputed = {}
    for name in mart_names:
        source, spec = MART_SOURCES[name]
        if name == "costs_per_query":
            spec = replace(spec, aggregate=partial(marts.costs_daily, prices=prices))
        existing_mart = _existing_mart(spark, wh, name)
        recomputed[name] = (incremental.recompute_groups(versions[source], loads, spec, existing_mart), existing_mart)
    changes = {name: fact_change(versions[name], wh.has(spark, name)) for name in fact_names}
    changes |= {name: mart_change(name, *recomputed[name]) for name in mart_names}
    if keep_history:
        source, spec = MART_SOURCES["costs_per_query"]
        by_load = lambda rows, load: marts.costs_daily(rows, prices, by=(load,))
        states = incremental.group_states(versions[source], loads, spec, recomputed["costs_per_query"][1], by_load)
        changes[COST_HISTORY] = history_change(spark, wh, states.join(F.broadcast(loads), incremental.ORD).drop(incremental.ORD))
    record_changes(spark, wh, changes, loads)
    publish(spark, wh)


def history_change(spark: SparkSession, wh: Warehouse, states: DataFrame) -> Change:
    """The states of a batch that differ from what is recorded, as a partition of their own."""
    states = states.withColumnRenamed("loaded_at", "valid_from").withColumn("_recorded", F.lit(False))
    if wh.has(spark, COST_HISTORY):
        recorded = read_table(spark, wh.path(COST_HISTORY)).drop(HISTORY_PARTITION)
        states = states.unionByName(recorded.withColumn("_recorded", F.lit(True)))
    new = incremental.changed_states(states, marts.COSTS_KEY, "valid_from", "_recorded")
    last = states.where("not _recorded").agg(F.date_format(F.max("valid_from"), "yyyyMMddHHmmss")).first()[0]
    return Change(new.withColumn(HISTORY_PARTITION, F.lit(last or "none")), True)


def cost_history(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every published state of each cost-mart group, with the time until which it held."""
    after = Window.partitionBy(*marts.COSTS_KEY).orderBy("valid_from")
    key, values = marts.COSTS_KEY, [c for c in marts.COSTS_COLUMNS if c not in marts.COSTS_KEY]
    return read_table(spark, wh.path(COST_HISTORY)).select(*key, "valid_from", F.lead("valid_from").over(after).alias("valid_to"), *values)


def refresh_incremental(
    spark: SparkSession,
    staging: DataFrame,
    wh: Warehouse,
    loads_per_batch: int | None = None,
    facts_to_refresh: tuple[str, ...] = FACT_TABLES,
    marts_to_refresh: tuple[str, ...] = MART_TABLES,
    prices: Mapping | None = None,
    keep_history: bool = False,
) -> dict[str, DataFrame]:
    """Apply every staging load the warehouse has not processed, in ``loaded_at`` order.

    ``loads_per_batch`` limits how many loads one batch applies (None: all pending loads
    in one batch). Any batching gives the same tables as applying the loads one by one.
    ``facts_to_refresh`` and ``marts_to_refresh`` pick the tables; the facts a mart reads
    are always maintained with it. ``prices`` are the token prices of this run: groups of the
    cost mart that it recomputes take them, the others keep their values. ``keep_history``
    records every state of the cost mart in a table beside it (see ``cost_history``).
    """
    finish_stopped_batch(spark, wh)
    needed = set(facts_to_refresh) | {MART_SOURCES[m][0] for m in marts_to_refresh}
    fact_names = tuple(f for f in FACT_TABLES if f in needed)
    done = processed_through(spark, wh)
    pending = staging if done is None else staging.where(F.col("loaded_at") > F.lit(done))
    if loads_per_batch is None:
        batches = [pending]
    else:
        # One value per load: the schedule of pending loads is small.
        order = [r[0] for r in pending.select("loaded_at").distinct().orderBy("loaded_at").collect()]
        batches = [
            pending.where(F.col("loaded_at").between(F.lit(chunk[0]), F.lit(chunk[-1])))
            for chunk in (order[i : i + loads_per_batch] for i in range(0, len(order), loads_per_batch))
        ]
    for batch in batches:
        # One row per load; kept for the batch (recomputed from staging if a block is lost).
        loads = incremental.number_loads(batch).persist(StorageLevel.MEMORY_AND_DISK)
        if loads.isEmpty():
            loads.unpersist()
            continue
        apply_batch(spark, wh, batch, loads, fact_names, tuple(marts_to_refresh), prices, keep_history)
        loads.unpersist()
    return tables(spark, wh)


def first_build(spark: SparkSession, staged: DataFrame, wh: Warehouse) -> None:
    """Build all six tables in full from some loads and note these loads as processed.

    Late turns, repeats and keys sent again all stay, as in any full build.
    """
    built = {name: fact_from_staging(name, staged) for name in FACT_TABLES}
    changes = {name: Change(with_fact_partition(rows), True) for name, rows in built.items()}
    changes |= {name: Change(mart_from_facts(name, built["conversation_turns"], built["node_evals"]), True) for name in MART_TABLES}
    record_changes(spark, wh, changes, staged.select("loaded_at").distinct())
    publish(spark, wh)


def refresh(spark: SparkSession, staging: DataFrame, wh: Warehouse, first_until: datetime.datetime | None = None) -> dict[str, DataFrame]:
    """The one entry for first and scheduled runs.

    An empty warehouse is built in full from the loads before ``first_until`` (by default
    all; the earliest load if there are none before it). Every later load is then applied as
    in ``refresh_incremental``. A run can stop at any point, and a run without new loads
    changes nothing.
    """
    finish_stopped_batch(spark, wh)
    if processed_through(spark, wh) is None:
        earliest = staging.agg(F.min("loaded_at")).first()[0]
        if earliest is None:
            return tables(spark, wh)
        early = F.lit(True) if first_until is None else F.col("loaded_at") < F.lit(first_until)
        first_build(spark, staging.where(early | (F.col("loaded_at") == F.lit(earliest))), wh)
    return refresh_incremental(spark, staging, wh)


def tables(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    out = {}
    for name in FACT_TABLES:
        if wh.has(spark, name):
            out[name] = read_fact(spark, wh.path(name), FACT_COLUMNS[name])
    for name in MART_TABLES:
        if wh.has(spark, name):
            out[name] = read_mart(spark, wh.path(name), MART_LAYOUT[name][2])
    return out


def sizes(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return table_sizes(spark, tables(spark, wh))

