"""Incremental maintenance of the facts and marts, one batch of staging loads at a time.

The scheduled run applies each new staging load in ``loaded_at`` order:

* **Facts** keep only rows whose ``timestamp_start`` is strictly later than the fact's
  high-water mark (its greatest ``timestamp_start``), then upsert them by key: target
  rows whose key occurs among the new rows are replaced by all new rows of that key.
  While the fact holds no dated row, every row is accepted.
* **Marts** are then refreshed from the fact as it stands: only fact rows dated on or
  after the mart's latest date minus a lookback are re-aggregated, and those groups
  are upserted. Other groups keep their values. The first refresh uses every fact row.

Applying loads one by one would mean one job per load and table. Instead a whole batch
of pending loads is evaluated at once, with the same result:

* The mark before load *i* is the running maximum of the per-load maxima of the loads
  before it (replacements always carry later starts, so the mark never falls). One row
  per load, so this is a window over a tiny table.
* Every accepted row is a *version* valid from its load until the next load that
  brings rows with its key: fact state after load *i* is the versions valid at *i*.
* A mart group is last rewritten by the latest refresh whose lookback still reaches
  its date and whose fact state has rows in it; its value is the aggregate of those
  rows. Group dates and loads are both small, calendar-sized tables.

All steps are joins and aggregations; per-key work goes through ``groupBy`` (partial
aggregation) rather than windows, so a heavily repeated key does not pile into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.operators.common import join_few, join_on_keys

LOAD = "loaded_at"
ORD = "_load_no"
VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"
NEVER = 1 << 40  # "not replaced yet": later than any load number


def number_loads(staging: DataFrame, after: Column | None = None) -> DataFrame:
    """Pending loads in order: (loaded_at, load number from 1). One row per load."""
    loads = staging.select(LOAD).distinct()
    if after is not None:
        loads = loads.where(F.col(LOAD) > after)
    # One row per load (four a day): ordering the whole table in one partition is cheap.
    return loads.select(LOAD, F.row_number().over(Window.orderBy(LOAD)).cast("long").alias(ORD))


@dataclass(frozen=True)
class FactVersions:
    """Rows of one fact over a batch of loads, each tagged with the load numbers between
    which it is part of the fact (``valid_from`` inclusive, ``valid_to`` exclusive; 0 is
    the fact before the batch, ``NEVER`` means still current)."""

    rows: DataFrame
    marks: DataFrame  # load number -> mark before and after the load

    def current(self) -> DataFrame:
        return self.rows.where(F.col(VALID_TO) == F.lit(NEVER)).drop(VALID_FROM, VALID_TO)

    def added(self) -> DataFrame:
        """Rows of the batch still current after it (what the fact gains)."""
        return self.rows.where((F.col(VALID_TO) == F.lit(NEVER)) & (F.col(VALID_FROM) > 0)).drop(VALID_FROM, VALID_TO)


@dataclass(frozen=True)
class Accepted:
    """Rows of a batch that pass the high-water rule, with their load number, and the
    mark before and after each load."""

    rows: DataFrame
    marks: DataFrame


def accept(
    batch_rows: DataFrame,
    loads: DataFrame,
    start_mark: DataFrame | None = None,
    ts_col: str = "timestamp_start",
) -> Accepted:
    """Apply the strict high-water rule load by load.

    ``batch_rows`` are the fact rows each pending load would produce, with ``loaded_at``;
    ``start_mark`` is a one-row frame holding the fact's greatest ``ts_col`` before the
    batch (column ``_load_max``; None or a NULL value while the fact has no dated row).
    """
    numbered = batch_rows.join(F.broadcast(loads), LOAD)  # loads: one row per load
    per_load = numbered.groupBy(ORD).agg(F.max(ts_col).alias("_load_max"))
    per_load = loads.select(ORD).join(per_load, ORD, "left")
    if start_mark is not None:
        # The fact before the batch acts as load 0: its greatest start is the first mark.
        per_load = per_load.unionByName(start_mark.select(F.lit(0).cast("long").alias(ORD), "_load_max"))
    before = Window.orderBy(ORD).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy(ORD).rowsBetween(Window.unboundedPreceding, 0)
    # One row per load.
    marks = per_load.select(
        ORD,
        F.max("_load_max").over(before).alias("mark_before"),
        F.max("_load_max").over(upto).alias("mark_after"),
    ).where(F.col(ORD) > 0)
    ts = F.col(ts_col)
    accepted = numbered.join(F.broadcast(marks.select(ORD, "mark_before")), ORD).where(
        F.col("mark_before").isNull() | (ts > F.col("mark_before"))
    ).drop("mark_before")
    return Accepted(accepted, marks)


def fact_versions(accepted: Accepted, keys: Sequence[str], existing: DataFrame | None = None) -> FactVersions:
    """Tag accepted rows and existing fact rows with the loads between which they are
    part of the fact.

    ``existing`` holds the rows of the fact before the batch that the batch can touch:
    at least every row whose key the batch writes, and every row of each day the caller
    will rewrite or re-aggregate. Rows not given are simply left alone.
    """
    rows = accepted.rows.withColumnRenamed(ORD, VALID_FROM).drop(LOAD)
    if existing is not None:
        rows = existing.withColumn(VALID_FROM, F.lit(0).cast("long")).unionByName(rows, allowMissingColumns=True)
    # A row ends with the next load that writes its key. Few keys are written more than once, so
    # only the key columns are shuffled to find them.
    again = rows.groupBy(*keys).agg(F.collect_set(VALID_FROM).alias("_loads")).where(F.size("_loads") > 1)
    next_load = F.array_min(F.filter("_loads", lambda load: load > F.col(VALID_FROM)))
    versions = join_few(rows, again, keys).withColumn(VALID_TO, F.coalesce(next_load, F.lit(NEVER))).drop("_loads")
    return FactVersions(versions, accepted.marks)


@dataclass(frozen=True)
class MartSpec:
    """How a mart is derived from a fact: its date (from fact rows), group key, the
    aggregation, optional row filter and the refresh lookback in days."""

    date_col: str
    key: tuple[str, ...]
    date_of: Callable[[DataFrame], Column]
    aggregate: Callable[[DataFrame], DataFrame]
    lookback_days: int
    row_filter: Callable[[DataFrame], Column] | None = None
    derived: Callable[[DataFrame], DataFrame] | None = None  # adds group columns not in the fact


def _reached(versions: FactVersions, loads: DataFrame, spec: MartSpec, existing: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Fact rows with their mart date ``_d``, and per date the last refresh that reaches it.

    Lookbacks only move forward, so every earlier refresh of the batch reaches the date too.
    """
    rows = versions.rows
    if spec.row_filter is not None:
        rows = rows.where(spec.row_filter(rows))
    if spec.derived is not None:
        rows = spec.derived(rows)
    rows = rows.withColumn("_d", spec.date_of(rows))

    # Latest mart date after each refresh: running max over the dates of rows that were
    # part of the fact at some refresh so far.
    first_seen = F.greatest(F.col(VALID_FROM), F.lit(1))
    seen = rows.where(F.col(VALID_TO) > first_seen).groupBy(first_seen.alias(ORD)).agg(F.max("_d").alias("_dmax"))
    seen = loads.select(ORD).join(seen, ORD, "left")
    if existing is not None:
        # The mart before the batch acts as refresh 0.
        seen = seen.unionByName(existing.agg(F.lit(0).cast("long").alias(ORD), F.max(spec.date_col).alias("_dmax")))
    before = Window.orderBy(ORD).rowsBetween(Window.unboundedPreceding, -1)
    # One row per load.
    cuts = seen.select(ORD, F.date_sub(F.max("_dmax").over(before), spec.lookback_days).alias("_cut")).where(F.col(ORD) > 0)

    # I(d): the last refresh whose lookback reaches date d. Dates x loads, both small.
    dates = rows.where(F.col("_d").isNotNull()).select("_d").distinct()
    # A missing cut (no dated row yet) reaches every date, like a 1970-01-01 floor.
    reach_cond = F.col("_cut").isNull() | (F.col("_d") >= F.col("_cut"))
    reach = dates.join(F.broadcast(cuts), reach_cond, "inner").groupBy("_d").agg(F.max(ORD).alias("_reach"))

    return rows, reach


def recompute_groups(
    versions: FactVersions,
    loads: DataFrame,
    spec: MartSpec,
    existing: DataFrame | None,
) -> DataFrame:
    """Mart groups rewritten by refreshing the mart once per load of the batch, with the
    values of their last rewrite.

    ``existing`` is the mart before the batch (None if it was never refreshed, in which
    case the first refresh of the batch uses every fact row, NULL dates included).
    """
    rows, reach = _reached(versions, loads, spec, existing)
    first_seen = F.greatest(F.col(VALID_FROM), F.lit(1))
    first_refresh_everything = existing is None

    dated = rows.where(F.col("_d").isNotNull()).join(F.broadcast(reach), "_d")
    last_valid = F.least(F.col("_reach"), F.col(VALID_TO) - F.lit(1))
    dated = dated.where(last_valid >= first_seen)
    group_cols = ["_d"] + [c for c in spec.key if c != spec.date_col]
    last_refresh = dated.groupBy(*group_cols).agg(F.max(last_valid).alias("_at"))
    at_refresh = join_on_keys(dated, last_refresh, group_cols, "inner").where(
        (F.col(VALID_FROM) <= F.col("_at")) & (F.col(VALID_TO) > F.col("_at"))
    )
    recomputed_rows = at_refresh.drop("_at", "_reach")
    if first_refresh_everything:
        # The first refresh also builds the groups without a date, from the fact at load 1.
        undated = rows.where(F.col("_d").isNull() & (F.col(VALID_FROM) <= 1) & (F.col(VALID_TO) > 1))
        recomputed_rows = recomputed_rows.unionByName(undated, allowMissingColumns=True)
    return spec.aggregate(recomputed_rows.drop("_d", VALID_FROM, VALID_TO))


def group_states(
    versions: FactVersions,
    loads: DataFrame,
    spec: MartSpec,
    existing: DataFrame | None,
    aggregate_by: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Every group that each refresh of the batch recomputes, with its values at that time.

    ``aggregate_by(rows, column)`` is the mart's aggregation with one more group column, here
    the load number. A row counts for the refreshes between its load and the end of the
    lookback, which are few.
    """
    rows, reach = _reached(versions, loads, spec, existing)
    first_seen = F.greatest(F.col(VALID_FROM), F.lit(1))
    dated = rows.where(F.col("_d").isNotNull()).join(F.broadcast(reach), "_d")  # calendar-sized
    last = F.least(F.col("_reach"), F.col(VALID_TO) - 1)
    dated = dated.where(last >= first_seen).withColumn(ORD, F.explode(F.sequence(first_seen, last))).drop("_reach")
    if existing is None:
        undated = rows.where(F.col("_d").isNull() & (F.col(VALID_FROM) <= 1) & (F.col(VALID_TO) > 1))
        dated = dated.unionByName(undated.withColumn(ORD, F.lit(1).cast("long")))
    return aggregate_by(dated.drop("_d", VALID_FROM, VALID_TO), ORD)


def changed_states(states: DataFrame, key: Sequence[str], order: str, recorded: str | None = None) -> DataFrame:
    """States that differ from the one before them in their group, in ``order``.

    Doubles differ from a relative distance of 1e-9 on. ``recorded`` marks states known
    before; they are compared with but not returned. A group has a handful of states.
    """
    values = [f for f in states.schema.fields if f.name not in (*key, order, recorded)]
    before = Window.partitionBy(*key).orderBy(order)

    def differs(name: str, kind: str) -> Column:
        now, then = F.col(name), F.lag(name).over(before)
        if kind != "double":
            return ~now.eqNullSafe(then)
        apart = F.abs(now - then) > F.lit(1e-9) * F.greatest(F.abs(now), F.abs(then))
        return F.coalesce(apart, now.isNull() != then.isNull())

    new = F.row_number().over(before) == 1
    for f in values:
        new = new | differs(f.name, f.dataType.simpleString())
    marked = states.withColumn("_new", new).where("_new").drop("_new")
    return marked if recorded is None else marked.where(~F.col(recorded)).drop(recorded)


def merge_groups(existing: DataFrame | None, recomputed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert: recomputed groups replace same-key groups (NULL equal to NULL)."""
    if existing is None:
        return recomputed
    kept = join_on_keys(existing, recomputed.select(*key), list(key), "left_anti")
    return kept.unionByName(recomputed.select(*existing.columns))
