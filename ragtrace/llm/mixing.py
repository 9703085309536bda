"""Mixing sources to target shares by balanced sampling.

Every source gets a target number of words. Its documents are repeated target / size times
on average: the whole part is taken for certain, the fraction is an inclusion probability.
The cube method turns these probabilities into decisions. It moves the probabilities of
three documents at a time along the direction that changes neither the number of documents
nor the number of words, until one of them is 0 or 1. At most two documents of a group stay
undecided; those of all groups are balanced again, and the last dozen of a source are decided
together in the landing phase, which tries all their combinations.

Spark deals the documents of a source into groups by hash, so a source may hold any share
of the corpus; decisions depend on the documents alone and agree between runs.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.llm.common import stored, text_words

MAX_REPEATS = 3
GROUP_ROWS = 20_000
#: Documents of a source that the landing phase decides besides the two left over.
LANDING = 10
UNITS = "row long, key long, source string, size long, chance double"


def _ranked(sources: DataFrame) -> DataFrame:
    """Adds ``rank`` from 0 by code point, missing last, without sorting in one task."""
    order = F.col("source").asc_nulls_last()
    rows = stored(sources.repartitionByRange(order).sortWithinPartitions(order).withColumn("at", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("at", 33)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())  # one row per partition
    starts = np.cumsum([0] + [n for _, n in sizes])
    first = rows.sparkSession.createDataFrame([(p, int(s)) for (p, _), s in zip(sizes, starts, strict=False)] or [(0, 0)], "part long, first long")
    return rows.withColumn("part", part).join(F.broadcast(first), "part").withColumn("rank", F.col("first") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "first", "at")


def source_targets(sized: DataFrame, weight: Column | None = None) -> DataFrame:
    """Per source its words and its target: a share by weight, at most ``MAX_REPEATS`` times its words.

    What the limit leaves over goes to the other sources by weight until none is above its
    limit. ``weight`` may use ``rank``, the place of the source by code point; by default
    weights are 1, 2, 3, repeating. Targets add up to the words of all sources.
    """
    sources = _ranked(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.pmod("rank", F.lit(3)) + 1 if weight is None else weight
    sources = stored(sources.select("source", "source_size", weight.cast("double").alias("weight"), (MAX_REPEATS * F.col("source_size")).alias("most")), "weights")
    total, level, full = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0], 0.0, -1
    while True:
        above = F.col("most") <= level * F.col("weight")
        n, held, weights = sources.agg(F.count_if(above), F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0)), F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if n == full or not weights:
            break
        level, full = (total - held) / weights, n
    return sources.select("source", "source_size", F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _fly(units: list[list], random: np.random.Generator) -> tuple[list[list], list[list]]:
    """Flight phase: decided units, and the two at most that cannot move within the balance."""
    done, pool = [], []
    draws = iter(random.random(2 * len(units) + 8))
    for unit in units:
        pool.append(unit)
        if len(pool) < 3:
            continue
        a, b, c = (u[0] for u in pool)
        way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        ahead = min((1 - u[3]) / w if w > 0 else u[3] / -w for u, w in zip(pool, way, strict=True) if w)
        back = min(u[3] / w if w > 0 else (1 - u[3]) / -w for u, w in zip(pool, way, strict=True) if w)
        step = ahead if next(draws) * (ahead + back) < back else -back
        for u, w in zip(pool, way, strict=True):
            u[3] = min(1.0, max(0.0, u[3] + step * w))
            if min(u[3], 1 - u[3]) < 1e-9:
                u[3] = float(round(u[3]))
        done += [u for u in pool if u[3] in (0.0, 1.0)]
        pool = [u for u in pool if u[3] not in (0.0, 1.0)]
    return done, pool


def _land(pool: list[list], random: np.random.Generator) -> list[list]:
    """Landing phase: of all decisions on these few documents, one that keeps the totals best.

    The number of words counts first, then the number of documents; ties fall at random.
    """
    choices = np.arange(1 << len(pool))[:, None] >> np.arange(len(pool)) & 1
    moved = choices - np.array([u[3] for u in pool])
    words, docs = np.abs(moved @ np.array([u[0] for u in pool], float)), np.abs(moved.sum(1))
    best = np.lexsort((random.random(len(choices)), docs.round(6), words.round(3)))[0]
    for u, chosen in zip(pool, choices[best], strict=True):
        u[3] = float(chosen)
    return pool


def _balance(group: pa.Table, last: bool) -> pa.Table:
    """Balance one group; large documents first, so that small ones are left over."""
    units = sorted(map(list, zip(*(group.column(c).to_pylist() for c in ("size", "key", "row", "chance", "source")), strict=True)), key=lambda u: (-u[0], u[1], u[2]))
    random = np.random.default_rng(abs(units[0][1]))
    late = units[:: max(1, len(units) // LANDING)][-LANDING:] if last else []  # of all sizes, for a close landing
    held = {id(u) for u in late}
    done, pool = _fly([u for u in units if id(u) not in held], random)
    units = done + (_land(pool + late, random) if last else pool)
    columns = dict(zip(("size", "key", "row", "chance", "source"), zip(*units, strict=True), strict=True))
    return pa.table([pa.array(columns[f.name], f.type) for f in group.schema if f.name in columns], [f.name for f in group.schema if f.name in columns])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weight: Column | None = None) -> DataFrame:
    """How often each document goes into the mix, with sizes and targets in words.

    Columns: doc_id, size, source, source_size, target (of the source), repeats (0 to
    ``MAX_REPEATS``) and taken (``repeats * size``). A missing text has size 0, a missing
    source is a source of its own. Repeated rows are decided one by one. Other columns are
    ignored; an empty table gives an empty result.
    """
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.size(text_words(F.col(text_col))).cast("long").alias("size"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = source_targets(sized, weight)
    joined = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    often = F.coalesce(F.least(F.lit(float(MAX_REPEATS)), F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0.0))
    rows = stored(joined.withColumn("whole", F.floor(often + 1e-9)).withColumn("chance", F.greatest(F.lit(0.0), often - F.col("whole"))), "chances")

    waiting = rows.where("chance > 1e-9").select("row", F.xxhash64("doc_id", "size").alias("key"), "source", "size", "chance")
    decided = None
    n = waiting.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    while n:
        groups = -(-n // GROUP_ROWS)
        last = groups == 1

        def balance(group: pa.Table) -> pa.Table:
            return _balance(group, last)

        moved = waiting.withColumn("part", F.pmod("key", F.lit(groups))).groupBy("source", "part").applyInArrow(balance, UNITS)
        moved = stored(moved, "balanced")
        now = moved.where("chance in (0, 1)")
        decided = now if decided is None else decided.unionByName(now)
        waiting = moved.where("chance not in (0, 1)")
        n = 0 if last else waiting.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    extra = F.lit(0) if decided is None else F.coalesce("extra", F.lit(0))
    if decided is not None:
        rows = rows.join(decided.select("row", F.col("chance").cast("int").alias("extra")), "row", "left")
    rows = rows.withColumn("repeats", (F.col("whole") + extra).cast("int"))
    return rows.select("doc_id", "source", "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns."""
    keys = [F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none")]
    turn = lambda *more: F.row_number().over(Window.partitionBy("_id", "_source", "_none", "_size").orderBy(*more))
    chosen = mix_sources(docs).select(*keys, F.col("size").alias("_size"), "repeats").withColumn("_turn", turn("repeats"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *keys, F.size(text_words(F.col("text"))).cast("long").alias("_size")).withColumn("_turn", turn(F.lit(0)))
    both = rows.join(chosen.where("repeats > 0"), ["_id", "_source", "_none", "_size", "_turn"])
    return both.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
