"""Exact and approximate percentiles per group.

The exact percentile P of n values is the value at rank ceil(P * n) in ascending order
(no interpolation, so it is always one of the group's values).

``exact_percentiles`` finds those ranks without gathering a group into one task: a global
sort range-partitions the rows on (group, value), so a group holding a large share of
the data is spread over many sorted partitions. Per-partition block counts (a table of
at most partitions + groups rows) turn each row's position inside its partition into its
rank inside its group, and only the rows at the wanted ranks survive. Cost: one sampling
pass and one shuffle of the (group, value) projection.

``approx_percentiles`` uses Spark's mergeable quantile sketch, with partial aggregation
before the shuffle, for reports that accept a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_for(n: Column, numerator: int, denominator: int) -> Column:
    """ceil(numerator / denominator * n) in integer arithmetic, so 0.9 * 10 is exactly 9."""
    return F.floor((n * F.lit(numerator) + F.lit(denominator - 1)) / F.lit(denominator)).cast("long")


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str | Column,
    percentiles: Mapping[str, tuple[int, int]],
    count_col: str | None = None,
) -> DataFrame:
    """Exact percentiles of ``value`` per group.

    ``percentiles`` maps an output column name to a fraction ``(numerator, denominator)``,
    e.g. ``{"p50": (50, 100), "p999": (999, 1000)}``. NULL values are ignored; groups
    without any non-null value are absent from the result (join it back to the group
    table to get NULLs). ``count_col`` adds the number of non-null values.
    """
    group_cols = list(group_cols)
    v = F.col(value) if isinstance(value, str) else value
    g_alias = [f"_g{i}" for i in range(len(group_cols))]
    vals = df.select(*[F.col(c).alias(a) for c, a in zip(group_cols, g_alias)], v.alias("_v")).where(F.col("_v").isNotNull())

    # Global sort: range partitioning splits heavy groups across partitions. The sorted rows
    # are written once, so the positions below mean the same rows whenever they are read.
    positioned = vals.orderBy(*g_alias, "_v").checkpoint(eager=True)
    positioned = positioned.select(*g_alias, "_v", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_pos"))

    blocks = positioned.groupBy("_pid", *g_alias).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*g_alias)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *g_alias,
        "_first",
        "_cnt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(by_group).alias("_n"),
    )
    # One row per group and percentile: the position that holds the value.
    names = list(percentiles)
    ranks = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), _rank_for(F.col("_n"), *percentiles[k]).alias("rank")) for k in names]))
    within = F.col("_rank.rank") - F.col("_offset")
    wanted = blocks.select("_first", "_cnt", "_offset", "_n", ranks.alias("_rank")).where(within.between(F.lit(1), F.col("_cnt")))
    wanted = wanted.select((F.col("_first") + within - 1).alias("_pos"), "_n", F.col("_rank.name").alias("_name"))
    aggs = [F.max(F.when(F.col("_name") == k, F.col("_v"))).alias(k) for k in names]
    if count_col:
        aggs.append(F.max("_n").alias(count_col))
    out = positioned.join(wanted, "_pos").groupBy(*g_alias).agg(*aggs)
    return out.select(*[F.col(a).alias(c) for a, c in zip(g_alias, group_cols)], *names, *([count_col] if count_col else []))


def approx_percentiles(
    value: str | Column,
    fractions: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> list[Column]:
    """Aggregate columns with approximate percentiles of ``value``.

    The sketch returns values that occur in the group with a rank error of at most
    n / accuracy. All fractions come from one sketch.
    """
    v = F.col(value) if isinstance(value, str) else value
    arr = F.percentile_approx(v, list(fractions), accuracy)
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]
