"""Small DataFrame helpers used by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.functions.columns import pct


def array_len(c: str | Column) -> Column:
    """Number of elements of an array, 0 for a NULL array."""
    arr = F.col(c) if isinstance(c, str) else c
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def count_matching(arr: str | Column, pred) -> Column:
    """Number of array elements satisfying ``pred``; 0 for a NULL array."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return array_len(F.filter(a, pred))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two tables on ``keys`` with NULL equal to NULL, keeping one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])


#: The most rows that ``join_few`` sends to every task.
FEW_ROWS = 300_000


def join_few(left: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """``join_on_keys`` for a right side that is usually small, such as keys sent again.

    The right side is worked out once and sent to every task, so the left rows, which may be
    wide, are not shuffled. If it is not small after all, both sides are, as in any join.
    """
    few = few.checkpoint(eager=True)
    return join_on_keys(left, F.broadcast(few) if few.count() <= FEW_ROWS else few, keys, how)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unpivot_struct(df: DataFrame, keep: Sequence[str], rows: Sequence[Column], alias: str = "r") -> DataFrame:
    """Turn one wide row into several rows: ``rows`` are struct columns with equal fields."""
    return df.select(*keep, F.explode(F.array(*rows)).alias(alias)).select(*keep, f"{alias}.*")


def add_share(df: DataFrame, count_col: str, within: Sequence[str], out_col: str = "share_pct") -> DataFrame:
    """Adds ``count / sum(count) over the group`` as a rounded percentage.

    Runs over an already aggregated table, whose size is bounded by the number of groups.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return df.withColumn(out_col, pct(F.col(count_col), F.sum(count_col).over(w)))
