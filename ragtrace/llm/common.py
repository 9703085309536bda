"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtrace.plans.workspace import new_run_dir

#: White space between words: space and U+0009 to U+000D, nothing else.
WORD_GAP = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then read a table that survives the loss of executors, instead of
    repeating the work that made it. Use it for narrow tables only.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_words(text: Column) -> Column:
    """The words of a text as an array; none for a missing or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")
