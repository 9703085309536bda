"""From raw documents to packed training sequences.

Five stages, each working on all that the one before has kept: drop documents of low
quality, keep one of each group of near duplicates, replace personal data, repeat or drop
documents so that sources reach their target shares, and pack tokens into sequences. The
result of every stage is written to the shared checkpoint folder and read again, so a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ragtrace.llm.common import stored
from ragtrace.llm.mixing import mixed_documents
from ragtrace.llm.ngram_join import drop_near_duplicates
from ragtrace.llm.personal_data import redact
from ragtrace.llm.quality_classifier import keep_quality
from ragtrace.llm.queries import packed_documents


#: Texts are long, so tasks hand fewer rows to Python at once than Spark's default of 10,000.
ROWS_PER_BATCH = 2000


def _stage_of(step: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that runs with small Arrow batches, which the session keeps."""

    @wraps(step)
    def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
        return step(spark, docs, data_dir)

    return stage


@_stage_of
def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; labels come from the table ``labels``."""
    return keep_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


@_stage_of
def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@_stage_of
def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


@_stage_of
def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs)


@_stage_of
def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids with their place in sequences of 1024 tokens."""
    return packed_documents(docs)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("personal_data", personal_data), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
