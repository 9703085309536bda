"""Staging retention: keep the last few load dates of a load-date-partitioned staging table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtrace.functions.columns import utc_date
from ragtrace.sources.tables import drop_partitions, read_table

LOAD_DATE = "load_date"


def with_load_date(staging: DataFrame) -> DataFrame:
    """Staged rows with the UTC date of their load, the staging partition column."""
    return staging.withColumn(LOAD_DATE, utc_date("loaded_at"))


def write_staging(staging: DataFrame, path: str, mode: str = "append") -> None:
    """Write staged rows partitioned by load date."""
    with_load_date(staging).write.mode(mode).partitionBy(LOAD_DATE).parquet(path)


def expire_staging(spark: SparkSession, staging_path: str, days: int = 3) -> DataFrame:
    """Drop the load-date partitions older than ``days`` dates counted back from the
    latest load (that date included) and return the rows that remain.

    Only partition names are listed; expired partitions are emptied with Spark SQL, so
    no row of a kept partition is read or rewritten.
    """
    staged = read_table(spark, staging_path)
    # One row per load date: the partition list is calendar-sized.
    dates = [r[0] for r in staged.select(LOAD_DATE).distinct().collect()]
    as_of = staged.agg(utc_date(F.max("loaded_at"))).first()[0]
    if as_of is None:
        return staged.drop(LOAD_DATE)
    keep_from = as_of - datetime.timedelta(days=days - 1)
    expired = [d for d in dates if d is not None and d < keep_from]
    drop_partitions(spark, staging_path, staged, LOAD_DATE, [d.isoformat() for d in expired])
    return read_table(spark, staging_path).drop(LOAD_DATE)
