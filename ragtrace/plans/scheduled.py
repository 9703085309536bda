"""The six-hourly run: landing files into staging, then staging into the six tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ragtrace.plans.maintenance import STAGED, Warehouse, refresh_incremental
from ragtrace.sources.tables import read_table
from ragtrace.streaming.ingest import start_landing_ingest


def scheduled_run(spark: SparkSession, landing_glob: str, wh: Warehouse, loaded_at: datetime.datetime, archive_dir: str | None = None, names_relative_to: str | None = None) -> dict[str, DataFrame]:
    """Load all files that have landed since the last run as one load, then update every table.

    Valid lines are appended to the warehouse's staging table ``daily_load`` with the run's
    time as ``loaded_at``; invalid ones go to ``quarantine`` with file name and line number.
    The file source remembers which files it has read and moves them to ``archive_dir`` when
    the next run starts. The three facts and three marts then take every load they have not
    seen. So a run can stop at any point: the next one reads files that were not loaded and
    applies loads that were not applied, each once.

    Returns staging and the six tables. Without any landed file so far there are none.
    """
    load = start_landing_ingest(
        spark,
        landing_glob,
        wh.path(STAGED),
        wh.path("quarantine"),
        wh.path("_landing_checkpoint"),
        archive_dir=archive_dir,
        names_relative_to=names_relative_to,
        loaded_at=loaded_at,
    )
    load.awaitTermination()
    if not wh.has(spark, STAGED):
        return {}
    staging = read_table(spark, wh.path(STAGED))
    return {STAGED: staging} | refresh_incremental(spark, staging, wh)
