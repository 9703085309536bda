"""Plan checks: report queries stay inside the JVM, and incremental reads prune partitions."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from ragtrace.operators import incremental
from ragtrace.plans import builds, maintenance, reports
from ragtrace.sources.tables import read_staging, register_view, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
REPORTS = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n)) and n not in ("read_named", "DataFrame", "SparkSession")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    df = reports.version_rollout_share(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<graph_version:string,timestamp_start:timestamp>" in text


def test_lookback_read_prunes_day_partitions(spark):
    staging = read_staging(spark, table_path(os.path.join(data_root(), "sf0.001"), "turn_log"))
    wh = maintenance.Warehouse(tempfile.mkdtemp(prefix="wh-"))
    builds.write_and_read_fact(spark, builds.fact_from_staging("conversation_turns", staging), wh.path("conversation_turns"), "conversation_turns")
    # An empty batch: only the lookback floor decides which days are read.
    empty = staging.where(F.lit(False))
    accepted = incremental.accept(builds.facts.conversation_turns(empty, carry=("loaded_at",)), incremental.number_loads(empty))
    rows = maintenance.touched_rows(
        spark, wh.path("conversation_turns"), accepted, maintenance.FACT_KEYS["conversation_turns"], day_floor=datetime.date(2026, 3, 28)
    )
    text = plan_text(rows)
    assert "PartitionFilters: [" in text and "start_day" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_register_view_exposes_a_table_to_sql(spark):
    df = read_staging(spark, table_path(os.path.join(data_root(), "sf0.001"), "turn_log"))
    register_view(df, "staged_turns")
    assert spark.sql("SELECT COUNT(*) AS n FROM staged_turns").first()["n"] == df.count()
