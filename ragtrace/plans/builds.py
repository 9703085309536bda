"""Full builds of the facts and marts, and the full refresh that runs them in order.

Each job reads the staging table from a data folder, writes its table into a fresh run
folder under the shared checkpoint directory, and returns the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtrace.functions.columns import utc_date
from ragtrace.operators import facts, marts
from ragtrace.operators.common import union_all
from ragtrace.plans.workspace import new_run_dir
from ragtrace.sources.tables import read_fact, read_mart, read_staging, table_path, write_fact, write_mart

STAGING_TABLE = "turn_log"

FACT_TABLES = ("conversation_turns", "node_evals", "retrieved_docs")
MART_TABLES = ("conversation_performance_daily", "costs_per_query", "evaluation_success_daily")

# Mart name -> (date column, clustering columns, output columns)
MART_LAYOUT = {
    "conversation_performance_daily": ("conversation_date", ("graph_version",), marts.PERFORMANCE_COLUMNS),
    "costs_per_query": ("date", ("graph_version",), marts.COSTS_COLUMNS),
    "evaluation_success_daily": ("evaluation_date", ("graph_version", "execution_path"), marts.SUCCESS_COLUMNS),
}
FACT_COLUMNS = {
    "conversation_turns": facts.TURN_COLUMNS,
    "node_evals": facts.NODE_EVAL_COLUMNS,
    "retrieved_docs": facts.RETRIEVED_DOC_COLUMNS,
}

def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, table_path(data_dir, STAGING_TABLE))


def fact_from_staging(name: str, staged: DataFrame) -> DataFrame:
    return {"conversation_turns": facts.conversation_turns, "node_evals": facts.node_evals, "retrieved_docs": facts.retrieved_docs}[
        name
    ](staged)


def mart_from_facts(name: str, turns: DataFrame, evals: DataFrame) -> DataFrame:
    if name == "conversation_performance_daily":
        return marts.performance_daily(turns)
    if name == "costs_per_query":
        return marts.costs_daily(turns)
    return marts.eval_success_daily(evals)


def write_and_read_fact(spark: SparkSession, df: DataFrame, path: str, name: str) -> DataFrame:
    write_fact(df, path)
    return read_fact(spark, path, FACT_COLUMNS[name])


def write_and_read_mart(spark: SparkSession, df: DataFrame, path: str, name: str) -> DataFrame:
    date_col, cluster_by, columns = MART_LAYOUT[name]
    write_mart(df, path, date_col, cluster_by)
    return read_mart(spark, path, columns)


def _build_fact(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = new_run_dir(spark, f"build_{name}")
    return write_and_read_fact(spark, fact_from_staging(name, staging(spark, data_dir)), f"{root}/{name}", name)


def _build_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    staged = staging(spark, data_dir)
    df = mart_from_facts(name, facts.conversation_turns(staged), facts.node_evals(staged))
    root = new_run_dir(spark, f"build_{name}")
    return write_and_read_mart(spark, df, f"{root}/{name}", name)


def build_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the turn fact, written partitioned by the UTC day of the turn's start."""
    return _build_fact(spark, data_dir, "conversation_turns")


def build_node_evals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the evaluation fact: one row per evaluation element of every staged turn."""
    return _build_fact(spark, data_dir, "node_evals")


def build_retrieved_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the retrieval fact: one row per retrieved passage, metadata flattened."""
    return _build_fact(spark, data_dir, "retrieved_docs")


def build_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily performance mart: volume, distinct threads, latency percentiles, slow counts."""
    return _build_mart(spark, data_dir, "conversation_performance_daily")


def build_costs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost mart: average, total and count of priced turns per day and version."""
    return _build_mart(spark, data_dir, "costs_per_query")


def build_eval_success_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily success mart: pass counts and percentages of seven flags."""
    return _build_mart(spark, data_dir, "evaluation_success_daily")


def table_sizes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows held, latest turn start (staging and facts) or latest group date (marts)."""
    parts = []
    for name, df in tables.items():
        if name not in MART_TABLES:
            parts.append(
                df.agg(
                    F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.max("timestamp_start").alias("high_water"),
                    F.lit(None).cast("date").alias("latest_date"),
                )
            )
        else:
            date_col = MART_LAYOUT[name][0]
            parts.append(
                df.agg(
                    F.lit(name).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.lit(None).cast("timestamp").alias("high_water"),
                    F.max(date_col).alias("latest_date"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Column of each mart that counts the rows its groups stand for.
COVERED = {"conversation_performance_daily": "total_conversations", "costs_per_query": "query_count", "evaluation_success_daily": "total_evaluations"}


def daily_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and day (NULL is a day), and how many fact rows they cover.

    The day is the UTC date of a turn's start, or a mart's group date.
    """
    parts = []
    for name, df in tables.items():
        day = F.col(MART_LAYOUT[name][0]) if name in MART_LAYOUT else utc_date("timestamp_start")
        covered = F.sum(COVERED[name]) if name in COVERED else F.count("*")
        counts = df.groupBy(day.alias("day")).agg(F.count("*").alias("row_count"), covered.alias("covered"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "day", "row_count", "covered"))
    return union_all(parts)


def refresh_all(spark: SparkSession, staged: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build the three facts from staging, then the three marts from the facts just written.

    Re-running replaces every table, so it gives the same tables each time.
    """
    tables: dict[str, DataFrame] = {}
    for name in FACT_TABLES:
        tables[name] = write_and_read_fact(spark, fact_from_staging(name, staged), f"{root}/{name}", name)
    for name in MART_TABLES:
        df = mart_from_facts(name, tables["conversation_turns"], tables["node_evals"])
        tables[name] = write_and_read_mart(spark, df, f"{root}/{name}", name)
    return tables


def refresh_all_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """First or full run: all six tables from staging, in dependency order, with their sizes."""
    root = new_run_dir(spark, "refresh_all_full")
    tables = refresh_all(spark, staging(spark, data_dir), root)
    return table_sizes(spark, tables)
