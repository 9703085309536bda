"""Streaming monitors over staging loads as they arrive.

The staging stream is a folder receiving one Parquet file per load; ``staging_stream``
reads it with the declared staging schema, one load per micro-batch by default.

* ``start_cost_totals`` keeps running cost totals per day and version in Spark's state
  store (no watermark: nothing is dropped, and the state holds one row per group).
* ``start_late_turn_alerts`` is stateless; the file sink's log makes each alert
  appear exactly once, also across restarts.
* ``start_hourly_latency`` keeps hourly windows with a six-hour event-time watermark,
  emits each window once when the watermark closes it, and also counts the rows that the
  watermark drops, which Spark's built-in late-row filter does not report per window.
* ``start_success_alarms`` compares the answers of every load with all earlier ones.

The last two write one small table per micro-batch, which holds both its results and what
the next one needs: open windows, or one total per version. So a micro-batch never reads
more than its predecessor's table, a re-run one replaces its own, and a restart goes on
from the last committed one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ragtrace.functions.columns import hours_between, ms_to_seconds, turn_cost, utc_date
from ragtrace.operators.answers import ANSWER_NODES
from ragtrace.operators.facts import one_based_turn_index
from ragtrace.sources.schema import STAGING
from ragtrace.sources.tables import exists, read_table


def staging_stream(spark: SparkSession, folder: str, loads_per_batch: int = 1) -> DataFrame:
    """Staged rows arriving as Parquet files in ``folder`` (one file per load)."""
    return spark.readStream.schema(STAGING).option("maxFilesPerTrigger", loads_per_batch).parquet(folder)


def _start(df: DataFrame, checkpoint: str, available_now: bool, **kw) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for k, v in kw.items():
        writer = getattr(writer, k)(*v) if isinstance(v, tuple) else getattr(writer, k)(v)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Running cost totals


def cost_totals(stream: DataFrame, prices: Mapping | None = None) -> DataFrame:
    """Running totals per day and version: turns, priced turns and total cost."""
    t = stream.select(utc_date("timestamp_start").alias("date"), "graph_version", turn_cost(prices).alias("_cost"))
    return t.groupBy("date", "graph_version").agg(
        F.count(F.lit(1)).alias("query_count"),
        F.count("_cost").alias("priced_count"),
        F.sum("_cost").alias("total_cost"),
    )


def start_cost_totals(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the totals table at ``out_path`` current after every micro-batch.

    Complete output mode rewrites the whole (small, one row per group) totals table, so
    a re-run micro-batch leaves the same table. Tasks add up their own rows first, so one
    state partition takes what is left: a row per task, day and version. With the session's
    number of partitions, each micro-batch would open and save that many nearly empty states.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    conf = stream.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", 1)  # a query keeps the value that it starts with
    try:
        return _start(cost_totals(stream), checkpoint, available_now, outputMode="complete", foreachBatch=write)
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)


# Late turn alerts


def late_turn_alerts(stream: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Turns that reached staging more than ``max_delay_hours`` after they started."""
    delay = hours_between("loaded_at", "timestamp_start")
    return stream.where(F.col("timestamp_start").isNotNull() & (delay > F.lit(max_delay_hours))).select(
        "run_id",
        "thread_id",
        one_based_turn_index(),
        "graph_version",
        "timestamp_start",
        "loaded_at",
        "source_file",
        delay.alias("delay_hours"),
    )


def start_late_turn_alerts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(late_turn_alerts(stream), checkpoint, available_now, format="parquet", outputMode="append", option=("path", out_path))


def _batch_table(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What a micro-batch has written; no rows before the first one."""
    path = f"{root}/batch={batch_id}"
    return spark.read.schema(schema).parquet(path) if batch_id >= 0 and exists(spark, path) else spark.createDataFrame([], schema)


def _start_batches(stream: DataFrame, step, root: str, checkpoint: str, schema: str, available_now: bool) -> StreamingQuery:
    """Write ``step(batch, table of the micro-batch before)`` for every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        before = _batch_table(batch.sparkSession, root, batch_id - 1, schema)
        step(batch, before).select(*before.columns).coalesce(1).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return _start(stream, checkpoint, available_now, foreachBatch=write)


# Hourly latency with a watermark

HOURLY = (
    "window_start timestamp, window_end timestamp, graph_version string, turns long, graph_sum_s double, graph_n long, "
    "max_total_latency_s double, latest_start timestamp, loaded_at timestamp, status string"
)


def hourly_latency_batch(batch: DataFrame, before: DataFrame, delay_hours: int = 6) -> DataFrame:
    """Hourly windows after one micro-batch: still ``open``, just ``closed``, or ``dropped``.

    The watermark is the latest start seen so far minus ``delay_hours``. Rows whose hour
    ended at or before the watermark of earlier micro-batches are ``dropped`` and only
    counted. The hour of the latest start is always open, so the open windows of ``before``
    hold the earlier watermark. ``loaded_at`` of a closed window is the load that closed it.
    """
    fresh = (
        batch.where("timestamp_start is not null")
        .groupBy(F.window("timestamp_start", "1 hour").alias("w"), "graph_version")
        .agg(
            F.count(F.lit(1)).alias("turns"),
            F.sum(ms_to_seconds("graph_latency_ms")).alias("graph_sum_s"),
            F.count("graph_latency_ms").alias("graph_n"),
            F.max(ms_to_seconds("total_latency_ms")).alias("max_total_latency_s"),
            F.max("timestamp_start").alias("latest_start"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*", F.lit("new").alias("status"))
        .drop("w")
    )
    # One row per open hour and version, so a single window partition holds them all.
    rows, everything = before.where("status = 'open'").unionByName(fresh), Window.partitionBy()
    delay = F.expr(f"INTERVAL {delay_hours} HOURS")
    marked = rows.select(
        "*",
        (F.max(F.when(F.col("status") == "open", F.col("latest_start"))).over(everything) - delay).alias("_earlier"),
        (F.max("latest_start").over(everything) - delay).alias("_now"),
        F.max("loaded_at").over(everything).alias("_load"),
    )
    status = F.when(F.col("window_end") <= F.col("_earlier"), "dropped").when(F.col("window_end") <= F.col("_now"), "closed").otherwise("open")
    return marked.groupBy("window_start", "window_end", "graph_version", status.alias("status")).agg(
        F.sum("turns").alias("turns"),
        F.sum("graph_sum_s").alias("graph_sum_s"),
        F.sum("graph_n").alias("graph_n"),
        F.max("max_total_latency_s").alias("max_total_latency_s"),
        F.max("latest_start").alias("latest_start"),
        F.max("_load").alias("loaded_at"),
    )


def start_hourly_latency(stream: DataFrame, root: str, checkpoint: str, delay_hours: int = 6, available_now: bool = True) -> StreamingQuery:
    """Start the hourly monitor; its windows are written under ``root``."""
    return _start_batches(stream, lambda batch, before: hourly_latency_batch(batch, before, delay_hours), root, checkpoint, HOURLY, available_now)


def closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Windows that the watermark has closed, each once, with the load that closed it."""
    return read_table(spark, root, merge_schema=False).where("status = 'closed'").select(
        "window_start",
        "window_end",
        "graph_version",
        "turns",
        F.try_divide("graph_sum_s", "graph_n").alias("avg_graph_latency_s"),
        "max_total_latency_s",
        F.col("loaded_at").alias("closed_by"),
    )


def hourly_latency(spark: SparkSession, root: str) -> DataFrame:
    """Every window and version seen so far, open ones and dropped rows included."""
    windows = read_table(spark, root, merge_schema=False)
    last = windows.agg(F.max("batch")).first()[0]
    counted = lambda c: F.when(F.col("status") != "dropped", F.col(c))
    return (
        windows.where((F.col("status") != "open") | (F.col("batch") == F.lit(last)))
        .groupBy("window_start", "window_end", "graph_version")
        .agg(
            F.coalesce(F.sum(counted("turns")), F.lit(0)).alias("turns"),
            F.try_divide(F.sum(counted("graph_sum_s")), F.sum(counted("graph_n"))).alias("avg_graph_latency_s"),
            F.max(counted("max_total_latency_s")).alias("max_total_latency_s"),
            F.coalesce(F.sum(F.when(F.col("status") == "dropped", F.col("turns"))), F.lit(0)).alias("dropped_rows"),
        )
    )


# Success alarms

SUCCESS = "loaded_at timestamp, graph_version string, judged long, passed long, earlier_judged long, earlier_passed long"


def success_batch(batch: DataFrame, before: DataFrame) -> DataFrame:
    """Judged and passed answers per load and version, beside those of all earlier loads.

    A row without ``loaded_at`` carries a version's earlier total on to the next micro-batch.
    """
    answers = batch.select("loaded_at", "graph_version", F.explode("evaluations").alias("e")).where(
        F.col("e.node_name").isin(*ANSWER_NODES) & F.col("e.overall_success").isNotNull()
    )
    counts = answers.groupBy("loaded_at", "graph_version").agg(F.count(F.lit(1)).alias("judged"), F.count_if("e.overall_success").alias("passed"))
    totals = before.groupBy("graph_version").agg(F.sum("judged").alias("judged"), F.sum("passed").alias("passed"))
    rows = counts.unionByName(totals.withColumn("loaded_at", F.lit(None).cast("timestamp")))
    earlier = Window.partitionBy("graph_version").orderBy(F.asc_nulls_first("loaded_at")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in ("judged", "passed")])


def start_success_alarms(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start counting answers; ``success_alarms`` reads what is written under ``root``."""
    return _start_batches(stream, success_batch, root, checkpoint, SUCCESS, available_now)


def success_alarms(spark: SparkSession, root: str, min_judged: int = 20, z_limit: float = 2.58) -> DataFrame:
    """One row per load and version, with an alarm where answers pass clearly less often than before.

    The alarm is a two-proportion z test against all earlier loads of the version. It stays
    off below ``min_judged`` answers, without earlier ones, and where all passed or all failed.
    """
    n, m, passed, earlier = (F.col(c).cast("double") for c in ("judged", "earlier_judged", "passed", "earlier_passed"))
    both = (passed + earlier) / (n + m)
    z = F.try_divide(F.try_divide(earlier, m) - passed / n, F.sqrt(both * (1 - both) * (1 / n + F.try_divide(F.lit(1.0), m))))
    return read_table(spark, root, merge_schema=False).where("loaded_at is not null").select(
        "loaded_at",
        "graph_version",
        "judged",
        (100 * passed / n).alias("success_pct"),
        "earlier_judged",
        F.try_divide(100 * earlier, m).alias("earlier_success_pct"),
        F.coalesce((n >= min_judged) & (z > z_limit), F.lit(False)).alias("alarm"),
    )
