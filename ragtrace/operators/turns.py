"""Turn-level analyses: latency, cost, volume, threads and trends.

All inputs are staged turns (the nested staging table) unless a docstring says
otherwise. Group keys keep NULL as a group of its own, as ``groupBy`` does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.functions.columns import (
    TOKEN_COLUMNS,
    execution_path,
    in_version_family,
    iso_weekday,
    ms_to_seconds,
    pct,
    turn_cost,
    utc_date,
    utc_hour,
)
from ragtrace.operators.common import add_share, count_matching, join_on_keys
from ragtrace.operators.facts import one_based_turn_index
from ragtrace.operators.quantiles import approx_percentiles, exact_percentiles


def latency_seconds(staging: DataFrame) -> DataFrame:
    """The four latency measures of every turn in seconds, with the turn key."""
    return staging.select(
        "run_id",
        "thread_id",
        one_based_turn_index(),
        "graph_version",
        ms_to_seconds("total_latency_ms").alias("total_latency_s"),
        ms_to_seconds("graph_latency_ms").alias("graph_latency_s"),
        ms_to_seconds("evaluation_latency_ms").alias("evaluation_latency_s"),
        ms_to_seconds("time_to_first_token_ms").alias("time_to_first_token_s"),
    )


def turn_costs(staging: DataFrame, prices: Mapping | None = None) -> DataFrame:
    """Dollar cost of every staged turn, with its key and start time."""
    return staging.select(
        "run_id",
        "thread_id",
        one_based_turn_index(),
        "graph_version",
        "timestamp_start",
        turn_cost(prices).alias("cost_per_query_total"),
    )


def version_prefix_filter(evals: DataFrame, prefix: str = "i1") -> DataFrame:
    """Evaluation fact rows of one version family, with evaluation date and execution path."""
    return evals.where(in_version_family("graph_version", prefix)).select(
        "run_id",
        "thread_id",
        "turn_index",
        "graph_version",
        "node_name",
        "evaluator_name",
        utc_date("timestamp").alias("evaluation_date"),
        execution_path("node_name").alias("execution_path"),
    )


def _success_counts(staging: DataFrame) -> tuple:
    """Per-row TRUE and non-null counts of ``overall_success`` over the evaluation elements."""
    n_true = count_matching("evaluations", lambda e: F.coalesce(e["overall_success"], F.lit(False)))
    n_judged = count_matching("evaluations", lambda e: e["overall_success"].isNotNull())
    return n_true, n_judged


def daily_trends(staging: DataFrame) -> DataFrame:
    """Day-over-day trend per version of median graph latency, success and token use.

    Each ``*_change`` is the value minus the version's value on its previous observed day.
    """
    t = staging.where(F.col("timestamp_start").isNotNull()).withColumn("day", utc_date("timestamp_start"))
    n_true, n_judged = _success_counts(t)
    keys = ["day", "graph_version"]
    base = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("turns"),
        F.sum(n_true).alias("_true"),
        F.sum(n_judged).alias("_judged"),
        F.sum("graph_total_prompt_tokens").alias("graph_prompt_tokens"),
        F.sum("graph_total_completion_tokens").alias("graph_completion_tokens"),
        F.sum("eval_total_prompt_tokens").alias("eval_prompt_tokens"),
        F.sum("eval_total_completion_tokens").alias("eval_completion_tokens"),
    )
    p50 = exact_percentiles(t, keys, ms_to_seconds("graph_latency_ms"), {"graph_latency_p50": (1, 2)})
    daily = join_on_keys(base, p50, keys).withColumn("overall_success_pct", pct("_true", "_judged"))
    w = Window.partitionBy("graph_version").orderBy("day")
    changes = {
        f"{c}_change": F.col(c) - F.lag(c).over(w)
        for c in (
            "graph_latency_p50",
            "overall_success_pct",
            "graph_prompt_tokens",
            "graph_completion_tokens",
            "eval_prompt_tokens",
            "eval_completion_tokens",
        )
    }
    return daily.withColumns(changes).select(
        "day",
        "graph_version",
        "turns",
        "graph_latency_p50",
        "overall_success_pct",
        "graph_prompt_tokens",
        "graph_completion_tokens",
        "eval_prompt_tokens",
        "eval_completion_tokens",
        *changes,
    )


def version_comparison(staging: DataFrame, baseline: str = "i1.0.0", prices: Mapping | None = None) -> DataFrame:
    """Per version: exact latency percentiles, average cost and success, and differences
    from a baseline version (NULL when the baseline is absent)."""
    n_true, n_judged = _success_counts(staging)
    base = staging.groupBy("graph_version").agg(
        F.count(F.lit(1)).alias("turns"),
        F.avg(turn_cost(prices)).alias("avg_cost"),
        F.sum(n_true).alias("_true"),
        F.sum(n_judged).alias("_judged"),
    )
    pcts = exact_percentiles(
        staging,
        ["graph_version"],
        ms_to_seconds("graph_latency_ms"),
        {"graph_latency_p50": (50, 100), "graph_latency_p90": (90, 100), "graph_latency_p99": (99, 100)},
    )
    per_version = join_on_keys(base, pcts, ["graph_version"]).withColumn("overall_success_pct", pct("_true", "_judged"))
    # One row per version: the whole table is tiny, so one window partition holds it.
    everything = Window.partitionBy()
    diffs = {}
    for src, out in (
        ("graph_latency_p50", "p50_diff"),
        ("graph_latency_p90", "p90_diff"),
        ("graph_latency_p99", "p99_diff"),
        ("avg_cost", "avg_cost_diff"),
        ("overall_success_pct", "overall_success_pct_diff"),
    ):
        base_value = F.max(F.when(F.col("graph_version") == F.lit(baseline), F.col(src))).over(everything)
        diffs[out] = F.col(src) - base_value
    return per_version.withColumns(diffs).select(
        "graph_version",
        "turns",
        "graph_latency_p50",
        "graph_latency_p90",
        "graph_latency_p99",
        "avg_cost",
        "overall_success_pct",
        *diffs,
    )


def evaluation_coverage(staging: DataFrame) -> DataFrame:
    """Per day and version of the turn fact: share of turns whose key has any evaluation
    row and any retrieved-document row in the child facts."""
    key = ["run_id", "thread_id", "turn_index"]
    per_key = staging.groupBy(*key).agg(
        F.max((F.size("evaluations") > 0) & F.col("evaluations").isNotNull()).alias("_has_eval"),
        F.max((F.size("retrieved_docs") > 0) & F.col("retrieved_docs").isNotNull()).alias("_has_docs"),
    )
    turns = staging.select(*key, "graph_version", utc_date("timestamp_start").alias("day"))
    flagged = join_on_keys(turns, per_key, key, "left")
    agg = flagged.groupBy("day", "graph_version").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count(F.when(F.col("_has_eval"), F.lit(1))).alias("evaluated_turns"),
        F.count(F.when(F.col("_has_docs"), F.lit(1))).alias("turns_with_documents"),
    )
    return agg.select(
        "day",
        "graph_version",
        "turns",
        "evaluated_turns",
        "turns_with_documents",
        pct("evaluated_turns", "turns").alias("evaluated_pct"),
        pct("turns_with_documents", "turns").alias("documented_pct"),
    )


def _element_token_sum(field: str):
    """Per row: sum of one token field over the evaluation elements, NULL if none is set."""
    return F.aggregate(
        F.filter(F.col("evaluations")[field], lambda x: x.isNotNull()),
        F.lit(None).cast("long"),
        lambda acc, x: F.coalesce(acc, F.lit(0).cast("long")) + x,
    )


def token_usage_daily(staging: DataFrame) -> DataFrame:
    """Daily token consumption per version from turn totals and from evaluation calls."""
    t = staging.withColumn("day", utc_date("timestamp_start"))
    return t.groupBy("day", "graph_version").agg(
        F.count(F.lit(1)).alias("turns"),
        F.sum("graph_total_prompt_tokens").alias("graph_prompt_tokens"),
        F.sum("graph_total_completion_tokens").alias("graph_completion_tokens"),
        F.sum("eval_total_prompt_tokens").alias("eval_prompt_tokens"),
        F.sum("eval_total_completion_tokens").alias("eval_completion_tokens"),
        F.sum(_element_token_sum("prompt_tokens")).alias("element_prompt_tokens"),
        F.sum(_element_token_sum("completion_tokens")).alias("element_completion_tokens"),
    )


def monthly_cost_rollup(staging: DataFrame, prices: Mapping | None = None) -> DataFrame:
    """Monthly spend per version, with month subtotals and a grand total (a ROLLUP)."""
    t = staging.where(F.col("timestamp_start").isNotNull()).select(
        F.trunc(utc_date("timestamp_start"), "month").alias("month"),
        "graph_version",
        turn_cost(prices).alias("_cost"),
    )
    rolled = t.rollup("month", "graph_version").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("turns"),
        F.count("_cost").alias("priced_turns"),
        F.sum("_cost").alias("total_cost"),
    )
    level = F.when(F.col("_level") == 0, F.lit("version")).when(F.col("_level") == 1, F.lit("month")).otherwise(F.lit("all"))
    return rolled.select(level.alias("level"), "month", "graph_version", "turns", "priced_turns", "total_cost")


_MEASURES = (
    ("total", "total_latency_ms"),
    ("graph", "graph_latency_ms"),
    ("ttft", "time_to_first_token_ms"),
    ("evaluation", "evaluation_latency_ms"),
)
_P3 = {"p50": (50, 100), "p90": (90, 100), "p99": (99, 100)}


def latency_percentiles_exact(staging: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 of the four latency measures per day and version, in seconds.

    The four measures are stacked into one (group, measure, value) column so a single
    distributed sort ranks all of them.
    """
    t = staging.select(utc_date("timestamp_start").alias("day"), "graph_version", *[c for _, c in _MEASURES])
    stacked = t.select(
        "day",
        "graph_version",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), ms_to_seconds(c).alias("value")) for m, c in _MEASURES])
        ).alias("m"),
    ).select("day", "graph_version", "m.measure", "m.value")
    pcts = exact_percentiles(stacked, ["day", "graph_version", "measure"], "value", _P3)
    wide = pcts.groupBy("day", "graph_version").agg(
        *[
            F.max(F.when(F.col("measure") == F.lit(m), F.col(p))).alias(f"{m}_{p}")
            for m, _ in _MEASURES
            for p in _P3
        ]
    )
    groups = t.select("day", "graph_version").distinct()
    return join_on_keys(groups, wide, ["day", "graph_version"]).select(
        "day", "graph_version", *[f"{m}_{p}" for m, _ in _MEASURES for p in _P3]
    )


def latency_percentiles_approx(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Graph-latency percentiles per version over all history from a mergeable sketch.

    Rank error is at most n / ``accuracy``; ``n`` is exact.
    """
    return staging.groupBy("graph_version").agg(
        F.count("graph_latency_ms").alias("n"),
        *approx_percentiles(ms_to_seconds("graph_latency_ms"), [0.5, 0.9, 0.99, 0.999], ["p50", "p90", "p99", "p999"], accuracy),
    )


def distinct_threads_approx(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily approximate distinct threads and runs per version (HyperLogLog++)."""
    t = staging.withColumn("day", utc_date("timestamp_start"))
    return t.groupBy("day", "graph_version").agg(
        F.count(F.lit(1)).alias("turns"),
        F.approx_count_distinct("thread_id", rsd).alias("approx_threads"),
        F.approx_count_distinct("run_id", rsd).alias("approx_runs"),
    )


def latency_bucket(ms: str = "graph_latency_ms"):
    """Doubling bucket of a latency: 0 below 1 ms, else b with 2^(b-1) <= value < 2^b."""
    v = F.col(ms)
    guess = (F.floor(F.log2(v)) + F.lit(1)).cast("int")
    # log2 can be off by one next to powers of two; correct against exact powers.
    fixed = (
        F.when(F.pow(F.lit(2.0), guess - F.lit(1)) > v, guess - F.lit(1))
        .when(F.pow(F.lit(2.0), guess) <= v, guess + F.lit(1))
        .otherwise(guess)
    )
    return F.when(v < F.lit(1.0), F.lit(0)).otherwise(fixed).cast("int")


def latency_histogram(staging: DataFrame) -> DataFrame:
    """Histogram of graph latency per version in doubling millisecond buckets."""
    t = staging.where(F.col("graph_latency_ms").isNotNull()).select("graph_version", latency_bucket().alias("bucket"))
    counts = t.groupBy("graph_version", "bucket").agg(F.count(F.lit(1)).alias("turns"))
    counts = counts.withColumn(
        "lower_ms", F.when(F.col("bucket") == 0, F.lit(None).cast("double")).otherwise(F.pow(F.lit(2.0), F.col("bucket") - 1))
    )
    return add_share(counts, "turns", ["graph_version"]).select("graph_version", "bucket", "lower_ms", "turns", "share_pct")


def thread_summary(staging: DataFrame, prices: Mapping | None = None) -> DataFrame:
    """One row per thread: turns, runs, time span, versions, tokens, cost and success."""
    t = staging.where(F.col("thread_id").isNotNull())
    n_true, n_judged = _success_counts(t)
    tokens = sum((F.coalesce(F.col(c), F.lit(0).cast("long")) for c in TOKEN_COLUMNS), F.lit(0).cast("long"))
    agg = t.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_distinct("run_id").alias("runs"),
        F.min("timestamp_start").alias("first_start"),
        F.max("timestamp_end").alias("last_end"),
        F.array_sort(F.collect_set("graph_version")).alias("versions"),
        F.sum(tokens).alias("total_tokens"),
        F.sum(turn_cost(prices)).alias("total_cost"),
        F.sum(n_true).alias("_true"),
        F.sum(n_judged).alias("_judged"),
    )
    return agg.select(
        "thread_id",
        "turns",
        "runs",
        "first_start",
        "last_end",
        "versions",
        "total_tokens",
        "total_cost",
        pct("_true", "_judged").alias("success_pct"),
    )


def top_cost_threads(staging: DataFrame, k: int = 100, prices: Mapping | None = None) -> DataFrame:
    """The ``k`` threads with the greatest total token cost (ties by thread id)."""
    per_thread = (
        staging.where(F.col("thread_id").isNotNull())
        .groupBy("thread_id")
        .agg(F.sum(turn_cost(prices)).alias("total_cost"), F.count(F.lit(1)).alias("turns"))
        .where(F.col("total_cost").isNotNull())
    )
    top = per_thread.orderBy(F.col("total_cost").desc(), F.col("thread_id").asc()).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    w = Window.orderBy(F.col("total_cost").desc(), F.col("thread_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "thread_id", "total_cost", "turns")


def slowest_turns_daily(staging: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest distinct turns of each day by total latency.

    ``row_number() <= k`` lets Spark keep a partial top-k per map task before the
    shuffle, so a busy day never ships all its turns to one task.
    """
    t = (
        staging.where(F.col("timestamp_start").isNotNull() & F.col("total_latency_ms").isNotNull())
        .select("run_id", "thread_id", "turn_index", "graph_version", "timestamp_start", "total_latency_ms")
        .dropDuplicates()
        .withColumn("day", utc_date("timestamp_start"))
    )
    w = Window.partitionBy("day").orderBy(
        F.col("total_latency_ms").desc(),
        F.col("run_id").asc_nulls_last(),
        F.col("thread_id").asc_nulls_last(),
        F.col("turn_index").asc_nulls_last(),
    )
    return (
        t.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "day",
            "rank",
            "run_id",
            "thread_id",
            one_based_turn_index(),
            "graph_version",
            "timestamp_start",
            "total_latency_ms",
        )
    )


def hourly_load_profile(staging: DataFrame, slow_ms: float = 30_000.0) -> DataFrame:
    """Turns, mean total latency and slow share per version, ISO weekday and UTC hour."""
    t = staging.where(F.col("timestamp_start").isNotNull()).select(
        "graph_version",
        iso_weekday(utc_date("timestamp_start")).alias("weekday"),
        utc_hour("timestamp_start").alias("hour"),
        "total_latency_ms",
    )
    agg = t.groupBy("graph_version", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("turns"),
        F.avg(ms_to_seconds("total_latency_ms")).alias("avg_total_latency_s"),
        F.count(F.when(F.col("total_latency_ms") > F.lit(slow_ms), F.lit(1))).alias("_slow"),
        F.count("total_latency_ms").alias("_timed"),
    )
    return agg.select("graph_version", "weekday", "hour", "turns", "avg_total_latency_s", pct("_slow", "_timed").alias("slow_pct"))


def latency_anomaly_days(
    staging: DataFrame, lookback_days: int = 7, min_days: int = 3, factor: float = 1.5
) -> DataFrame:
    """Days whose exact p90 graph latency exceeds ``factor`` times the median p90 of the
    version's previous ``lookback_days`` calendar days (needs ``min_days`` of them)."""
    t = staging.where(F.col("timestamp_start").isNotNull() & F.col("graph_version").isNotNull()).select(
        "graph_version", utc_date("timestamp_start").alias("day"), ms_to_seconds("graph_latency_ms").alias("v")
    )
    daily = exact_percentiles(t, ["graph_version", "day"], "v", {"p90": (9, 10)})
    # One row per version and day: the window runs over a calendar-sized table.
    w = Window.partitionBy("graph_version").orderBy(F.unix_date("day")).rangeBetween(-lookback_days, -1)
    prior = daily.withColumn("_prior", F.array_sort(F.collect_list("p90").over(w)))
    k = F.size("_prior")
    median = F.try_element_at(F.col("_prior"), F.floor((k + F.lit(1)) / F.lit(2)).cast("int"))
    scored = prior.select(
        "graph_version",
        "day",
        "p90",
        F.when(k >= min_days, median).alias("baseline"),
        k.cast("int").alias("days_in_baseline"),
    )
    return (
        scored.where(F.col("baseline").isNotNull() & (F.col("p90") > F.lit(factor) * F.col("baseline")))
        .withColumn("ratio", F.col("p90") / F.col("baseline"))
        .select("graph_version", "day", "p90", "baseline", "days_in_baseline", "ratio")
    )


def thread_sessions(staging: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Split each thread into sessions separated by more than ``gap_minutes`` of silence
    between consecutive turn starts.

    Sessions are found in two levels so that no thread has to fit in one task: first
    within each (thread, time bucket of ``bucket_minutes``) with a window, then pieces
    that continue across a bucket edge are linked through a small table holding each
    bucket's first and last piece (two rows per thread and bucket), and the pieces are
    aggregated together. A busy thread is thus spread over one task per hour.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    bucket_us = bucket_minutes * 60 * 1_000_000
    t = (
        staging.where(F.col("thread_id").isNotNull() & F.col("timestamp_start").isNotNull())
        .select("thread_id", "run_id", "turn_index", "timestamp_start")
        .dropDuplicates()
        .withColumn("_us", F.unix_micros("timestamp_start"))
        .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_us)))
    )
    # Level 1: sessions inside one thread and time bucket.
    w = Window.partitionBy("thread_id", "_bucket").orderBy("_us")
    gap = F.col("_us") - F.lag("_us").over(w)
    t = t.withColumn("_new", F.when(gap.isNull() | (gap > F.lit(gap_us)), F.lit(1)).otherwise(F.lit(0)))
    t = t.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = t.groupBy("thread_id", "_bucket", "_local").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))

    # Level 2: only a bucket's first piece can continue the previous bucket's last piece.
    bucket_w = Window.partitionBy("thread_id", "_bucket")
    bounds = pieces.withColumn("_n_local", F.max("_local").over(bucket_w)).where(
        (F.col("_local") == 1) | (F.col("_local") == F.col("_n_local"))
    )
    thread_w = Window.partitionBy("thread_id").orderBy("_first")
    linked = (F.col("_first") - F.lag("_last").over(thread_w)) <= F.lit(gap_us)
    bounds = bounds.withColumn("_starts", F.when(linked & (F.col("_local") == 1), F.lit(None)).otherwise(F.col("_first")))
    bounds = bounds.withColumn(
        "_session_us", F.last("_starts", ignorenulls=True).over(thread_w.rowsBetween(Window.unboundedPreceding, 0))
    ).select("thread_id", "_bucket", "_local", "_session_us")

    keyed = t.join(bounds, ["thread_id", "_bucket", "_local"], "left").withColumn(
        "_session_us", F.coalesce("_session_us", F.min("_us").over(Window.partitionBy("thread_id", "_bucket", "_local")))
    )
    agg = keyed.groupBy("thread_id", "_session_us").agg(
        F.min("timestamp_start").alias("session_start"),
        F.max("timestamp_start").alias("session_end"),
        F.count(F.lit(1)).alias("turns"),
        F.count_distinct("run_id").alias("runs"),
    )
    return agg.select(
        "thread_id",
        "session_start",
        "session_end",
        "turns",
        "runs",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)).alias("duration_s"),
    )


def conversation_depth(staging: DataFrame) -> DataFrame:
    """How many (run, thread) conversations reach each number of distinct turns."""
    t = staging.where(F.col("run_id").isNotNull() & F.col("thread_id").isNotNull() & F.col("turn_index").isNotNull())
    depth = t.select("run_id", "thread_id", "turn_index").distinct().groupBy("run_id", "thread_id").agg(
        F.count(F.lit(1)).alias("depth")
    )
    dist = depth.groupBy("depth").agg(F.count(F.lit(1)).alias("conversations"))
    return add_share(dist, "conversations", []).select("depth", "conversations", "share_pct")


def turn_index_gaps(staging: DataFrame) -> DataFrame:
    """Conversations whose staged turn numbers skip values between 0 and their maximum."""
    t = staging.where(F.col("run_id").isNotNull() & F.col("thread_id").isNotNull() & F.col("turn_index").isNotNull())
    agg = t.groupBy("run_id", "thread_id").agg(
        (F.max("turn_index") + F.lit(1)).alias("max_turn_index"),
        F.count_distinct("turn_index").alias("turns_present"),
    )
    return agg.withColumn("missing_count", F.col("max_turn_index") - F.col("turns_present")).where(F.col("missing_count") > 0)


def version_rollout_share(staging: DataFrame) -> DataFrame:
    """Daily share of turns served by each graph version."""
    t = staging.where(F.col("timestamp_start").isNotNull()).withColumn("day", utc_date("timestamp_start"))
    counts = t.groupBy("day", "graph_version").agg(F.count(F.lit(1)).alias("turns"))
    return add_share(counts, "turns", ["day"]).select("day", "graph_version", "turns", "share_pct")


def latency_token_regression(staging: DataFrame, min_rows: int = 3, singular_tol: float = 1e-10) -> DataFrame:
    """Least-squares fit per version of graph latency on prompt and completion tokens.

    Solved from sufficient statistics (sums and cross-products) gathered in one
    aggregation, so it is exact, distributed and needs no model library.
    """
    t = staging.where(
        F.col("graph_version").isNotNull()
        & (F.col("graph_latency_ms") >= 0)
        & F.col("graph_total_prompt_tokens").isNotNull()
        & F.col("graph_total_completion_tokens").isNotNull()
    ).select(
        "graph_version",
        F.col("graph_latency_ms").alias("y"),
        F.col("graph_total_prompt_tokens").cast("double").alias("a"),
        F.col("graph_total_completion_tokens").cast("double").alias("b"),
    )
    s = t.groupBy("graph_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("a").alias("ma"),
        F.avg("b").alias("mb"),
        F.avg("y").alias("my"),
        F.sum(F.col("a") * F.col("a")).alias("saa"),
        F.sum(F.col("b") * F.col("b")).alias("sbb"),
        F.sum(F.col("a") * F.col("b")).alias("sab"),
        F.sum(F.col("a") * F.col("y")).alias("say"),
        F.sum(F.col("b") * F.col("y")).alias("sby"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    n = F.col("n")
    caa = F.col("saa") - n * F.col("ma") * F.col("ma")
    cbb = F.col("sbb") - n * F.col("mb") * F.col("mb")
    cab = F.col("sab") - n * F.col("ma") * F.col("mb")
    cay = F.col("say") - n * F.col("ma") * F.col("my")
    cby = F.col("sby") - n * F.col("mb") * F.col("my")
    cyy = F.col("syy") - n * F.col("my") * F.col("my")
    s = s.select("graph_version", "n", "ma", "mb", "my", caa.alias("caa"), cbb.alias("cbb"), cab.alias("cab"),
                 cay.alias("cay"), cby.alias("cby"), cyy.alias("cyy"))
    det = F.col("caa") * F.col("cbb") - F.col("cab") * F.col("cab")
    ok = (F.col("n") >= min_rows) & (det > F.lit(singular_tol) * F.col("caa") * F.col("cbb")) & (det > 0)
    coef_a = (F.col("cay") * F.col("cbb") - F.col("cby") * F.col("cab")) / det
    coef_b = (F.col("cby") * F.col("caa") - F.col("cay") * F.col("cab")) / det
    fitted = s.select(
        "graph_version",
        "n",
        F.when(ok, coef_a).alias("coef_prompt"),
        F.when(ok, coef_b).alias("coef_completion"),
        "ma",
        "mb",
        "my",
        "cay",
        "cby",
        "cyy",
    )
    intercept = F.col("my") - F.col("coef_prompt") * F.col("ma") - F.col("coef_completion") * F.col("mb")
    sse = F.col("cyy") - F.col("coef_prompt") * F.col("cay") - F.col("coef_completion") * F.col("cby")
    r2 = F.lit(1.0) - F.try_divide(sse, F.col("cyy"))
    return fitted.select(
        "graph_version",
        "n",
        intercept.alias("intercept"),
        "coef_prompt",
        "coef_completion",
        F.when(F.col("coef_prompt").isNotNull(), r2).alias("r2"),
    )
