"""Analyses over evaluation elements: capability funnel, flag rates, agreement, delay."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.functions.columns import (
    DEFAULT_PRICES,
    EVAL_FLAGS,
    count_true,
    pct,
    seconds_between,
    true_pct,
    utc_date,
    week_start,
)
from ragtrace.operators.common import add_share, join_on_keys, unpivot_struct
from ragtrace.operators.marts import success_rows
from ragtrace.operators.quantiles import exact_percentiles

# Capability funnel: stage number, name and the flags judged at that stage.
FUNNEL_STAGES: tuple[tuple[int, str, tuple[str, ...]], ...] = (
    (1, "Base functionality", ("overall_success",)),
    (2, "Behavioral compliance", ("persona_adherence", "follows_rules", "format_valid")),
    (3, "Content quality", ("faithfulness", "answer_relevance", "context_relevance")),
    (4, "Advanced capabilities", ("handles_irrelevance", "includes_key_info")),
)


def evaluation_elements(staging: DataFrame, *turn_cols: str) -> DataFrame:
    """Every evaluation element of every staged turn as a row, with chosen turn columns."""
    return staging.select(*turn_cols, F.explode("evaluations").alias("e")).select(*turn_cols, "e.*")


def capability_funnel(staging: DataFrame) -> DataFrame:
    """Per version and stage: evaluations that entered, were assessed at, and passed each
    of four cumulative capability stages.

    Stage 1 passes on TRUE overall success; a later stage is entered by elements that
    passed the one before and passed when none of its flags is FALSE.
    """
    e = evaluation_elements(staging, "graph_version")
    aggs = []
    entered = F.lit(True)
    for stage, _, flags in FUNNEL_STAGES:
        if stage == 1:
            passed = F.coalesce(F.col(flags[0]), F.lit(False))
        else:
            none_false = F.lit(True)
            for f in flags:
                none_false = none_false & F.coalesce(F.col(f), F.lit(True))
            passed = entered & none_false
        any_set = F.lit(False)
        for f in flags:
            any_set = any_set | F.col(f).isNotNull()
        aggs += [
            F.count(F.when(entered, F.lit(1))).alias(f"entered_{stage}"),
            F.count(F.when(entered & any_set, F.lit(1))).alias(f"assessed_{stage}"),
            F.count(F.when(passed, F.lit(1))).alias(f"passed_{stage}"),
        ]
        entered = passed
    wide = e.groupBy("graph_version").agg(*aggs)
    rows = [
        F.struct(
            F.lit(stage).cast("int").alias("stage"),
            F.lit(name).alias("stage_name"),
            F.col(f"entered_{stage}").alias("entered"),
            F.col(f"assessed_{stage}").alias("assessed"),
            F.col(f"passed_{stage}").alias("passed"),
            pct(F.col(f"passed_{stage}"), F.col("entered_1")).alias("cumulative_pass_pct"),
        )
        for stage, name, _ in FUNNEL_STAGES
    ]
    return unpivot_struct(wide, ["graph_version"], rows)


def classification_breakdown(evals: DataFrame) -> DataFrame:
    """Counts and shares of each classification per version and node (evaluation fact)."""
    counts = evals.groupBy("graph_version", "node_name", "classification").agg(F.count(F.lit(1)).alias("evaluations"))
    return add_share(counts, "evaluations", ["graph_version", "node_name"]).select(
        "graph_version", "node_name", "classification", "evaluations", "share_pct"
    )


def flag_rates_by_version(staging: DataFrame) -> DataFrame:
    """Assessed, passed and pass rate of all fifteen flags per version."""
    e = evaluation_elements(staging, "graph_version")
    aggs = []
    for f in EVAL_FLAGS:
        aggs += [F.count(f).alias(f"a_{f}"), count_true(f).alias(f"p_{f}")]
    wide = e.groupBy("graph_version").agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("flag"),
            F.col(f"a_{f}").alias("assessed"),
            F.col(f"p_{f}").alias("passed"),
            pct(F.col(f"p_{f}"), F.col(f"a_{f}")).alias("pass_pct"),
        )
        for f in EVAL_FLAGS
    ]
    return unpivot_struct(wide, ["graph_version"], rows)


def flag_cofailure(staging: DataFrame) -> DataFrame:
    """For each ordered pair of flags, how often both are FALSE on one evaluation.

    Each element becomes two 15-bit masks (flags set, flags FALSE); elements are counted
    per mask combination (at most 3^15 combinations, whatever the data volume, with
    partial aggregation before the shuffle), and the 105 pairs are read off that small
    table.
    """
    e = evaluation_elements(staging)
    set_mask = sum((F.when(F.col(f).isNotNull(), F.lit(1 << j)).otherwise(F.lit(0)) for j, f in enumerate(EVAL_FLAGS)), F.lit(0))
    false_mask = sum(
        (F.when(F.col(f) == F.lit(False), F.lit(1 << j)).otherwise(F.lit(0)) for j, f in enumerate(EVAL_FLAGS)), F.lit(0)
    )
    combos = e.groupBy(set_mask.alias("set_mask"), false_mask.alias("false_mask")).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"), F.lit((1 << i) | (1 << j)).alias("bits"))
            for (i, a), (j, b) in combinations(list(enumerate(EVAL_FLAGS)), 2)
        ]
    )
    per_pair = combos.select("set_mask", "false_mask", "n", F.explode(pairs).alias("p")).select("*", "p.*")
    both = lambda mask: F.col(mask).bitwiseAND(F.col("bits")) == F.col("bits")
    agg = per_pair.groupBy("flag_a", "flag_b").agg(
        F.sum(F.when(both("set_mask"), F.col("n")).otherwise(F.lit(0))).alias("assessed"),
        F.sum(F.when(both("false_mask"), F.col("n")).otherwise(F.lit(0))).alias("both_false"),
    )
    return agg.where(F.col("assessed") > 0).select(
        "flag_a", "flag_b", "assessed", "both_false", pct("both_false", "assessed").alias("cofailure_pct")
    )


def success_dip_streaks(staging: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Maximal runs of consecutive dates on which a version's overall success stayed
    below ``threshold`` percent (dated by the evaluation's own timestamp)."""
    e = evaluation_elements(staging, "graph_version").where(
        F.col("graph_version").isNotNull() & F.col("timestamp").isNotNull() & F.col("overall_success").isNotNull()
    )
    daily = e.groupBy("graph_version", utc_date("timestamp").alias("day")).agg(
        (F.lit(100.0) * count_true("overall_success") / F.count(F.lit(1))).alias("pct")
    )
    dips = daily.where(F.col("pct") < F.lit(threshold))
    # Gaps and islands over a table of one row per version and day.
    w = Window.partitionBy("graph_version").orderBy("day")
    islands = dips.withColumn("_island", F.unix_date("day") - F.row_number().over(w))
    return islands.groupBy("graph_version", "_island").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.round(F.min("pct"), 2).alias("worst_pct"),
    ).select("graph_version", "start_date", "end_date", "days", "worst_pct")


def weekly_success_rollup(evals: DataFrame, version_prefix: str = "i1") -> DataFrame:
    """Weekly overall success per version, path and evaluator, from evaluation rows."""
    rows = success_rows(evals, version_prefix).withColumn("week_start", week_start("evaluation_date"))
    return rows.groupBy("week_start", "graph_version", "execution_path", "evaluator_name").agg(
        F.count(F.lit(1)).alias("total_evaluations"),
        count_true("overall_success").alias("overall_success_count"),
        true_pct("overall_success").alias("overall_success_pct"),
    )


def evaluator_agreement(staging: DataFrame) -> DataFrame:
    """Agreement on overall success between two evaluators that judged the same node of
    the same staged turn.

    Pairs are formed inside each row's own evaluation list with higher-order functions,
    so no shuffle or join is needed to find them.
    """
    pairs = F.flatten(
        F.transform(
            "evaluations",
            lambda a: F.transform(
                F.filter(
                    "evaluations",
                    lambda b: a["node_name"].isNotNull()
                    & (b["node_name"] == a["node_name"])
                    & a["evaluator_name"].isNotNull()
                    & b["evaluator_name"].isNotNull()
                    & (a["evaluator_name"] < b["evaluator_name"]),
                ),
                lambda b: F.struct(
                    a["node_name"].alias("node_name"),
                    a["evaluator_name"].alias("evaluator_a"),
                    b["evaluator_name"].alias("evaluator_b"),
                    a["overall_success"].alias("sa"),
                    b["overall_success"].alias("sb"),
                ),
            ),
        )
    )
    p = staging.select(F.explode(pairs).alias("p")).select("p.*")
    judged = F.col("sa").isNotNull() & F.col("sb").isNotNull()
    agg = p.groupBy("node_name", "evaluator_a", "evaluator_b").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(judged, F.lit(1))).alias("judged"),
        F.count(F.when(judged & (F.col("sa") == F.col("sb")), F.lit(1))).alias("agreed"),
    )
    return agg.withColumn("agreement_pct", pct("agreed", "judged"))


def evaluation_delay(staging: DataFrame) -> DataFrame:
    """How long after a turn ends its evaluations are recorded, per evaluator."""
    e = staging.select("timestamp_start", "timestamp_end", F.explode("evaluations").alias("e")).select(
        F.col("e.evaluator_name").alias("evaluator_name"),
        seconds_between(F.col("e.timestamp"), F.col("timestamp_end")).alias("delay_s"),
        (utc_date(F.col("e.timestamp")) > utc_date("timestamp_start")).alias("_next_day"),
    )
    base = e.groupBy("evaluator_name").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count("delay_s").alias("timed"),
        F.max("delay_s").alias("max_s"),
        F.count(F.when(F.col("delay_s") < 0, F.lit(1))).alias("negative"),
        F.count(F.when(F.col("_next_day"), F.lit(1))).alias("next_day"),
    )
    pcts = exact_percentiles(e, ["evaluator_name"], "delay_s", {"p50_s": (50, 100), "p90_s": (90, 100), "p99_s": (99, 100)})
    return join_on_keys(base, pcts, ["evaluator_name"]).select(
        "evaluator_name", "evaluations", "timed", "p50_s", "p90_s", "p99_s", "max_s", "negative", "next_day"
    )


def evaluator_cost_daily(staging: DataFrame, prices=None) -> DataFrame:
    """Token use and dollar cost of the evaluation calls themselves, per UTC day of the
    evaluation, graph version and evaluator.

    Each element's prompt and completion tokens are priced at the evaluation prices of
    its turn's exact graph version; unpriced versions or a missing count give no cost.
    """
    prices = DEFAULT_PRICES if prices is None else prices
    e = evaluation_elements(staging, "graph_version")
    cost = None
    for version, p in prices.items():
        priced = F.col("prompt_tokens") / F.lit(1_000_000.0) * F.lit(p["eval_prompt"]) + F.col(
            "completion_tokens"
        ) / F.lit(1_000_000.0) * F.lit(p["eval_completion"])
        cond = F.col("graph_version") == F.lit(version)
        cost = F.when(cond, priced) if cost is None else cost.when(cond, priced)
    e = e.select(utc_date("timestamp").alias("evaluation_date"), "graph_version", "evaluator_name", "prompt_tokens",
                 "completion_tokens", cost.alias("_cost"))
    return e.groupBy("evaluation_date", "graph_version", "evaluator_name").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.count("_cost").alias("priced_evaluations"),
        F.sum("_cost").alias("eval_cost"),
    )
