"""Analysis jobs over the staged evaluation log.

Each job takes a Spark session and a data folder holding ``turn_log.parquet`` (the
staging table) and, where needed, ``doc_catalog.parquet``, and returns its report as a
lazy DataFrame. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragtrace.operators import answers, classifier, evaluations, facts, loads, query_text, retrieval, turns
from ragtrace.sources.tables import read_named

STAGING = "turn_log"
CATALOG = "doc_catalog"


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, STAGING)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, CATALOG)


# Turn-level reports


def latency_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency measures of every staged turn in seconds."""
    return turns.latency_seconds(_staging(spark, data_dir))


def turn_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar cost of every staged turn."""
    return turns.turn_costs(_staging(spark, data_dir))


def version_prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluations of the i1 version family with their date and execution path."""
    return turns.version_prefix_filter(facts.node_evals(_staging(spark, data_dir)))


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day latency, success and token trends per version."""
    return turns.daily_trends(_staging(spark, data_dir))


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions compared with the i1.0.0 baseline on latency, cost and success."""
    return turns.version_comparison(_staging(spark, data_dir))


def evaluation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of turns with evaluations and with retrieved documents per day and version."""
    return turns.evaluation_coverage(_staging(spark, data_dir))


def token_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily token use per version from turn totals and evaluation calls."""
    return turns.token_usage_daily(_staging(spark, data_dir))


def monthly_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per version with subtotals and a grand total."""
    return turns.monthly_cost_rollup(_staging(spark, data_dir))


def latency_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency percentiles per day and version."""
    return turns.latency_percentiles_exact(_staging(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based graph-latency percentiles per version over all history."""
    return turns.latency_percentiles_approx(_staging(spark, data_dir))


def distinct_threads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct threads and runs per day and version."""
    return turns.distinct_threads_approx(_staging(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph-latency histogram per version in doubling buckets."""
    return turns.latency_histogram(_staging(spark, data_dir))


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per conversation thread."""
    return turns.thread_summary(_staging(spark, data_dir))


def top_cost_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most expensive threads."""
    return turns.top_cost_threads(_staging(spark, data_dir))


def slowest_turns_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slowest turns of each day."""
    return turns.slowest_turns_daily(_staging(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns, latency and slow share per version, weekday and hour."""
    return turns.hourly_load_profile(_staging(spark, data_dir))


def latency_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose p90 graph latency jumped above the version's recent baseline."""
    return turns.latency_anomaly_days(_staging(spark, data_dir))


def thread_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threads split into sessions at gaps of more than thirty minutes."""
    return turns.thread_sessions(_staging(spark, data_dir))


def conversation_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of conversation length in distinct turns."""
    return turns.conversation_depth(_staging(spark, data_dir))


def turn_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations whose staged turn numbers skip values."""
    return turns.turn_index_gaps(_staging(spark, data_dir))


def version_rollout_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of turns per graph version."""
    return turns.version_rollout_share(_staging(spark, data_dir))


def latency_token_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-version linear fit of graph latency on prompt and completion tokens."""
    return turns.latency_token_regression(_staging(spark, data_dir))


# Evaluation reports


def capability_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-stage capability funnel per version."""
    return evaluations.capability_funnel(_staging(spark, data_dir))


def classification_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification counts and shares per version and node."""
    return evaluations.classification_breakdown(facts.node_evals(_staging(spark, data_dir)))


def flag_rates_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rates of all fifteen flags per version."""
    return evaluations.flag_rates_by_version(_staging(spark, data_dir))


def flag_cofailure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often pairs of flags fail together."""
    return evaluations.flag_cofailure(_staging(spark, data_dir))


def success_dip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days with overall success below 80 percent."""
    return evaluations.success_dip_streaks(_staging(spark, data_dir))


def weekly_success_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly overall success per version, path and evaluator."""
    return evaluations.weekly_success_rollup(facts.node_evals(_staging(spark, data_dir)))


def evaluator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement between two evaluators of the same node and turn."""
    return evaluations.evaluator_agreement(_staging(spark, data_dir))


def evaluator_cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token use and cost of evaluation calls per day, version and evaluator."""
    return evaluations.evaluator_cost_daily(_staging(spark, data_dir))


def evaluation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between a turn's end and its evaluations, per evaluator."""
    return evaluations.evaluation_delay(_staging(spark, data_dir))


# Retrieval reports


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieval volume, turns served, scores and rerank lift per version and source."""
    return retrieval.retrieval_quality(facts.retrieved_docs(_staging(spark, data_dir)))


def doc_retrieval_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieval counts of every catalog document."""
    return retrieval.doc_retrieval_frequency(_staging(spark, data_dir), _catalog(spark, data_dir))


def stale_retrieved_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents whose retrieved text differs from the current text."""
    return retrieval.stale_retrieved_content(_staging(spark, data_dir), _catalog(spark, data_dir))


def orphan_retrieved_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieved ids missing from the catalog."""
    return retrieval.orphan_retrieved_docs(_staging(spark, data_dir), _catalog(spark, data_dir))


def score_by_source_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-index scores parsed from each passage's score text."""
    return retrieval.score_by_source_parse(_staging(spark, data_dir))


def doc_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents retrieved together for the same turn."""
    return retrieval.doc_cooccurrence(_staging(spark, data_dir))


def retrieval_rank_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score profile by rank position."""
    return retrieval.retrieval_rank_position(_staging(spark, data_dir))


def retrieval_score_vs_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAG answer success by best retrieval score band."""
    return retrieval.retrieval_score_vs_success(_staging(spark, data_dir))


def retrieval_staleness_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of retrieved passages whose text differs from the current catalog text."""
    return retrieval.retrieval_staleness_by_version(_staging(spark, data_dir), _catalog(spark, data_dir))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language mix of retrieved documents per day and version."""
    return retrieval.language_mix(facts.retrieved_docs(_staging(spark, data_dir)))


# Question text reports


def frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent normalized questions."""
    return query_text.frequent_queries(_staging(spark, data_dir))


def approx_frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter questions above 0.1 percent of all questions."""
    return query_text.approx_frequent_queries(_staging(spark, data_dir))


def near_duplicate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of questions with nearly the same word set."""
    return query_text.near_duplicate_queries(_staging(spark, data_dir))


def query_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question topics with their volume, success and latency per version."""
    return query_text.query_topic_clusters(_staging(spark, data_dir))


# Staging and load reports


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: rows a strict high-water rule drops as late, tied or undated."""
    return loads.late_arrival_report(_staging(spark, data_dir))


def resent_turns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns sent in more than one load and what changed."""
    return loads.resent_turns_report(_staging(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: staged turns and expected evaluation and document rows."""
    return loads.fact_reconciliation(_staging(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files holding exact repeated rows."""
    return loads.duplicate_rows_report(_staging(spark, data_dir))


def dedupe_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged row per turn key, the most recently loaded."""
    return loads.dedupe_turns(_staging(spark, data_dir))


# Prediction


def success_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each later RAG answer passes its evaluation, from a model trained
    on earlier turns' retrieval and turn signals."""
    return classifier.success_classifier(_staging(spark, data_dir))


# What makes answers better or worse


def same_question_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions i1.0.0 and i1.0.1 compared on the questions that both have answered."""
    return answers.same_question_comparison(_staging(spark, data_dir))


def document_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success of the answers that used a catalog document, before and after its last edit."""
    return answers.document_edit_impact(_staging(spark, data_dir), _catalog(spark, data_dir))


def follow_up_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users do after a failed answer compared with a good one."""
    return answers.follow_up_after_failure(_staging(spark, data_dir))


def version_change_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each flag's pass rate from i1.0.0 to i1.0.1 with a 95% interval."""
    return answers.version_change_confidence(_staging(spark, data_dir))


def answer_failure_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether failed answers first went wrong in routing, retrieval or the answer itself."""
    return answers.answer_failure_origin(_staging(spark, data_dir))


def latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency per version by the number of other turns in progress."""
    return answers.latency_under_load(_staging(spark, data_dir))
