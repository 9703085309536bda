"""The three fact tables, flattened from staged turns.

Each is a narrow projection (plus ``explode`` for the child facts), so a full build is a
single map-only stage over staging: no shuffle until the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragtrace.functions.columns import EVAL_FLAGS

TURN_COLUMNS = (
    "run_id",
    "thread_id",
    "turn_index",
    "graph_version",
    "timestamp_start",
    "timestamp_end",
    "query",
    "response",
    "total_latency_ms",
    "graph_latency_ms",
    "time_to_first_token_ms",
    "evaluation_latency_ms",
    "graph_total_prompt_tokens",
    "graph_total_completion_tokens",
    "eval_total_prompt_tokens",
    "eval_total_completion_tokens",
)

# Flags an evaluation fact row carries; the four behavioural flags stay in staging only.
NODE_EVAL_FLAGS = tuple(
    f for f in EVAL_FLAGS if f not in ("overall_success", "persona_adherence", "follows_rules", "format_valid", "context_relevance")
)

NODE_EVAL_COLUMNS = (
    "run_id",
    "thread_id",
    "turn_index",
    "timestamp_start",
    "graph_version",
    "node_name",
    "evaluator_name",
    "timestamp",
    "overall_success",
    "prompt_tokens",
    "completion_tokens",
    "classification",
) + NODE_EVAL_FLAGS

DOC_METADATA_FIELDS = (
    "id",
    "section_title",
    "parent_section",
    "source",
    "language",
    "original_score",
    "rerank_score",
    "score_by_source",
    "index_source",
    "namespace",
)

RETRIEVED_DOC_COLUMNS = (
    "run_id",
    "thread_id",
    "turn_index",
    "graph_version",
    "timestamp_start",
    "doc_content",
    "doc_score",
) + tuple(f"doc_metadata_{f}" for f in DOC_METADATA_FIELDS)


def one_based_turn_index(c: str = "turn_index"):
    """Staged turn numbers start at 0; the facts number turns from 1."""
    return (F.col(c) + F.lit(1)).alias("turn_index")


def conversation_turns(staging: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per staged turn; the nested arrays and load columns are dropped.

    ``carry`` keeps extra staging columns (such as ``loaded_at``) at the end.
    """
    return staging.select(*[one_based_turn_index() if c == "turn_index" else F.col(c) for c in TURN_COLUMNS], *carry)


def node_evals(staging: DataFrame, extra_flags: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per evaluation element, carrying its turn's key, start and version.

    NULL or empty arrays give no rows (inner unnest). ``extra_flags`` appends element
    flags that the standard fact leaves out; ``carry`` keeps extra staging columns.
    """
    exploded = staging.select(
        "run_id",
        "thread_id",
        one_based_turn_index(),
        "timestamp_start",
        "graph_version",
        *carry,
        F.explode("evaluations").alias("e"),
    )
    fields = [c for c in NODE_EVAL_COLUMNS[5:]] + list(extra_flags)
    return exploded.select(
        "run_id",
        "thread_id",
        "turn_index",
        "timestamp_start",
        "graph_version",
        *[F.col(f"e.{f}").alias(f) for f in fields],
        *carry,
    )


def retrieved_docs(staging: DataFrame, with_position: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per retrieved passage with its metadata flattened into columns.

    ``with_position`` adds the 1-based rank of the passage in the turn's result list;
    ``carry`` keeps extra staging columns.
    """
    if with_position:
        gen = F.posexplode("retrieved_docs").alias("pos", "d")
    else:
        gen = F.explode("retrieved_docs").alias("d")
    exploded = staging.select("run_id", "thread_id", one_based_turn_index(), "graph_version", "timestamp_start", *carry, gen)
    cols = [
        "run_id",
        "thread_id",
        "turn_index",
        "graph_version",
        "timestamp_start",
        F.col("d.content").alias("doc_content"),
        F.col("d.score").alias("doc_score"),
    ] + [F.col(f"d.metadata.{f}").alias(f"doc_metadata_{f}") for f in DOC_METADATA_FIELDS]
    if with_position:
        cols.append((F.col("pos") + F.lit(1)).cast("int").alias("position"))
    return exploded.select(*cols, *carry)


def staged_lists(staging: DataFrame) -> DataFrame:
    """Staged rows with the nested arrays reduced to their identifying lists.

    ``evaluator_names`` keeps each evaluation element's evaluator in order and
    ``retrieved_doc_ids`` each passage's document id in rank order; NULL arrays stay
    NULL and empty ones empty.
    """
    return staging.withColumn("evaluator_names", F.transform("evaluations", lambda e: e["evaluator_name"])).withColumn(
        "retrieved_doc_ids", F.transform("retrieved_docs", lambda d: d["metadata"]["id"])
    )
