"""Declared schema of the staging table: one nested row per conversation turn.

Loads always parse with this schema, never an inferred one, so sparse JSON (an
all-null flag, an empty array) cannot change a column's type from one file to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ragtrace.functions.columns import EVAL_FLAGS

EVALUATION_ELEMENT = T.StructType(
    [
        T.StructField("node_name", T.StringType()),
        T.StructField("evaluator_name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("overall_success", T.BooleanType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
        T.StructField("classification", T.StringType()),
    ]
    + [T.StructField(f, T.BooleanType()) for f in EVAL_FLAGS if f != "overall_success"]
)

DOC_METADATA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("section_title", T.StringType()),
        T.StructField("parent_section", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("original_score", T.DoubleType()),
        T.StructField("rerank_score", T.DoubleType()),
        T.StructField("score_by_source", T.StringType()),
        T.StructField("index_source", T.StringType()),
        T.StructField("namespace", T.StringType()),
    ]
)

RETRIEVED_DOC = T.StructType(
    [
        T.StructField("content", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("metadata", DOC_METADATA),
    ]
)

# Flat fields of a staged turn, in staging order.
TURN_FIELDS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("thread_id", T.StringType()),
        T.StructField("turn_index", T.LongType()),
        T.StructField("graph_version", T.StringType()),
        T.StructField("timestamp_start", T.TimestampType()),
        T.StructField("timestamp_end", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("total_latency_ms", T.DoubleType()),
        T.StructField("graph_latency_ms", T.DoubleType()),
        T.StructField("time_to_first_token_ms", T.DoubleType()),
        T.StructField("evaluation_latency_ms", T.DoubleType()),
        T.StructField("graph_total_prompt_tokens", T.LongType()),
        T.StructField("graph_total_completion_tokens", T.LongType()),
        T.StructField("eval_total_prompt_tokens", T.LongType()),
        T.StructField("eval_total_completion_tokens", T.LongType()),
    ]
)

# One JSONL line: the flat fields and the two nested arrays.
TURN_RECORD = T.StructType(
    TURN_FIELDS.fields
    + [
        T.StructField("evaluations", T.ArrayType(EVALUATION_ELEMENT)),
        T.StructField("retrieved_docs", T.ArrayType(RETRIEVED_DOC)),
    ]
)

# A staged row: the record plus when its load finished and which landing file it came from.
STAGING = T.StructType(
    TURN_RECORD.fields
    + [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TURN_FIELD_NAMES = tuple(f.name for f in TURN_FIELDS.fields)
