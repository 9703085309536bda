"""Pandas views of the staging table for brute-force checks in tests."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq

TURN_COLUMNS = [
    "run_id", "thread_id", "turn_index", "graph_version", "timestamp_start", "timestamp_end", "query", "response",
    "total_latency_ms", "graph_latency_ms", "time_to_first_token_ms", "evaluation_latency_ms",
    "graph_total_prompt_tokens", "graph_total_completion_tokens", "eval_total_prompt_tokens", "eval_total_completion_tokens",
]
EVAL_FIELDS = [
    "node_name", "evaluator_name", "timestamp", "overall_success", "prompt_tokens", "completion_tokens", "classification",
    "faithfulness", "answer_relevance", "handles_irrelevance", "includes_key_info", "routing_correct",
    "response_appropriateness", "history_relevance", "document_relevance", "is_safe", "is_clear",
]
META = ["id", "section_title", "parent_section", "source", "language", "original_score", "rerank_score",
        "score_by_source", "index_source", "namespace"]


def staging_frame(path: str) -> pd.DataFrame:
    return pq.read_table(path).to_pandas()


def turn_rows(st: pd.DataFrame) -> pd.DataFrame:
    t = st[TURN_COLUMNS + ["loaded_at"]].copy()
    t["turn_index"] = t["turn_index"] + 1
    return t


def eval_rows(st: pd.DataFrame) -> pd.DataFrame:
    out = []
    for r in st.itertuples(index=False):
        evs = r.evaluations
        if evs is None:
            continue
        for e in evs:
            e = e or {}
            row = {"run_id": r.run_id, "thread_id": r.thread_id,
                   "turn_index": None if pd.isna(r.turn_index) else r.turn_index + 1,
                   "timestamp_start": r.timestamp_start, "graph_version": r.graph_version}
            row.update({f: e.get(f) for f in EVAL_FIELDS})
            row["loaded_at"] = r.loaded_at
            out.append(row)
    return pd.DataFrame(out)


def doc_rows(st: pd.DataFrame) -> pd.DataFrame:
    out = []
    for r in st.itertuples(index=False):
        docs = r.retrieved_docs
        if docs is None:
            continue
        for d in docs:
            d = d or {}
            m = d.get("metadata") or {}
            row = {"run_id": r.run_id, "thread_id": r.thread_id,
                   "turn_index": None if pd.isna(r.turn_index) else r.turn_index + 1,
                   "graph_version": r.graph_version, "timestamp_start": r.timestamp_start,
                   "doc_content": d.get("content"), "doc_score": d.get("score")}
            row.update({f"doc_metadata_{f}": m.get(f) for f in META})
            row["loaded_at"] = r.loaded_at
            out.append(row)
    return pd.DataFrame(out)


def by_load(rows: pd.DataFrame, loads) -> list[pd.DataFrame]:
    return [rows[rows["loaded_at"] == l].drop(columns=["loaded_at"]) for l in loads]
