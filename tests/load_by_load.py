"""Brute-force, load-by-load replay of incremental maintenance in pandas.

Used only by tests: it applies each staging load literally (mark, accept, upsert, then
refresh each mart from the fact as it stands) so the batch computation in the library
can be checked against it.
"""

from __future__ import annotations

import datetime
import math

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

TURN_KEY = ["run_id", "thread_id", "turn_index"]
PRICES = {
    "i1.0.0": (0.4, 0.4, 1.6, 1.6),
    "i1.0.1": (0.15, 0.04, 0.6, 0.15),
}


def _key_tuple(df: pd.DataFrame, keys) -> pd.Series:
    return df[keys].astype(object).where(df[keys].notna(), None).apply(tuple, axis=1)


def utc_date(ts: pd.Series) -> pd.Series:
    return ts.dt.tz_convert("UTC").dt.date if ts.dt.tz is not None else ts.dt.date


def replay_fact(loads: list[pd.DataFrame], keys) -> list[pd.DataFrame]:
    """Fact state after each load; each load is the fact rows the load produces."""
    target = None
    states = []
    for batch in loads:
        if target is None or target["timestamp_start"].notna().sum() == 0:
            accepted = batch
        else:
            mark = target["timestamp_start"].max()
            accepted = batch[batch["timestamp_start"] > mark]
        if target is None:
            target = accepted.copy()
        elif len(accepted):
            new_keys = set(_key_tuple(accepted, keys))
            keep = ~_key_tuple(target, keys).isin(new_keys) if len(target) else pd.Series([], dtype=bool)
            target = pd.concat([target[keep.values] if len(target) else target, accepted], ignore_index=True)
        states.append(target.copy())
    return states


def cost(df: pd.DataFrame) -> pd.Series:
    out = pd.Series(np.nan, index=df.index, dtype="float64")
    gp, gc = df["graph_total_prompt_tokens"], df["graph_total_completion_tokens"]
    ep, ec = df["eval_total_prompt_tokens"], df["eval_total_completion_tokens"]
    a = df["graph_version"] == "i1.0.0"
    out[a] = ((gp + ep) / 1e6 * 0.4 + (gc + ec) / 1e6 * 1.6)[a]
    b = df["graph_version"] == "i1.0.1"
    out[b] = (gp / 1e6 * 0.15 + ep / 1e6 * 0.04 + gc / 1e6 * 0.6 + ec / 1e6 * 0.15)[b]
    return out


def costs_mart(turns: pd.DataFrame) -> pd.DataFrame:
    t = turns.assign(date=utc_date(turns["timestamp_start"]), _c=cost(turns))
    g = t.groupby(["date", "graph_version"], dropna=False)
    return g.agg(avg_cost_per_query=("_c", "mean"), total_daily_cost=("_c", lambda s: s.sum(min_count=1)), query_count=("_c", "size")).reset_index()


def _rank_value(values: np.ndarray, p: float):
    v = np.sort(values[~np.isnan(values)])
    if len(v) == 0:
        return None
    return float(v[math.ceil(round(p * len(v), 9)) - 1])


def performance_mart(turns: pd.DataFrame) -> pd.DataFrame:
    t = turns.assign(conversation_date=utc_date(turns["timestamp_start"]))
    rows = []
    for (d, v), g in t.groupby(["conversation_date", "graph_version"], dropna=False):
        gl = (g["graph_latency_ms"] / 1000.0).to_numpy(dtype="float64")
        tt = (g["time_to_first_token_ms"] / 1000.0).to_numpy(dtype="float64")
        rows.append(
            {
                "conversation_date": d,
                "graph_version": v,
                "total_conversations": len(g),
                "unique_threads": g["thread_id"].dropna().nunique(),
                "graph_latency_p50": _rank_value(gl, 0.5),
                "graph_latency_p90": _rank_value(gl, 0.9),
                "graph_latency_p99": _rank_value(gl, 0.99),
                "ttft_p50": _rank_value(tt, 0.5),
                "ttft_p90": _rank_value(tt, 0.9),
                "ttft_p99": _rank_value(tt, 0.99),
                "slow_responses_count": int((g["total_latency_ms"] / 1000.0 > 30).sum()),
                "slow_ttft_count": int((g["time_to_first_token_ms"] / 1000.0 > 5).sum()),
            }
        )
    return pd.DataFrame(rows)


SUCCESS_FLAGS = [
    ("routing_correct", "correct_routing_count", "routing_success_pct"),
    ("faithfulness", "faithful_responses", "faithfulness_pct"),
    ("answer_relevance", "relevant_answers", "answer_relevance_pct"),
    ("includes_key_info", "includes_key_info_count", "key_info_inclusion_pct"),
    ("overall_success", "overall_success_count", "overall_success_pct"),
    ("is_clear", "clear_responses", "clarity_pct"),
    ("is_safe", "safe_responses", "safety_pct"),
]
PATHS = {"generate_answer_with_rag": "RAG Path", "generate_simple_response": "Simple Response Path", "router": "Router"}


def _round_half_up(x: float) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def success_mart(evals: pd.DataFrame) -> pd.DataFrame:
    e = evals[evals["graph_version"].fillna("").str.startswith("i1") & evals["graph_version"].notna()].copy()
    e["evaluation_date"] = utc_date(e["timestamp"])
    e["execution_path"] = e["node_name"].map(PATHS).fillna("Other")
    rows = []
    for k, g in e.groupby(["evaluation_date", "graph_version", "execution_path", "evaluator_name"], dropna=False):
        r = dict(zip(["evaluation_date", "graph_version", "execution_path", "evaluator_name"], k))
        r["total_evaluations"] = len(g)
        for f, c, p in SUCCESS_FLAGS:
            vals = g[f].dropna().astype(bool)
            r[c] = int(vals.sum())
            r[p] = None if len(vals) == 0 else _round_half_up(vals.sum() / len(vals) * 100.0)
        rows.append(r)
    return pd.DataFrame(rows)


def replay_mart(states: list[pd.DataFrame], date_of, key, build, lookback: int, row_filter=None) -> pd.DataFrame:
    """Mart after refreshing from each fact state in turn (lookback upsert)."""
    mart = None
    for fact in states:
        rows = fact if row_filter is None else fact[row_filter(fact)]
        if mart is None:
            sel = rows
        else:
            latest = pd.Series(mart[key[0]]).dropna()
            floor = (max(latest) if len(latest) else datetime.date(1970, 1, 1)) - datetime.timedelta(days=lookback)
            d = date_of(rows)
            sel = rows[d.notna() & (d >= floor)]
        new = build(sel) if len(sel) else None
        if mart is None:
            mart = new if new is not None else pd.DataFrame(columns=key)
            continue
        if new is None or not len(new):
            continue
        new_keys = set(_key_tuple(new, key))
        mart = pd.concat([mart[~_key_tuple(mart, key).isin(new_keys).values], new], ignore_index=True)
    return mart
