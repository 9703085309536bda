"""Reports without a fixed SQL answer, checked against brute-force pandas computations
over the same staged rows (regular data and the copy with nulls and repeats)."""

import itertools
import json
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
import math
import os
import re
import time

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from frames import assert_same_rows
from ragtrace.operators.quantiles import exact_percentiles
from ragtrace.operators.query_text import near_duplicate_queries
from ragtrace.operators.turns import thread_sessions
from ragtrace.plans import builds, reports

FOLDERS = ["sf0.01", "odd"]


def staged(folder):
    return pq.read_table(os.path.join(data_root(), folder, "turn_log.parquet")).to_pandas()


def catalog(folder):
    return pq.read_table(os.path.join(data_root(), folder, "doc_catalog.parquet")).to_pandas()


def norm_query(q):
    return " ".join(q.lower().split())


def rank_ok(values, reported, p_num, p_den, tol_frac):
    v = np.sort(np.asarray(values, dtype="float64"))
    n = len(v)
    if n == 0:
        return reported is None
    target = (p_num * n + p_den - 1) // p_den
    tol = math.ceil(tol_frac * n)
    lo, hi = max(1, target - tol), min(n, target + tol)
    return reported is not None and v[lo - 1] <= reported <= v[hi - 1] and reported in set(v.tolist())


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_percentiles_approx_within_rank_error(spark, folder):
    st = staged(folder)
    out = reports.latency_percentiles_approx(spark, os.path.join(data_root(), folder)).collect()
    assert len(out) == st["graph_version"].nunique(dropna=False)
    for r in out:
        g = st[st["graph_version"].isna()] if r["graph_version"] is None else st[st["graph_version"] == r["graph_version"]]
        vals = (g["graph_latency_ms"].dropna() / 1000.0).tolist()
        assert r["n"] == len(vals)
        for name, (a, b) in {"p50": (50, 100), "p90": (90, 100), "p99": (99, 100), "p999": (999, 1000)}.items():
            assert rank_ok(vals, r[name], a, b, 0.001), (r["graph_version"], name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_performance_mart_percentiles_and_counts(spark, folder):
    st = staged(folder)
    st["d"] = st["timestamp_start"].dt.tz_convert("UTC").dt.date
    out = builds.build_performance_daily(spark, os.path.join(data_root(), folder)).collect()
    groups = st.groupby(["d", "graph_version"], dropna=False)
    assert len(out) == groups.ngroups
    for r in out:
        g = st[(st["d"] == r["conversation_date"]) if r["conversation_date"] else st["d"].isna()]
        g = g[g["graph_version"].isna()] if r["graph_version"] is None else g[g["graph_version"] == r["graph_version"]]
        assert r["total_conversations"] == len(g)
        assert r["unique_threads"] == g["thread_id"].dropna().nunique()
        assert r["slow_responses_count"] == int((g["total_latency_ms"] / 1000.0 > 30).sum())
        assert r["slow_ttft_count"] == int((g["time_to_first_token_ms"] / 1000.0 > 5).sum())
        gl = (g["graph_latency_ms"].dropna() / 1000.0).tolist()
        tt = (g["time_to_first_token_ms"].dropna() / 1000.0).tolist()
        for p in (50, 90, 99):
            assert rank_ok(gl, r[f"graph_latency_p{p}"], p, 100, 0.01)
            assert rank_ok(tt, r[f"ttft_p{p}"], p, 100, 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_threads_approx_within_five_percent(spark, folder):
    st = staged(folder)
    exact = {}
    for r in st.itertuples(index=False):
        day = None if pd.isna(r.timestamp_start) else r.timestamp_start.tz_convert("UTC").date()
        e = exact.setdefault((day, r.graph_version), [0, set(), set()])
        e[0] += 1
        if r.thread_id is not None:
            e[1].add(r.thread_id)
        if r.run_id is not None:
            e[2].add(r.run_id)
    out = reports.distinct_threads_approx(spark, os.path.join(data_root(), folder)).collect()
    assert len(out) == len(exact)
    for r in out:
        turns, threads, runs = exact[(r["day"], r["graph_version"])]
        assert r["turns"] == turns
        for got, want in ((r["approx_threads"], len(threads)), (r["approx_runs"], len(runs))):
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_queries_match_bruteforce(spark, folder):
    st = staged(folder)
    q = st[st["query"].notna()].copy()
    q["nq"] = q["query"].map(norm_query)
    agg = q.groupby("nq").agg(turns=("nq", "size"), threads=("thread_id", "nunique"), variants=("query", "nunique"))
    agg = agg.reset_index().sort_values(["turns", "nq"], ascending=[False, True]).head(100)
    expected = [(i + 1, r.nq, r.turns, r.threads, r.variants) for i, r in enumerate(agg.itertuples())]
    out = reports.frequent_queries(spark, os.path.join(data_root(), folder))
    assert_same_rows(out, expected, ["rank", "normalized_query", "turns", "distinct_threads", "variants"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_meet_error_bounds(spark, folder):
    st = staged(folder)
    nq = st["query"].dropna().map(norm_query)
    counts = nq.value_counts()
    share, n = 0.001, len(nq)
    out = {r["normalized_query"]: r["est_turns"] for r in reports.approx_frequent_queries(spark, os.path.join(data_root(), folder)).collect()}
    for q, c in counts.items():
        if c >= share * n:
            assert q in out
    for q, est in out.items():
        assert counts[q] >= share * n / 2
        assert abs(est - counts[q]) <= share * n / 2


def test_near_duplicate_queries_recall(spark):
    folder = "sf0.1"  # the smaller sets hold no pair at Jaccard 0.8
    st = staged(folder)
    qs = sorted(set(st["query"].dropna().map(norm_query)))
    words = {q: set(q.split(" ")) for q in qs}
    truth = {}
    for a, b in itertools.combinations(qs, 2):
        j = len(words[a] & words[b]) / len(words[a] | words[b])
        if j >= 0.8:
            truth[(a, b)] = j
    out = {(r["query_a"], r["query_b"]): r["jaccard"] for r in reports.near_duplicate_queries(spark, os.path.join(data_root(), folder)).collect()}
    for (a, b), j in out.items():
        assert a < b
        exact = len(words[a] & words[b]) / len(words[a] | words[b])
        assert math.isclose(j, exact) and j >= 0.7
    assert truth
    assert sum(1 for k in truth if k in out) >= 0.9 * len(truth)


def test_near_duplicate_questions_meet_only_by_rare_words(spark):
    """Made-up questions that share most of their words: comparing them all with each other takes minutes."""
    common = "how do i set up my new phone at home"
    rows = [(f"{common} {i}a {i}b {i}c {i}d",) for i in range(20_000)]
    near = [("a b c d e",), ("e d c b a f",), ("a b c d",), ("x",), (" X  x",), ("",), (" ".join(f"w{i}" for i in range(120)),), (" ".join(f"w{i}" for i in range(100)),)]
    started = time.monotonic()
    out = near_duplicate_queries(spark.createDataFrame(rows + near, "query string")).collect()
    words = lambda i, j: " ".join(f"w{k}" for k in range(i, j))
    expected = {("a b c d e", "e d c b a f", 5 / 6), ("a b c d", "a b c d e", 0.8), ("x", "x x", 1.0), (words(0, 100), words(0, 120), 100 / 120)}
    assert {tuple(r) for r in out} == expected and len(out) == len(expected)
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_by_source_parse(spark, folder):
    st = staged(folder)
    expected = []
    num = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
    for r in st.itertuples(index=False):
        if r.retrieved_docs is None:
            continue
        for pos, d in enumerate(r.retrieved_docs, start=1):
            m = (d or {}).get("metadata") or {}
            text = m.get("score_by_source")
            if text is None:
                continue
            key = (r.run_id, r.thread_id, None if pd.isna(r.turn_index) else r.turn_index + 1, pos, m.get("id"))
            t = text.strip()
            if t.startswith("{"):
                try:
                    obj = json.loads(t)
                except ValueError:
                    continue
                for k, v in obj.items():
                    expected.append(key + (k, None if v is None else float(v)))
            elif num.match(t):
                expected.append(key + ("score", float(t)))
    out = reports.score_by_source_parse(spark, os.path.join(data_root(), folder))
    assert_same_rows(out, expected, ["run_id", "thread_id", "turn_index", "position", "doc_id", "index_name", "score"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_stale_retrieved_content(spark, folder):
    st, cat = staged(folder), catalog(folder).set_index("doc_id")
    ws = lambda s: " ".join(s.split())
    rows = {}
    for r in st.itertuples(index=False):
        for d in r.retrieved_docs if r.retrieved_docs is not None else []:
            d = d or {}
            m = d.get("metadata") or {}
            i, c = m.get("id"), d.get("content")
            if i is None or c is None or i not in cat.index:
                continue
            cc = cat.loc[i, "content"]
            x = rows.setdefault(i, [0, 0, None])
            if ws(c) != ws(cc):
                x[0] += 1
                x[2] = r.timestamp_start if x[2] is None or (r.timestamp_start is not pd.NaT and r.timestamp_start > x[2]) else x[2]
            elif c != cc:
                x[1] += 1
    expected = [(i, a, b, t, cat.loc[i, "updated_at"]) for i, (a, b, t) in rows.items() if a > 0]
    out = reports.stale_retrieved_content(spark, os.path.join(data_root(), folder))
    assert_same_rows(out, expected, ["doc_id", "stale_retrievals", "whitespace_only_retrievals", "last_stale_at", "catalog_updated_at"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_doc_cooccurrence(spark, folder):
    st = staged(folder)
    sets = {}
    for r in st.itertuples(index=False):
        if pd.isna(r.run_id) or pd.isna(r.thread_id) or pd.isna(r.turn_index) or r.run_id is None or r.thread_id is None:
            continue
        ids = sets.setdefault((r.run_id, r.thread_id, r.turn_index), set())
        for d in r.retrieved_docs if r.retrieved_docs is not None else []:
            i = ((d or {}).get("metadata") or {}).get("id")
            if i is not None:
                ids.add(i)
    turns, pair = {}, {}
    for ids in sets.values():
        for i in ids:
            turns[i] = turns.get(i, 0) + 1
        for a, b in itertools.combinations(sorted(ids), 2):
            pair[(a, b)] = pair.get((a, b), 0) + 1
    expected = [(a, b, s, s / (turns[a] + turns[b] - s)) for (a, b), s in pair.items() if s >= 5]
    out = reports.doc_cooccurrence(spark, os.path.join(data_root(), folder))
    assert_same_rows(out, expected, ["doc_a", "doc_b", "support", "jaccard"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_turns_keeps_latest_version(spark, folder):
    st = staged(folder)
    out = reports.dedupe_turns(spark, os.path.join(data_root(), folder)).collect()
    keys = st[["run_id", "thread_id", "turn_index"]].astype(object).where(st[["run_id", "thread_id", "turn_index"]].notna(), None)
    st["_k"] = keys.apply(tuple, axis=1)
    assert len(out) == st["_k"].nunique()
    order_key = lambda r: (
        r["loaded_at"],
        (0, None) if r["timestamp_start"] is None or pd.isna(r["timestamp_start"]) else (1, pd.Timestamp(r["timestamp_start"]).tz_localize(None) if pd.Timestamp(r["timestamp_start"]).tzinfo is None else pd.Timestamp(r["timestamp_start"]).tz_convert("UTC").tz_localize(None)),
        r["source_file"],
        (0, "") if r["response"] is None else (1, r["response"]),
    )
    best = {}
    for rec in st.to_dict("records"):
        k = rec["_k"]
        rec["loaded_at"] = pd.Timestamp(rec["loaded_at"]).tz_convert("UTC").tz_localize(None)
        if k not in best or order_key(rec) > order_key(best[k]):
            best[k] = rec
    for r in out:
        k = (r["run_id"], r["thread_id"], r["turn_index"])
        b = best[k]
        assert pd.Timestamp(r["loaded_at"]) == b["loaded_at"]
        assert r["source_file"] == b["source_file"]
        assert r["response"] == (None if b["response"] is None else b["response"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_token_regression_matches_least_squares(spark, folder):
    st = staged(folder)
    t = st[st["graph_version"].notna() & (st["graph_latency_ms"] >= 0) & st["graph_total_prompt_tokens"].notna() & st["graph_total_completion_tokens"].notna()]
    out = {r["graph_version"]: r for r in reports.latency_token_regression(spark, os.path.join(data_root(), folder)).collect()}
    for v, g in t.groupby("graph_version"):
        r = out[v]
        assert r["n"] == len(g)
        if len(g) < 3:
            assert r["coef_prompt"] is None
            continue
        X = np.column_stack([np.ones(len(g)), g["graph_total_prompt_tokens"].astype(float), g["graph_total_completion_tokens"].astype(float)])
        y = g["graph_latency_ms"].astype(float).to_numpy()
        if np.linalg.matrix_rank(X) < 3:
            assert r["coef_prompt"] is None
            continue
        coef, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ coef
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        assert math.isclose(r["intercept"], coef[0], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r["coef_prompt"], coef[1], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r["coef_completion"], coef[2], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r["r2"], r2, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_anomaly_days(spark, folder):
    st = staged(folder)
    t = st[st["timestamp_start"].notna() & st["graph_version"].notna()].copy()
    t["d"] = t["timestamp_start"].dt.tz_convert("UTC").dt.date
    p90 = {}
    for (v, d), g in t.groupby(["graph_version", "d"]):
        vals = np.sort(g["graph_latency_ms"].dropna().to_numpy() / 1000.0)
        if len(vals):
            p90[(v, d)] = vals[(9 * len(vals) + 9) // 10 - 1]
    expected = []
    for (v, d), p in p90.items():
        prior = sorted(x for (v2, d2), x in p90.items() if v2 == v and 1 <= (d - d2).days <= 7)
        if len(prior) >= 3:
            base = prior[(len(prior) + 1) // 2 - 1]
            if p > 1.5 * base:
                expected.append((v, d, p, base, len(prior), p / base))
    out = reports.latency_anomaly_days(spark, os.path.join(data_root(), folder))
    assert_same_rows(out, expected, ["graph_version", "day", "p90", "baseline", "days_in_baseline", "ratio"])


def test_exact_percentiles_on_a_heavy_group(spark):
    rng = np.random.default_rng(5)
    # Invented rows: one group holds most of the rows, values have ties and NULLs.
    g = np.where(rng.random(20000) < 0.7, "hot", rng.choice(["a", "b", "c", None], 20000))
    v = np.round(rng.exponential(100, 20000), 0)
    v[rng.random(20000) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": g, "v": v})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, v double").repartition(16)
    out = exact_percentiles(df, ["g"], "v", {"p1": (1, 100), "p50": (50, 100), "p999": (999, 1000)}, count_col="n").collect()
    for r in out:
        vals = np.sort(pdf[(pdf["g"].isna()) if r["g"] is None else (pdf["g"] == r["g"])]["v"].dropna().to_numpy())
        n = len(vals)
        assert r["n"] == n
        for name, (a, b) in {"p1": (1, 100), "p50": (50, 100), "p999": (999, 1000)}.items():
            assert r[name] == vals[(a * n + b - 1) // b - 1]
    assert len(out) == pdf.dropna(subset=["v"])["g"].nunique(dropna=False)


def test_funnel_never_rises(spark):
    out = reports.capability_funnel(spark, os.path.join(data_root(), "odd")).collect()
    by_version = {}
    for r in out:
        by_version.setdefault(r["graph_version"], []).append(r)
    for rows in by_version.values():
        rows.sort(key=lambda r: r["stage"])
        assert [r["stage"] for r in rows] == [1, 2, 3, 4]
        for a, b in zip(rows, rows[1:]):
            assert b["passed"] <= a["passed"] and b["entered"] == a["passed"]


def test_day_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = reports.version_rollout_share(spark, os.path.join(data_root(), "sf0.01")).agg(F.min("day"), F.max("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(out[0]) >= "2026-03-01" and str(out[1]) <= "2026-03-31"


@pytest.mark.parametrize("folder", FOLDERS)
def test_retrieval_staleness_by_version(spark, folder):
    st, cat = staged(folder), catalog(folder).set_index("doc_id")
    ws = lambda s: " ".join(s.split())
    acc = {}
    for r in st.itertuples(index=False):
        day = None if pd.isna(r.timestamp_start) else r.timestamp_start.tz_convert("UTC").date()
        for d in r.retrieved_docs if r.retrieved_docs is not None else []:
            d = d or {}
            i, c = ((d.get("metadata") or {}).get("id")), d.get("content")
            if i is None or c is None or i not in cat.index:
                continue
            a = acc.setdefault((day, r.graph_version), [0, 0, 0])
            a[0] += 1
            cc = cat.loc[i, "content"]
            if ws(c) != ws(cc):
                a[1] += 1
            elif c != cc:
                a[2] += 1
    expected = [(k[0], k[1], a, b, c, round(100.0 * b / a + 1e-12, 2)) for k, (a, b, c) in acc.items()]
    out = reports.retrieval_staleness_by_version(spark, os.path.join(data_root(), folder))
    cols = ["day", "graph_version", "matched_passages", "stale_passages", "whitespace_only_passages", "stale_pct"]
    assert_same_rows(out, expected, cols)


FLAG_ORDER = ["overall_success", "faithfulness", "answer_relevance", "handles_irrelevance", "includes_key_info",
              "routing_correct", "response_appropriateness", "history_relevance", "document_relevance", "is_safe",
              "is_clear", "persona_adherence", "follows_rules", "format_valid", "context_relevance"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_flag_cofailure(spark, folder):
    st = staged(folder)
    elements = [e or {} for evs in st["evaluations"] if evs is not None for e in evs]
    expected = []
    for a, b in itertools.combinations(FLAG_ORDER, 2):
        assessed = sum(1 for e in elements if e.get(a) is not None and e.get(b) is not None)
        both = sum(1 for e in elements if e.get(a) is False and e.get(b) is False)
        if assessed:
            pct = float(Decimal(repr(100.0 * both / assessed)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            expected.append((a, b, assessed, both, pct))
    out = reports.flag_cofailure(spark, os.path.join(data_root(), folder))
    assert_same_rows(out, expected, ["flag_a", "flag_b", "assessed", "both_false", "cofailure_pct"])


def test_sessions_span_many_buckets(spark):
    # Invented turn starts: a ten-hour session of turns 20 minutes apart, then a gap of
    # 31 minutes, one of exactly 30 minutes, a tie, and a second thread.
    t0 = datetime(2026, 3, 5, 22, 50, tzinfo=timezone.utc)
    starts = [t0 + timedelta(minutes=20 * i) for i in range(30)]
    last = starts[-1]
    starts += [last + timedelta(minutes=31), last + timedelta(minutes=61), last + timedelta(minutes=61)]
    rows = [("t1", f"r{i}", i, s) for i, s in enumerate(starts)] + [("t2", "x", 0, t0), ("t2", "x", 1, t0 + timedelta(hours=2))]
    df = spark.createDataFrame(rows, "thread_id string, run_id string, turn_index long, timestamp_start timestamp")
    out = sorted((r["thread_id"], r["turns"], r["duration_s"]) for r in thread_sessions(df).collect())
    assert out == [("t1", 3, 1800.0), ("t1", 30, 29 * 1200.0), ("t2", 1, 0.0), ("t2", 1, 0.0)]
