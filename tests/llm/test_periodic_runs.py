"""Periodic runs against a scan of every period, on made-up texts."""

import random
import re

import numpy as np

from ragtrace.llm.periodic_runs import find_periodic_runs, periodic_runs
from ragtrace.llm.text_blocks import mix


def runs_by_scan(words):
    """Start, length and period of every run, trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_random_sequences_equal_a_full_scan():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            part = [rng.randrange(6) for _ in range(rng.randint(1, 9))]
            words += (part * 9)[: rng.randint(0, 40)]
        ids = mix(np.array(words, np.uint64) + np.uint64(7))
        found = periodic_runs(ids, np.array([0]), np.array([len(words)]))
        assert [tuple(map(int, r)) for r in found] == runs_by_scan(words)


def test_very_long_texts_with_long_periods_and_with_one_word():
    rng = np.random.default_rng(2)
    part = rng.integers(0, 10**6, 100_000)
    found = periodic_runs(mix(np.tile(part, 3).astype(np.uint64)), np.array([0]), np.array([300_000]))
    assert found.tolist() == [[0, 300_000, 100_000]]
    assert periodic_runs(mix(np.full(300_000, 5, np.uint64)), np.array([0]), np.array([300_000])).tolist() == [[0, 300_000, 1]]


def test_texts_of_a_table(spark):
    texts = ["a b " * 8 + "c", "x " * 40, None, "", " \t\n", "one", "no run in this text", "ä b ö\n" * 7 + "end", "a b " * 8 + "c", "Ab ab " * 6, "a b c d e f " * 2]
    rows = [(i, t, "extra", 1, 2) for i, t in enumerate(texts)] + [(None, "x " * 12, None, None, None), (3, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, start int, collapsed int")
    found = find_periodic_runs(docs).collect()
    assert len(found) == len(rows)
    texts_by_id = [(r[0], r[1]) for r in rows]
    for row in found:
        text = next(t for i, t in texts_by_id if i == row.doc_id) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected = sorted(runs_by_scan(words), key=lambda r: (r[0], r[2]))
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert find_periodic_runs(docs.limit(0)).collect() == []
