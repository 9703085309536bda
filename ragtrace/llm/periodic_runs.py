"""Periodic runs: stretches of a text whose words repeat at a fixed distance.

A run is a stretch of words in which words ``period`` apart are identical, at least twelve
words and two periods long, that no neighbouring word extends; its period is the smallest
that fits. Menus, counters, looping model output and copied blocks show up as runs.

Every word of a run occurs at least twice in it. So a word that occurs only once within a
segment of the text belongs to no run there and splits the segment; the pieces are counted
anew, and split again, until every word of every piece repeats. Pieces shorter than a run
can be are dropped, which leaves little of an ordinary text.

What survives is scanned lag by lag. A run of period ``lag`` holds ``lag`` neighbouring
words that equal those ``lag`` later, so one of every ``lag`` words is probed, and each match
is extended both ways by comparing hashes of whole stretches. All lags together take
n log n probes, so very long texts need no limit on the period.

Words and stretches are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragtrace.llm.text_blocks import WordHasher, blocks, mix, ranges, words

MIN_WORDS = 12
_BASE = np.uint64(0xD6E8FEB86659FD93)

RUN = "struct<start:long,length:long,period:long>"


def repeating_segments(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the segments [first, last) at words that occur once in them, until none is left."""
    stable: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        long = last - first >= MIN_WORDS
        first, last = first[long], last[long]
        if not len(first):
            break
        size = last - first
        at, segment = ranges(first, size), np.repeat(np.arange(len(first)), size)
        _, word, counts = np.unique(mix(hashes[at] + segment.astype(np.uint64) * _BASE), return_inverse=True, return_counts=True)
        single = counts[word] == 1
        split = np.zeros(len(first), bool)
        split[segment[single]] = True
        stable.append((first[~split], last[~split]))
        cuts = at[single]
        first, last = np.sort(np.append(first[split], cuts + 1)), np.sort(np.append(last[split], cuts))
    if not stable:
        return first, last
    return np.concatenate([f for f, _ in stable]), np.concatenate([e for _, e in stable])


class _Stretches:
    """Compares stretches of a word sequence by hash."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(hashes), _BASE)]), dtype=np.uint64)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self._powers[:-1], out=self._sums[1:])

    def equal_words(self, at: np.ndarray, lag: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on equal those ``lag`` later, up to ``room``; backwards if step is -1."""
        found = np.zeros(len(at), np.int64)
        size = 1 << int(room.max(initial=0)).bit_length()
        while size:
            tried = found + size
            open_ = np.flatnonzero(tried <= room)
            start, shift, n = at[open_], lag[open_], tried[open_]
            low, high = (start, start + n) if step > 0 else (start - n, start)
            same = (self._sums[high] - self._sums[low]) * self._powers[shift] == self._sums[high + shift] - self._sums[low + shift]
            found[open_[same]] += size
            size >>= 1
        return found


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, in order: multiples of its period find a stretch again."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def periodic_runs(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All runs of the texts [first, last) of a word sequence: rows of start, length and period.

    Starts count within the whole sequence; rows are in order of start, then length.
    """
    first, last = repeating_segments(hashes, first, last)
    found = [np.zeros((0, 3), np.int64)]
    if len(first):
        stretches, low = _Stretches(hashes), 1
        reach, period = np.zeros(len(hashes), np.int64), np.ones(len(hashes), np.int64)  # a run found so far at each word
        while low * 2 <= (last - first).max():
            wide = last - first >= 2 * low
            first, last = first[wide], last[wide]
            lags = np.minimum(2 * low - 1, (last - first) // 2) - low + 1
            segment, lag = np.repeat(np.arange(len(first)), lags), ranges(np.full(len(first), low), lags)
            probes = (last[segment] - first[segment] - 1) // lag
            probe = ranges(np.zeros(len(lag), np.int64), probes)
            segment, lag = np.repeat(segment, probes), np.repeat(lag, probes)
            at = first[segment] + probe * lag
            # a multiple of a known run's period only finds that run again
            match = (hashes[at] == hashes[at + lag]) & ((at + lag >= reach[at]) | (lag % period[at] != 0))
            segment, lag, at = segment[match], lag[match], at[match]
            start = at - stretches.equal_words(at, lag, at - first[segment], -1)
            length = at + stretches.equal_words(at, lag, last[segment] - at - lag, 1) + lag - start
            run = length >= np.maximum(MIN_WORDS, 2 * lag)
            runs = _smallest_periods(np.column_stack([start, length, lag])[run])
            start, length, lag = runs[np.argsort(runs[:, 1], kind="stable")].T
            inside = ranges(start, length)
            reach[inside], period[inside] = np.repeat(start + length, length), np.repeat(lag, length)
            found.append(runs)
            low *= 2
    return _smallest_periods(np.concatenate(found))


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, dropped: np.ndarray) -> list[str]:
    """The kept words of every text, joined by one space."""
    kept = np.flatnonzero(~dropped)
    row = np.searchsorted(rows, kept, "right") - 1
    joined = np.ones(len(kept), bool)  # a space follows all but the last kept word of a text
    joined[:-1] = row[1:] == row[:-1]
    joined[-1:] = False
    size = ends[kept] - starts[kept] + joined
    out = np.append(data, np.uint8(32))[ranges(starts[kept], size)]
    sums = np.concatenate([[0], np.cumsum(size)])
    out[sums[1:][joined] - 1] = 32
    at = sums[np.searchsorted(kept, rows)]
    return [out[i:j].tobytes().decode() for i, j in zip(at[:-1], at[1:], strict=True)]


def _annotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(exact=True)
    for batch in batches:
        for part, data, offsets in blocks(batch, "text"):
            starts, ends, rows = words(data, offsets)
            runs = periodic_runs(hasher(data, starts, ends), rows[:-1], rows[1:])
            start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
            covered = np.zeros(len(starts) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, start + length, -1)
            text = np.searchsorted(rows, start, "right") - 1
            structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start - rows[text], length, period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(rows))), pa.int32()), structs)
            collapsed = pa.array(_collapsed(data, starts, ends, rows, np.cumsum(covered[:-1]) > 0), pa.string())
            yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(rows), pa.int64()), lists, collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to one period.

    Columns: doc_id; n_words; ``runs``, an array of start (word number from 0), length and
    period in words, in order of start, then period; ``collapsed``, the words that no run
    holds after its first period, joined by one space. Words are runs of characters other
    than ASCII white space and are compared as they stand.

    One row per input row, repeated rows included. Missing, empty and blank texts have no
    words, no runs and an empty collapsed text. Only the two named columns are read. An empty
    table gives an empty result. A text is searched whole by one task, in memory of a few
    hundred bytes per word.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_annotated, f"doc_id {id_type}, n_words long, runs array<{RUN}>, collapsed string")
