"""Learned document quality: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen statistics of a text.
Each partition of labelled rows sums its part of the normal equations; the sums are all
that is solved for, so any number of labels can be used. An isotonic fit on labelled rows
that the regression has not seen turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtrace.llm.common import stored
from ragtrace.llm.text_blocks import WordHasher, blocks, shingles, words

FEATURES = 256
RIDGE = 1e-3
#: Raw scores are counted in this many bins for the calibration.
BINS = 2000

#: Classes of bytes whose shares of a text are statistics.
BYTE_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>^~=@", "|", "!?", ".,;:", "\n")
_CLASS = np.zeros(256, np.uint8)
for _k, _members in enumerate(BYTE_CLASSES):
    _CLASS[list(_members.encode())] = _k + 1
STATISTICS = len(BYTE_CLASSES) + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: sizes, byte classes and repetition, all over whole texts."""
    hasher, out = WordHasher(), []
    for _, data, offsets in blocks(pa.record_batch([texts], ["text"]), "text"):
        starts, ends, rows = words(data, offsets)
        hashes = hasher(data, starts, ends)
        kinds = _CLASS[data]
        for i, j, first, last in zip(rows[:-1], rows[1:], offsets[:-1], offsets[1:], strict=True):
            n, size = max(1, j - i), max(1, last - first)
            runs = shingles(hashes[i:j])
            lengths = ends[i:j] - starts[i:j]
            shares = np.bincount(kinds[first:last], minlength=len(BYTE_CLASSES) + 1)[1:] / size
            repeated = 1 - len(np.unique(runs)) / max(1, len(runs))
            spread = len(np.unique(hashes[i:j])) / n**0.8
            out.append([np.log1p(last - first), np.log1p(j - i), lengths.sum() / n, (lengths > 15).sum() / n, repeated, spread, *np.sqrt(shares)])
    return np.array(out).reshape(-1, STATISTICS)


def statistics(text: Column | str) -> Column:
    """The statistics of a text column as an array column."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    return measured(text)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """Kernel weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, with a constant."""
        random = np.random.default_rng(5)
        turn, shift = random.normal(0, STATISTICS**-0.5, (STATISTICS, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)
        z = np.cos(np.clip((stats - self.mean) / self.scale, -8, 8) @ turn + shift) * np.sqrt(2 / FEATURES)
        return np.hstack([z, np.ones((len(z), 1))])

    def score(self) -> Column:
        """Calibrated probability of quality from the array column ``stats``."""

        @F.arrow_udf("double")
        def scored(stats: pa.Array) -> pa.Array:
            return pa.array(np.interp(self.features(_matrix(stats)) @ self.weights, self.raw, self.probability))

        return scored("stats")


def _isotonic(x: np.ndarray, n: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent bins until the positive share never falls; block centres and shares."""
    pools: list[list[float]] = []
    for at, count, hits in zip(x, n, positive, strict=True):
        pools.append([at * count, count, hits])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 1], table[:, 2] / table[:, 1]


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on rows with ``stats``, ``label`` (0 or 1) and boolean ``calibrates``.

    Rows marked ``calibrates`` set the probabilities, the others the regression. Without
    any rows every text gets 0.5.
    """
    flat = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    at = [F.col("stats")[k] for k in range(STATISTICS)]
    found = rows.agg(F.count("*"), *[f(c) for c in at for f in (F.avg, F.stddev_pop)]).first()
    if not found[0]:
        return flat
    moments = np.array(found[1:], float)
    model = QualityModel(moments[::2], np.where(moments[1::2] > 1e-9, moments[1::2], 1.0), flat.weights, flat.raw, flat.probability)

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column("stats")))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.record_batch([pa.array(range(FEATURES + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "sums"])

    def added(group: pa.Table) -> pa.Table:
        sums = _matrix(group.column("sums").combine_chunks()).sum(0)
        return pa.table([group.column("line").slice(0, 1), pa.array([sums], pa.list_(pa.float64()))], ["line", "sums"])

    parts = rows.where("not calibrates").select("stats", F.col("label").cast("double")).mapInArrow(partial_sums, "line int, sums array<double>")
    lines = sorted(parts.groupBy("line").applyInArrow(added, "line int, sums array<double>").collect())  # one row per feature
    if not lines:
        return flat
    equations = np.array([line["sums"] for line in lines])
    n = max(1.0, equations[-1, -2])
    weights = np.linalg.solve(equations[:, :-1] + RIDGE * n / FEATURES * np.eye(FEATURES + 1), equations[:, -1])

    identity = np.linspace(-1, 2, 2)
    raw = QualityModel(model.mean, model.scale, weights, identity, identity)
    binned = rows.where("calibrates").select(F.round(raw.score() * BINS / 3).alias("at"), "label").groupBy("at").agg(F.count("*").alias("n"), F.sum("label").alias("hits"))
    bins = np.array(sorted(binned.collect()), float).reshape(-1, 3)  # at most ``BINS`` rows
    if not len(bins):
        return QualityModel(model.mean, model.scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return QualityModel(model.mean, model.scale, weights, *_isotonic(bins[:, 0] * 3 / BINS, bins[:, 1], bins[:, 2]))


def fold(doc_id: Column) -> Column:
    """0, 1 or 2 by the checksum of the id; 1 marks documents held out from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3, F.lit(0))


def train_quality(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit from ``measured`` (doc_id, stats) and ``labels`` (doc_id, quality), held-out rows left aside.

    Labels without id or value do not count; a document labelled more than once takes the majority.
    """
    label = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    rows = measured.join(label, "doc_id").where(fold(F.col("doc_id")) != 1)
    return fit_quality(stored(rows.select("stats", "label", (fold(F.col("doc_id")) == 2).alias("calibrates")), "labelled"))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    One row per input row. Missing and empty texts are scored by their statistics like any
    other. Scores use the text alone; other columns are ignored. Empty tables give an empty
    result, and without labels every score is 0.5.
    """
    measured = stored(docs.select(F.col(id_col).alias("doc_id"), statistics(F.col(text_col)).alias("stats")), "statistics")
    model = train_quality(measured, labels)
    held_out = fold(F.col("doc_id")) == 1
    return measured.select("doc_id", held_out.alias("held_out"), model.score().alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose predicted quality is 1, with all their columns."""
    measured = stored(docs.select("doc_id", statistics("text").alias("stats")), "statistics")
    model = train_quality(measured, labels)
    names = docs.columns
    scored = docs.select(F.struct(*names).alias("row"), statistics("text").alias("stats")).select("row", model.score().alias("score"))
    return scored.where("score >= 0.5").select("row.*")
