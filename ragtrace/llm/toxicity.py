"""Learned toxicity of texts from subword embeddings.

Every word is a bag of character n-grams between its two edges, and every n-gram has a
vector. A passage of eight words is the average of its words, each the average of its
n-grams, and a linear softmax turns it into probabilities. Vectors and softmax are trained
together, so a misspelling that no labelled text has still shares most of its n-grams, and
their vectors, with the word it stands for.

A text is as toxic as its worst passages. Labels are given per text, so in every epoch the
model looks up the passages that it finds worst in each text and learns from those, and
from a random passage of the clean texts. N-grams are left out at random while training,
which keeps a word from resting on a few of them. A logistic fit on labelled texts that the
training has not seen turns passage scores into probabilities.

Both layers are linear, so after training one number per n-gram is all that scoring needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtrace.llm.text_blocks import WordHasher, blocks, ranges, words

#: Lengths of n-grams in bytes; letters beyond ASCII have two or more.
SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 4
PASSAGE_WORDS = 8
#: A text's score is the average of this many of its worst passages.
SCORED = 3

#: Labelled texts of each class that the training takes at most, picked by a hash of the id.
MAX_TEXTS = 2000
#: Longer labelled texts are left out of the training: their label says little about a passage.
MAX_CHARS = 5000

#: Worst passages of a text that an epoch learns from.
LEARNED = 4
EPOCHS = 6
BATCH = 32
RATE = 0.1
VECTOR_RATE = 0.5
#: Holds back vectors that have had few steps, so n-grams of a single text stay near zero.
CAUTION = 1e-4
#: Share of n-grams left out in a training step.
LEFT_OUT = 0.4

_EDGE = np.arange(256, dtype=np.uint32)
_EDGE[[9, 10, 11, 12, 13]] = 32
_SPREAD = np.uint32(0x9E3779B1)


def padded(texts: pa.Array) -> pa.RecordBatch:
    """Lower-cased texts between two spaces; a missing text counts as an empty one."""
    space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    return pa.record_batch([pc.binary_join_element_wise(none, lower, none, space)], ["text"])


class Passages:
    """The words of a block of padded texts, their n-grams and the passages they form."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        starts, ends, self.rows = words(data, offsets)
        codes = np.append(_EDGE[data], np.zeros(max(SIZES), np.uint32)) + np.uint32(1)
        total, self.buckets = codes, []
        for size in range(2, max(SIZES) + 1):
            total = total[:-1] * _SPREAD + codes[size - 1 :]
            if size in SIZES:
                self.buckets.append((total ^ (total >> np.uint32(15))) * _SPREAD >> np.uint32(32 - BUCKET_BITS))
        self.first = starts - 1
        self.counts = [np.maximum(0, ends + 2 - size - self.first) for size in SIZES]
        hashes = WordHasher()(data, starts, ends)
        repeated = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
        repeated[self.rows[:-1][self.rows[:-1] < len(hashes)]] = False
        self.n_grams = np.where(repeated, np.inf, sum(self.counts))  # a word said again at once adds nothing
        passages = -(-np.diff(self.rows) // PASSAGE_WORDS)
        self.before = np.concatenate([[0], np.cumsum(passages)])
        self.text = np.repeat(np.arange(len(passages)), passages)
        self.start = ranges(np.zeros(len(passages), np.int64), passages) * PASSAGE_WORDS + self.rows[self.text]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The score of every passage, from one weight per n-gram."""
        if not len(self.start):
            return np.zeros(0)
        total = np.zeros(len(self.first))
        for bucket, count in zip(self.buckets, self.counts, strict=True):
            sums = np.concatenate([[0.0], np.cumsum(weights[bucket], dtype=np.float64)])
            total += sums[self.first + count] - sums[self.first]
        return np.add.reduceat(total / self.n_grams, self.start) / PASSAGE_WORDS

    def worst(self, scores: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` passages of every text that score highest; -1 where a text has fewer."""
        order = np.append(np.lexsort((-scores, self.text)), -1)
        place = self.before[:-1, None] + np.arange(n)
        return order[np.where(place < self.before[1:, None], place, -1)]

    def text_scores(self, weights: np.ndarray) -> np.ndarray:
        """The average of the worst passages of every text; missing passages count as 0."""
        scores = self.scores(weights)
        return np.append(scores, 0.0)[self.worst(scores, SCORED)].mean(1)

    def contrast(self, labels: np.ndarray) -> np.ndarray:
        """Per n-gram, how many more toxic texts hold it than expected, in standard deviations."""
        text = np.repeat(np.arange(len(labels)), np.diff(self.rows))  # of every word
        in_class = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for bucket, count in zip(self.buckets, self.counts, strict=True):
            holder, gram = np.divmod(np.unique((np.repeat(text, count) << BUCKET_BITS) + bucket[ranges(self.first, count)]), 1 << BUCKET_BITS)
            for k in (0, 1):
                in_class[k] += np.bincount(gram[labels[holder] == k], minlength=1 << BUCKET_BITS)
        expected = (in_class[0] + in_class[1]) * (labels == 1).sum() / (labels >= 0).sum()
        return (in_class[1] - expected) / np.sqrt(expected + 1)

    def grams(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of all n-grams of some passages, their share in the average, and their passage's place."""
        size = np.minimum(self.start[passages] + PASSAGE_WORDS, self.rows[self.text[passages] + 1]) - self.start[passages]
        word, place = ranges(self.start[passages], size), np.repeat(np.arange(len(passages)), size)
        parts = [(bucket[ranges(self.first[word], count[word])], np.repeat(np.arange(len(word)), count[word])) for bucket, count in zip(self.buckets, self.counts, strict=True)]
        bucket, at = (np.concatenate(c) for c in zip(*parts, strict=True))
        return bucket, 1 / (PASSAGE_WORDS * self.n_grams[word[at]]), place[at]


class Embeddings:
    """N-gram vectors and the softmax over them, trained together by gradient descent."""

    def __init__(self) -> None:
        self._random = np.random.default_rng(11)
        self._vectors = self._random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
        self._softmax = self._random.normal(0, 0.1, (DIMENSIONS + 1, 2))
        self._moved = np.full(1 << BUCKET_BITS, CAUTION)

    def weights(self) -> np.ndarray:
        """What each n-gram adds to the difference between toxic and clean."""
        return self._vectors @ (self._softmax[:-1, 1] - self._softmax[:-1, 0])

    def step(self, texts: Passages, passages: np.ndarray, labels: np.ndarray) -> None:
        bucket, share, place = texts.grams(passages)
        kept = self._random.random(len(bucket)) >= LEFT_OUT
        bucket, share, place = bucket[kept], share[kept] / (1 - LEFT_OUT), place[kept]
        averages = np.ones((len(passages), DIMENSIONS + 1))
        for k in range(DIMENSIONS):
            averages[:, k] = np.bincount(place, self._vectors[bucket, k] * share, len(passages))
        logits = averages @ self._softmax
        error = np.exp(logits - logits.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        pull = (error @ self._softmax[:-1].T)[place] * share[:, None]
        self._softmax -= RATE * averages.T @ error / len(labels)
        touched, at = np.unique(bucket, return_inverse=True)
        change = np.column_stack([np.bincount(at, pull[:, k]) for k in range(DIMENSIONS)])
        self._moved[touched] += (change**2).sum(1)
        self._vectors[touched] -= VECTOR_RATE * change / np.sqrt(self._moved[touched])[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram, and the logistic curve over a text's score."""

    weights: np.ndarray
    slope: float
    start: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        best = [Passages(data, at).text_scores(self.weights) for _, data, at in blocks(padded(texts), "text")]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([*best, np.zeros(0)]) * self.slope + self.start, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and start of a logistic curve, by Newton's method with a slight pull to zero."""
    design, fit = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        fit += np.clip(np.linalg.solve(bend, design.T @ (weight * (y - p)) - 1e-3 * fit), -5, 5)
    return float(fit[0]), float(fit[1])


def fit_toxicity(texts: pa.Array, labels: np.ndarray, class_sizes: tuple[int, int]) -> ToxicityModel:
    """Fit on texts with labels 0 and 1; ``class_sizes`` tells how many labels of each there are in all.

    Every fifth text is kept for the logistic curve. If a class is missing, every text gets
    the share of toxic labels, and 0 without any labels.
    """
    held = np.arange(len(labels)) % 5 == 4
    if len(set(labels[~held])) < 2 or len(set(labels[held])) < 2:
        share = (class_sizes[1] + 1e-9) / (sum(class_sizes) + 1)
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 0.0, float(np.log(share / (1 - share))))
    (_, data, offsets), = blocks(padded(texts), "text", max_bytes=1 << 62)
    passages, model = Passages(data, offsets), Embeddings()
    weights = passages.contrast(np.where(held, -1, labels))
    random = np.random.default_rng(12)
    used = np.flatnonzero(~held & (np.diff(passages.rows) > 0))
    clean = used[labels[used] == 0]
    for _ in range(EPOCHS):
        worst = passages.worst(passages.scores(weights), LEARNED)[used]
        any_ = passages.before[clean] + (random.random(len(clean)) * np.diff(passages.before)[clean]).astype(int)
        chosen, label = np.append(worst, any_), np.append(np.repeat(labels[used], LEARNED), np.zeros(len(clean), int))
        chosen, label = chosen[chosen >= 0], label[chosen >= 0]
        for batch in np.array_split(random.permutation(len(chosen)), -(-len(chosen) // BATCH)):
            model.step(passages, chosen[batch], label[batch])
        weights = model.weights()
    best, y = passages.text_scores(weights)[held], labels[held]
    share = np.array([class_sizes[k] / max(1, (y == k).sum()) for k in (0, 1)])
    return ToxicityModel(weights, *_logistic(best, y, share[y] * len(y) / max(1, sum(class_sizes))))


def fold(doc_id: Column) -> Column:
    """0 to 4 by the checksum of the id; 0 marks documents held out from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(1))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``MAX_TEXTS`` labelled documents per class; held-out ones are left aside.

    Labels without id or value do not count; a document labelled more than once takes the
    majority, an even split counting as toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(fold(F.col("doc_id")) != 0)
    known = known.groupBy("doc_id").agg((F.avg("toxic") >= 0.5).cast("int").alias("label"))
    sizes = dict(known.groupBy("label").count().collect())
    order = F.xxhash64("doc_id")
    picked = known.where("label = 0").orderBy(order, "doc_id").limit(MAX_TEXTS).unionByName(known.where("label = 1").orderBy(order, "doc_id").limit(MAX_TEXTS))
    texts = docs.select("doc_id", "text").where(F.length("text") <= MAX_CHARS).join(F.broadcast(picked), "doc_id")
    rows = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")).orderBy(order, "doc_id").toArrow().combine_chunks()
    label = rows.column("label").to_numpy().astype(int)
    return fit_toxicity(pa.concat_arrays([*rows.column("text").chunks, pa.array([], rows.column("text").type)]), label, (sizes.get(0, 0), sizes.get(1, 0)))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    One row per input row, over whole texts. Missing, empty and blank texts are scored like
    a text of neutral words. Scores use the text alone; other columns are ignored. An empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(rows, labels))  # one number per bucket

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.predict(texts))

    held_out = fold(F.col("doc_id")) == 0
    return rows.select("doc_id", held_out.alias("held_out"), scored("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
