"""Packing tokenised documents into sequences of fixed length with hardly any padding.

Only the number of pieces of each length matters for a packing, and there are no more
lengths than a sequence has tokens. So the plan is made from that small table of counts,
however large the corpus is: for each length, longest first, an index of available single,
pair and triple sums is asked for combinations that fill the gap exactly, and as many
sequences as the counts allow are planned at once. What remains goes where it leaves the
smallest gap. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.llm.common import stored

PIECES = "doc_id long, piece int, start long, length long, ids binary"

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of one length are numbered in groups of about this many, each sorted by one task.
GROUP_ROWS = 5_000


@cache
def byte_encoder(vocabulary: str):
    """An encoder for the byte-level BPE vocabulary of a ``tokenizers`` JSON text.

    Gives the ids that the ``tokenizers`` library gives, several times as fast.
    """
    import tiktoken

    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    model = json.loads(vocabulary)
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = byte_encoder(vocabulary.value)
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        for first in range(0, len(texts), 500):
            rows = []
            for doc_id, text in zip(batch.column("doc_id")[first : first + 500].to_pylist(), texts[first : first + 500].to_pylist(), strict=True):
                ids = np.append(encoder.encode_to_numpy(text, disallowed_special=()), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, k, i, j - i, ids[i:j].tobytes()) for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut; then all pieces but the first are full. ``ids`` holds
    little-endian unsigned 32-bit ids, ``start`` the number of ids before the piece. A
    missing or empty text gives the end id alone. Repeated rows and ids give their own
    pieces; other columns are ignored. Special token names in a text are ordinary text.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_pieces, vocabulary=vocabulary, capacity=capacity, end_id=end_id), PIECES)


def _exact_fill(counts: np.ndarray, gap: int, least: int, most: int) -> tuple[int, ...] | None:
    """One to three available lengths from ``least`` to ``most`` that add up to ``gap``."""
    there = counts > 0
    there[:least] = False
    if gap <= most and there[gap]:
        return (gap,)
    a = np.arange(min(gap - 1, most), 0, -1)
    pair = lambda total, a: there[a] & there[total - a] & ((a != total - a) | (counts[a] > 1))
    at = a[(a >= gap - a) & pair(gap, a)]
    if len(at):
        return int(at[0]), int(gap - at[0])
    for x in a[there[a]]:
        rest = gap - int(x)
        b = np.arange(min(rest - 1, int(x)), 0, -1)
        b = b[(b >= rest - b)]
        for y in b[there[b] & there[rest - b]]:
            found = (int(x), int(y), rest - int(y))
            if all(counts[v] >= found.count(v) for v in found):
                return found
    return None


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which lengths; ``counts[n]`` is the number of pieces of length n.

    Short pieces are worth keeping for gaps that nothing fills exactly. How many to keep
    depends on the counts, so the plan is made for several shortest partners and the one
    with the fewest sequences wins.
    """
    shortest = [1] + [capacity >> k for k in range(8, 0, -1) if capacity >> k > 1]
    return min((_plan_from(counts, capacity, least) for least in shortest), key=lambda plan: sum(n for n, _ in plan))


def _plan_from(counts: np.ndarray, capacity: int, least: int) -> list[tuple[int, tuple[int, ...]]]:
    """The plan whose exact combinations use no piece shorter than ``least``."""
    counts, plan = counts.copy(), []

    def take(lengths: tuple[int, ...]) -> int:
        n = min(int(counts[v]) // lengths.count(v) for v in lengths)
        for v in lengths:
            counts[v] -= n
        return n

    rest = np.zeros_like(counts)
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1  # so that it is not found as its own partner
            fill = () if longest == capacity else _exact_fill(counts, capacity - longest, least, longest)
            counts[longest] += 1
            if fill is None:
                rest[longest], counts[longest] = counts[longest], 0
            else:
                plan.append((take((longest, *fill)), (longest, *fill)))

    open_bins: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in range(capacity, 0, -1):
        left = int(rest[length])
        while left:
            gap = min((g for g, bins in open_bins.items() if g >= length and bins), default=None)
            n, held = open_bins[gap].pop() if gap is not None else (-(-left // (capacity // length)), ())
            gap = capacity if gap is None else gap
            used = min(n, left)
            if used < n and held:
                open_bins[gap].append((n - used, held))
            left -= used
            open_bins.setdefault(gap - length, []).append((used, (*held, length)))
    return plan + [b for bins in open_bins.values() for b in bins]


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Length, first and last number of its pieces, first sequence and offset, for each place of the plan."""
    used: dict[int, int] = {}
    sequence, out = 0, []
    for n, lengths in plan:
        offset = 0
        for v in lengths:
            first = used.get(v, 0)
            out.append((v, first, first + n - 1, sequence, offset))
            used[v], offset = first + n, offset + v
        sequence += n
    return out


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Every piece gets one place; places in a sequence follow each other without gaps from 0.
    All columns stay, except that own columns named like the two new ones or ``_row`` are
    replaced. An empty table gives an empty result. The pieces are written to the shared
    checkpoint folder first, so that each keeps its number if a task runs again.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    places = _places(packing_plan(counts, capacity))
    places = spark.createDataFrame(places or [(0, 0, 0, 0, 0)], "length long, _first long, _last long, _sequence long, offset long")

    # at most ``capacity`` rows
    groups = spark.createDataFrame([(v, -(-n // GROUP_ROWS)) for v, n in enumerate(counts.tolist()) if n] or [(0, 1)], "length long, _groups long")
    grouped = rows.join(F.broadcast(groups), "length").withColumn("_group", F.pmod("_row", "_groups")).drop("_groups")
    ahead = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("length", "_group").count().select("length", "_group", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy("_row")) - 1
    numbered = grouped.withColumn("_number", number).join(before, ["length", "_group"]).withColumn("_number", F.col("_number") + F.col("_before"))
    # the plan has a bounded number of rows, whatever the corpus
    placed = numbered.join(F.broadcast(places), (numbered["length"] == places["length"]) & F.col("_number").between(F.col("_first"), F.col("_last"))).drop(places["length"])
    return placed.select(*[c for c in rows.columns if c != "_row"], (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset")
