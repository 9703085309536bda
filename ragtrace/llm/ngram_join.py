"""Near-duplicate documents: an exact similarity join on word n-grams.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75. The join partitions the data vertically. All shingles of the corpus have one
global order, frequent shingles last; that order is cut into fragments, each fragment is
searched and counted on its own, and partial overlaps are summed per pair.

1. ``survey`` reads every text once: its number of shingles, a hash of its shingle set
   (texts with equal sets form one class, so copies cost nothing later) and the shingles
   that many texts share.
2. Two sets can only reach the threshold if they share one of the first
   ``size - ceil(0.75 * size) + 1`` shingles of each in the global order. Only these are
   shuffled, packed by fragment, and each fragment proposes pairs of classes whose sizes
   can match. Where many classes meet in one shingle, the few with the smallest hashes are
   pivots, compared with all others, and the whole list is remembered.
3. Each class has a sketch of 512 bits, whether an odd number of its shingles falls on a
   position. Bits that differ between two sketches prove as many shingles that only one set
   has, which rules out most proposed pairs that are not links.
   The sets of the others are cut into fragments of the same order; each fragment
   counts the shingles that a pair has in common and the sums decide exactly.
4. Links give connected components. The pairs of the first pivots are counted first, the
   others only where they are still in different components. From the remembered lists,
   pairs that are still apart are then compared as well, so no component stays split.

Shingles and sets are compared by 64-bit hashes. A chance collision needs billions of
different texts before it becomes likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.llm.common import stored
from ragtrace.llm.components import connected_components
from ragtrace.llm.text_blocks import WordHasher, blocks, mix, shingles, words

#: Similarity threshold as a fraction, kept in whole numbers so that the test is exact.
SHARED, OUT_OF = 75, 100

#: At most so many of the most frequent shingles are placed last in the global order (2 MB).
MAX_FREQUENT = 1 << 17
#: Shingles found in this many texts or more count as frequent.
FREQUENT = 64
#: A task counts shingles over this many at a time.
COUNTED_AT_ONCE = 1_000_000

#: Columns of a set's sketch, 64 bits each.
SKETCH = [f"sketch{k}" for k in range(8)]

SURVEY = "doc_id long, n_shingles long, class long, shingle long, n long, " + ", ".join(f"{c} long" for c in SKETCH)
PACKED = "fragment int, shingles binary, classes binary, sizes binary"
PROPOSED = "a long, b long, n long, pivot int, shingle long, size long"
SEGMENTS = "class long, size long, fragment int, part array<long>"


def shingle_sets(batch: pa.RecordBatch, text_col: str, hasher: WordHasher) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of a batch with the sorted distinct shingle hashes of each text."""
    for part, data, offsets in blocks(batch, text_col):
        starts, ends, rows = words(data, offsets)
        hashes = hasher(data, starts, ends)
        yield part, [np.unique(shingles(hashes[i:j])) for i, j in zip(rows[:-1], rows[1:], strict=True)]


def set_class(shingle_set: np.ndarray) -> int:
    """A hash of a whole shingle set (0 for an empty one)."""
    if not len(shingle_set):
        return 0
    return int(mix(mix(shingle_set ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(shingle_set)))[0].view(np.int64))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit numbers per set: the parity of its shingles on each bit position."""
    bits = 64 * len(SKETCH)
    odd = np.zeros((len(sets), bits), np.uint8)
    for row, s in zip(odd, sets, strict=True):
        row[:] = np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd, axis=1).view(np.int64)


def sketches_allow(a: str, b: str) -> Column:
    """False where the sketches of two sets prove that they cannot reach the threshold.

    ``a`` and ``b`` are the suffixes of both sides' columns.
    """
    differ = sum((F.bit_count(F.col(f"{c}_{a}").bitwiseXOR(F.col(f"{c}_{b}"))) for c in SKETCH), F.lit(0))
    return (OUT_OF + SHARED) * differ <= (OUT_OF - SHARED) * (F.col(f"size_{a}") + F.col(f"size_{b}"))


def _survey(batches: Iterator[pa.RecordBatch], text_col: str, id_col: str) -> Iterator[pa.RecordBatch]:
    hasher, waiting, held = WordHasher(), [], 0
    names = ["doc_id", "n_shingles", "class", "shingle", "n", *SKETCH]

    def repeated() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(waiting or [np.zeros(0, np.uint64)]), return_counts=True)
        found, n = found[n > 1].view(np.int64), n[n > 1]
        none = pa.nulls(len(found), pa.int64())
        return pa.record_batch([none, none, none, pa.array(found), pa.array(n), *[none] * len(SKETCH)], names)

    for batch in batches:
        for part, sets in shingle_sets(batch, text_col, hasher):
            none = pa.nulls(len(sets), pa.int64())
            yield pa.record_batch([part.column(id_col).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_class(s) for s in sets], pa.int64()), none, none, *map(pa.array, sketches(sets).T)], names)
            waiting += sets
            held += sum(map(len, sets))
            if held >= COUNTED_AT_ONCE:
                yield repeated()
                waiting, held = [], 0
    yield repeated()


def frequent_shingles(survey: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent shingles and the binary logarithm of their frequency.

    They only set the global order, which decides how much work the search has, never its
    result; so counts from tasks that saw a shingle once may be missing. The result has at
    most ``MAX_FREQUENT`` entries.
    """
    counted = survey.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
    top = counted.orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).toPandas()
    found = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], np.log2(top["n"].to_numpy(np.float64)[order]).astype(np.uint8)


class GlobalOrder:
    """Puts shingles in the corpus-wide order: rare ones by hash, then frequent ones by level."""

    def __init__(self, found: np.ndarray, level: np.ndarray) -> None:
        self._found, self._level = found, level
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[(found & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def first(self, shingle_set: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` of a sorted set in the global order."""
        maybe = np.flatnonzero(self._maybe[(shingle_set & np.uint64((1 << 20) - 1)).astype(np.int64)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self._found, shingle_set[maybe]), len(self._found) - 1)
            hit = self._found[at] == shingle_set[maybe]
            if hit.any():
                level = np.zeros(len(shingle_set), np.uint8)
                level[maybe[hit]] = self._level[at[hit]]
                return shingle_set[np.argsort(level, kind="stable")[:n]]
        return shingle_set[:n]


def _prefixes(batches: Iterator[pa.RecordBatch], text_col: str, frequent: Broadcast, fragments: int) -> Iterator[pa.RecordBatch]:
    """Each text's first shingles, packed by fragment; a set met again in the task is left out."""
    hasher, order, seen = WordHasher(), GlobalOrder(*frequent.value), set()
    waiting, held = [], 0

    def packed() -> pa.RecordBatch:
        found = np.concatenate([w[0] for w in waiting])
        counts = [len(w[0]) for w in waiting]
        owner = np.repeat(np.array([w[1] for w in waiting], np.int64), counts)
        size = np.repeat(np.array([w[2] for w in waiting], np.int32), counts)
        fragment = (found % np.uint64(fragments)).astype(np.int32)
        by = np.argsort(fragment, kind="stable")
        edges = np.flatnonzero(np.diff(fragment[by], prepend=-1, append=fragments))
        cut = lambda values: pa.array([values[by[i:j]].tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)], pa.binary())
        return pa.record_batch([pa.array(fragment[by[edges[:-1]]]), cut(found), cut(owner), cut(size)], ["fragment", "shingles", "classes", "sizes"])

    for batch in batches:
        for _, sets in shingle_sets(batch, text_col, hasher):
            for s in sets:
                if len(s) and (own := set_class(s)) not in seen:
                    seen.add(own)
                    waiting.append((order.first(s, len(s) - -(-SHARED * len(s) // OUT_OF) + 1), own, len(s)))
                    held += len(waiting[-1][0])
            if held >= COUNTED_AT_ONCE // 2:
                yield packed()
                waiting, held = [], 0
    if waiting:
        yield packed()


def _propose(batches: Iterator[pa.RecordBatch], pivots: int) -> Iterator[pa.RecordBatch]:
    """Pairs of classes that meet in a shingle of this task's fragments, and long lists whole."""
    found, owner, size = [], [], []
    for batch in batches:
        for column, into, kind in (("shingles", found, np.uint64), ("classes", owner, np.int64), ("sizes", size, np.int32)):
            into += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(column)]
    if not found:
        return
    found, owner, size = map(np.concatenate, (found, owner, size))
    by = np.lexsort((owner, found))
    found, owner, size = found[by], owner[by], size[by]
    new = np.ones(len(found), bool)  # copies that different tasks have sent
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner, size = found[new], owner[new], size[new].astype(np.int64)
    _, first, n = np.unique(found, return_index=True, return_counts=True)
    place = np.arange(len(found)) - np.repeat(first, n)
    long = np.repeat(n > pivots + 1, n)
    for k in range(pivots):
        at = np.flatnonzero(place > k)
        if not len(at):
            break
        pivot = at - place[at] + k
        fits = OUT_OF * np.minimum(size[at], size[pivot]) >= SHARED * np.maximum(size[at], size[pivot])
        at, pivot = at[fits], pivot[fits]
        pairs, where = np.unique(np.stack([owner[pivot], owner[at]], 1), axis=0, return_inverse=True)
        counted = np.bincount(where.ravel(), ~long[at], len(pairs)).astype(np.int64)
        none = pa.nulls(len(pairs), pa.int64())
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(counted), pa.array(np.full(len(pairs), k, np.int32)), none, none], ["a", "b", "n", "pivot", "shingle", "size"])
    none = pa.nulls(int(long.sum()), pa.int64())
    yield pa.record_batch([pa.array(owner[long]), none, none, none.cast(pa.int32()), pa.array(found[long].view(np.int64)), pa.array(size[long])], ["a", "b", "n", "pivot", "shingle", "size"])


def can_link(size_a: str, size_b: str, in_long_a: str, in_long_b: str, n: Column) -> Column:
    """False where the first shingles prove that two sets cannot reach the threshold.

    ``n`` is the sum of the partial overlaps of the first shingles, long lists apart; of
    those, a pair shares at most as many as either class has (``in_long``). The first
    shingles of the class whose part of the global order ends earlier are missing from the
    other set unless they were counted, which bounds the whole overlap.
    """
    after = lambda c: F.ceil(SHARED * F.col(c) / OUT_OF) - 1
    most = F.greatest(after(size_a), after(size_b)) + n + F.least(in_long_a, in_long_b)
    return (SHARED + OUT_OF) * most >= SHARED * (F.col(size_a) + F.col(size_b))


def row_filter(keys: DataFrame, max_bits: int = 1 << 27) -> tuple[int, np.ndarray]:
    """A bit for each hash position of the given keys: at most ``max_bits / 8`` bytes.

    Where bits collide, a row outside the table passes as well, which costs time only.
    """
    bits = 1 << 15
    n = keys.count()
    while bits < min(32 * n, max_bits):
        bits *= 2
    position = F.pmod(F.col("key"), F.lit(bits)) + 1  # Spark counts bitmap positions from 1
    maps = keys.groupBy(F.bitmap_bucket_number(position).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    out = np.zeros(bits // 8 + 4096, np.uint8)
    for at, part in maps.collect():
        out[(at - 1) * 4096 : at * 4096] = np.frombuffer(part, np.uint8)
    return bits, out


def _segments(batches: Iterator[pa.RecordBatch], text_col: str, wanted: Broadcast, width: int) -> Iterator[pa.RecordBatch]:
    """The shingle sets of wanted classes, each cut into ``width`` equal parts of the hash range."""
    hasher, seen = WordHasher(), set()
    bits, flags = wanted.value
    for batch in batches:
        for part, sets in shingle_sets(batch, text_col, hasher):
            out = []
            for s, doc_id in zip(sets, part.column("doc_id").fill_null(-1).to_pylist(), strict=True):
                own = set_class(s)
                at = (own ^ doc_id) % bits
                if len(s) and own not in seen and flags[at >> 3] >> (at & 7) & 1:
                    seen.add(own)
                    out.append((own, s))
            if out:
                rows = [(own, len(s), k, cut) for own, s in out for k, cut in enumerate(np.split(s.view(np.int64), np.searchsorted(s, np.arange(1, width, dtype=np.uint64) * np.uint64(2**64 // width)))) if len(cut)]
                cols = list(zip(*rows, strict=True))
                yield pa.record_batch([pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()), pa.array(cols[2], pa.int32()), pa.array(cols[3], pa.list_(pa.int64()))], ["class", "size", "fragment", "part"])


def cut_sets(docs: DataFrame, pairs: DataFrame, classes: DataFrame, fragments: int) -> DataFrame:
    """The sets of all classes in ``pairs``, one row per class and fragment.

    ``classes`` names the first document of each class, whose text gives the set. ``pairs``
    has a column ``step`` that says when a pair is counted; ``needed`` lists the steps and
    sides that use a class, so that each count shuffles only the sets it compares.
    """
    spark = docs.sparkSession
    end = lambda s: pairs.select(F.col(s).alias("class"), F.concat("step", F.lit(f" {s}")).alias("use"))
    ends = stored(end("a").unionByName(end("b")).groupBy("class").agg(F.collect_set("use").alias("needed")), "ends")
    keys = classes.join(ends, "class").select(F.col("class").bitwiseXOR(F.coalesce("first", F.lit(-1))).alias("key"))
    wanted = spark.sparkContext.broadcast(row_filter(keys))
    cut = docs.mapInArrow(partial(_segments, text_col="text", wanted=wanted, width=fragments), SEGMENTS)
    cut = cut.repartition("class").groupBy("class", "fragment").agg(F.first("size").alias("size"), F.first("part").alias("part"))
    return stored(cut.join(ends, "class"), "segments")


def linked_pairs(cut: DataFrame, pairs: DataFrame, step: str) -> DataFrame:
    """The pairs of classes whose sets reach the threshold, by summed partial overlaps."""
    piece = lambda s: cut.where(F.array_contains("needed", f"{step} {s}")).select(F.col("class").alias(s), F.col("size").alias(f"size_{s}"), "fragment", F.col("part").alias(f"part_{s}"))

    def overlaps(pairs: DataFrame, which: Column) -> DataFrame:
        """Shingles in common and the length of both pieces, per pair and fragment."""
        both = pairs.join(piece("a").where(which), "a").join(piece("b").where(which), ["b", "fragment"])
        return both.select("a", "b", "size_a", "size_b", F.size("part_a").alias("of_a"), F.size("part_b").alias("of_b"), F.size(F.array_intersect("part_a", "part_b")).alias("n"))

    reaches = lambda n: OUT_OF * n >= SHARED * (F.col("size_a") + F.col("size_b") - n)
    # the first fragment rules out most pairs, whose other fragments then stay where they are;
    # pairs without a common first fragment are too small to judge by it
    begun = stored(overlaps(pairs, F.col("fragment") == 0), "first-overlaps")
    hopeless = begun.where(~reaches(F.col("n") + F.least(F.col("size_a") - F.col("of_a"), F.col("size_b") - F.col("of_b")))).select("a", "b")
    counted = begun.unionByName(overlaps(pairs.join(hopeless, ["a", "b"], "left_anti"), F.col("fragment") > 0))
    total = counted.groupBy("a", "b", "size_a", "size_b").agg(F.sum("n").alias("n"))
    return stored(total.where(reaches(F.col("n"))).select("a", "b"), "links")


def still_apart(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components."""
    for end in "ab":
        pairs = pairs.join(component.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    return pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", pivots: int = 16, fragments: int = 4, tasks: int | None = None) -> DataFrame:
    """One row per document: its id, number of shingles, component, class and the component's root class.

    ``component_id`` is the smallest id that links can reach, the document itself included.
    ``class`` is equal for documents with equal shingle sets. Texts without words (missing,
    empty or blank) have no shingles and are linked with nothing. Repeated ids are separate
    documents; a missing id never names a component unless the component has no other.
    Columns besides the two named ones are ignored. An empty table gives an empty result.

    ``pivots``: how many classes are compared with all others where classes share a shingle. ``fragments``: pieces of each set in the exact count. ``tasks``: partitions of
    the search, by default the session's number of shuffle partitions; each holds its share
    of a quarter of all shingles in memory.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    survey = stored(docs.mapInArrow(partial(_survey, text_col="text", id_col="doc_id"), SURVEY), "shingle-survey")
    frequent = spark.sparkContext.broadcast(frequent_shingles(survey))
    packed = docs.select("text").mapInArrow(partial(_prefixes, text_col="text", frequent=frequent, fragments=8 * tasks), PACKED)
    proposed = stored(packed.repartition(tasks, "fragment").mapInArrow(partial(_propose, pivots=pivots), PROPOSED), "shingle-pairs")

    long_lists = proposed.where("shingle is not null").select(F.col("a").alias("class"), "shingle", "size")
    classes = survey.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"), *[F.first(c).alias(c) for c in SKETCH])
    in_long = long_lists.groupBy("class").agg(F.count("*").alias("in_long"))
    classes = stored(classes.join(in_long, "class", "left").withColumn("in_long", F.coalesce("in_long", F.lit(0))), "classes")

    met = stored(proposed.where("shingle is null").groupBy("a", "b").agg(F.sum("n").alias("n"), F.min("pivot").alias("pivot")), "met")
    of = lambda s: classes.select(F.col("class").alias(s), F.col("size").alias(f"size_{s}"), F.col("in_long").alias(f"in_long_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in SKETCH])
    pairs = met.join(of("a"), "a").join(of("b"), "b").where(can_link("size_a", "size_b", "in_long_a", "in_long_b", F.col("n")) & sketches_allow("a", "b")).select("a", "b", F.when(F.col("pivot") == 0, "first").otherwise("more").alias("step"))
    pairs = stored(pairs, "pairs")
    cut = cut_sets(docs, pairs, classes, fragments)
    # the first pivot connects most of a family, whose other pairs cannot change anything
    links = linked_pairs(cut, pairs.where("step = 'first'").select("a", "b"), "first")
    component = connected_components(links)
    links = links.unionByName(linked_pairs(cut, stored(still_apart(pairs.where("step = 'more'"), component), "apart"), "more"))
    component = connected_components(links)

    # lists too long to compare whole: members outside a list's main component meet more of
    # the others, and those that still stand apart meet all
    place = F.row_number().over(Window.partitionBy("shingle").orderBy("class"))
    long_lists = stored(long_lists.join(classes.select("class", "in_long", *SKETCH), "class").withColumn("place", place), "long-lists")
    sizes = OUT_OF * F.least("size_x", "size_y") >= SHARED * F.greatest("size_x", "size_y")
    once = (F.col("root_y") == F.col("main")) | (F.col("class_x") < F.col("class_y"))
    for reach in (16 * pivots, None):
        member = long_lists.join(component.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
        split = member.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.mode("root").alias("main")).where("low < high").select("shingle", "main")
        x, y = (member.select("shingle", "place", *[F.col(c).alias(f"{c}_{s}") for c in ("class", "size", "in_long", "root", *SKETCH)]) for s in "xy")
        y = (y if reach is None else y.where(F.col("place") <= reach)).drop("place")
        rest = x.join(split, "shingle").where("root_x != main").join(y, "shingle").where((F.col("root_x") != F.col("root_y")) & once & sizes & can_link("size_x", "size_y", "in_long_x", "in_long_y", F.lit(0)) & sketches_allow("x", "y"))
        rest = rest.select(F.least("class_x", "class_y").alias("a"), F.greatest("class_x", "class_y").alias("b")).distinct()
        rest = stored(rest.join(met.select("a", "b"), ["a", "b"], "left_anti"), "late-pairs")
        if not rest.isEmpty():
            links = links.unionByName(linked_pairs(cut_sets(docs, rest.withColumn("step", F.lit("late")), classes, fragments), rest, "late"))
            component = connected_components(links)
            met = met.select("a", "b").unionByName(rest)

    rows = survey.where("shingle is null").select("doc_id", "n_shingles", "class")
    rows = rows.join(component.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return rows.join(least, "root", "left").select("doc_id", "n_shingles", own.alias("component_id"), "class", "root")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Texts without words are linked with nothing and all stay.
    """

    @F.arrow_udf("long")
    def text_class(texts: pa.Array) -> pa.Array:
        hasher, found = WordHasher(), []
        for _, sets in shingle_sets(pa.record_batch([texts], ["text"]), "text", hasher):
            found += map(set_class, sets)
        return pa.array(found, pa.int64())

    rows = near_duplicates(docs).where("n_shingles > 0")
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "class")).alias("kept")).select(F.coalesce("kept.doc_id", F.lit(-1)).alias("_id"), F.col("kept.class").alias("_class"), F.lit(True).alias("_kept"))
    row = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", F.lit(-1)).alias("_id"), text_class("text").alias("_class"))
    joined = row.join(first, ["_id", "_class"], "left").where("_kept or _class = 0")
    copy = F.row_number().over(Window.partitionBy("_id", "_class").orderBy(F.lit(0)))
    return joined.withColumn("_copy", copy).where("_copy = 1 or _class = 0").select("row.*")
