"""Analyses of user questions: frequent questions, heavy hitters, near duplicates, topics."""

from __future__ import annotations

import itertools
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.functions.columns import ms_to_seconds, normalized_query, pct
from ragtrace.operators.common import count_matching


def normalized_queries(staging: DataFrame, *cols: str) -> DataFrame:
    """Non-null questions with their normalized text (case and white space ignored)."""
    return staging.where(F.col("query").isNotNull()).select(*cols, normalized_query("query").alias("normalized_query"))


def frequent_queries(staging: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized questions, ties by text in code-point order."""
    q = normalized_queries(staging, "query", "thread_id")
    counts = q.groupBy("normalized_query").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_distinct("thread_id").alias("distinct_threads"),
        F.count_distinct("query").alias("variants"),
    )
    top = counts.orderBy(F.col("turns").desc(), F.col("normalized_query").asc()).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    w = Window.orderBy(F.col("turns").desc(), F.col("normalized_query").asc())
    return top.select(F.row_number().over(w).alias("rank"), "normalized_query", "turns", "distinct_threads", "variants")


def approx_frequent_queries(staging: DataFrame, share: float = 0.001) -> DataFrame:
    """Questions whose frequency is at least ``share`` of all non-null questions.

    Pass 1 keeps a frequent-items sketch per task and merges them, returning at most
    ``ceil(2 / share)`` candidates. Pass 2 counts only those candidates exactly (the
    candidate list has that proven bound, so it is broadcast) and keeps those at or
    above the threshold. No step shuffles the full set of distinct questions.
    """
    q = normalized_queries(staging)
    k = int(math.ceil(2.0 / share))
    tracked = max(10_000, int(math.ceil(20.0 / share)))
    candidates = q.select(F.expr(f"approx_top_k(normalized_query, {k}, {tracked})").alias("top")).select(
        F.explode("top.item").alias("normalized_query"), F.lit(True).alias("_candidate")
    )
    # One pass counts candidates exactly and everything else into a single NULL group.
    tagged = q.join(F.broadcast(candidates), "normalized_query", "left")
    counts = tagged.groupBy(F.when(F.col("_candidate"), F.col("normalized_query")).alias("normalized_query")).agg(
        F.count(F.lit(1)).alias("est_turns")
    )
    # At most k + 1 rows: the total over them is the number of non-null questions.
    n = F.sum("est_turns").over(Window.partitionBy())
    return (
        counts.withColumn("_n", n)
        .where(F.col("normalized_query").isNotNull() & (F.col("est_turns") >= F.lit(share) * F.col("_n")))
        .select("normalized_query", "est_turns")
    )


#: Two questions meet by so many shared words, by the size of the larger word set: (words, sizes above, up to).
SHARED_WORDS = ((4, 0, 12), (3, 12, 40), (2, 40, 100), (1, 100, 1 << 30))
#: Only so many words, the most frequent ones, are ranked by frequency; the others all count as rare.
RANKED_WORDS = 100_000


def _rare_words_first(questions: DataFrame) -> DataFrame:
    """Adds ``words``: the distinct words of each question, those found in the fewest questions first."""
    each = questions.select("normalized_query", F.explode(F.array_distinct(F.split("normalized_query", " "))).alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "word").limit(RANKED_WORDS)
    ranked = each.join(F.broadcast(counts), "word", "left").groupBy("normalized_query")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))
    return ranked.agg(order["word"].alias("words"))


def _meeting_words(threshold: float):
    """Selections of rare words, of which any pair at the threshold shares at least one.

    Such a pair has ``threshold`` of the larger set in common, so a set has only few words
    for itself. Its first ``k`` common words stand among the first ``k`` plus that few, in
    either set. Sets of fewer than ``k`` words pair only with equal ones.
    """
    bands = _shared_words(threshold)

    def selections(words: list[str]) -> list[str]:
        n = len(words)
        own = n - math.ceil(n * threshold - 1e-9)
        largest = math.floor(n / threshold + 1e-9)
        return list({
            " ".join(some)
            for k, above, up_to in bands
            if above < largest and n <= up_to
            for some in itertools.combinations(words[: own + k], min(k, n))
        })

    return F.udf(selections, "array<string>", useArrow=True)("words")


def _shared_words(threshold: float) -> list[tuple[int, int, int]]:
    """``SHARED_WORDS`` with no more words than a smaller set of a pair always has in common."""
    most = max(k for k in range(1, 5) if k == 1 or (k - 1) / k < threshold - 1e-9)
    return [(min(k, most), above, up_to) for k, above, up_to in SHARED_WORDS]


def word_jaccard(a, b):
    """Exact Jaccard similarity of two word arrays taken as sets."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return (inter / union).cast("double")


def near_duplicate_queries(staging: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct normalized questions whose word sets have Jaccard >= threshold.

    Questions meet only where they share several of their rarest words, which every pair
    at the threshold does, and are then compared exactly. So no pair is missed, and
    frequent words bring no questions together. A pair counts only where its first common
    words meet, so it comes up once and pairs need no shuffle.
    """
    questions = _rare_words_first(normalized_queries(staging).select("normalized_query").distinct())
    keyed = questions.withColumn("shared", F.explode(_meeting_words(threshold)))
    # Words hold no blanks, so they travel as text, which is shorter than an array.
    keyed = keyed.withColumn("words", F.array_join("words", " "))
    a = keyed.select("shared", F.col("normalized_query").alias("query_a"), F.col("words").alias("a"))
    b = keyed.select("shared", F.col("normalized_query").alias("query_b"), F.col("words").alias("b"))
    wa, wb = F.split("a", " "), F.split("b", " ")
    larger = F.greatest(F.size(wa), F.size(wb))
    k = F.coalesce(*[F.when((larger > above) & (larger <= up_to), F.lit(k)) for k, above, up_to in _shared_words(threshold)])
    first = F.array_join(F.slice(F.array_intersect(wa, wb), 1, k), " ")
    pairs = a.join(b, "shared").where((F.col("query_a") < F.col("query_b")) & (first == F.col("shared")))
    return pairs.select("query_a", "query_b", word_jaccard(wa, wb).alias("jaccard")).where(F.col("jaccard") >= F.lit(threshold))


def query_topic_clusters(staging: DataFrame, topics: int = 12, seed: int = 7, vocabulary: int = 1 << 16) -> DataFrame:
    """Group questions into topics and report each topic's volume, success and latency
    per version.

    Distinct normalized questions are embedded as TF-IDF vectors of their words and
    clustered with k-means (Spark ML, distributed); each turn then inherits its
    question's topic. A topic is labelled by its most frequent question.
    """
    q = normalized_queries(staging, "graph_version", "graph_latency_ms", "evaluations")
    distinct_q = q.select("normalized_query").distinct().withColumn("words", F.split("normalized_query", " "))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=vocabulary).transform(distinct_q)
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    vec = Normalizer(inputCol="tfidf", outputCol="features").transform(idf)
    model = KMeans(k=topics, seed=seed, featuresCol="features", predictionCol="topic").fit(vec)
    assigned = model.transform(vec).select("normalized_query", "topic")

    turns = q.join(assigned, "normalized_query")
    n_true = count_matching("evaluations", lambda e: F.coalesce(e["overall_success"], F.lit(False)))
    n_judged = count_matching("evaluations", lambda e: e["overall_success"].isNotNull())
    per_q = turns.groupBy("topic", "normalized_query").agg(F.count(F.lit(1)).alias("_n"))
    label = per_q.groupBy("topic").agg(F.max_by("normalized_query", F.struct("_n", F.col("normalized_query"))).alias("topic_label"))
    stats = turns.groupBy("topic", "graph_version").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_distinct("normalized_query").alias("distinct_questions"),
        F.sum(n_true).alias("_true"),
        F.sum(n_judged).alias("_judged"),
        F.avg(ms_to_seconds("graph_latency_ms")).alias("avg_graph_latency_s"),
    )
    return stats.join(label, "topic").select(
        F.col("topic").cast("int").alias("topic"),
        "topic_label",
        "graph_version",
        "turns",
        "distinct_questions",
        pct("_true", "_judged").alias("success_pct"),
        "avg_graph_latency_s",
    )
