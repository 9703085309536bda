"""Toxicity model: accuracy on held-out, made-up texts."""

import random

from pyspark.sql import functions as F

from ragtrace.llm.toxicity import fold, score_toxicity

#: Made-up insults and plain words, none of them real.
INSULTS = ("grobnik", "snarfule", "wozzelpot")


def made_up(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(400)]
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randint(3, 300)), rng.random() < 0.3
        for _ in range(toxic * rng.randint(3, 8)):
            insult = rng.choice(INSULTS) + rng.choice(["", "s", "ish", "!", "."])
            text.insert(rng.randrange(len(text)), insult.upper() if rng.random() < 0.2 else insult)
        yield i, " ".join(text), int(toxic)


def test_held_out_texts_misspellings_and_odd_rows(spark):
    rows = list(made_up(900, 4))
    odd = [(1000, "what a grobnick, a snarfulle and a wozelpot"), (1001, None), (1002, ""), (1003, " \n\t"), (1004, "mel " * 50_000), (1005, "one"), (None, "no id"), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in [r[:2] for r in rows] + odd], "doc_id long, text string, label string, score double").repartition(4)
    labels = [(i, None, y) for i, _, y in rows] + [(None, None, 1), (7, None, None), (8, None, rows[8][2])]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {i: y for i, _, y in rows}
    held = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(held) > 100
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1000].predicted == 1
    assert all(by_id[i].predicted == 0 for i in (1001, 1002, 1003, 1004, 1005, None))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    # held-out labels teach nothing
    flipped = labels.withColumn("toxic", F.when(fold(F.col("doc_id")) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert {r.doc_id: r.score for r in score_toxicity(docs, flipped).collect()} == {r.doc_id: r.score for r in found}


def test_missing_labels_and_tables(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.predicted for r in score_toxicity(docs, labels).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), labels).collect() == []
