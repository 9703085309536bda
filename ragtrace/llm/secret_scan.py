"""Secrets in texts: a wide search whose false alarms a random forest removes.

Candidates are long words that mix letters and digits, and values of any kind that follow a
name such as "password" or an equals sign. Commit ids, checksums and sample
values look alike, so a random forest judges each candidate by its length, the changes
between kinds of characters, how much of it common words cover, the path of its document
and the words around it. It learns from findings that people have labelled. Everything runs
as column expressions and Spark ML, without Python in the tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtrace.llm.common import text_words

VALUE = r"[A-Za-z0-9+/_\-]{16,}={0,2}"
#: Words that sample values and ordinary identifiers are made of.
DICTIONARY = "example sample dummy placeholder changeme test demo your secret token password user admin data name file value default config public http index page main".split()
NAMES_SECRET = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
#: A shorter value, or one of letters or digits only, at the end of a text that names or assigns it.
NAMED_VALUE = NAMES_SECRET + r"""[\w.\-]*["'`]?\s*(?:=>|:=|[:=\s])\s*["'`]?([^\s"'`,;<>()\[\]{}=]{6,})[^\s=]*$"""
ASSIGNED_VALUE = r"""\w["'`]?\s*(?:=>|:=|=)\s*["'`]?([^\s"'`,;<>()\[\]{}=]{6,})[^\s=]*$"""
NAMES_OTHER = r"(?i)(commit|sha\d*\b|md5|checksum|digest|hash|uuid|guid|revision|etag|build|version|example|sample)"
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|doc|mock|demo)"

FEATURES = ("length", "changes", "distinct_share", "digit_share", "upper_share", "hex_only", "covered", "sample_path", "named_secret", "named_other", "assigned")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate with its place (number of the word, from 0) and features.

    All other columns of ``docs`` are dropped. Missing texts have no candidates; a missing
    path counts as one without hints.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), text_words(F.col(text_col)).alias("words"), (F.col(text_col).contains("=") | F.col(text_col).rlike(NAMES_SECRET)).alias("names"))
    around = lambda w, i: F.struct(i.alias("word"), w.alias("w"), F.concat_ws(" ", F.get("words", i - 3), F.get("words", i - 2), F.get("words", i - 1)).alias("before"), F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"))
    long = lambda w: (F.length(w["w"]) >= 16) & w["w"].rlike("[0-9]") & w["w"].rlike("[A-Za-z]") & w["w"].rlike(VALUE)
    phrase = lambda p: F.concat_ws(" ", F.get("words", p["i"] - 2), F.get("words", p["i"] - 1), p["w"])
    named = lambda p: phrase(p).rlike(NAMED_VALUE) | phrase(p).rlike(ASSIGNED_VALUE)
    # pairs of word and place first, so that neighbours are looked up for candidates only
    placed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda p: long(p) | (F.col("names") & (F.length(p["w"]) >= 6) & named(p)))
    found = rows.select("doc_id", "path", F.explode(F.transform(placed, lambda p: around(p["w"], p["i"]))).alias("c")).select("doc_id", "path", "c.*")
    mixed = F.filter(F.regexp_extract_all("w", F.lit(VALUE), F.lit(0)), lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"))
    ending = F.concat_ws(" ", "before", "w")
    found = found.withColumn("mixed", mixed).withColumn("other", F.array_distinct(F.array(F.regexp_extract(ending, NAMED_VALUE, 2), F.regexp_extract(ending, ASSIGNED_VALUE, 1))))
    other = F.filter("other", lambda v: (v != "") & F.col("w").contains(v) & ~F.exists("mixed", lambda m: v.contains(m) | m.contains(v)))
    found = found.withColumn("value", F.explode(F.concat("mixed", other)))
    context = F.concat_ws(" ", "before", F.call_function("substring_index", F.col("w"), F.col("value"), F.lit(1)))
    flag = lambda c: c.cast("double")
    count = lambda pattern: F.regexp_count("value", F.lit(pattern))
    length = F.length("value")
    return found.select(
        "doc_id",
        "word",
        "value",
        length.cast("double").alias("length"),
        (count(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])") / length).alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / length).alias("distinct_share"),
        (count("[0-9]") / length).alias("digit_share"),
        (count("[A-Z]") / length).alias("upper_share"),
        flag(F.lower("value").rlike("^[0-9a-f-]+$")).alias("hex_only"),
        (1 - F.length(F.regexp_replace(F.lower("value"), "|".join(DICTIONARY), "")) / length).alias("covered"),
        flag(F.col("path").rlike(SAMPLE_PATH)).alias("sample_path"),
        flag(context.rlike(NAMES_SECRET)).alias("named_secret"),
        flag(F.concat_ws(" ", context, "after").rlike(NAMES_OTHER)).alias("named_other"),
        flag(context.rlike(r"""[:=]\s*["'`]?$""")).alias("assigned"),
    )


def train_forest(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel | None:
    """Fit on labelled findings: ``text`` around a finding, ``path`` and ``label`` (1: a real secret).

    Findings in which the search sees no candidate do not count. Returns nothing without
    examples of both labels.
    """
    rows = candidates(findings.select("text", "path", F.struct("label").alias("finding")), "finding", "text", "path")
    rows = rows.select(F.col("doc_id.label").cast("double").alias("label"), *FEATURES).where("label is not null").cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17, featuresCol="features", labelCol="label")
        return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)
    finally:
        rows.unpersist()


def scan_secrets(docs: DataFrame, findings: DataFrame, threshold: float = 0.5, **columns: str) -> DataFrame:
    """Candidates in all documents with the forest's probability and verdict.

    Columns: doc_id, word, value, probability and is_secret. The result holds rejected
    candidates too, so that reviewers can label them. Without a trained forest probability
    is missing and every candidate counts. Repeated documents give repeated rows; an empty
    table gives an empty result.
    """
    model, found = train_forest(findings), candidates(docs, **columns)
    if model is None:
        return found.select("doc_id", "word", "value", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    probability: Column = vector_to_array("probability")[1]
    return model.transform(found).select("doc_id", "word", "value", probability.alias("probability"), (probability >= threshold).alias("is_secret"))
