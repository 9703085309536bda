"""Rule-based quality filter in one Spark projection.

``RULES`` is a table of thresholds on measures of a text: lengths, symbols, stop words,
capitals and repeated lines. ``rule_verdicts`` compiles the table into column expressions,
so the whole filter runs inside Spark without user-defined functions. Every measure is
computed on the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtrace.llm.common import text_words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with his they at be this from or had by but not what all were we when your can said there an which "
    "der die das und ist nicht ein eine zu den mit von sich des auf für im dem auch es als wie "
    "le la les un une est et que qui dans pour pas sur avec ce il au du de des en "
    "el los las del se una por con para su lo como más y o"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie between ``low`` and ``high`` in texts of at least ``min_words`` words."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0


RULES = (
    Rule("n_words", low=10),
    Rule("repeat_share", high=0.2),
    Rule("mean_word_length", low=2, high=20, min_words=50),
    Rule("symbol_share", high=0.1),
    Rule("exclamation_share", high=0.2),
    Rule("bar_share", high=0.2),
    Rule("capital_share", high=0.6),
    Rule("duplicate_line_share", high=0.3),
    Rule("stop_word_share", low=0.02, min_words=100),
)


def _repeats(windows: str, n: int) -> list[dict[str, Column]]:
    """Steps that count the words inside windows whose hash occurs more than once.

    Only texts with a repeated window are sorted: positions of repeated hashes in order,
    each adding the words that the one before has not covered.
    """
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda p, k: p["h"].eqNullSafe(F.get("pairs", k - 1)["h"]) | p["h"].eqNullSafe(F.get("pairs", k + 1)["h"])
    gap = lambda i, k: F.when(k == 0, n).otherwise(F.least(F.lit(n), i - F.get("places", k - 1)))
    return [
        {"pairs": F.when(repeated, pairs)},
        {"places": F.sort_array(F.transform(F.filter("pairs", same), lambda p: p["i"]))},
        {"n_repeat_words": F.coalesce(F.aggregate(F.transform("places", gap), F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")},
    ]


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 5) -> DataFrame:
    """Counts and shares per document that rules can refer to.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines
    that hold a word and equal an earlier line; ``n_repeat_words`` counts words inside runs
    of ``window`` words found twice or more in the text. Missing, empty and blank texts have
    counts and shares of 0. Only the two named columns are read, and the result has one row
    per input row, repeated rows included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), text_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, "\t\n\x0b\x0c\r ", "")) > 0)
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - window), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(window)]))
    rows = rows.select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"!")).alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        lines.alias("lines"),
    )
    rows = rows.select(
        *[c for c in rows.columns if c not in ("words", "lines")],
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.size(F.filter("words", lambda w: w == "|")).alias("n_bars"),
        F.when(F.size("words") >= window, windows).otherwise(F.array().cast("array<long>")).alias("windows"),
    )
    kept = [c for c in rows.columns if c != "windows"]
    for step in _repeats("windows", window):
        rows = rows.select(*kept, *[c.alias(name) for name, c in step.items()])
    per_word = lambda c: F.coalesce(F.col(c) / F.nullif(F.col("n_words"), F.lit(0)), F.lit(0.0))
    per_char = lambda c: F.coalesce(F.col(c) / F.nullif(F.col("word_chars"), F.lit(0)), F.lit(0.0))
    return rows.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        per_word("n_repeat_words").alias("repeat_share"),
        per_word("word_chars").alias("mean_word_length"),
        per_char("n_symbols").alias("symbol_share"),
        per_word("n_exclamations").alias("exclamation_share"),
        per_word("n_bars").alias("bar_share"),
        per_char("n_capitals").alias("capital_share"),
        F.coalesce(F.col("n_dup_lines") / F.nullif("n_lines", F.lit(0)), F.lit(0.0)).alias("duplicate_line_share"),
        per_word("n_stop_words").alias("stop_word_share"),
    )


def rule_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every document, whether the basic rules fail, the verdict and the broken rules.

    ``base_failed``: fewer than 10 words, or over 20% of the words inside repeated runs.
    ``kept``: no basic failure and no broken rule. A text without words fails. Input rules
    are those of ``text_measures``; an empty table gives an empty result.
    """
    measured = text_measures(docs, id_col, text_col)
    broken = [F.when((F.col("n_words") >= r.min_words) & ((F.col(r.measure) < r.low) | (F.col(r.measure) > r.high)), F.lit(r.measure)) for r in rules]
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.select("*", base.alias("base_failed"), F.array_compact(F.array(*broken)).alias("broken_rules"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
