"""Language of web pages from several kinds of evidence.

A page's text, the language its markup declares, its address suffix and its host all say
something about its language. Each is turned into a likelihood or a prior and Bayes' rule
combines them:

* text: letter trigrams against counts from documents of known language;
* markup: how often pages in a language declare each value, wrong ones included;
* address: how languages spread over top-level domains and language folders;
* host: the languages of its other pages, smoothed towards its domain and that towards all
  pages, so small hosts borrow from larger groups.

The last three are counted over all pages by grouped aggregation, with the language that
the text alone suggests.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragtrace.llm.common import stored
from ragtrace.llm.text_blocks import blocks

CELLS = 1 << 14
#: Weight of a group's parent when its languages are counted, in pages.
SMOOTHING = 5.0
#: Trigrams of a text are not independent; its evidence grows with this power of their number.
TEMPER = 0.6

_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;", re.S | re.I)
_LETTER = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.int64)
_LETTER[65:91] += 32


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Cells of all byte trigrams; everything but letters counts as a blank."""
    x = _LETTER[data]
    return (x[:-2] * 961 + x[1:-1] * 31 + x[2:] * 7919) % CELLS


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Log probabilities of trigram cells per language, counted over all labelled documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                for lang, i, j in zip(part.column("lang").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    if j - i > 2:
                        total.setdefault(lang, np.zeros(CELLS))
                        total[lang] += np.bincount(_trigrams(data[i:j]), minlength=CELLS)
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["lang", "counts"])

    def add(group: pa.Table) -> pa.Table:
        sums = sum(np.array(c.as_py()) for c in group.column("counts"))
        return pa.table([group.column("lang").slice(0, 1), pa.array([sums], pa.list_(pa.float64()))], ["lang", "counts"])

    schema = "lang string, counts array<double>"
    known = docs.where(F.col(lang_col).isNotNull()).select(F.lower(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = known.mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema).collect()  # one row per language
    return {r["lang"]: np.log((np.array(r["counts"]) + 0.5) / (sum(r["counts"]) + 0.5 * CELLS)) for r in sorted(rows)}


def _counted(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Pages per language for each group, as an array."""
    return rows.groupBy(*keys).agg(F.array(*[F.count_if(F.col("best") == k).cast("double") for k in range(n)]).alias("counts"))


def _smoothed(counts: Column, parent: Column) -> Column:
    """Shares of languages in a group, drawn towards those of its parent."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + SMOOTHING
    return F.zip_with(counts, parent, lambda c, p: (c + SMOOTHING * p) / total)


def identify_languages(pages: DataFrame, docs: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The most probable language of every page.

    ``docs`` are documents with columns ``text`` and ``lang`` from which the trigrams are
    learned. Columns of the result: page_id, url, lang, probability, text_lang (by the text
    alone) and declared. Pages without text, url or declaration are judged by the evidence
    they have; ties go to the language first in the alphabet. Without labelled documents
    ``lang`` is missing. One row per page; an empty table gives an empty result.
    """
    profiles = language_profiles(docs)
    names, n = list(profiles), len(profiles)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]{2,3})""", 1)), F.lit(""))
    if not n:
        return rows.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"), declared.alias("declared"))
    table = pages.sparkSession.sparkContext.broadcast(np.array(list(profiles.values())).T.copy())

    @F.arrow_udf("array<double>")
    def likelihoods(html: pa.Array) -> pa.Array:
        out = []
        for page in html:
            data = np.frombuffer(_MARKUP.sub(" ", page.as_py() or "").encode(), np.uint8)
            cells = _trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
            out.append(table.value[cells].sum(0) / max(1, len(cells)) ** (1 - TEMPER))
        return pa.array(out, pa.list_(pa.float64()))

    host = F.lower(F.coalesce(F.regexp_extract("url", r"//([^/?#:]*)", 1), F.lit("")))
    folder = F.regexp_extract(F.coalesce("url", F.lit("")), r"//[^/?#]*/([a-z]{2})(?:[/?#]|$)", 1)
    seen = rows.select("page_id", "url", host.alias("host"), folder.alias("folder"), F.coalesce(declared, F.lit("")).alias("declared"), likelihoods("html").alias("text"))
    seen = seen.select("*", F.substring_index("host", ".", -2).alias("domain"), F.concat_ws("/", F.substring_index("host", ".", -1), "folder").alias("suffix"), (F.array_position("text", F.array_max("text")) - 1).cast("int").alias("best"))
    seen = stored(seen.drop("folder"), "page-languages")

    even = F.array(*[F.lit(1.0 / n)] * n)
    everywhere = _counted(seen, [], n).select(_smoothed(F.col("counts"), even).alias("overall"))
    domains = _counted(seen, ["domain"], n).join(F.broadcast(everywhere)).select("domain", _smoothed(F.col("counts"), F.col("overall")).alias("of_domain"))
    hosts = _counted(seen, ["domain", "host"], n).join(domains, "domain").select("host", _smoothed(F.col("counts"), F.col("of_domain")).alias("of_host"))
    total = [F.sum(F.col("counts")[k]) for k in range(n)]

    def given_language(key: str) -> DataFrame:
        """How probable a value of ``key`` is for each language."""
        counts = _counted(seen, [key], n)
        sums = counts.agg(F.array(*total).alias("sums"), F.count("*").alias("values"))
        return counts.join(F.broadcast(sums)).select(key, F.zip_with("counts", "sums", lambda c, s: (c + 1) / (s + F.col("values"))).alias(f"of_{key}"))

    joined = seen.join(hosts, "host").join(given_language("declared"), "declared").join(given_language("suffix"), "suffix")
    logs = F.col("text")
    for c in ("of_host", "of_declared", "of_suffix"):
        logs = F.zip_with(logs, c, lambda a, p: a + F.log(p))
    joined = joined.select("page_id", "url", "best", "declared", logs.alias("logs"))
    top = F.array_max("logs")
    name = lambda place: F.element_at(F.array(*map(F.lit, names)), place.cast("int"))
    weight = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return joined.select("page_id", "url", name(F.array_position("logs", top)).alias("lang"), (1 / weight).alias("probability"), name(F.col("best") + 1).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"))
