"""The corpus operators over a folder of tables: each function takes (spark, data_dir).

The results hold ids and figures; texts, spans and token ids come from the operators
themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragtrace.llm import language, main_text, mixing, neighbours, ngram_join, packing, quality_classifier, quality_rules, toxicity
from ragtrace.llm import personal_data as personal_data_spans


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.rule_verdicts(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix with the default source weights."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def _token_pieces(docs: DataFrame) -> DataFrame:
    return packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every tokenised piece in sequences of 1024 tokens; ids are given by a checksum."""
    pieces = _token_pieces(_table(spark, data_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Tokenise documents and place their pieces, with all token ids, in sequences of 1024 tokens."""
    return packing.pack(_token_pieces(docs)).select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned quality of every document."""
    return quality_classifier.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the valid spans, and all spans."""
    found = personal_data_spans.find_personal_data(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("valid", 256).alias("base_sha256"), "spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors for every twentieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, learned from the documents' languages."""
    return language.identify_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned toxicity of every document."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
