"""From raw documents to token ids: language, near copies, repeated passages, benchmark leaks, pieces.

Each stage takes the documents that the one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm import decontaminate, language_id, ngram_join, sentencepiece_codec, substring_dedup
from lifeboat.llm.rows import packed, unpacked
from lifeboat.session import stored

#: A text with less in common than this with every language's profile is in none of them.
MIN_LANGUAGE_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the corpus is labelled with."""
    profiles = language_id.fit_profiles(docs.select("text", "lang"))
    known = language_id.identify(packed(docs), profiles).where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE))
    return unpacked(known, docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a Jaccard similarity of 0.8 over 5-word shingles, keep the one with the smallest id."""
    return ngram_join.without_near_copies(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    return substring_dedup.without_repeats(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold 10 words in a row of a benchmark text, or a whole shorter one."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return sentencepiece_codec.encode_texts(docs, sentencepiece_codec.read_model())


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("benchmark", no_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
