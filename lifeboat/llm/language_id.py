"""Language of a text by rank-order profiles of its letter n-grams.

A profile is the list of the most frequent n-grams, most frequent first. A text is compared with each
language's profile by the out-of-place distance: how far each of its n-grams stands from its rank there,
or the length of the profile where it is missing. The closest language wins.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Entries of a profile, and the longest n-grams counted.
PROFILE = 300
LONGEST = 3
UNKNOWN = "und"

_CODES = 0x110000
#: Each character as its lower-case letter, 0 where it is no letter.
_LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(_CODES)], np.uint32)


def ngrams(text: str) -> np.ndarray:
    """All 1- to 3-grams of a text's letters, as numbers; words are set off by one blank, which no n-gram is alone."""
    codes = _LETTERS[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    grams = [codes[codes != 0]]
    for n in range(2, LONGEST + 1):
        m = len(codes) - n + 1
        if m > 0:
            x = codes[:m].copy()
            for i in range(1, n):
                x = (x << np.uint64(21)) | codes[i : i + m]
            # A mark for the length keeps n-grams that begin with a blank apart from shorter ones.
            grams.append(x | np.uint64(1 << (60 + n)))
    return np.concatenate(grams)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, ties by number."""
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass
class Profiles:
    """The languages in order of name, and each one's n-grams ascending with their ranks."""

    languages: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]

    def distances(self, own: np.ndarray) -> np.ndarray:
        """Mean out-of-place distance of a ranked profile to each language, from 0 to 1."""
        out = np.empty(len(self.languages))
        place = np.arange(len(own))
        for i, (grams, ranks) in enumerate(zip(self.grams, self.ranks)):
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            off = np.where(grams[at] == own, np.minimum(np.abs(ranks[at] - place), PROFILE), PROFILE)
            out[i] = off.mean() / PROFILE
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) over each batch of (lang, text)."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in sorted(set(langs)):
            rows = np.flatnonzero(langs == lang)
            total: dict[int, int] = {}
            for a in range(0, len(rows), 200):
                texts = batch.column(1).take(pa.array(rows[a : a + 200])).to_pylist()
                grams, n = np.unique(ngrams("\n".join(texts)), return_counts=True)
                for g, k in zip(grams.view(np.int64).tolist(), n.tolist()):
                    total[g] = total.get(g, 0) + k
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(total), pa.string()), pa.array(list(total), pa.int64()),
                                              pa.array(list(total.values()), pa.int64())], names=["lang", "gram", "n"])


def fit_profiles(texts: DataFrame) -> Profiles:
    """Profiles of every language over all given rows of (text, lang); rows where either is null don't count."""
    counts = texts.where("text is not null and lang is not null").select("lang", "text").mapInArrow(
        _count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = counts.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "gram")), asc=False), 1, PROFILE).alias("top"))
    found = {}
    for row in best.collect():
        found[row.lang] = np.array([x.gram for x in row.top], np.int64).view(np.uint64)
    languages = sorted(found)
    orders = [np.argsort(found[x]) for x in languages]
    return Profiles(languages, [found[x][o] for x, o in zip(languages, orders)], orders)


def _predict(profiles: Profiles):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                grams = ngrams(text.as_py() or "")
                if not len(grams) or not grams.any() or not profiles.languages:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                distance = profiles.distances(ranked(*np.unique(grams, return_counts=True)))
                best = int(distance.argmin())
                langs.append(profiles.languages[best])
                scores.append(1.0 - float(distance[best]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])
    return run


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred``, the closest language, and ``lang_score``, from 0 (nothing in common) to 1 (the profile itself).

    The whole ``text`` counts and no other column. A text without letters, or null, is ``und`` with score 0; equally
    close languages go by name. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return docs.mapInArrow(_predict(profiles), schema)


def held_out(key: str, parts: int, part: int):
    """Whether a row belongs to one of ``parts`` folds, by the CRC-32 of its key as text; a null key doesn't."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles from the documents of three folds in four."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    fold = held_out("doc_id", 4, 2)
    profiles = fit_profiles(docs.where(~fold).select("text", "lang"))
    return identify(docs.select("doc_id", "text", fold.alias("held_out")), profiles).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
