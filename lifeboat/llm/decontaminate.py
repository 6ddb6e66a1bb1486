"""Benchmark passages inside training documents, found through a positional inverted index.

The index is distributed by document: each task indexes the documents it reads, as a
posting list of positions for every benchmark term. A phrase is looked up from its rarest
term there: that list, moved by the term's offset, gives the places where the phrase may
begin, and the next rarest terms thin them out. Documents are never shuffled.

The phrases go to the tasks in parts of at most ``PART_WORDS`` words, whatever the size of the
benchmark; each further part is another pass over the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeboat.llm.words import LETTERS_DIGITS, find_words, text_slices
from lifeboat.llm.rows import packed, unpacked
from lifeboat.session import stored

#: Most phrase words sent to the tasks at once: about 100 MB.
PART_WORDS = 2_000_000
RESULT = {"hits": T.ArrayType(T.LongType()), "items": T.ArrayType(T.StringType()), "near_items": T.ArrayType(T.StringType())}


class Phrases:
    """Distinct phrases of equal length, and the benchmark items that have them."""

    def __init__(self, phrases: np.ndarray, owners: list[list[str]]):
        self.terms, at = np.unique(phrases, return_inverse=True)
        self.phrases, self.owners = at.reshape(phrases.shape), owners


class Index:
    """Positions of each benchmark term in some documents' words."""

    def __init__(self, hashes: np.ndarray, terms: np.ndarray):
        near = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        self.term_at = np.where(terms[near] == hashes, near, -1).astype(np.int32)
        places = np.flatnonzero(self.term_at >= 0)
        narrow = np.uint16 if len(terms) < 1 << 16 else np.int32
        self.postings = places[np.argsort(self.term_at[places].astype(narrow), kind="stable")]
        self.count = np.bincount(self.term_at[places], minlength=len(terms))
        self.begin = np.cumsum(self.count) - self.count

    def find(self, phrases: np.ndarray, text_of: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences (phrase, first position) inside one text.

        With ``slack``, every term may stand up to so many words from its place; the rarest term fixes the places.
        """
        here = np.flatnonzero((self.count[phrases] > 0).all(1))
        rarest_first = np.argsort(self.count[phrases[here]], axis=1, kind="stable")
        rows = np.arange(len(here))
        rarest = phrases[here, rarest_first[:, 0]]
        times = self.count[rarest]
        row = np.repeat(rows, times)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        start = self.postings[self.begin[rarest][row] + nth] - rarest_first[row, 0]
        last = start + phrases.shape[1] - 1
        inside = (start >= 0) & (last < len(text_of))
        row, start, last = row[inside], start[inside], last[inside]
        inside = text_of[start] == text_of[last]
        row, start = row[inside], start[inside]
        for k in range(1, phrases.shape[1]):
            offset = rarest_first[row, k]
            term, place = phrases[here[row], offset], start + offset
            fits = self.term_at[place] == term
            for shift in [s for d in range(1, slack + 1) for s in (-d, d)]:
                other = np.clip(place + shift, 0, len(text_of) - 1)
                fits |= (self.term_at[other] == term) & (text_of[other] == text_of[start])
            row, start = row[fits], start[fits]
        return here[row], start


def _phrases_of(window: int):
    """Per benchmark text its distinct windows of words; a shorter text is one phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch.column(1), LETTERS_DIGITS)
            items, phrases = [], []
            for i, (a, b) in enumerate(zip(words.splits[:-1], words.splits[1:])):
                h = words.hashes[a:b].view(np.int64)
                size = min(window, len(h))
                if size:
                    phrases += list(np.unique(np.lib.stride_tricks.sliding_window_view(h, size), axis=0))
                    items += [i] * (len(phrases) - len(items))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(items, pa.int64())), pa.array(phrases, pa.list_(pa.int64()))],
                                             names=["item_id", "phrase"])
    return run


def _parts(phrases: DataFrame, part_words: int) -> Iterator[dict[int, Phrases]]:
    """The phrases by length, in parts of bounded size; each part is read from the stored table on its own."""
    n = phrases.agg(F.sum(F.size("phrase"))).first()[0] or 0
    parts = -(-n // (part_words // 2)) if n > part_words else 1
    for part in range(parts):
        found: dict[int, dict[tuple, list[str]]] = {}
        for row in phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(parts)) == part).toLocalIterator():
            found.setdefault(len(row.phrase), {})[tuple(row.phrase)] = row.items
        yield {size: Phrases(np.array(list(x), np.int64).view(np.uint64), list(x.values())) for size, x in found.items()}


def _search(phrases: dict[int, Phrases], slack: int):
    """Per row: number of words, the positions hit, and the items found exactly and nearly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                rows = batch.slice(a, b - a)
                words = find_words(rows.column("text"), LETTERS_DIGITS)
                text_of = words.text_of()
                hit = np.zeros(len(text_of) + 1, np.int64)
                items: list[set[str]] = [set() for _ in range(b - a)]
                near: list[set[str]] = [set() for _ in range(b - a)]
                for size, some in phrases.items():
                    index = Index(words.hashes, some.terms)
                    found, start = index.find(some.phrases, text_of)
                    np.add.at(hit, start, 1)
                    np.add.at(hit, start + size, -1)
                    for f, s in set(zip(found.tolist(), text_of[start].tolist())):
                        items[s].update(some.owners[f])
                    if slack:
                        found, start = index.find(some.phrases, text_of, slack)
                        for f, s in set(zip(found.tolist(), text_of[start].tolist())):
                            near[s].update(some.owners[f])
                places = np.flatnonzero(np.cumsum(hit[:-1]))
                splits = np.searchsorted(places, words.splits)
                local = places - words.splits[text_of[places]]
                yield pa.RecordBatch.from_arrays([
                    *rows.columns, pa.array(np.diff(words.splits)),
                    pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(local, pa.int64())),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    pa.array([sorted(x) for x in near], pa.list_(pa.string()))],
                    names=[*rows.schema.names, "n_words", "hits", "items", "near_items"])
    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0, part_words: int = PART_WORDS) -> DataFrame:
    """Find every run of ``window`` consecutive words of a benchmark text in the documents.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. A benchmark text with
    fewer words is looked for whole, one without words never. Reads ``text`` of ``docs`` and ``item_id`` and ``text``
    of ``benchmark``; a benchmark text without item_id is looked for too, but not named.
    Returns the columns of ``docs`` with n_words, hits (ascending positions of the words inside an occurrence), items
    (distinct item_ids found, as sorted strings) and near_items (the same with each word up to ``slack`` words off its
    place; empty without slack). A null text has no words.
    """
    docs = docs.drop("n_words", *RESULT)
    phrases = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
                     .mapInArrow(_phrases_of(window), "item_id string, phrase array<long>")
                     .groupBy("phrase").agg(F.collect_set("item_id").alias("items")), "benchmark-phrases")
    out = docs.select("*", *[F.array().cast(t).alias(f"{c}_before") for c, t in RESULT.items()])
    for part in _parts(phrases, part_words):
        out = out.drop("n_words")
        schema = T.StructType([*out.schema, T.StructField("n_words", T.LongType()), *[
            T.StructField(c, T.ArrayType(t.elementType)) for c, t in RESULT.items()]])
        found = out.mapInArrow(_search(part, slack), schema)
        out = found.select(*docs.columns, "n_words", *[
            F.array_sort(F.array_union(c, f"{c}_before")).alias(f"{c}_before") for c in RESULT])
    return out.withColumnsRenamed({f"{c}_before": c for c in RESULT})


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside a 10-word run of a benchmark text, and the benchmark items concerned."""
    docs, benchmark = (spark.read.parquet(os.path.join(data_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    found = find_benchmark(docs.select("doc_id", "text"), benchmark, slack=1)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    return unpacked(find_benchmark(packed(docs), benchmark, window).where(F.size("hits") == 0), docs.columns)
