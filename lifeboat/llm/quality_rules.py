"""Quality rules whose cutoffs provably spare good texts.

Each rule measures one fault of a text, such as symbols a word, and rejects texts above a cutoff. The cutoffs to
choose from are fixed beforehand, from lenient to strict. Labelled documents, which had no part in that list, then
decide for each stratum (by default each language) how strict a rule may be: a cutoff stands only if an exact
binomial test shows that it rejects at most a given share of the stratum's good texts. The share is divided among
the rules, since their rejections add up, and the chance of error among all rules and strata. Within a rule, cutoffs
are tested in order up to the first failure, which needs no further correction. Of the cutoffs that stand, the one that
tells bad texts from good ones best is taken. A rule without a proven cutoff rejects nothing.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm.words import EXACT_CODES, NOT_SPACE, find_words, runs_of, text_slices
from lifeboat.session import stored

#: Largest share of a stratum's good texts that all rules together may reject.
MAX_FALSE_REJECTION = 0.05
#: Largest chance that any stratum exceeds it.
MAX_ERROR = 0.05
#: Per rule the cutoffs to choose from, most lenient first.
CUTOFFS = {
    "symbols_per_word": [3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1],
    "marks_per_word": [3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.4],
    "capital_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeated_share": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15],
    "repeated_lines": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
    "word_length": [40.0, 30.0, 25.0, 20.0, 16.0, 13.0],
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_letters"]
WINDOW = 3

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_MARKS = np.isin(_BYTES, list(b"!?"))
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_LETTERS = _CAPITALS | ((_BYTES >= 97) & (_BYTES <= 122))
_STARTS = (_BYTES & 0xC0) != 0x80


def repeated_words(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Marks the words that lie in a window of WINDOW words found twice or more in their text."""
    marked = np.zeros(len(hashes), bool)
    windows = runs_of(hashes, WINDOW)
    inside = np.flatnonzero(text_of[: len(windows)] == text_of[WINDOW - 1 :])
    order = inside[np.lexsort((windows[inside], text_of[inside]))]
    same = (windows[order][1:] == windows[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    again = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    for i in range(WINDOW):
        marked[again + i] = True
    return marked


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def count_faults(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text; a null text has none of anything."""
    words = find_words(texts, NOT_SPACE, EXACT_CODES)
    begins = words.text_start

    def per_text(table: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(table[words.data])][begins])

    marked = np.r_[0, np.cumsum(repeated_words(words.hashes, words.text_of()))]
    lines = np.array([repeated_lines(words.data[a:b].tobytes()) for a, b in zip(begins[:-1], begins[1:])], np.int64).reshape(-1, 2)
    return {
        "n_words": np.diff(words.splits), "word_chars": per_text(_STARTS & NOT_SPACE), "n_symbols": per_text(_SYMBOLS),
        "n_dup_lines": lines[:, 1], "n_repeat_words": np.diff(marked[words.splits]), "n_lines": lines[:, 0],
        "n_marks": per_text(_MARKS), "n_capitals": per_text(_CAPITALS), "n_letters": per_text(_LETTERS),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch.column(2)):
            counts = count_faults(batch.column(2)[a:b])
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], *[pa.array(counts[c], pa.int64()) for c in COUNTS]],
                                             names=["doc_id", "stratum", *COUNTS])


def _measures() -> dict[str, Column]:
    """The value of each rule; 0 where there is nothing to divide by."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return {
        "symbols_per_word": share("n_symbols", "n_words"), "marks_per_word": share("n_marks", "n_words"),
        "capital_share": share("n_capitals", "n_letters"), "repeated_share": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "word_length": share("word_chars", "n_words"),
    }


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n tries of chance p, exact where k is below the mean and 1 above."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while term > total * 1e-17 and k >= 0:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return total


def proven_cutoff(good: np.ndarray, bad: np.ndarray, cutoffs: list[float], limit: float, error: float) -> float | None:
    """The best of the cutoffs proven to reject at most ``limit`` of good texts, with a chance of error of at most ``error``.

    ``cutoffs`` begin with the most lenient. ``good[i]`` and ``bad[i]`` count the labelled texts that exceed i of them.
    """
    rejected = [np.cumsum(x[::-1]) for x in (good, bad)]
    best, gain = None, 0.0
    for i, cutoff in enumerate(cutoffs):
        if chance_of_at_most(int(rejected[0][i]), int(good.sum()), limit) > error:
            break
        now = rejected[1][i] / max(1, bad.sum()) - rejected[0][i] / max(1, good.sum())
        if now > gain:
            best, gain = cutoff, now
    return best


def fit_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = MAX_FALSE_REJECTION, error: float = MAX_ERROR) -> DataFrame:
    """Per stratum with labelled texts, the proven cutoff of each rule, null where none is.

    ``labels`` (doc_id, quality) marks 1 for good and 0 for bad; other values don't count, and of repeated labels all do.
    """
    def exceeded(rule: str, value: Column) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, CUTOFFS[rule])), lambda cutoff: cutoff < value))

    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), exceeded(rule, value).alias("step")) for rule, value in _measures().items()])
    marked = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    counts = stored(marked.select("stratum", "quality", F.explode(steps).alias("x")).groupBy("stratum", "x.rule", "x.step").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")), "rule-counts")
    tests = max(1, counts.select("stratum").distinct().count()) * len(CUTOFFS)

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        chosen = {}
        for rule, cutoffs in CUTOFFS.items():
            own = rows[rows["rule"] == rule].set_index("step")[["good", "bad"]].reindex(range(len(cutoffs) + 1), fill_value=0)
            chosen[rule] = proven_cutoff(own["good"].to_numpy(), own["bad"].to_numpy(), cutoffs, limit / len(CUTOFFS), error / tests)
        return pd.DataFrame([{"stratum": key[0], **chosen}])

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{rule} double" for rule in CUTOFFS))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = MAX_FALSE_REJECTION, error: float = MAX_ERROR,
          min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Judge every whole text of ``docs`` (doc_id, text and the column ``stratum``).

    Returns a row for each row of ``docs``: doc_id, stratum, the COUNTS, base_failed (fewer than ``min_words`` words, or more
    than ``max_repeated`` percent of them in repeated windows), failed_rules and kept (neither). The share of good texts that
    the cutoffs may reject is of those that don't fail the base rules. A null text has no words.
    Null is a stratum of its own, the same as an empty string. Texts of a stratum without enough labels are judged by
    base_failed alone. Rows that share a doc_id are judged each by its own text.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    measured = stored(texts.mapInArrow(_measure, f"doc_id {id_type}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)), "text-faults")
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated)
    cutoffs = stored(fit_cutoffs(measured.where(~base), labels, limit, error), "rule-cutoffs")
    failed = F.filter(F.array(*[F.when(value > F.col(f"cutoffs.{rule}"), rule) for rule, value in _measures().items()]), lambda x: x.isNotNull())
    return measured.join(cutoffs.select("stratum", F.struct(*CUTOFFS).alias("cutoffs")), "stratum", "left").select(
        "doc_id", "stratum", *COUNTS, base.alias("base_failed"), failed.alias("failed_rules")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the rules keep, with the counts they look at; cutoffs are proven on the quality labels of each language."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    return judge(docs, labels)
