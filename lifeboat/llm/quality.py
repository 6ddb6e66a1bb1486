"""Text quality by compression: text like the good examples shrinks more with their dictionary.

Two Zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad. A text is
compressed in short pieces with each; the difference of the two sizes, divided by their sum, is its evidence, next
to how far its pieces shrink at all, which tells endless repetition. A logistic curve fitted on other labelled
texts turns both into the probability of a good label.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeboat.llm.language_id import held_out
from lifeboat.session import stored

#: Texts of each label that may be used for fitting.
FIT_TEXTS = 3_000
DICTIONARY_BYTES = 64 << 10
PIECE_BYTES = 1_000
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    offset: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                         write_dict_id=False) for d in (self.good, self.bad)]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(evidence @ np.array(self.slopes) + self.offset, -50.0, 50.0)))


def evidence(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Of the whole text: how much smaller it gets with the good dictionary (-1 to 1), and the mean logarithm of its
    pieces' shrinkage. Both are 0 for an empty text."""
    pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
    if not pieces:
        return 0.0, 0.0
    sizes = np.array([(len(good.compress(p)), len(bad.compress(p)), len(p)) for p in pieces], float)
    a, b, _ = sizes.sum(0)
    return (b - a) / (a + b), float(np.log(sizes[:, :2].min(1) / sizes[:, 2]).mean())


def _sample(docs: DataFrame, marked: DataFrame, rows: int) -> list[bytes]:
    """Texts of the FIT_TEXTS marked ids with the lowest hashes."""
    # Twice the share of hashes that is needed: few rows are sorted, however many there are.
    low = int(min(1.0, 2 * FIT_TEXTS / max(rows, 1)) * (1 << 30))
    ids = marked.where(F.pmod("h", F.lit(1 << 30)) < low).select(
        "doc_id", F.pmod("h", F.lit(1 << 30)).alias("h")).distinct().orderBy("h", "doc_id").limit(FIT_TEXTS)
    chosen = docs.join(F.broadcast(ids), "doc_id").orderBy("h", "doc_id", F.xxhash64("text")).limit(FIT_TEXTS)
    return [r.text.encode() for r in chosen.select("text").collect()]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 1 for good or 0 for bad.

    Null and empty texts and other labels don't count. Uses at most FIT_TEXTS texts of each label, those whose ids have
    the lowest hashes: half of them for the dictionaries, half for the curve. Without texts of both labels every score is
    the share of good ones (0.5 without any). Only ids are joined; texts are read for the chosen ones alone.
    """
    docs = docs.where("text is not null and text <> ''").select("doc_id", "text")
    marked = stored(docs.select("doc_id").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").select(
        "doc_id", "quality", F.xxhash64("doc_id").alias("h")), "labelled-ids")
    share = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    texts = {q: _sample(docs, marked.where(F.col("quality") == q), share.get(q, 0)) for q in (1, 0)}
    if not texts[1] or not texts[0]:
        return QualityModel(b"", b"", (0.0, 0.0), 50.0 if texts[1] else -50.0 if texts[0] else 0.0)
    dictionaries = [b"".join(texts[q][::2])[-DICTIONARY_BYTES:] if len(texts[q]) < 200 else
                    zstandard.train_dictionary(DICTIONARY_BYTES, texts[q][::2]).as_bytes() for q in (1, 0)]
    model = QualityModel(*dictionaries)
    good, bad = model.compressors()
    x = np.array([evidence(t, good, bad) for q in (1, 0) for t in texts[q][1::2] or texts[q]])
    y = np.repeat([1.0, 0.0], [len(texts[q][1::2] or texts[q]) for q in (1, 0)])
    weight = np.where(y == 1, share[1] / y.sum(), share[0] / (1 - y).sum()) / (share[0] + share[1])
    model.slopes, model.offset = _logistic(x, y, weight)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[tuple[float, float], float]:
    """Slopes and offset of the most likely logistic curve, by Newton's method with a small penalty and halved steps."""
    scale = np.maximum(x.std(0), 1e-9)
    z, w, penalty = np.c_[x / scale, np.ones(len(x))], np.zeros(3), np.array([1e-3, 1e-3, 1e-6])
    loss = lambda w: weight @ np.logaddexp(0, (1 - 2 * y) * (z @ w)) + penalty @ w**2 / 2
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (weight * (y - p)) - penalty * w
        step = np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(penalty), slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    return tuple((w[:2] / scale).tolist()), float(w[2])


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = model.compressors()
        for batch in batches:
            x = np.array([evidence((t.as_py() or "").encode("utf-8", "replace"), good, bad) for t in batch.column("text")])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.probability(x))], names=[*batch.schema.names, "quality_score"])
    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, by the whole ``text`` alone (a column of that name is replaced).

    An empty or null text has no evidence and gets the score that the curve gives for none.
    """
    docs = docs.drop("quality_score")
    return docs.mapInArrow(_score(model), T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, fitted on the labels of three folds in four."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    fold = held_out("doc_id", 4, 2)
    model = fit_quality(docs.where(~fold), labels)
    return score_quality(docs.select("doc_id", "text", fold.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))
