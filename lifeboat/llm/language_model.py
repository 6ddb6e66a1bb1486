"""How likely a language model finds each document, next to a plain word-frequency baseline.

The model is a causal self-attention network over the most frequent subwords (``attention.py``). For a rare subword
the network gives the probability of any rare one, and counts over the whole training corpus its share of them.

The network learns from every training text. The windows of all texts are dealt at random into a few rounds and written
once. In a round every task learns from its share of the windows, each from the same weights, and the next round starts
from the mean of what they learnt. A larger corpus has more tasks in a round, not more rounds.

Word counts stay distributed. The most frequent words, a fixed number, go to every task; the others are looked up
by a join on the few that each document has.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm.attention import CONTEXT, STRIDE, Adam, Attention, gather, windows
from lifeboat.llm.language_id import held_out
from lifeboat.llm.sentencepiece_codec import read_model
from lifeboat.llm.words import Words, find_words, text_slices
from lifeboat.session import run_folder, stored

ROUNDS = 8
#: Windows that a task of a round has at least, those that it holds and mixes at a time, and those of one step.
TASK_WINDOWS, MIXED_WINDOWS, STEP_WINDOWS = 24_576, 8 * 24_576, 384
#: Steps at least for a corpus too small for several rounds: it is gone through more than once.
LEAST_STEPS = 500
RATE = 0.02
SEED = 3
#: Most frequent words whose counts every task gets.
FREQUENT_WORDS = 1 << 18
SLICE_BYTES = 4 << 20
BATCH = 2048


@dataclass
class LanguageModel:
    tokenizer: bytes
    #: Each subword's number in the network.
    number: np.ndarray
    #: Natural log of each subword's share of its number.
    share: np.ndarray
    network: Attention
    end: int


def _subwords(words: Words, tokenizer: sentencepiece.SentencePieceProcessor, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of all texts, each text followed by ``end``; and how many each text has with its end."""
    _, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    lower = words.data.copy()
    lower[(lower >= 65) & (lower <= 90)] += 32
    raw = lower.tobytes()
    ids = tokenizer.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
    ids.append([end])
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat, begin = np.fromiter(chain.from_iterable(ids), np.int32), np.cumsum(sizes) - sizes
    order = np.insert(which, words.splits[1:], len(ids) - 1)
    size = sizes[order]
    until = np.cumsum(size)
    stream = flat[np.repeat(begin[order] - until + size, size) + np.arange(until[-1] if len(until) else 0)]
    ends = until[words.splits[1:] + np.arange(len(words.splits) - 1)]
    return stream, np.diff(ends, prepend=0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word's hash, word, n) for the distinct words of each slice."""
    for batch in batches:
        for a, b in text_slices(batch.column(0), SLICE_BYTES):
            words = find_words(batch.column(0)[a:b])
            hashes, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            raw = words.data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), pa.array([raw[x:y] for x, y in zip(words.start[at].tolist(), words.end[at].tolist())], pa.binary()),
                pa.array(n)], names=["word", "bytes", "n"])


def _count_subwords(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        total = np.zeros(tokenizer.vocab_size())
        for batch in batches:
            ids = tokenizer.encode([w.as_py().lower().decode("utf-8", "replace") for w in batch.column(0)])
            n = np.repeat(np.asarray(batch.column(1), float), np.fromiter(map(len, ids), np.int64, len(ids)))
            total += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64), n, len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])
    return run


def _deal_windows(tokenizer: bytes, number: np.ndarray, end: int, rounds: int):
    """(round, windows): each window has its numbers, how many inputs lie before the text and how many subwords it scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
        rng = np.random.default_rng([SEED, TaskContext.get().partitionId()])
        for batch in batches:
            for a, b in text_slices(batch.column(0), SLICE_BYTES):
                stream, sizes = _subwords(find_words(batch.column(0)[a:b]), processor, end)
                _, first, before, scored = windows(np.cumsum(sizes) - sizes, sizes)
                inputs, targets = gather(number[np.concatenate([[end], stream])].astype(np.uint16), first)
                dealt = rng.integers(0, rounds, len(first))
                order = np.argsort(dealt, kind="stable")
                rows = np.column_stack([inputs, targets[:, -1], before, scored]).astype(np.uint16)[order]
                place, at = np.unique(dealt[order], return_index=True)
                offsets = (np.append(at, len(rows)) * rows.shape[1] * rows.itemsize).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(place.astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(place), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])], names=["round", "windows"])
    return run


def _mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """All windows in random order, about MIXED_WINDOWS at a time."""
    rng, held, n = np.random.default_rng(SEED), [], 0
    for row in chain.from_iterable(b.column(0) for b in batches):
        held.append(np.frombuffer(row.as_buffer(), np.uint16).reshape(-1, CONTEXT + 3))
        n += len(held[-1])
        if n >= MIXED_WINDOWS:
            yield rng.permutation(np.concatenate(held))
            held, n = [], 0
    if n:
        yield rng.permutation(np.concatenate(held))


def _learn(state: np.ndarray, done: int, rounds: int, least_steps: int):
    """What a task has learnt from its windows, times their number; and that number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adam, n = Adam(Attention()), 0
        adam.state[:] = state
        for mixed in _mixed(batches):
            n += len(mixed)
            steps = max(-(-len(mixed) // STEP_WINDOWS), least_steps)
            for i in range(steps):
                x = mixed[np.arange(i * STEP_WINDOWS, i * STEP_WINDOWS + min(STEP_WINDOWS, len(mixed))) % len(mixed)].astype(np.int32)
                adam.learn(x[:, :CONTEXT], x[:, -2], x[:, CONTEXT - STRIDE + 1 : CONTEXT + 1], np.arange(STRIDE) < x[:, -1:],
                           RATE * (1 - (done + (i + 1) / (steps + 1)) / rounds))
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([(adam.state * np.float32(n)).tobytes()], pa.binary()), pa.array([n])], names=["state", "n"])
    return run


def _add_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.float32(0), 0
    for batch in batches:
        for state, more in zip(batch.column(0), batch.column(1)):
            total, n = total + np.frombuffer(state.as_py(), np.float32), n + more.as_py()
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([n])], names=["state", "n"])


def train_network(network: Attention, texts: DataFrame, n_subwords: float, tokenizer: bytes, number: np.ndarray, end: int) -> None:
    """Let the network learn from every window of ``texts`` (text), which have about ``n_subwords``."""
    spark, adam, n_windows = texts.sparkSession, Adam(network), n_subwords / STRIDE
    rounds = ROUNDS if n_windows > ROUNDS * TASK_WINDOWS else 1
    tasks = max(1, int(n_windows / rounds / TASK_WINDOWS)) if rounds > 1 else 1
    least_steps = LEAST_STEPS if rounds == 1 else 1
    folder, columns = run_folder(spark, "training-windows"), "state binary, n long"
    texts.mapInArrow(_deal_windows(tokenizer, number, end, rounds), "round int, windows binary").write.partitionBy("round").parquet(folder)
    for i in range(rounds):
        part = spark.read.schema("windows binary").parquet(os.path.join(folder, f"round={i}")).coalesce(tasks)
        learnt = part.mapInArrow(_learn(adam.state, i, rounds, least_steps), columns)
        # Two levels of sums: no task adds up more than about the root of the number of states.
        (sums,) = learnt.repartition(round(tasks**0.5)).mapInArrow(_add_states, columns).repartition(1).mapInArrow(_add_states, columns).collect()
        adam.state[:] = np.frombuffer(sums.state, np.float32) / np.float32(sums.n)


def fit_language_model(texts: DataFrame, counts: DataFrame, tokenizer: bytes) -> LanguageModel:
    """Fit on ``texts`` (text), of which ``counts`` holds the words (bytes, n)."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
    end, size = processor.eos_id(), processor.vocab_size()
    n = np.full(size, 0.5)
    for row in counts.select("bytes", "n").mapInArrow(_count_subwords(tokenizer), "id long, n double").groupBy("id").agg(F.sum("n").alias("n")).collect():
        n[row.id] += row.n
    n_texts = texts.count()
    n[end] += n_texts
    network = Attention()
    number = np.full(size, network.rare)
    number[np.argsort(-n, kind="stable")[: network.rare]] = np.arange(min(network.rare, size))
    share = np.log(n / np.bincount(number, n)[number])
    if n_texts:
        train_network(network, texts, n.sum() - size / 2, tokenizer, number, end)
    return LanguageModel(tokenizer, number, share, network, end)


def text_scores(model: LanguageModel, stream: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text of a stream of subwords, its end included."""
    out = np.zeros(len(sizes))
    numbers = model.number[np.concatenate([[model.end], stream])].astype(np.int32)
    text, first, before, scored = windows(np.cumsum(sizes) - sizes, sizes)
    for i in range(0, len(text), BATCH):
        s = slice(i, i + BATCH)
        inputs, targets = gather(numbers, first[s])
        found = model.network.log_probs(inputs, before[s], targets)
        np.add.at(out, text[s], np.where(np.arange(STRIDE) < scored[s, None], found, 0).sum(1, dtype=float))
    return out + np.add.reduceat(model.share[stream], np.cumsum(sizes) - sizes)


def _score(model: LanguageModel, words: np.ndarray, logs: np.ndarray):
    """Per row: tokens, known ones and their base score as far as ``words`` has them, the other words, and the model's score."""
    spread = 64 - 20
    begin = np.searchsorted(words >> np.uint64(spread), np.arange((1 << 20) + 1, dtype=np.uint64))
    deepest = int(np.diff(begin).max()) if len(words) else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model.tokenizer)
        for batch in batches:
            for a, b in text_slices(batch.column("text"), SLICE_BYTES):
                found = find_words(batch.column("text")[a:b])
                place = begin[(found.hashes >> np.uint64(spread)).astype(np.int64)]
                known = np.full(len(place), -1)
                for _ in range(deepest):
                    inside = np.minimum(place, len(words) - 1)
                    known = np.where(words[inside] == found.hashes, inside, known)
                    place = place + 1
                n = b - a
                text_of, frequent = found.text_of(), known >= 0
                rare = found.hashes[~frequent].view(np.int64)
                splits = np.r_[0, np.cumsum(np.bincount(text_of[~frequent], minlength=n))]
                score = text_scores(model, *_subwords(found, tokenizer, model.end)) / np.log(10)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[a:b], batch.column("held_out")[a:b], pa.array(np.diff(found.splits) + 1),
                    pa.array(np.bincount(text_of[frequent], minlength=n)),
                    pa.array(np.bincount(text_of[frequent], logs[known[frequent]], n).astype(float)),
                    pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(rare)), pa.array(score)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "rare", "score"])
    return run


def score_texts(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, held_out) by a model of the rows that are not held out.

    A text's tokens are its words (runs of bytes other than white space, A-Z as a-z) and one end; null counts as empty.
    Returns doc_id, held_out, n_tokens, n_known (tokens that the training texts have), train_tokens, base_score (log10
    probability by word frequency, with half a count added for each word and one unknown) and score (the model's log10
    probability of the text). Without any training text the network stays as it was drawn.
    """
    training = docs.where(~F.col("held_out")).select("text")
    counts = stored(training.mapInArrow(_count_words, "word long, bytes binary, n long").groupBy("word").agg(
        F.min("bytes").alias("bytes"), F.sum("n").alias("n")), "word-counts")
    model = fit_language_model(training, counts, tokenizer)
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "n").toArrow()
    words = np.asarray(top["word"].combine_chunks()).view(np.uint64)
    order = np.argsort(words)
    logs = np.log10(np.asarray(top["n"].combine_chunks())[order] + 0.5)

    scored = docs.mapInArrow(_score(model, words[order], logs), "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, "
                             "rare array<long>, score double").withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "model-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", zero) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero) + float(np.log10(ends + 0.5))
         - F.col("n_tokens") * float(np.log10(max(total, 0) + 0.5 * (distinct + 1)))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline scores of every document, learnt from the documents of four folds in five."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return score_texts(docs.select("doc_id", "text", held_out("doc_id", 5, 1).alias("held_out")), read_model())
