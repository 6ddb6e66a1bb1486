"""Passages that documents repeat from earlier ones, word for word or with small changes.

1. Seeds: of every 8 consecutive 8-word runs the one with the lowest hash. Two documents that share 15 words in
   a row share a seed there, as they do in any 60-word passage with up to 3 changed words. Each seed is joined with its
   first occurrence only, so a passage in many documents gives one match per document and not one per pair.
2. Chaining: the matches of a document with a source are chained in order. A chain gains by each seed and pays for
   the words it skips on both sides; a Fenwick tree holds the best chain that ends before each place of the source.
3. Alignment: the words around and between a chain's seeds are compared, which sets the ends of its passages and
   counts the words that agree. Both ends go on past changed, added and missing words.
4. Exact repeats: a seed's first occurrence can hide a later document that has more of the passage. So where all seeds
   of a stretch are repeated, its runs of full length are joined with their own first occurrence too.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeboat.llm.rows import packed
from lifeboat.llm.words import find_words, runs_of, text_slices
from lifeboat.session import stored

SEED_WORDS, WINDOW = 8, 8
#: A chain pays so much for each word skipped on either side; a seed gains SEED_WORDS.
GAP_COST = 0.1
#: Words before and after a chain that alignment may add.
MARGIN = 64
#: A passage ends where so many changes bring no gain.
CHANGES = 8
#: Of a seed's places in so many words of a text, the first stands for all: alignment looks further than that.
REPEAT = 48


def _rolling(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """The best of each value and the WINDOW - 1 after it."""
    step = 1
    while step < WINDOW:
        values = np.concatenate([best(values[:-step], values[step:]), values[-step:]]) if len(values) > step else values
        step *= 2
    return values


def _apart(places: np.ndarray, seeds: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """The ascending places without those that have their seed's first place in the same REPEAT words before them."""
    order = np.lexsort((places, seeds, text_of))
    p, new = places[order], np.ones(len(places), bool)
    new[1:] = (seeds[order][1:] != seeds[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
    stretch = (p - p[np.maximum.accumulate(np.where(new, np.arange(len(p)), 0))]) // REPEAT
    new[1:] |= stretch[1:] != stretch[:-1]
    return np.sort(p[new])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(seed, doc_id, place) for each seed; a place is a word's number in its text."""
    none = np.iinfo(np.uint64).max
    for batch in batches:
        for a, b in text_slices(batch.column(1)):
            words = find_words(batch.column(1)[a:b])
            runs, text_of = runs_of(words.hashes, SEED_WORDS), words.text_of()
            runs[text_of[: len(runs)] != text_of[SEED_WORDS - 1 :]] = none
            # A run is the lowest of some window if the highest of its windows' lows is itself.
            chosen = np.flatnonzero((_rolling(_rolling(runs, np.minimum)[::-1], np.maximum)[::-1] == runs) & (runs != none))
            chosen = _apart(chosen, runs[chosen], text_of[chosen])
            yield pa.RecordBatch.from_arrays([
                pa.array(runs[chosen].view(np.int64)), batch.column(0)[a:b].take(pa.array(text_of[chosen])),
                pa.array((chosen - words.splits[text_of[chosen]]).astype(np.int32))], names=["seed", "doc_id", "place"])


def chains(matches: np.ndarray) -> list[np.ndarray]:
    """Split matches (place, source place), ascending, into chains in which both places rise.

    The best chain up to a match is the match alone, or the best one before it less the cost of the words between.
    As that cost is linear, the tree can hold each chain's gain plus the cost saved so far.
    """
    n = len(matches)
    steps = np.diff(matches, axis=0)
    if (steps > 0).all() and (steps.sum(1) * GAP_COST < SEED_WORDS).all():
        return [matches]
    ranks = np.unique(matches[:, 1], return_inverse=True)[1] + 1
    tree = [(-1.0, -1)] * (n + 1)
    gains, before, waiting = [0.0] * n, [-1] * n, []
    sums = matches.sum(1).tolist()
    for i, (place, rank) in enumerate(zip(matches[:, 0].tolist(), ranks.tolist())):
        if waiting and waiting[0][0] < place:  # matches of one place don't follow each other
            for _, r, value in waiting:
                while r <= n:
                    tree[r] = max(tree[r], value)
                    r += r & -r
            waiting = []
        best, r = (-1.0, -1), rank - 1
        while r:
            best = max(best, tree[r])
            r -= r & -r
        gain = best[0] - GAP_COST * sums[i] if best[1] >= 0 else 0.0
        gains[i], before[i] = SEED_WORDS + max(0.0, gain), best[1] if gain > 0 else -1
        waiting.append((place, rank, (gains[i] + GAP_COST * sums[i], i)))
    out, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -gains[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            out.append(matches[chain[::-1]])
    return out


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chains of each (doc_id, source_id, matches), with the span of words on both sides that alignment looks at."""
    for batch in batches:
        rows, found = [], []
        for i, m in enumerate(batch.column(2)):
            pairs = np.stack([np.asarray(m.values.field(k)) for k in (0, 1)], 1).astype(np.int64)
            for c in chains(pairs):
                rows.append(i)
                found.append(c)
        spans = np.array([(max(0, c[0, k] - MARGIN), c[-1, k] + SEED_WORDS + MARGIN) for c in found for k in (0, 1)], np.int64).reshape(-1, 4)
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(at), batch.column(1).take(at), *[pa.array(spans[:, k]) for k in range(4)],
            pa.array([c.ravel() for c in found], pa.list_(pa.int64()))],
            names=["doc_id", "source_id", "a", "b", "source_a", "source_b", "chain"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The asked spans of each text's words, four bytes a word."""
    for batch in batches:
        for x, y in text_slices(batch.column(1)):
            words = find_words(batch.column(1)[x:y])
            marks = (words.hashes >> np.uint64(32)).astype(np.uint32)
            rows, a, b, out = [], [], [], []
            for i in range(x, y):
                own = marks[words.splits[i - x] : words.splits[i - x + 1]]
                for span in batch.column(2)[i].as_py():
                    rows.append(i)
                    a.append(span["a"])
                    b.append(span["b"])
                    out.append(own[span["a"] : span["b"]].tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(out, pa.binary())],
                names=["doc_id", "a", "b", "words"])


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """Words that two spans have in common before they first differ."""
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def _beyond(x: list[int], y: list[int]) -> list[tuple[int, int, int]]:
    """Equal runs (place in x, place in y, words) of two spans from their beginning on, past changed, added and missing words.

    For each number of changes and each shift between the spans, only the way that gets furthest is followed. The runs
    are those of the way with the most equal words less changes.
    """
    def way(i: int, j: int, gain: int, before: tuple | None) -> tuple:
        start = i
        while i < len(x) and j < len(y) and x[i] == y[j]:
            i, j = i + 1, j + 1
        return i, gain + i - start, start, before

    ways = {0: way(0, 0, 0, None)}
    best, best_shift, since = ways[0], 0, 0
    shift_of = {id(best): 0}
    kept = [best]
    while since < CHANGES and ways:
        since += 1
        reached: dict[int, tuple] = {}
        for shift, w in ways.items():
            for i, to in ((w[0] + 1, shift), (w[0] + 1, shift - 1), (w[0], shift + 1)):
                if i <= len(x) and 0 <= i + to <= len(y) and (to not in reached or (i, w[1]) > reached[to][:2]):
                    reached[to] = (i, w[1], w)
        ways = {shift: way(i, i + shift, gain - 1, w) for shift, (i, gain, w) in reached.items()}
        for shift, w in ways.items():
            shift_of[id(w)] = shift
            kept.append(w)
            if w[1] > best[1]:
                best, since = w, 0
    runs, w = [], best
    while w:
        if w[0] > w[2] or w[3] is None:
            runs.append((w[2], w[2] + shift_of[id(w)], w[0] - w[2]))
        w = w[3]
    return runs[::-1]


def align(x: np.ndarray, y: np.ndarray, chain: np.ndarray, min_agreement: float) -> list[list[int]]:
    """Passages around a chain of seeds (places in x and y) as [start, stop, source start, source stop, agreeing words].

    Each seed grows to a run of equal words, and more runs are looked for beyond both ends of the chain. From the longest
    run on, neighbouring ones become one passage for as long as at least ``min_agreement`` of its longer side agrees; so
    no run is lost, and none is joined across a long change.
    """
    (i, j) = chain[0].tolist()
    (_, _, first), *earlier = _beyond(x[:i][::-1].tolist(), y[:j][::-1].tolist())
    runs = [[i - a - n, j - b - n, i - a, j - b, 0] for a, b, n in reversed(earlier)]
    start, between = (i - first, j - first), 0
    for p, q in chain[1:].tolist():
        left = _agreeing(x[i:p], y[j:q])
        if p - i != q - j or left < p - i:
            right = _agreeing(x[i + left : p][::-1], y[j + left : q][::-1])
            runs.append([*start, i + left, j + left, between])
            between = int((x[i + left : p - right] == y[j + left : q - right]).sum()) if p - i == q - j else 0
            start = (p - right, q - right)
        i, j = p, q
    (_, _, last), *later = _beyond(x[i:].tolist(), y[j:].tolist())
    runs.append([*start, i + last, j + last, between])
    runs += [[i + a, j + b, i + a + n, j + b + n, 0] for a, b, n in later]
    out, free = [], [True] * len(runs) + [False]
    for k in sorted(range(len(runs)), key=lambda k: runs[k][0] - runs[k][2]):
        if not free[k]:
            continue
        free[k], low, high, same, grows = False, k, k, runs[k][2] - runs[k][0], True
        while grows:
            grows = False
            for after in (True, False):
                new, gap = (high + 1, high + 1) if after else (low - 1, low)
                a, b = min(low, new), max(high, new)
                if free[new]:
                    more = same + runs[new][2] - runs[new][0] + runs[gap][4]
                    if more >= min_agreement * max(runs[b][2] - runs[a][0], runs[b][3] - runs[a][1]):
                        free[new], low, high, same, grows = False, a, b, more, True
        out.append([runs[low][0], runs[high][2], runs[low][1], runs[high][3], same])
    return sorted(out)


def _align(min_words: int, min_agreement: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, (x, y, c, a, s) in enumerate(zip(*(batch.column(k) for k in ("words", "source_words", "chain", "a", "source_a")))):
                from_ = np.array([a.as_py(), s.as_py()])
                for w in align(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32),
                               np.asarray(c.values).reshape(-1, 2) - from_, min_agreement):
                    if max(w[1] - w[0], w[3] - w[2]) >= min_words:
                        rows.append(i)
                        found.append([w[0] + from_[0], w[1] + from_[0], w[2] + from_[1], w[3] + from_[1], w[4]])
            out, at = np.array(found, np.int64).reshape(-1, 5), pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("source_id").take(at), *[pa.array(c) for c in out.T]],
                                             names=["doc_id", "source_id", "start", "stop", "source_start", "source_stop", "same"])
    return run


def _full_runs(min_words: int):
    """(run, doc_id, place, open) for each run of ``min_words`` words whose seeds other documents have; open: in no passage yet."""
    inside = max(0, min_words - SEED_WORDS - WINDOW + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in text_slices(batch.column(1)):
                words = find_words(batch.column(1)[x:y])
                seeds, runs = runs_of(words.hashes, SEED_WORDS), runs_of(words.hashes, min_words)
                rows, places, free, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)], [np.zeros(0, np.uint64)]
                for i in range(x, y):
                    a, b = words.splits[i - x : i - x + 2]
                    n = b - a - min_words + 1
                    if n <= 0:
                        continue
                    own = seeds[a : b - SEED_WORDS + 1]
                    lone = np.r_[0, np.cumsum(~np.isin(_rolling(own, np.minimum), own[np.asarray(batch.column(2)[i].values)]))]
                    open_ = np.ones(n, bool)
                    for span in batch.column(3)[i].as_py() or []:
                        open_[span["start"] : max(span["start"], span["stop"] - min_words + 1)] = False
                    at = np.flatnonzero(lone[inside : inside + n] == lone[:n])
                    rows.append(np.full(len(at), i))
                    places.append(at)
                    free.append(open_[at])
                    found.append(runs[a + at])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(found).view(np.int64)), batch.column(0).take(pa.array(np.concatenate(rows))),
                    pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(free))], names=["run", "doc_id", "place", "open"])
    return run


def _join_runs(min_words: int):
    """Passages of the overlapping and adjacent runs of each (doc_id, source_id, shift, places)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = [], []
            for i, places in enumerate(batch.column(3)):
                p, shift = np.asarray(places.values).astype(np.int64), batch.column(2)[i].as_py()
                for part in np.split(p, np.flatnonzero(np.diff(p) > min_words) + 1):
                    start, stop = int(part[0]), int(part[-1]) + min_words
                    rows.append(i)
                    spans.append((start, stop, start + shift, stop + shift, stop - start))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *[pa.array(c) for c in np.array(spans, np.int64).reshape(-1, 5).T]],
                                             names=["doc_id", "source_id", "start", "stop", "source_start", "source_stop", "same"])
    return run


def _exact_repeats(texts: DataFrame, shared: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """Exact repeats that ``passages`` don't cover. ``shared`` has the places of seeds that several documents have."""
    places = shared.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    runs = stored(texts.join(places.join(spans, "doc_id", "left"), "doc_id").select("doc_id", "text", "places", "spans").mapInArrow(
        _full_runs(min_words), "run long, doc_id long, place int, open boolean"), "full-runs")
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last")).where(
        "first.doc_id < last")
    return runs.where("open").join(first, "run").where("doc_id > first.doc_id").groupBy(
        "doc_id", F.col("first.doc_id").alias("source_id"), (F.col("first.place") - F.col("place")).alias("shift")).agg(
        F.array_sort(F.collect_set("place")).alias("places")).mapInArrow(_join_runs(min_words), passages.schema)


def _ambiguous(texts: DataFrame) -> DataFrame:
    """The doc_ids that stand on different texts, each with the lowest hash of its texts. Usually there are none."""
    text = F.xxhash64("text")
    return stored(texts.groupBy("doc_id").agg(F.min(text).alias("text_hash"), F.max(text).alias("last")).where("text_hash < last").select(
        "doc_id", "text_hash"), "ambiguous-ids")


def repeated_passages(docs: DataFrame, min_words: int = 50, min_agreement: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with one of a lower doc_id.

    Words are runs of bytes other than white space, A-Z as a-z. Returns doc_id, source_id, start and stop (word numbers,
    stop excluded), source_start, source_stop and same (agreeing words, at least ``min_agreement`` of the longer side).
    A passage in many documents is listed once for each but the first; one within a single document is not listed.
    Null and short texts have no passages; a row without doc_id takes no part, and of different texts with one doc_id only
    that with the lowest hash does. Reads doc_id and text only.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    texts = texts.join(_ambiguous(texts), "doc_id", "left").where("text_hash is null or xxhash64(text) = text_hash").select("doc_id", "text")
    seeds = texts.mapInArrow(_seeds, "seed long, doc_id long, place int")
    first = seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    shared = stored(seeds.join(first, "seed").select("doc_id", "place", "first"), "shared-seeds")
    matches = shared.where("doc_id > first.doc_id").groupBy("doc_id", F.col("first.doc_id").alias("source_id")).agg(
        F.array_sort(F.collect_set(F.struct("place", F.col("first.place").alias("source_place")))).alias("matches"))
    found = stored(matches.mapInArrow(
        _chain, "doc_id long, source_id long, a long, b long, source_a long, source_b long, chain array<long>"), "chains")

    spans = found.select("doc_id", F.struct("a", "b").alias("span")).union(
        found.select("source_id", F.struct(F.col("source_a").alias("a"), F.col("source_b").alias("b")))).groupBy("doc_id").agg(
        F.collect_set("span").alias("spans"))
    words = stored(texts.join(spans, "doc_id").mapInArrow(_cut, "doc_id long, a long, b long, words binary").distinct(), "passage-words")
    theirs = words.select(F.col("doc_id").alias("source_id"), F.col("a").alias("source_a"), F.col("b").alias("source_b"), F.col("words").alias("source_words"))
    aligned = found.join(words, ["doc_id", "a", "b"]).join(theirs, ["source_id", "source_a", "source_b"]).mapInArrow(
        _align(min_words, min_agreement), "doc_id long, source_id long, start long, stop long, source_start long, source_stop long, same long")
    passages = stored(aligned.distinct(), "passages")
    return passages.union(_exact_repeats(texts, shared, passages, min_words))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text, spans of words to cut) to (row, text without them, whether words are left)."""
    for batch in batches:
        texts, left = batch.column(1).to_pylist(), [True] * len(batch)
        for i, spans in enumerate(batch.column(2).to_pylist()):
            if spans:
                words = find_words(batch.column(1)[i : i + 1])
                out, at, gone = [], 0, 0
                for a, b in sorted((s["start"], s["stop"]) for s in spans):
                    a = max(a, gone)
                    if a < b:
                        out.append(words.data[at : words.start[a]].tobytes())
                        at, gone = int(words.start[b]) if b < len(words.start) else len(words.data), b
                texts[i] = (b"".join(out) + words.data[at:].tobytes()).decode("utf-8", "replace")
                left[i] = bool(texts[i].strip())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(left)], names=["row", "text", "left"])


def without_repeats(docs: DataFrame, min_words: int = 50, min_agreement: float = 0.8) -> DataFrame:
    """The documents with each repeated passage cut out everywhere but in its first document.

    A document that is nothing but such passages goes. All columns stay; ``n_chars``, where there is one, follows the text.
    """
    cuts = repeated_passages(docs, min_words, min_agreement).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))
    rows = packed(docs).withColumn("doc_id", F.col("row.doc_id").cast("long"))
    cuts = cuts.join(_ambiguous(rows.select("doc_id", F.col("text").cast("string").alias("text"))), "doc_id", "left")
    own = F.when(F.col("text_hash").isNull() | (F.xxhash64("text") == F.col("text_hash")), F.col("cuts"))
    joined = rows.join(cuts, "doc_id", "left").select("row", "text", own.alias("cuts"))
    out = joined.mapInArrow(_remove, T.StructType([joined.schema["row"], joined.schema["text"], T.StructField("left", T.BooleanType())])).where("left")
    length = F.when(F.col("row.n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return out.select(*[F.col("text") if c == "text" else length.alias(c) if c == "n_chars" else F.col(f"row.`{c}`") for c in docs.columns])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents repeat from earlier ones."""
    return repeated_passages(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
