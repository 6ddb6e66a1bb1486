"""Groups of documents whose word n-grams overlap: an exact Jaccard join on prefix trees.

1. Every text becomes its set of n-word shingles. In a linked pair each side lacks at most a known share
   of its shingles in the other, so both keep a known number of common ones among their lowest hashes.
   Only those lowest hashes are exchanged, and only sets with enough repeated ones go on.
2. The sets left are ordered by how many of them hold a shingle. Linked sets share one of their rarest, which
   gathers candidates into groups; a large group is dealt out as pairs of blocks.
3. In a group one side is stored as a trie, most common shingles first. The other side walks it all at once:
   sets below a node share the overlap counted up to it, and a subtree is left as soon as the lengths that
   remain cannot reach the threshold.

Equal sets are joined once, whatever their number. No step keeps pairs: a group returns one row per set.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm.components import connected_components
from lifeboat.llm.rows import packed, unpacked
from lifeboat.llm.words import find_words, mix, shingle_sets, text_slices
from lifeboat.session import stored

#: Most sets of one candidate group that meet in a task: a larger group becomes pairs of blocks.
BLOCK = 2_000
#: Most cells of the table of shingles by sets that a walk holds at a time.
CELLS = 32_000_000
#: Bits of the bitmap that tells tasks which documents to look at again: 4 MB.
MARKS = 1 << 25


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _owner(shingles: np.ndarray) -> int:
    return int.from_bytes(_set_id(shingles)[:8], "little", signed=True)


def _sizes(n: int):
    """Per text: doc_id, number of shingles, a digest of the set and the digest's first half (both null when empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for a, b in text_slices(texts):
                sets = list(shingle_sets(find_words(texts[a:b]), n))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([_owner(s) if len(s) else None for s in sets], pa.int64())],
                    names=["doc_id", "n_shingles", "set_id", "owner"])
    return run


def _low_hashes(n: int, percent: int):
    """The lowest shingle hashes of each set, as (key, owner, count).

    A shingle that several sets of a batch hold is known to be repeated: it is counted here (key = owner,
    count > 0), and one row without owner tells the other batches. So a very common shingle costs a row a batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows: dict[int, np.ndarray] = {}
            for a, b in text_slices(batch.column(0)):
                for s in shingle_sets(find_words(batch.column(0)[a:b]), n):
                    if len(s):
                        spare = (100 - percent) * len(s) // 100
                        lows.setdefault(_owner(s), s[: 2 * spare + 1].copy())
            if not lows:
                continue
            owner = np.repeat(np.fromiter(lows, np.int64, len(lows)), [len(x) for x in lows.values()])
            key = np.concatenate(list(lows.values())).view(np.int64)
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            times = np.diff(first, append=len(key))
            known = np.repeat(times > 1, times)
            sets, counts = np.unique(owner[known], return_counts=True)
            marks = key[first[times > 1]]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([key[~known], marks, sets])),
                pa.array(np.concatenate([owner[~known], np.zeros(len(marks), np.int64), sets])),
                pa.array(np.concatenate([np.zeros((~known).sum(), np.int32), np.full(len(marks), -1, np.int32), counts.astype(np.int32)]))],
                names=["key", "owner", "n"])
    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one partition of keys: the owner of each key that another set has too, with 1; counts pass through."""
    parts = [[np.asarray(c) for c in batch.columns] for batch in batches]
    if not parts:
        return
    key, owner, n = (np.concatenate(x) for x in zip(*parts))
    counted = n > 0
    owners, counts = [owner[counted]], [n[counted].astype(np.int64)]
    key, owner, mark = key[~counted], owner[~counted], n[~counted] < 0
    if len(key):
        _, once = np.unique(mix(key.view(np.uint64)) ^ owner.view(np.uint64), return_index=True)
        order = once[np.argsort(key[once])]
        key, owner, mark = key[order], owner[order], mark[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        times = np.diff(first, append=len(key))
        again = np.repeat((times > 1) | np.logical_or.reduceat(mark, first), times) & ~mark
        owners.append(owner[again])
        counts.append(np.ones(len(owners[-1]), np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owners)), pa.array(np.concatenate(counts))], names=["owner", "n"])


def _marks(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bit of each doc_id of ``ids`` is set."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    words = ids.select(F.floor(place / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {MARKS}) % 64 as int))").alias("bit")).groupBy(
        "word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(MARKS // 64, np.int64)
    out[np.asarray(words["word"])] = np.asarray(words["bits"])
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def _shingles(n: int, marks: np.ndarray):
    """(doc_id, set_id, shingles) of the (doc_id, text, place in the bitmap) whose bit is set."""
    marks = np.packbits(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(marks).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(marked[np.asarray(batch.column(2))]))
            for a, b in text_slices(batch.column(1)):
                sets = list(shingle_sets(find_words(batch.column(1)[a:b]), n))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "set_id", "shingles"])
    return run


def trie_join(probes: list[np.ndarray], probe_sizes: np.ndarray, stored_sets: list[np.ndarray], stored_sizes: np.ndarray,
              percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each stored set with links: its index and those of the probes with a Jaccard similarity of ``percent`` / 100 or more.

    Sets are arrays in one common order. They may leave out elements that no other set has; sizes count these too.
    """
    sets = [*probes, *stored_sets]
    vocabulary, at = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(at.astype(np.int64), np.cumsum([len(s) for s in sets])[:-1])
    rows, kept = ids[: len(probes)], ids[len(probes) :]
    order = sorted(range(len(kept)), key=lambda i: kept[i].astype(">u4").tobytes())
    kept, sizes = [kept[i] for i in order], stored_sizes[order]
    lengths = np.array([len(k) for k in kept])
    step = max(1, CELLS // max(1, len(vocabulary)))
    for low in range(0, len(rows), step):
        some = rows[low : low + step]
        has = np.zeros((len(vocabulary), len(some)), np.uint8)
        for i, r in enumerate(some):
            has[r, i] = 1
        own_sizes, own_lengths = probe_sizes[low : low + step], np.array([len(r) for r in some])
        todo = [(0, len(kept), 0, np.arange(len(some)), np.zeros(len(some), np.int64))]
        while todo:
            a, b, depth, active, overlap = todo.pop()
            first, last = kept[a][depth:], kept[b - 1][depth:]
            m = min(len(first), len(last))
            differ = np.flatnonzero(first[:m] != last[:m])
            shared = int(differ[0]) if len(differ) else m
            for i in range(0, shared, 1_000):
                overlap = overlap + has[first[i : min(i + 1_000, shared)]].sum(0, dtype=np.int64)[active]
            depth += shared
            best = overlap + np.minimum(lengths[a:b].max() - depth, own_lengths[active] - overlap)
            able = (100 + percent) * best >= percent * (own_sizes[active] + sizes[a:b].min())
            if not able.any():
                continue
            active, overlap = active[able], overlap[able]
            while a < b and lengths[a] == depth:
                linked = (100 + percent) * overlap >= percent * (own_sizes[active] + sizes[a])
                if linked.any():
                    yield order[a], low + active[linked]
                a += 1
            if a < b:
                branch = np.fromiter((k[depth] for k in kept[a:b]), np.int64, b - a)
                cuts = [0, *(np.flatnonzero(branch[1:] != branch[:-1]) + 1), b - a]
                todo += [(a + x, a + y, depth, active, overlap) for x, y in zip(cuts[:-1], cuts[1:])]


def _join_group(percent: int):
    """Join one candidate group, or two blocks of it: per set the smallest owner that it is linked with here, and its links."""
    def run(table: pa.Table) -> pa.Table:
        ids, sizes, copies = (np.asarray(table[c].combine_chunks()) for c in ("owner", "n_shingles", "copies"))
        sets = [np.asarray(s.values) for s in table["shingles"]]
        block, i, j = np.asarray(table["block"].combine_chunks()), table["i"][0].as_py(), table["j"][0].as_py()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        group, n = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        if len(left) and len(right):
            for to, found in trie_join([sets[x] for x in left], sizes[left], [sets[x] for x in right], sizes[right], percent):
                one, others = right[to], left[found]
                others = others[others != one]
                n[one] += copies[others].sum()
                if i != j:
                    n[others] += copies[one]
                met = np.unique(group[np.r_[one, others]])
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
        root = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(root, group, ids)
        return pa.table({"owner": ids, "root": root[group], "n_links": n})
    return run


def ngram_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose distinct n-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of bytes other than white space, A-Z as a-z. A text with fewer than ``n`` words has its whole
    sequence as the one shingle; an empty or null text has none and no links. Reads ``doc_id`` and ``text`` only.
    Returns per row of ``docs``: doc_id, n_shingles, n_links (other rows linked directly, copies included) and
    component_id, the smallest doc_id reachable by links. Rows that repeat a doc_id count as one document for
    reachability, but each has the links of its own text; a row without doc_id gets the component of equal sets, or null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sizes = stored(texts.mapInArrow(_sizes(n), "doc_id long, n_shingles long, set_id binary, owner long"), "set-sizes")
    sets = stored(sizes.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("owner").alias("owner"),
        F.count(F.lit(1)).alias("copies")), "distinct-sets")

    lows = texts.select("text").mapInArrow(_low_hashes(n, percent), "key long, owner long, n int")
    repeated = lows.repartition("key").mapInArrow(_repeated, "owner long, n long").groupBy("owner").agg(F.sum("n").alias("n"))
    # A linked set finds at least percent / 100 of its shingles in the other, whose size is at least as close.
    needed = F.expr(f"(100 - {percent}) * (({percent} * n_shingles + 99) div 100) div 100 + 1")
    # A set goes by its owner: one doc_id may stand on rows with different texts.
    likely = stored(sets.join(repeated, "owner").where(F.col("n") >= needed).where("first_id is not null")
                    .select("owner", F.col("first_id").alias("doc_id"), "set_id", "n_shingles", "copies"), "likely-sets")

    ordered = _common_first(texts, likely, n, percent)
    groups = connected_components(_candidates(ordered, percent))
    found = stored(_join_groups(ordered, groups, percent), "joined-sets")
    component = stored(connected_components(found.select("owner", "root")), "linked-sets")
    members = component.union(component.select("component", "component").distinct()).toDF("owner", "component")
    lowest = members.join(likely.select("owner", "doc_id"), "owner").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    links = found.groupBy("owner").agg(F.sum("n_links").alias("n_links"))

    per_set = sets.select("set_id", "owner", "first_id", "copies").join(
        members.join(lowest, "component").select("owner", "component_id"), "owner", "left").join(links, "owner", "left").select(
        "set_id", F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sizes.join(per_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def _common_first(texts: DataFrame, likely: DataFrame, n: int, percent: int) -> DataFrame:
    """Per likely set: owner, n_shingles, copies and the shingles that other likely sets have too, as (sets, shingle), most common first."""
    # The bitmap spares most texts the exchange; the join then settles which sets are meant.
    marked = texts.where("doc_id is not null").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("place")).mapInArrow(
        _shingles(n, _marks(likely)), "doc_id long, set_id binary, shingles array<long>")
    shingles = stored(marked.join(likely.select("owner", "doc_id", "set_id"), ["doc_id", "set_id"]).dropDuplicates(["owner"])
                      .select("owner", F.explode("shingles").alias("s")), "likely-shingles")
    common = shingles.groupBy("s").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    lists = shingles.join(common, "s").groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("sets", "s")), asc=False).alias("shared"))
    # At least this share of a linked set is in the other set.
    return stored(lists.join(likely, "owner").where(F.size("shared") * 100 >= percent * F.col("n_shingles"))
                  .select("owner", "n_shingles", "copies", "shared"), "ordered-sets")


def _candidates(ordered: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share one of their rarest shingles: two sets above the threshold always do."""
    lacking = F.expr(f"(100 - {percent}) * n_shingles div 100 + 1 - (n_shingles - size(shared))").cast("int")
    rarest = ordered.where(lacking > 0).select(
        "owner", F.explode(F.slice("shared", -F.least(lacking, F.size("shared")), lacking)).alias("x")).select("owner", "x.s")
    first = rarest.groupBy("s").agg(F.min("owner").alias("low"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    return rarest.join(first, "s").where("owner <> low").select("owner", "low").distinct()


def _join_groups(ordered: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Trie joins of all candidate groups: (owner, root, n_links), a row for each set and pair of blocks."""
    members = ordered.join(groups.withColumnRenamed("node", "owner"), "owner", "left").select(
        F.coalesce("component", "owner").alias("group"), "owner", "n_shingles", "copies", F.col("shared.s").alias("shingles"))
    blocks = members.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(
        "group", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    dealt = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("owner"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).groupBy("group", "i", "j").applyInArrow(
        _join_group(percent), "owner long, root long, n_links long")


def without_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group: the one with the smallest doc_id. Of rows with equal doc_id and text one stays.

    All columns stay as they are. Where a doc_id stands on different texts, its rows go only if each has a smaller one in its
    group; rows without doc_id all stay. Texts are exchanged only for ids that leave or are repeated.
    """
    ids = stored(ngram_groups(docs, n, percent).where("doc_id is not null").groupBy("doc_id").agg(
        (F.max("component_id") < F.col("doc_id")).alias("leaves"), F.count(F.lit(1)).alias("rows")).where("leaves or rows > 1"), "leaving-ids")
    marks = np.packbits(_marks(ids))

    @F.pandas_udf("boolean")
    def is_marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((marks[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    rows = packed(docs).withColumn("doc_id", F.col("row.doc_id").cast("long"))
    placed = rows.withColumn("marked", F.col("doc_id").isNotNull() & is_marked(F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))))
    asked = placed.where("marked").join(ids, "doc_id", "left").where("leaves is null or not leaves")
    once = asked.where("rows > 1").withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
    parts = [placed.where("not marked"), asked.where("rows is null"), once]
    return unpacked(reduce(DataFrame.union, [part.select("text", "row") for part in parts]), docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: distinct 4-word shingles, a Jaccard similarity of at least 0.85."""
    return ngram_groups(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), n=4, percent=85)
