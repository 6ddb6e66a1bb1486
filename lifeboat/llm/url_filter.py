"""Allow and block pages by a list of canonical URLs: hosts with their subdomains, and path prefixes.

A blocked Bloom filter of the whole list goes to every task: one 512-bit block answers a question with one
memory access. Only names that the filter may have go on to an exact join with the list, which removes its false
positives. The filter has a fixed largest size, so a longer list only means more false positives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeboat.session import stored

#: 64-byte blocks of the filter: about one for 40 entries, at most 16 MB.
ENTRIES_PER_BLOCK, MOST_BLOCKS = 40, 1 << 18
_PROBES = np.arange(8, dtype=np.uint64) * np.uint64(7)

#: The production list.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _bits(keys: list[str], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's block, and the eight bits (of 512) that it sets there."""
    h = np.array([xxhash.xxh3_128_intdigest(k) & ((1 << 96) - 1) for k in keys], object)
    low = np.array([x & ((1 << 64) - 1) for x in h], np.uint64)
    block = np.array([x >> 64 for x in h], np.uint64) % np.uint64(blocks)
    return block.astype(np.int64), ((low[:, None] >> _PROBES) & np.uint64(511)).astype(np.int64)


def _partial_filter(blocks: int):
    """The words of the filter that one partition of the list sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bit = _bits(batch.column(0).to_pylist(), blocks)
            word, at = np.unique(block[:, None] * 8 + bit // 64, return_inverse=True)
            value = np.zeros(len(word), np.uint64)
            np.bitwise_or.at(value, at.ravel(), np.uint64(1) << (bit % 64).astype(np.uint64).ravel())
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(value.view(np.int64))], names=["word", "bits"])
    return run


def build_filter(rules: DataFrame) -> np.ndarray:
    """The Bloom filter of column ``rule``, as rows of eight 64-bit words."""
    blocks = min(MOST_BLOCKS, rules.count() // ENTRIES_PER_BLOCK + 1)
    words = rules.select("rule").mapInArrow(_partial_filter(blocks), "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table, out = words.toArrow(), np.zeros(blocks * 8, np.uint64)
    out[np.asarray(table["word"])] = np.asarray(table["bits"]).view(np.uint64)
    return out.reshape(blocks, 8)


def may_have(keys: list[str], bloom: np.ndarray) -> np.ndarray:
    """False for keys that the list surely lacks."""
    if not keys:
        return np.zeros(0, bool)
    block, bit = _bits(keys, len(bloom))
    return ((bloom[block[:, None], bit // 64] >> (bit % 64).astype(np.uint64)) & np.uint64(1)).all(1)


_LOWER = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-case host and path of a URL; both empty for null or without ``://``."""
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    rest = rest.split("#", 1)[0].split("?", 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def _names(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit: the host and its parent domains, each with the path's prefixes of listed lengths."""
    parts = host.split(".")
    hosts = [".".join(parts[i:]) for i in range(len(parts))] if host else []
    return [h + path[:n] for n in lengths if n <= len(path) for h in hosts]


def _possible(bloom: np.ndarray, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [host_and_path(u) for u in batch.column("url").to_pylist()]
            names = [_names(h, p, lengths) for h, p in places]
            may = may_have([n for some in names for n in some], bloom)
            ends = np.cumsum([len(n) for n in names])
            hits = [[n for n, m in zip(some, may[e - len(some) : e]) if m] for some, e in zip(names, ends)]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array([h for h, _ in places], pa.string()), pa.array([p for _, p in places], pa.string()),
                pa.array(hits, pa.list_(pa.string()))], names=["row", "host", "path", "hits"])
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge the ``url`` of each row of ``pages`` by ``rules`` (rule: host and path prefix such as ``net/es/``; verdict).

    A rule fits its host and all subdomains where the path begins with the rule's path; of several the longest counts.
    A URL that no rule fits, null included, gets the verdict ``otherwise``. Of rules listed twice the lower verdict counts.
    Returns the rows of ``pages`` as struct ``row`` with host, path, rule (null without one) and verdict.
    """
    listed = stored(rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict")), "url-rules")
    lengths = [r.n for r in listed.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).where(
        "instr(rule, '/') > 0").distinct().orderBy("n").collect()]
    rows = pages.select(F.struct("*").alias("row"), F.col("url").cast("string").alias("url"))
    schema = T.StructType([rows.schema["row"], *[T.StructField(c, T.StringType()) for c in ("host", "path")],
                           T.StructField("hits", T.ArrayType(T.StringType()))])
    judged = stored(rows.mapInArrow(_possible(build_filter(listed), lengths), schema), "url-hits")
    # One row for each distinct host and path: pages that repeat a URL do not repeat the join.
    fits = judged.select("host", "path", F.explode("hits").alias("rule")).distinct().join(listed, "rule")
    best = fits.groupBy("host", "path").agg(F.max_by(
        F.struct("rule", "verdict"), F.struct(F.length("rule"), F.instr("rule", "/"))).alias("best"))
    return judged.drop("hits").join(best, ["host", "path"], "left").select(
        "row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page by the production list."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
