"""Near-duplicate embeddings by cosine similarity.

Vectors are dealt into cells by their leading principal components. A cell is as wide as two linked vectors can lie
apart, so comparing each cell with itself and its neighbours loses no pair. Tiles of vectors are compared in the
order of their principal components: the leading ones first, with the norms of the rest as a bound on what they can
add. A tile or pair is left as soon as it cannot reach the threshold. What remains is decided in double precision.

A large cell is split into blocks and every pair of blocks is a task. Equal vectors are compared once. A pair meets in
one task only, so links are summed without ever being listed.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.llm.components import connected_components, smallest_reachable
from lifeboat.session import stored

#: Vectors that one side of a task is meant to hold.
BLOCK = 4_096
#: Most principal components that cells are made of.
CELL_AXES = 3
TILE = 1_024
#: Principal components that are added at a time.
STEP = 16


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows in double precision, filled up with zeros."""
    out = np.zeros((len(lists), width))
    sizes = np.asarray(lists.value_lengths())
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(lists.flatten(), float)
    return out


def _moments(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = unit(_matrix(batch.column(0), width))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])
    return run


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal components of all unit vectors, strongest first, as columns."""
    cells = vectors.select("embedding").mapInArrow(_moments(width), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for row in cells.collect():
        total[row.cell] = row.value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _cells(axes: np.ndarray, side: float):
    """Add to each vector its cell: the number of its interval on each axis."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(unit(_matrix(batch.column("embedding"), len(axes))) @ axes / side).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * axes.shape[1], pa.int32()), pa.array(cells.ravel()))],
                names=[*batch.schema.names, "cell"])
    return run


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with a cosine of a[i] and b[j] of at least ``threshold``; rows are unit vectors."""
    p, q = (a @ axes).astype(np.float32), (b @ axes).astype(np.float32)
    rest = lambda x: np.sqrt(np.maximum(0, np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]))
    rest_p, rest_q = (np.pad(rest(x), ((0, 0), (0, 1))) for x in (p, q))
    floor = np.float32(threshold - 1e-5)
    dots, i = np.zeros((len(p), len(q)), np.float32), None
    for k in range(0, p.shape[1], STEP):
        to = min(k + STEP, p.shape[1])
        if i is None:
            dots += p[:, k:to] @ q[:, k:to].T
            able = dots + rest_p[:, to, None] * rest_q[None, :, to] >= floor
            if able.mean() < 0.1:
                i, j = np.nonzero(able)
                dots = dots[i, j]
        else:
            dots = dots + np.einsum("nk,nk->n", p[i, k:to], q[j, k:to])
            able = dots + rest_p[i, to] * rest_q[j, to] >= floor
            i, j, dots = i[able], j[able], dots[able]
        if i is not None and not len(i):
            break
    if i is None:
        i, j = np.nonzero(able)
    exact = np.concatenate([np.einsum("nk,nk->n", a[i[s : s + 50_000]], b[j[s : s + 50_000]]) for s in range(0, len(i), 50_000)] or [np.zeros(0)])
    return i[exact >= threshold], j[exact >= threshold]


def _compare(axes: np.ndarray, threshold: float):
    """One pair of blocks: for each vector its links there and the smallest id they reach."""
    def run(group: pa.Table) -> pa.Table:
        key, ids, copies, block = (np.asarray(group[c].combine_chunks()) for c in ("key", "first_id", "copies", "block"))
        x = unit(_matrix(group["embedding"].combine_chunks(), len(axes)))
        one, two = (group[c][0].as_py() for c in ("i", "j"))
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        links, ends = np.zeros(len(ids), np.int64), [(np.zeros(0, np.int64),) * 2]
        for a in range(0, len(left), TILE):
            for b in range(a if one == two else 0, len(right), TILE):
                u, v = left[a : a + TILE], right[b : b + TILE]
                i, j = similar_pairs(x[u], x[v], axes, threshold)
                i, j = u[i], v[j]
                if one == two and a == b:
                    i, j = i[i < j], j[i < j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                node, root = smallest_reachable(i, j)
                ends.append((node, root))
        node, root = smallest_reachable(*(np.concatenate(e) for e in zip(*ends)))
        low = np.arange(len(ids))
        low[node] = root
        return pa.table({"key": key, "first_id": ids, "root": ids[low], "n_links": links}).filter(pa.array(links > 0))
    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``threshold``, whatever their other columns say.

    Reads vec_id and embedding. Every pair at or above the threshold is linked and none below it. A vector that is null, zero or empty, or has a null or non-finite component,
    links with nothing, and so do vectors of different lengths. Returns for each row vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable by links, itself included) and kept (it is that one). Rows that repeat a vec_id are
    separate vectors with one name; a row without vec_id links with nothing.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.expr("coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                   " and exists(embedding, x -> x <> 0), false)")
    keyed = stored(rows.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding")).withColumn(
        "key", F.when(sound, F.xxhash64("embedding"))), "vectors")
    distinct = stored(keyed.where("embedding is not null and vec_id is not null").groupBy("key", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    found = _find_links(distinct, n, width or 1, threshold)
    component = connected_components(found.select("first_id", "root"))
    links = found.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    each = distinct.select("key", "first_id", "copies").join(component.withColumnRenamed("node", "first_id"), "first_id", "left").join(
        links, "key", "left").select("key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                     F.coalesce("component", "first_id").alias("component_id"))
    out = keyed.join(each, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                 F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _find_links(distinct: DataFrame, n: int, width: int, threshold: float) -> DataFrame:
    axes = principal_axes(distinct, width)
    # Unit vectors with a cosine of c are sqrt(2 - 2c) apart, and no further on any axis.
    side = max(0.1, math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6)
    leading = min(CELL_AXES, width, int(math.log(max(1, n / BLOCK), 4)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema) + ", cell array<int>"
    dealt = distinct.mapInArrow(_cells(axes[:, :leading], side), schema).withColumn("size", F.size("embedding"))
    cells = stored(dealt.groupBy("size", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).repartition(1).withColumn(
        "first_block", F.monotonically_increasing_id() * (1 << 20)), "vector-cells")
    other = cells.select("size", F.col("cell").alias("other_cell"), F.explode(F.expr(
        "sequence(first_block, first_block + blocks - 1)")).alias("other"))
    near = cells.join(other, "size").where("forall(zip_with(cell, other_cell, (x, y) -> abs(x - y) <= 1), x -> x)").groupBy(
        "size", "cell", "blocks", "first_block").agg(F.collect_list("other").alias("others"))
    pairs = dealt.join(near, ["size", "cell"]).withColumn("block", F.col("first_block") + F.pmod(F.xxhash64("key", F.lit(1)), "blocks")).withColumn(
        "other", F.explode("others")).select("key", "embedding", "first_id", "copies", "size", "block", F.least("block", "other").alias("i"),
                                             F.greatest("block", "other").alias("j"))
    return stored(pairs.groupBy("size", "i", "j").applyInArrow(
        _compare(axes, threshold), "key long, first_id long, root long, n_links long"), "vector-links")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of all embeddings with a cosine similarity of at least 0.95."""
    return link_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
