"""Connected components of a link table, by alternating star contraction.

Each partition first replaces its links by a star forest. Then every round
points the larger neighbours of each node at the node's smallest neighbour, and
after that the smaller ones, until each node hangs directly on the smallest node
of its component. Minima are plain aggregates and the joins are many-to-one, so
a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.session import stored

SCHEMA = "a long, b long"


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the links a-b in ascending order, and for each the smallest node it is connected with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, root = smallest_reachable(np.asarray(batch.column(0)), np.asarray(batch.column(1)))
        own = nodes != root
        yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(root[own])], names=["a", "b"])


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(low).distinct()


def _settled(links: DataFrame) -> bool:
    """True when every node has one parent and no parent has a parent."""
    roles = links.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    each = roles.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return each.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of ``links`` (first two columns: node ids as long).

    Returns (node, component) for every node that is not itself the smallest of its component; all other
    nodes are their own component. Null ends, self-links and repeated links are ignored.
    """
    a, b = links.columns[:2]
    pairs = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    now = stored(pairs.mapInArrow(_forest, SCHEMA).distinct(), "links")
    while not _settled(now):
        now = stored(_small_star(_large_star(now)), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
