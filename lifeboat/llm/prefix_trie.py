"""The trie of shared openings of conversations: which first turns are common, and how many words they share.

A turn becomes an id of fixed width, big-endian: a digest of role and text, then the text's word count. A
conversation is the string of its ids, and equal conversations are one key. Keys are dealt out by ranges, so that
a common opening is split over tasks, and each task puts runs of sorted keys into an adaptive radix tree. Bytes
inside an id branch too, but only depths at whole ids are nodes of the trie.

Everything below a node that lies between the first and the last key of a run is known there, so the node is done.
The nodes on the way to those two keys may go on in a neighbouring run: they are kept as two keys with partial sums,
and go into the trees of the next round. A round leaves two keys of each run, so a few rounds end in one run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T

from lifeboat.llm.radix_tree import RadixTree
from lifeboat.session import stored

#: Bytes of a turn id: 16 of the digest, 4 of the word count.
WIDTH = 20
#: A run of keys ends at this many keys, or at RUN_BYTES once it has RUN_LEAST keys.
RUN_KEYS = 10_000
RUN_BYTES = 2 << 20
RUN_LEAST = 16
#: The ids of equal conversations are joined by ranges of this length (a power of 2) before they are hashed.
RANGE_BITS = 12

SUMS = ["n", "children", "leaves", "saved"]
NODE = ["conv_id long", "depth long", "parent_conv_id long", "n_convs long", "n_children long", "n_leaves long", "saved_tokens long",
        "ends_sha256 string"]
PARTS = "array<struct<depth: long, n: long, low: long, children: long, leaves: long, saved: long, ends: string>>"
SCHEMA = ", ".join([*NODE, "node binary", "parent binary", "run long", "key binary", f"parts {PARTS}"])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn in hexadecimal digits."""
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key): the ids of a conversation's turns in order, one after another."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), turn_id(role, text).alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    in_order = F.transform(F.array_sort(F.collect_list("t")), lambda t: t["id"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("key"))


def _equal_together(keys: DataFrame) -> DataFrame:
    """Equal conversations, a row for each range of ids: key, range, n, low, ends (the ids in order, with commas)."""
    return keys.groupBy("key", F.shiftright("conv_id", RANGE_BITS).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ends"))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[dict]]]:
    """Each key once, with its sums, from rows in order of key and range. The ids of a key are hashed as they pass."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, equal in groupby(rows, itemgetter("key")):
        parts, end, sha = [], _part(len(key) // WIDTH), hashlib.sha256()
        for row in equal:
            parts += row["parts"] or []
            if row["n"]:
                sha.update(("," if end["n"] else "").encode() + row["ends"].encode())
                _add(end, {**_part(0), "n": row["n"], "low": row["low"]})
        if end["n"]:
            parts.append({**end, "ends": sha.hexdigest()})
        yield key, parts


def _part(depth: int) -> dict:
    """What is known of a node so far: conversations, the smallest id, children, leaves, words saved, and who ends here."""
    return {"depth": depth, "low": None, "ends": None, **dict.fromkeys(SUMS, 0)}


def _add(to: dict, more: dict) -> None:
    for c in SUMS:
        to[c] += more[c]
    to["low"] = min((x for x in (to["low"], more["low"]) if x is not None), default=None)


def _runs(keys: Iterator[tuple[bytes, list[dict]]], most: int) -> Iterator[list[tuple[bytes, list[dict]]]]:
    run, size = [], 0
    for key, parts in keys:
        run.append((key, parts))
        size += len(key) + WIDTH
        if len(run) >= most or (size > RUN_BYTES and len(run) >= RUN_LEAST):
            yield run
            run, size = [], 0
    if run:
        yield run


def trie_of_run(run: list[tuple[bytes, list[dict]]], last: bool) -> Iterator[dict]:
    """Nodes that are finished within this run of sorted keys, and up to two keys for the next round (none if this is the last run)."""
    tree = RadixTree()
    for key, parts in run:
        tree.put(key, parts)
    edges = {run[0][0]: [], run[-1][0]: []}
    # The trie's nodes, each after its parent, with the parent's number; ``way`` leads from the root to the present node.
    nodes, up, words, names = [_part(0)], [-1], [0], [b""]
    way, key = [0], bytearray()
    for above, node in tree.walk():
        del key[above:], way[above // WIDTH + 1 :]
        key += node.path
        for depth in range(len(way), len(key) // WIDTH + 1):
            turn = key[(depth - 1) * WIDTH : depth * WIDTH]
            names.append(hashlib.blake2b(names[way[-1]] + turn, digest_size=16).digest())
            up.append(way[-1])
            words.append(int.from_bytes(turn[-4:], "big"))
            way.append(len(nodes))
            nodes.append(_part(depth))
        if node.value is not None:
            for part in node.value:
                _add(nodes[way[part["depth"]]], part)
                nodes[way[part["depth"]]]["ends"] = part["ends"] or nodes[way[part["depth"]]]["ends"]
            if bytes(key) in edges:
                edges[bytes(key)] = list(way)
    unfinished = set() if last else {i for edge in edges.values() for i in edge}
    for i in range(len(nodes) - 1, -1, -1):
        if i not in unfinished:
            it = nodes[i]
            it["leaves"] = it["leaves"] or 1
            it["saved"] += (it["n"] - 1) * words[i]
            if i:
                _add(nodes[up[i]], {**it, "children": 1})
    number = int.from_bytes(hashlib.blake2b(run[0][0], digest_size=7).digest(), "big")
    for i, it in enumerate(nodes):
        if i not in unfinished:
            known = i > 0 and up[i] not in unfinished
            yield {"conv_id": it["low"], "depth": it["depth"], "parent_conv_id": nodes[up[i]]["low"] if known else None, "n_convs": it["n"],
                   "n_children": it["children"], "n_leaves": it["leaves"], "saved_tokens": it["saved"], "ends_sha256": it["ends"] or NO_ENDS,
                   "node": names[i], "parent": None if known or not i else names[up[i]], "run": number}
    for edge, on_way in edges.items():
        if not last:
            yield {"key": edge, "parts": [nodes[i] for i in on_way if i in unfinished]}
            unfinished -= set(on_way)


def _grow(last: bool, most: int):
    schema = to_arrow_schema(T.StructType.fromDDL(SCHEMA))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(_distinct(batches), most):
            yield from pa.Table.from_pylist(list(trie_of_run(run, last)), schema).to_batches()
    return grow


def _with_parents(rounds: list[DataFrame]) -> DataFrame:
    """All nodes. A parent that was finished in a later round than its child is looked up there, once for each run."""
    found = reduce(DataFrame.union, rounds)
    columns = [c.split()[0] for c in NODE]
    if len(rounds) == 1:
        return found.select(columns)
    later = reduce(DataFrame.union, rounds[1:]).select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    looking = found.where("parent is not null")
    above = looking.select("run", "parent").distinct().join(later, "parent")
    placed = looking.join(above, ["run", "parent"]).withColumn("parent_conv_id", F.col("above"))
    return found.where("parent is null").select(columns).union(placed.select(columns))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, run_keys: int = RUN_KEYS) -> DataFrame:
    """The trie of the first turns that conversations share.

    ``turns`` holds conv_id, turn, role and text. Turns are ordered by turn, null first, and equal ones by role and a digest
    of the text; null role or text counts as empty; rows without conv_id are left out, repeated rows are repeated turns.
    ``conversations`` (conv_id) may add conversations without turns. Returns a row for each distinct sequence of first turns,
    the empty one included: conv_id (the smallest that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves
    (nodes without children here and below), saved_tokens (words that needn't be read again if shared turns are read once,
    here and below) and ends_sha256 (of the ids that end here, ascending, with commas). Without conversations there is no node.

    A conversation is one key of 20 bytes a turn, and its text is not held.
    """
    keys = stored(_equal_together(conversation_keys(turns, conversations)).withColumn("parts", F.lit(None).cast(PARTS)), "conversation-keys")
    rounds = []
    while not rounds or not last:
        n, size = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("key") + WIDTH), F.lit(0))).first()
        last = n <= run_keys and (size <= RUN_BYTES or n <= RUN_LEAST)
        # Enough keys for each task that every round leaves fewer of them.
        tasks = 1 if last else min(n // (4 * RUN_LEAST) + 1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        dealt = keys.repartitionByRange(tasks, "key")
        grown = stored(dealt.sortWithinPartitions("key", "range").mapInArrow(_grow(last, run_keys), SCHEMA), "conversation-trie")
        rounds.append(grown.where("key is null"))
        keys = grown.where("key is not null").select("key", *[F.lit(None).alias(c) for c in ("range", "n", "low", "ends")], "parts")
    return _with_parents(rounds)
