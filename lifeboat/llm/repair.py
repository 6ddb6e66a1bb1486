"""Repair of damaged conversations by the cheapest edits, found with the auction algorithm for shortest paths.

A whole conversation is an optional system turn and then pairs of a user's and an assistant's turn. Keeping, deleting,
relabelling and inserting turns lead through a lattice of integer costs: the columns are the turns, the rows say what may come
next. Every node has a price. A path from a node grows along its cheapest arc, or shrinks and raises the price of its
end where that is below every way on; it ends at a node whose price is final. Final prices are the distances to the end of
the conversation, so the arcs that lie on shortest paths show themselves, and the least such arcs are followed.

A price needs only the column behind it, so turns stream from the last to the first for prices, and back for the edits:
a task holds a single turn at a time, however long the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

#: What came before: nothing, the system's turn, the user's, the assistant's. A conversation may end after nothing and the assistant.
BEGUN, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {BEGUN: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
DELETE, INSERT, KEEP, RELABEL = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RELABEL: 2}
TRUNCATED_COST = 1
END = -1

NOT_SPACE = r"[^\x20\x09-\x0D]"
RESULT = pa.schema([*[(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn whose role has this initial, or None where it can't stand."""
    if initial == "s":
        return SYSTEM if state == BEGUN else None
    return AFTER[NEXT_ROLE[state]] if initial == NEXT_ROLE[state][0] else None


def _arcs(initial: str | None, fault: str) -> dict[int, list[tuple[str, int, tuple[int, int]]]]:
    """Per state the edits before or of a turn: (edit, cost, (columns to the right, state)). Without a turn: the end's column."""
    arcs = {}
    for state, role in NEXT_ROLE.items():
        arcs[state] = [(INSERT, COST[INSERT], (0, AFTER[role]))]
        if initial is None:
            arcs[state] += [("", 0, (1, END))] if state in (BEGUN, ASSISTANT) else []
            continue
        arcs[state].append((DELETE, COST[DELETE], (1, state)))
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED_COST if fault == "truncated" else 0
            arcs[state].append((RELABEL, COST[RELABEL] + more, (1, AFTER[role])))
            kept = _after_keeping(state, initial)
            if kept is not None:
                arcs[state].append((KEEP, COST[KEEP] + more, (1, kept)))
    return arcs


@cache
def settle(initial: str | None, fault: str, right: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Final prices of a column's states, given those of the column to its right, and the least edit on a shortest path of each."""
    arcs = _arcs(initial, fault)
    price = {(0, s): 0 for s in NEXT_ROLE} | {(1, s): p for s, p in enumerate(right)} | {(1, END): 0}
    final = {node for node in price if node[0] == 1}
    for start in NEXT_ROLE:
        path = [(0, start)]
        while path[-1] not in final:
            here = path[-1]
            ahead, to = min((cost + price[to], to) for _, cost, to in arcs[here[1]])
            if price[here] < ahead:
                price[here] = ahead
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        final.update(path)
    edits = "".join(min(e or " " for e, cost, to in arcs[s] if price[0, s] == cost + price[to]) for s in NEXT_ROLE)
    return tuple(price[0, s] for s in NEXT_ROLE), edits


#: Prices and edits behind the last turn.
LAST_PRICES, LAST_EDITS = settle(None, "", ())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            yield from batch.slice(at, 1_000).to_pylist()


def _prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``edits``, the best edit for each state, and ``cost``, that from the conversation's start, to turns from the last to the first."""
    now, base, prices = None, 0, LAST_PRICES
    for batch in batches:
        edits, costs = [], []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conv != now:
                now, base, prices = conv, 0, LAST_PRICES
            prices, best = settle(role[:1], fault, prices)
            # Only differences matter to the next column, so few distinct columns are ever settled.
            least = min(prices)
            costs.append(base + prices[BEGUN])
            base, prices = base + least, tuple(p - least for p in prices)
            edits.append(best)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.string()), pa.array(costs, pa.int64())],
                                         names=[*batch.schema.names, "edits", "cost"])


class _Text:
    """The hash of a conversation as it is written, turn by turn."""

    def __init__(self):
        self.sha, self.begun = hashlib.sha256(), False

    def write(self, role: str, text: str) -> None:
        self.sha.update(f"{chr(10) * self.begun}{role}:".encode())
        self.sha.update(text.encode())
        self.begun = True


def repair(turns: Iterator[dict]) -> dict:
    """Faults, edits and the repaired text's hash of one conversation, from its turns in order."""
    out = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
    state, audit, text, before, cost = BEGUN, [], _Text(), None, None
    lowest = highest = None
    distinct = 0

    def insert() -> int:
        audit.append(INSERT)
        text.write(NEXT_ROLE[state], "")
        return AFTER[NEXT_ROLE[state]]

    for row in turns:
        cost = row["cost"] if cost is None else cost
        if row["turn"] is not None:
            distinct += row["turn"] != highest
            lowest, highest = row["turn"] if lowest is None else lowest, row["turn"]
        if row["fault"]:
            out[row["fault"]] += 1
        initial = row["role"][:1]
        out["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        while row["edits"][state] == INSERT:
            state = insert()
        edit = row["edits"][state]
        audit.append(edit)
        if edit != DELETE:
            role = row["role"] if edit == KEEP else NEXT_ROLE[state]
            text.write(role, row["text"])
            state = _after_keeping(state, role[:1])
    while LAST_EDITS[state] == INSERT:
        state = insert()
    return {"gaps": highest - lowest + 1 - distinct if distinct else 0, **out, "cost": cost or 0, "audit": "".join(audit),
            "repaired_sha256": text.sha.hexdigest()}


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done = []
    for conv, turns in groupby(_rows(batches), itemgetter("conv_id")):
        done.append({"conv_id": conv, **repair(turns)})
        if len(done) == 1_000:
            yield pa.RecordBatch.from_pylist(done, RESULT)
            done = []
    yield pa.RecordBatch.from_pylist(done, RESULT)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Count the faults of each conversation and repair it by the cheapest edits.

    ``turns`` holds conv_id, turn, role and text. Turns are ordered by turn, null first, and equal ones by role and text; null role
    or text counts as empty; rows without conv_id are left out. ``conversations`` (conv_id) may add conversations without turns.
    The first fault of a turn counts: blank, duplicate (an earlier turn has its role and text), truncated (no final mark).
    Blank and duplicate turns are deleted (3); any other may be kept (0), relabelled as the user's or assistant's (2) or deleted (3),
    and costs 1 more if it is truncated and stays; empty turns may be inserted anywhere (2). Returns per conversation: conv_id,
    gaps (turn numbers that are missing), blank, duplicate, truncated, illegal (neighbours that can't follow each other), cost,
    audit (the edits' initials; of equally cheap ones the least) and repaired_sha256 (of the repaired turns, ``role:text`` a line).

    All turns of a conversation pass one task, sorted on disk where they must be; it holds one turn at a time and the audit.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    # One exchange: what follows sorts within the partitions that it makes.
    dealt = rows.repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(~F.col("text").rlike(NOT_SPACE), "blank").when(F.col("seen"), "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")
    judged = dealt.withColumn("seen", seen).withColumn("fault", fault)
    order = ["turn", "role", "text", "seen"]
    priced = judged.sortWithinPartitions("conv_id", *[F.col(c).desc_nulls_last() for c in order]).mapInArrow(
        _prices, T.StructType([*judged.schema, T.StructField("edits", T.StringType()), T.StructField("cost", T.LongType())]))
    found = priced.sortWithinPartitions("conv_id", *[F.col(c).asc_nulls_first() for c in order]).mapInArrow(_repaired, from_arrow_schema(RESULT))
    if conversations is None:
        return found
    nothing = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
               "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return every.join(found, "conv_id", "left").fillna(nothing)
