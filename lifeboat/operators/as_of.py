"""What was known at a moment: joining rows with the history of events up to their own time.

An event is in force for a row when it happened at or before the row's time and has the greatest rank among all such
events. Ranked by its own time, that is the latest event; ranked by a sequence number, it is the highest one so far,
which need not be the latest.

History is cut into slots of fixed length. The greatest event of each slot is a small table, from which running maxima
give what was in force when a slot begins; inside a slot, rows and events are put in order. So a key with very many rows is
spread over as many tasks as it has slots, and no event reaches a row before its time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3_600


def _slot(time: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(F.col(time)) / seconds)


def in_force(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, since: str, rank: str, name: str = "known",
             slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``rows`` with the struct ``name``: the columns of the event in force, apart from ``keys``, or null when there is none.

    ``at`` is the rows' time, ``since`` that of the events; an event at the very time of a row counts. Of events with equal
    rank the one with the greatest other columns wins. A row with a null key or time has no event; every row is kept.
    """
    keys = list(keys)
    event = F.struct(rank, *[c for c in events.columns if c not in (*keys, rank)])
    happened = events.dropna(subset=[*keys, since, rank]).select(
        *keys, F.col(since).alias(at), _slot(since, slot_seconds).alias("_slot"), F.lit(0).alias("_asks"), event.alias("_event"))
    asked = rows.withColumns({"_slot": _slot(at, slot_seconds), "_asks": F.lit(1)})

    slots = asked.select(*keys, "_slot").distinct().unionByName(
        happened.groupBy(*keys, "_slot").agg(F.max("_event").alias("_event")), allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.groupBy(*keys, "_slot").agg(F.max("_event").alias("_event")).select(
        *keys, "_slot", F.max("_event").over(earlier).alias("_before")).where("_before is not null")

    so_far = Window.partitionBy(*keys, "_slot").orderBy(at, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = asked.unionByName(happened, allowMissingColumns=True).withColumn("_now", F.max("_event").over(so_far)).where("_asks = 1")
    known = F.greatest("_now", "_before")
    return within.join(before, [*keys, "_slot"], "left").select(
        *rows.columns, F.when(F.col(at).isNotNull(), known).alias(name))
