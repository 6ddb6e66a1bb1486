"""Current passenger records from landed batches.

Each passenger's current record is its row with the latest ``loaded_at``.
Identical rows count once; when different rows share the latest time the
passenger is a conflict and has no current record.

The merge is kept as a small per-passenger summary: the greatest and the least
row (compared as structs) among the rows at the latest time. Both are plain
``max``/``min`` aggregates, so the merge is associative, commutative and
idempotent: batches can be merged in any order or split, a batch can be merged
twice, and Spark combines partial summaries map-side, so a passenger holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.functions.recipe import ID, LANDING_COLUMNS

_PAYLOAD = [c for c in LANDING_COLUMNS if c not in (ID, "loaded_at")]


def summarize(rows: DataFrame, time_col: str = "loaded_at") -> DataFrame:
    """Per-passenger merge summary of landed rows: ``PassengerId, hi, lo``."""
    t = F.unix_micros(F.col(time_col))
    return rows.groupBy(ID).agg(
        F.max(F.struct(t.alias("t"), *_PAYLOAD)).alias("hi"),
        F.min(F.struct((-t).alias("t"), *_PAYLOAD)).alias("lo"),
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge summaries (or a stored summary and a new batch's) into one."""
    union = summaries[0]
    for s in summaries[1:]:
        union = union.unionByName(s)
    return union.groupBy(ID).agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))


def upsert_batch(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The summary after merging one landed batch into a stored summary (None: nothing stored yet).

    Merging the same batch again, or batches in another order, gives the same summary.
    """
    incoming = summarize(batch)
    return incoming if stored is None else merge_summaries(stored, incoming)


def _single() -> Column:
    lo_as_hi = F.struct((-F.col("lo.t")).alias("t"), *[F.col(f"lo.{c}").alias(c) for c in _PAYLOAD])
    return F.col("hi").eqNullSafe(lo_as_hi)


def current_from_summary(summary: DataFrame) -> DataFrame:
    """The current table: one row per passenger whose latest rows agree."""
    return summary.where(_single()).select(
        F.col(ID), *[F.col(f"hi.{c}").alias(c) for c in _PAYLOAD if c != "source_file"],
        F.col("hi.source_file").alias("source_file"),
        F.timestamp_micros(F.col("hi.t")).alias("loaded_at"),
    ).select(*LANDING_COLUMNS)


def conflicts_from_summary(summary: DataFrame) -> DataFrame:
    """Passengers whose different rows share the latest ``loaded_at``."""
    return summary.where(~_single()).select(
        F.col(ID), F.timestamp_micros(F.col("hi.t")).alias("loaded_at"),
    )


def current_records(rows: DataFrame) -> DataFrame:
    """Current records of landed rows (see module docstring)."""
    return current_from_summary(summarize(rows))


def current_values(rows: DataFrame, values: Sequence[Column]) -> DataFrame:
    """``values``, taken from single landed rows, of the records that ``current_records`` gives.

    Only the values and a digest of each row are exchanged, not the rows. Different rows have the same 128-bit digest with a
    probability of about 2**-128 a pair, which counts as never.
    """
    # Hashes skip nulls, so which columns are null is hashed too.
    nulls = F.array(*[F.isnull(c) for c in _PAYLOAD])
    digest = F.struct(*[F.xxhash64(F.lit(i), nulls, *_PAYLOAD).alias(f"h{i}") for i in range(2)])
    merged = rows.select(F.col(ID).alias("_id"), F.unix_micros("loaded_at").alias("t"), digest.alias("digest"), F.struct(*values).alias("values")).groupBy(
        "_id").agg(F.max(F.struct("t", "digest", "values")).alias("hi"), F.min(F.struct((-F.col("t")).alias("t"), "digest")).alias("lo"))
    return merged.where(F.col("hi.t").eqNullSafe(-F.col("lo.t")) & (F.col("hi.digest") == F.col("lo.digest"))).select("hi.values.*")


def record_history(rows: DataFrame) -> DataFrame:
    """What landed of each passenger at each time: the landing columns and ``agree``.

    ``agree`` is false when different rows landed at once; one of them stands for all. The record that is current at any
    moment is the latest one before it, if its rows agree.
    """
    payload = F.struct(*_PAYLOAD)
    return rows.groupBy(ID, "loaded_at").agg(F.max(payload).alias("hi"), F.min(payload).alias("lo")).select(
        ID, "hi.*", "loaded_at", F.col("hi").eqNullSafe(F.col("lo")).alias("agree")).select(*LANDING_COLUMNS, "agree")


def duplicate_report(rows: DataFrame, compared: list[str]) -> DataFrame:
    """Passengers delivered more than once.

    ``n_rows`` counts all rows, ``n_distinct`` distinct rows over all columns
    (null equals null, NaN equals NaN), and ``changed`` lists, sorted, the
    ``compared`` columns holding more than one distinct value, null and NaN
    counting as values. Exact copies collapse in a first, map-side combined
    aggregation; the second needs only min, max and counts per passenger, so a
    passenger with many rows is never gathered in one place.
    """
    all_cols = rows.columns
    distinct_rows = rows.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]
    for c in compared:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    per = distinct_rows.groupBy(ID).agg(*aggs).where(F.col("n_rows") > 1)
    changed = [
        F.when(
            (~F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}")))
            | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("n_distinct"))),
            F.lit(c),
        )
        for c in compared
    ]
    return per.select(
        ID, "n_rows", "n_distinct", "first_loaded_at", "last_loaded_at",
        F.array_sort(F.filter(F.array(*changed), lambda x: x.isNotNull())).alias("changed"),
    )
