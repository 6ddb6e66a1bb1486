"""Exact, reproducible stratified holdout split.

With N rows the holdout holds ceil(s * N) rows and training T = N minus that.
Each label c with n_c rows gets training quota floor(n_c * T / N); leftover
training slots go one each to the labels with the largest remainders, ties to
the smaller label. Within a label rows are ordered by the hex MD5 of
``"{seed}:{id}"`` and then the id; the first n_c - quota rows are holdout.

No rows are sorted as a whole. They fall into hash buckets (the first hex digits
of the digest, so buckets are uniform), and a small (label, bucket) count table
tells where the holdout ends. Only the one bucket of each label that holds this
border is ranked; the bucket's number decides all other rows, where they are
read. The result does not depend on partitioning or row order. Folds are cut the
same way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_PREFIX_DIGITS = 3  # 4096 buckets per label


def _hashed(df: DataFrame, id_col: str, seed: int | str) -> DataFrame:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return df.withColumn("_h", digest).withColumn("_b", F.conv(F.substring("_h", 1, HASH_PREFIX_DIGITS), 16, 10).cast("int"))


def _starts(rows: DataFrame, label: str) -> DataFrame:
    """Per label and bucket: its rows, the rows of the label before it, and all rows of the label."""
    counts = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(label, "_b", "_nb", F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_start"),
                         F.sum("_nb").over(Window.partitionBy(label)).alias("_nc"))


def numbered(df: DataFrame, id_col: str, seed: int | str, name: str) -> DataFrame:
    """``df`` with ``name``: 1, 2, 3, ... in an order that the seed decides. Ids must be unique and non-null."""
    rows = _hashed(df, id_col, seed).withColumn("_all", F.lit(0))
    within = Window.partitionBy("_b").orderBy("_h", id_col)
    return rows.join(_starts(rows, "_all").select("_b", "_start"), "_b").withColumn(
        name, F.col("_start") + F.row_number().over(within)).select(*df.columns, name)


def cut_by_rank(df: DataFrame, label: str, id_col: str, seed: int | str, borders: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name``: how many of its label's borders lie before a row, in an order that the seed decides.

    ``borders`` holds for each label the array ``_borders``, ascending: a border of k lies after the first k rows.
    """
    rows = _hashed(df, id_col, seed)
    places = _starts(rows, label).join(borders, label).withColumn(
        "_first", F.size(F.filter("_borders", lambda k: k <= F.col("_start")))).withColumn(
        "_last", F.size(F.filter("_borders", lambda k: k < F.col("_start") + F.col("_nb"))))
    placed = rows.join(F.broadcast(places.drop("_nb", "_nc")), [label, "_b"])
    decided = placed.where("_first = _last").withColumn(name, F.col("_first"))
    rank = F.col("_start") + F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", id_col))
    ranked = placed.where("_first < _last").withColumn("_rank", rank).withColumn(
        name, F.size(F.filter("_borders", lambda k: k < F.col("_rank"))))
    return decided.select(*df.columns, name).unionByName(ranked.select(*df.columns, name))


def stratified_split(df: DataFrame, label: str = "label", id_col: str = "PassengerId",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``df`` with a ``split`` column, 'train' or 'holdout'. Ids must be unique and non-null."""
    if not 0.0 <= test_size <= 1.0:
        raise ValueError("test_size must lie in [0, 1]")
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everything = Window.partitionBy()
    # Exact integer quota arithmetic on the small per-label table.
    scale = 1_000_000
    s_num = int(round(test_size * scale))
    classes = classes.withColumn("_N", F.sum("_nc").over(everything))
    classes = classes.withColumn(
        "_test", F.expr(f"CAST(CEIL(CAST(_N AS DECIMAL(38,0)) * {s_num} / {scale}) AS BIGINT)")
    ).withColumn("_T", F.col("_N") - F.col("_test"))
    prod = F.col("_nc").cast("decimal(38,0)") * F.col("_T").cast("decimal(38,0)")
    classes = classes.withColumn("_base", F.floor(prod / F.col("_N")).cast("bigint")).withColumn(
        "_rem", (prod - F.col("_base").cast("decimal(38,0)") * F.col("_N")).cast("decimal(38,0)"))
    classes = classes.withColumn("_left", F.col("_T") - F.sum("_base").over(everything)).withColumn(
        "_order", F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(label).asc())))
    quota = F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0)
    borders = classes.select(label, F.array(F.col("_nc") - quota).alias("_borders"))
    return cut_by_rank(df, label, id_col, seed, borders, "_part").withColumn(
        "split", F.when(F.col("_part") == 0, F.lit("holdout")).otherwise(F.lit("train"))).drop("_part")


def stratified_folds(df: DataFrame, label: str, id_col: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """``df`` with ``fold``, 0 to ``folds`` - 1; each label's rows per fold differ by at most one. Ids must be unique and non-null."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    borders = F.array(*[F.floor(F.col("_nc") * i / folds).cast("bigint") for i in range(1, folds)])
    return cut_by_rank(df, label, id_col, seed, sizes.select(label, borders.alias("_borders")), "fold")


def holdout_size(n: int, test_size: float = 0.2) -> int:
    """Holdout rows for n labelled rows."""
    return math.ceil(n * test_size - 1e-12)
