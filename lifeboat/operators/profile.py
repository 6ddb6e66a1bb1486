"""Profiling a feature table: summaries, correlations, quantiles, label shares.

Every profile is one aggregation pass over the table (map-side combined); the
long-form results are built from the single aggregate row with ``inline``, so
nothing but that row leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _num(c: str) -> Column:
    return F.col(c).cast("double")


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, one row per column."""
    cols = list(cols or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        v = _num(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"a{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ])
    return df.agg(*aggs).select(F.inline(row))


_MOMENTS = ["n", "mx", "my", "cxx", "cyy", "cxy"]


def _moments(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Rows, means and centred sums of two columns without missing values, then the smallest and largest of each."""
    if not len(x):
        return [0.0] * 6 + [np.inf, -np.inf, np.inf, -np.inf]
    mx, my = x.mean(), y.mean()
    dx, dy = x - mx, y - my
    return [len(x), mx, my, dx @ dx, dy @ dy, dx @ dy, x.min(), x.max(), y.min(), y.max()]


def _pair_moments(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Pairwise-complete Pearson correlation of column index pairs: ``i, j, corr``.

    Each pair is centred on its own means over the rows that have both values, so rows that lack one cannot blur
    it. Partitions keep one set of moments for each pair and Spark merges them about the common mean. A column is
    constant when its smallest and largest value there are equal. Null (and NaN, which counts as missing) is absent.
    """
    def partials(batches):
        total = np.array([_moments(np.zeros(0), np.zeros(0)) for _ in pairs])
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            new = np.array([_moments(x[m, i], x[m, j]) for i, j in pairs for m in [present[:, i] & present[:, j]]])
            n, k = total[:, 0] + new[:, 0], total[:, 0]
            share = np.divide(new[:, 0], n, out=np.zeros(len(n)), where=n > 0)
            dx, dy = new[:, 1] - total[:, 1], new[:, 2] - total[:, 2]
            spread = np.stack([dx * dx, dy * dy, dx * dy], 1) * (k * share)[:, None]
            total = np.column_stack([n, total[:, 1] + dx * share, total[:, 2] + dy * share, total[:, 3:6] + new[:, 3:6] + spread,
                                     np.minimum(total[:, 6], new[:, 6]), np.maximum(total[:, 7], new[:, 7]),
                                     np.minimum(total[:, 8], new[:, 8]), np.maximum(total[:, 9], new[:, 9])])
        out = pd.DataFrame(total, columns=[*_MOMENTS, "x0", "x1", "y0", "y1"])
        yield out.assign(i=[i for i, _ in pairs], j=[j for _, j in pairs])[out["n"] > 0]

    values = df.select(*[_num(c).alias(f"c{i}") for i, c in enumerate(cols)])
    parts = values.mapInPandas(partials, ", ".join(f"{c} double" for c in [*_MOMENTS, "x0", "x1", "y0", "y1"]) + ", i int, j int")
    sums = parts.groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct(*_MOMENTS)).alias("p"), F.min("x0").alias("x0"), F.max("x1").alias("x1"),
        F.min("y0").alias("y0"), F.max("y1").alias("y1"),
        (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("mx"), (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("my"))
    merged = lambda c, a, b: F.expr(f"aggregate(p, 0D, (s, q) -> s + q.{c} + q.n * (q.{a} - {a}) * (q.{b} - {b}))")
    value = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(
        F.lit(-1.0), merged("cxy", "mx", "my") / F.sqrt(merged("cxx", "mx", "mx")) / F.sqrt(merged("cyy", "my", "my")))))
    computed = sums.select("i", "j", F.when((F.col("n") >= 2) & (F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1")), value).alias("corr"))
    wanted = df.sparkSession.createDataFrame([(i, j) for i, j in pairs], "i int, j int")
    return wanted.join(computed, ["i", "j"], "left")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Null (never NaN) when fewer than two complete rows exist or a side is
    constant over them. Each unordered pair is computed once and emitted in
    both orders, so the matrix is exactly symmetric with a diagonal of 1.
    """
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    half = _pair_moments(df, cols, pairs)
    names = F.array(*[F.lit(c) for c in cols])
    x, y = F.element_at(names, F.col("i") + 1), F.element_at(names, F.col("j") + 1)
    both = F.when(F.col("i") == F.col("j"), F.array(F.struct(x.alias("x"), y.alias("y")))).otherwise(
        F.array(F.struct(x.alias("x"), y.alias("y")), F.struct(y.alias("x"), x.alias("y"))))
    return half.select(F.explode(both).alias("p"), "corr").select("p.x", "p.y", "corr")


def label_correlation(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Each column's correlation with the label, ranked by signed value.

    Rank 1 is the largest correlation; nulls go last and ties go by column
    name. The ranking window runs over one row per column only.
    """
    cols = list(cols)
    everything = [label] + [c for c in cols if c != label]
    half = _pair_moments(df, everything, [(0, j) for j in range(len(everything))])
    name = F.element_at(F.array(*[F.lit(c) for c in everything]), F.col("j") + 1)
    ranked = half.select(name.alias("column"), "corr").where(F.col("column").isin(*cols))
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) of each column.

    One row per (column, q): the non-null count and a value of the column.
    """
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(_num(c)).alias(f"n{i}"), F.percentile_approx(_num(c), list(probs), accuracy).alias(f"p{i}")]
    entries = [
        F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("q"), F.col(f"n{i}").alias("n_values"),
                 F.col(f"p{i}")[j].alias("value"))
        for i, c in enumerate(cols) for j, q in enumerate(probs)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def value_shares(df: DataFrame, col: str, name: str) -> DataFrame:
    """Rows per distinct value (null included) and each value's share of all rows."""
    counts = df.groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy()
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(w))


def row_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row counts, overall or per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))


def drift_by_group(df: DataFrame, group: Column, group_name: str, cols: Sequence[str]) -> DataFrame:
    """Per group and column: rows, null share and mean, with the mean over all rows and the difference.

    One aggregation per group level plus one overall aggregation; both end in
    ``inline``, so only one row per (group, column) leaves the aggregation.
    """
    cols = list(cols)
    tagged = df.select(group.alias(group_name), *[_num(c).alias(f"c{i}") for i, c in enumerate(cols)])
    stats = []
    for i in range(len(cols)):
        stats += [F.count(F.col(f"c{i}")).alias(f"k{i}"), F.avg(F.col(f"c{i}")).alias(f"a{i}")]
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_n").alias("n_rows"),
                 (1.0 - F.col(f"k{i}") / F.col("_n")).alias("null_share"), F.col(f"a{i}").alias("mean"))
        for i, c in enumerate(cols)])
    per_group = tagged.groupBy(group_name).agg(F.count(F.lit(1)).alias("_n"), *stats).select(
        group_name, F.inline(entries))
    overall = tagged.agg(F.count(F.lit(1)).alias("_n"), *stats).select(F.inline(entries)).select(
        "column", F.col("mean").alias("overall_mean"))
    return per_group.join(overall, "column").select(
        group_name, "column", "n_rows", "null_share", "mean", "overall_mean",
        (F.col("mean") - F.col("overall_mean")).alias("drift"))
