"""Filling missing numbers: fixed values, exact medians and approximate medians.

The exact median is found by counting: a quantile sketch proposes values around the wanted rank, one pass counts
the rows below and equal to each, and the search goes on between the two that enclose the rank. It ends as soon
as the counts prove a value, so one value that fills half the rows ends it at once. Only a few numbers reach the
driver, whatever the size of the column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeboat.functions import columns as C

SKETCH_ACCURACY = 10_000


def present_values(df: DataFrame, col: str) -> DataFrame:
    """The column's non-null, non-NaN values as a one-column frame ``v``."""
    return df.select(C.nan_to_null(col).alias("v")).where(F.col("v").isNotNull())


def value_at_rank(values: DataFrame, rank: int, n: int, accuracy: int = SKETCH_ACCURACY) -> tuple[float, int]:
    """The value at 1-based ascending ``rank`` of column ``v`` (``n`` rows, no nulls), and the rank of its last copy."""
    band, below, inside = values, 0, n
    while True:
        at = (rank - below) / inside
        asked = [min(1.0, max(0.0, at + k / accuracy)) for k in (-2, -1, 0, 1, 2)]
        tried = sorted(set(band.agg(F.percentile_approx("v", asked, accuracy)).first()[0]))
        counts = band.agg(*[F.count_if(F.col("v") < v) for v in tried], *[F.count_if(F.col("v") <= v) for v in tried]).first()
        low, high = (None, 0), (None, inside)
        for v, less, upto in zip(tried, counts[: len(tried)], counts[len(tried) :]):
            if below + less < rank <= below + upto:
                return v, below + upto
            if below + upto < rank:
                low = (v, upto)
            elif high[0] is None:
                high = (v, less)
        for bound, inside_band in ((low[0], F.col("v") > F.lit(low[0])), (high[0], F.col("v") < F.lit(high[0]))):
            band = band if bound is None else band.where(inside_band)
        below, inside = below + low[1], high[1] - low[1]


def exact_median(df: DataFrame, col: str, accuracy: int = SKETCH_ACCURACY) -> float | None:
    """Exact median of the column's present values (mean of the two middle ones)."""
    values = present_values(df, col)
    n = values.count()
    if n == 0:
        return None
    low, last = value_at_rank(values, (n + 1) // 2, n, accuracy)
    high = low if last >= n // 2 + 1 else values.where(F.col("v") > low).agg(F.min("v")).first()[0]
    return (low + high) / 2.0


def approx_median(df: DataFrame, col: str, accuracy: int = SKETCH_ACCURACY) -> tuple[int, float | None]:
    """(present count, approximate median) with rank error at most ``n / accuracy``."""
    row = present_values(df, col).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", 0.5, accuracy).alias("m")
    ).first()
    return row["n"], row["m"]


def fill_missing(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN in each named column by its value (a None value fills nothing)."""
    return df.withColumns({
        c: (C.impute_constant(c, v) if v is not None else C.nan_to_null(c)).cast(df.schema[c].dataType)
        for c, v in values.items()
    })


def impute_constant(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Fill null and NaN with fixed values."""
    return fill_missing(df, values)


def impute_median(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                  exact: bool = True) -> DataFrame:
    """Fill null and NaN with each column's median over ``fit_on`` (default: ``df``)."""
    src = fit_on if fit_on is not None else df
    medians = {c: (exact_median(src, c) if exact else approx_median(src, c)[1]) for c in cols}
    return fill_missing(df, medians)
