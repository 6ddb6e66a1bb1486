"""Reusable column rules.

Each function returns a ``Column`` built only from Spark's own expressions, so
a recipe made of them compiles into one projection inside whole-stage codegen.
Flags are non-null integers: a null input gives 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating value with NaN read as missing (null)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """True for null and, on floating columns, NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (also when it is null)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def equals_flag(c: str | Column, value) -> Column:
    """1 for an exact, case-sensitive match of ``value``, else 0."""
    return flag(_col(c) == F.lit(value))


def impute_constant(c: str | Column, value: float) -> Column:
    """The value, or ``value`` when it is null or NaN."""
    return F.coalesce(nan_to_null(c), F.lit(value))


def range_flag(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """1 when ``lo <= c < hi`` (an open side when a bound is None); NaN sets no flag."""
    v = nan_to_null(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v < F.lit(hi))
    return flag(v.isNotNull() & cond)


def range_flags(c: str | Column, bands: Mapping[str, tuple[float | None, float | None]]) -> list[Column]:
    """One ``range_flag`` per named band, aliased by its name."""
    return [range_flag(c, lo, hi).alias(name) for name, (lo, hi) in bands.items()]


def row_sum(cols: Sequence[str | Column], offset=0) -> Column:
    """Sum of the columns plus ``offset``; a null input gives null."""
    total = _col(cols[0])
    for c in cols[1:]:
        total = total + _col(c)
    return total + F.lit(offset) if offset else total


def zero_sum_flag(cols: Sequence[str | Column]) -> Column:
    """1 when the columns sum to exactly 0; a null input gives 0."""
    return flag(row_sum(cols) == F.lit(0))


def log_feature(c: str | Column, fill: float | None = None) -> Column:
    """ln(1 + x) of the (optionally filled) value; null when x <= -1."""
    v = impute_constant(c, fill) if fill is not None else nan_to_null(c)
    return F.when(v > F.lit(-1.0), F.log1p(v))


def one_hot(c: str | Column, values: Iterable[str], prefix: str) -> list[Column]:
    """One exact-match flag per value, named ``{prefix}_{value}``; no level is dropped."""
    return [equals_flag(c, v).alias(f"{prefix}_{v}") for v in values]


def match_category(c: str | Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """The label of the first rule whose literal substring occurs in the text.

    Rules are tested in their given order, so order wins over position in the
    text. A null text, or one matching no rule, gets ``default``.
    """
    c = _col(c)
    expr = None
    for needle, label in rules:
        cond = c.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def presence_flag(c: str | Column) -> Column:
    """1 when the value is not null; empty and blank strings count as present."""
    return flag(_col(c).isNotNull())


def project(df: DataFrame, spec: Mapping[str, tuple[str | Column, str | None]]) -> DataFrame:
    """Select, cast and rename in one projection: ``{output: (input column, type or None)}``."""
    out = []
    for name, (src, dtype) in spec.items():
        c = _col(src)
        out.append((c.cast(dtype) if dtype else c).alias(name))
    return df.select(*out)


def normalize_missing(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into null in the given floating columns (default: every float/double column)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: nan_to_null(c) for c in cols})
