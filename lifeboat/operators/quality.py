"""Landing checks: missing and invalid values, and quarantine of failing records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeboat.functions.recipe import RAW_SCHEMA


def passenger_rules() -> dict[str, Column]:
    """Validity rule of each checked passenger column (evaluated on present values)."""
    c = F.col
    return {
        "Survived": c("Survived").isin(0, 1),
        "Pclass": c("Pclass").isin(1, 2, 3),
        "Sex": c("Sex").isin("male", "female"),
        "Age": (c("Age") >= 0) & (c("Age") <= 120),
        "SibSp": c("SibSp") >= 0,
        "Parch": c("Parch") >= 0,
        "Fare": c("Fare") >= 0,
        "Embarked": c("Embarked").isin("C", "Q", "S"),
    }


# Columns a usable record must have.
REQUIRED = ["Survived", "Pclass", "Sex", "SibSp", "Parch"]


def _is_double(name: str) -> bool:
    return RAW_SCHEMA[name].dataType.typeName() == "double"


def _present(name: str) -> Column:
    col = F.col(name)
    return col.isNotNull() & ~F.isnan(col) if _is_double(name) else col.isNotNull()


def quality_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, NaNs and present values breaking the column's rule."""
    cols = cols or [f.name for f in RAW_SCHEMA.fields]
    rules = passenger_rules()
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, name in enumerate(cols):
        col = F.col(name)
        aggs.append(F.count_if(col.isNull()).alias(f"null{i}"))
        aggs.append(F.count_if(F.isnan(col)).alias(f"nan{i}") if _is_double(name) else F.lit(0).cast("bigint").alias(f"nan{i}"))
        rule = rules.get(name)
        aggs.append(F.count_if(_present(name) & ~rule).alias(f"bad{i}") if rule is not None
                    else F.lit(0).cast("bigint").alias(f"bad{i}"))
    entries = [
        F.struct(F.lit(name).alias("column"), F.col("_n").alias("n_rows"), F.col(f"null{i}").alias("n_null"),
                 F.col(f"nan{i}").alias("n_nan"), F.col(f"bad{i}").alias("n_invalid"))
        for i, name in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def failure_reasons() -> Column:
    """Sorted names of the columns a record fails."""
    rules = passenger_rules()
    fails = []
    for name in sorted(set(rules) | set(REQUIRED)):
        cond = F.lit(False)
        if name in rules:
            cond = cond | (_present(name) & ~rules[name])
        if name in REQUIRED:
            cond = cond | F.col(name).isNull()
        fails.append(F.when(cond, F.lit(name)))
    return F.array_sort(F.filter(F.array(*fails), lambda x: x.isNotNull()))


def split_valid(df: DataFrame, id_col: str = "PassengerId") -> tuple[DataFrame, DataFrame]:
    """(clean records unchanged, quarantine rows ``id, reasons``)."""
    tagged = df.withColumn("_reasons", failure_reasons())
    clean = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    quarantine = tagged.where(F.size("_reasons") > 0).select(id_col, F.col("_reasons").alias("reasons"))
    return clean, quarantine
