"""The passenger-survival feature recipe.

Values that must stay fixed for the published models to mean the same thing:
fill values, band limits, vocabularies, title rules and the model's feature
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifeboat.functions import columns as C

# Fixed fill values for missing age and fare.
AGE_FILL = 28.0
FARE_FILL = 14.45

# Age bands read from the unfilled age: [lo, hi), None for an open side.
AGE_BANDS = {
    "Is_Child": (None, 12.0),
    "Is_Teen": (12.0, 18.0),
    "Is_Senior": (60.0, None),
}

# Ports of embarkation, one flag each.
PORTS = ["C", "Q", "S"]

# Title rules, tested in this order as case-sensitive substrings of the name.
TITLE_RULES = [("Mr.", "Mr"), ("Mrs.", "Mrs"), ("Miss.", "Miss"), ("Master.", "Master")]
TITLE_DEFAULT = "Other"
TITLES = ["Mr", "Mrs", "Miss", "Master"]

# The model's 20 input features, in the order the models are trained on.
FEATURE_COLUMNS = [
    "Pclass", "Sex_male", "Age", "Is_Child", "Is_Teen", "Is_Senior",
    "SibSp", "Parch", "FamilySize", "IsAlone", "Fare", "Fare_log",
    "Embarked_C", "Embarked_Q", "Embarked_S", "HasCabin",
    "Title_Mr", "Title_Mrs", "Title_Miss", "Title_Master",
]

# The 22 columns of the feature table, in table order.
TABLE_COLUMNS = [
    "label", "Pclass", "Sex_male", "Age", "Is_Child", "Is_Teen", "Is_Senior",
    "SibSp", "Parch", "FamilySize", "IsAlone", "Fare", "Fare_log",
    "Embarked_C", "Embarked_Q", "Embarked_S", "HasCabin", "PassengerId",
    "Title_Mr", "Title_Mrs", "Title_Miss", "Title_Master",
]

LABEL = "label"
ID = "PassengerId"

# Raw passenger columns as landed, with their types.
RAW_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.LongType()),
    T.StructField("Pclass", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.LongType()),
    T.StructField("Parch", T.LongType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
LANDING_COLUMNS = RAW_COLUMNS + ["source_file", "loaded_at"]


def title(name: str | Column = "Name") -> Column:
    """The passenger's title by the ordered substring rules."""
    return C.match_category(name, TITLE_RULES, TITLE_DEFAULT)


def feature_columns() -> list[Column]:
    """The 22 feature-table expressions over raw passenger columns, in table order.

    Band flags read the unfilled age; NaN counts as missing everywhere.
    """
    t = title("Name")
    exprs = {
        "label": F.col("Survived").cast("int"),
        "Pclass": F.col("Pclass").cast("int"),
        "Sex_male": C.equals_flag("Sex", "male"),
        "Age": C.impute_constant("Age", AGE_FILL),
        **{name: C.range_flag("Age", lo, hi) for name, (lo, hi) in AGE_BANDS.items()},
        "SibSp": F.col("SibSp").cast("int"),
        "Parch": F.col("Parch").cast("int"),
        "FamilySize": C.row_sum(["SibSp", "Parch"], 1),
        "IsAlone": C.zero_sum_flag(["SibSp", "Parch"]),
        "Fare": C.impute_constant("Fare", FARE_FILL),
        "Fare_log": C.log_feature("Fare", FARE_FILL),
        **{f"Embarked_{p}": C.equals_flag("Embarked", p) for p in PORTS},
        "HasCabin": C.presence_flag("Cabin"),
        "PassengerId": F.col("PassengerId"),
        **{f"Title_{v}": C.flag(t == F.lit(v)) for v in TITLES},
    }
    return [exprs[name].alias(name) for name in TABLE_COLUMNS]


def build_features(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply the recipe in one projection: one feature row per raw row.

    ``keep`` names extra raw columns to carry after the 22 features.
    """
    return raw.select(*feature_columns(), *[F.col(k) for k in (keep or [])])


def model_features_complete() -> Column:
    """True when none of the 20 model features is null."""
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def null_feature_names() -> Column:
    """The names of the model features that are null in a row, in model order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FEATURE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
