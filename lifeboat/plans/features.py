"""Jobs over the feature table derived from current passenger records.

The feature table is one projection of the current records (see
``lifeboat.functions.recipe``). ``build_feature_table`` writes it and its
profiles; the other jobs derive it the same way, so each can run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.functions import columns as C
from lifeboat.functions import recipe as R
from lifeboat.operators import profile
from lifeboat.operators.current import current_values
from lifeboat.operators.split import stratified_split as split_rows
from lifeboat.plans.manifest import manifest
from lifeboat.session import job_folder, run_folder
from lifeboat.sources.tables import write_table

NON_ID_COLUMNS = [c for c in R.TABLE_COLUMNS if c != R.ID]


def current_features(landed: DataFrame) -> DataFrame:
    """The 22-column feature table of the current records of landed rows."""
    return current_values(landed, R.feature_columns())


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-column feature table of current passenger records (not written)."""
    return current_features(manifest(spark, data_dir))


def written_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written once for this run and read back.

    Jobs that read the feature table more than once use it, so the merge of
    landed records runs a single time and the later reads start from files.
    """
    return write_table(features(spark, data_dir), run_folder(spark, "features"))


def feature_table_path(spark: SparkSession) -> str:
    return job_folder(spark, "tables", "features")


def write_and_profile(table: DataFrame, path: str) -> DataFrame:
    """Write a feature table whole, and its row count, column summary and ranked label correlation beside it.

    Returns the feature table as read back.
    """
    table = write_table(table, path)
    write_table(profile.row_counts(table), path + "_row_count")
    write_table(profile.describe_columns(table, R.TABLE_COLUMNS), path + "_summary")
    write_table(profile.label_correlation(table, R.LABEL, NON_ID_COLUMNS), path + "_label_correlation")
    return table


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table whole and profile it."""
    return write_and_profile(features(spark, data_dir), feature_table_path(spark))


def vectors(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with all 20 model features as an array of doubles, quarantined rows).

    A row with any null model feature is quarantined with the names of its
    null features instead of being assembled.
    """
    complete = R.model_features_complete()
    good = table.where(complete).select(
        R.ID, F.array(*[F.col(c).cast("double") for c in R.FEATURE_COLUMNS]).alias("features"))
    bad = table.where(~complete).select(R.ID, R.null_feature_names().alias("null_features"))
    return good, bad


def assemble_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model feature arrays per passenger; rows with a null feature go to quarantine."""
    good, bad = vectors(written_features(spark, data_dir))
    write_table(bad, job_folder(spark, "tables", "feature_vector_quarantine"))
    return good


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, max of each of the 22 feature-table columns."""
    return profile.describe_columns(features(spark, data_dir), R.TABLE_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 21 non-id columns."""
    return profile.correlation_matrix(written_features(spark, data_dir), NON_ID_COLUMNS)


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 non-id columns ranked by signed correlation with the label."""
    return profile.label_correlation(written_features(spark, data_dir), R.LABEL, NON_ID_COLUMNS)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the 21 non-id columns from a sketch (rank error at most n / 10,000)."""
    return profile.approx_quantiles(features(spark, data_dir), NON_ID_COLUMNS)


def labelled(table: DataFrame) -> DataFrame:
    """Feature rows usable for training: known label and no null model feature."""
    return table.where(F.col(R.LABEL).isNotNull() & R.model_features_complete())


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact stratified train/holdout assignment of the labelled feature rows."""
    rows = labelled(written_features(spark, data_dir)).select(R.ID, R.LABEL)
    return split_rows(rows, R.LABEL, R.ID, test_size, seed).select(R.ID, R.LABEL, "split")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, label) of the default stratified split."""
    return profile.row_counts(stratified_split(spark, data_dir), ["split", R.LABEL])


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw, current and feature tables and of each split."""
    raw = manifest(spark, data_dir)
    feats = written_features(spark, data_dir)
    stage = F.col("stage")
    parts = [
        raw.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("raw").alias("stage"), "n_rows"),
        feats.agg(F.count(F.lit(1)).alias("n")).select(F.explode(F.array(
            F.struct(F.lit("current").alias("stage"), F.col("n").alias("n_rows")),
            F.struct(F.lit("features").alias("stage"), F.col("n").alias("n_rows")))).alias("s")).select("s.*"),
        labelled(feats).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("labelled").alias("stage"), "n_rows"),
    ]
    split = split_rows(labelled(feats).select(R.ID, R.LABEL), R.LABEL, R.ID)
    counts = split.groupBy(F.col("split").alias("stage")).agg(F.count(F.lit(1)).alias("n_rows"))
    every_split = spark.createDataFrame([("train",), ("holdout",)], "stage string")
    parts.append(every_split.join(counts, "stage", "left").select(stage, F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day and model feature: rows, null share and mean against all landed rows.

    Features follow the recipe row by row over every landed record (no
    merging), so a day whose inputs shift stands out before retraining. Age and
    Fare are taken before missing values are filled, which would hide them.
    """
    raw = manifest(spark, data_dir)
    unfilled = {f"_{c}": C.nan_to_null(c) for c in ("Age", "Fare")}
    feats = R.build_features(raw.withColumns(unfilled), keep=["loaded_at", *unfilled]).withColumns({c[1:]: F.col(c) for c in unfilled})
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    return profile.drift_by_group(feats, day, "day", R.FEATURE_COLUMNS)
