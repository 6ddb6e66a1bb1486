"""Jobs over the landed passenger manifest.

Each job takes a Spark session and the folder holding the tables, reads
``manifest`` (and nothing bigger), and returns a DataFrame. Row-level jobs
keep one output row per manifest row, repeats included; they are single
projections with no shuffle. Jobs that persist results write under the
session's shared folder (see ``lifeboat.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.functions import columns as C
from lifeboat.functions import recipe as R
from lifeboat.operators import current as cur
from lifeboat.operators import impute, profile, quality
from lifeboat.session import job_folder
from lifeboat.sources.tables import land_table, read_table, write_table

MANIFEST = "manifest"
ROW_KEYS = [R.ID, "loaded_at"]


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed manifest, all 14 columns."""
    return read_table(spark, data_dir, MANIFEST)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current passenger records: each passenger's latest delivered record."""
    return cur.current_records(manifest(spark, data_dir))


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest with NaN in Age and Fare turned into null; other columns unchanged."""
    df = manifest(spark, data_dir)
    return df.withColumns({"Age": C.nan_to_null("Age"), "Fare": C.nan_to_null("Fare")})


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, class and relative counts as int, with the passenger id and load time."""
    df = manifest(spark, data_dir)
    return df.select(*ROW_KEYS, F.col("Survived").cast("int").alias("label"),
                     *[F.col(c).cast("int").alias(c) for c in ("Pclass", "SibSp", "Parch")])


def sex_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex_male: 1 for exactly 'male', else 0."""
    df = manifest(spark, data_dir)
    return df.select(*ROW_KEYS, "Sex", C.equals_flag("Sex", "male").alias("Sex_male"))


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and Fare with null and NaN filled by the recipe's fixed values."""
    df = manifest(spark, data_dir)
    return df.select(*ROW_KEYS, C.impute_constant("Age", R.AGE_FILL).alias("Age"),
                     C.impute_constant("Fare", R.FARE_FILL).alias("Fare"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and Fare with null and NaN filled by each column's exact median."""
    df = manifest(spark, data_dir).select(*ROW_KEYS, "Age", "Fare")
    return impute.impute_median(df, ["Age", "Fare"])


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fill values of Age and Fare; writes the imputed manifest.

    The medians come from a quantile sketch with rank error at most n / 10,000.
    """
    df = manifest(spark, data_dir)
    fills = {c: impute.approx_median(df, c) for c in ("Age", "Fare")}
    write_table(impute.fill_missing(df, {c: v for c, (_, v) in fills.items()}),
                job_folder(spark, "tables", "manifest_imputed"))
    rows = [(c, n, v) for c, (n, v) in fills.items()]
    return spark.createDataFrame(rows, "column string, n_present bigint, fill_value double")


def age_band_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child, teen and senior flags from the unfilled age."""
    df = manifest(spark, data_dir)
    return df.select(*ROW_KEYS, "Age", *C.range_flags("Age", R.AGE_BANDS))


def family_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """FamilySize = SibSp + Parch + 1 and IsAlone."""
    df = manifest(spark, data_dir)
    return df.select(*ROW_KEYS, "SibSp", "Parch", C.row_sum(["SibSp", "Parch"], 1).alias("FamilySize"),
                     C.zero_sum_flag(["SibSp", "Parch"]).alias("IsAlone"))


def fare_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled fare and ln(1 + fare)."""
    df = manifest(spark, data_dir)
    return df.select(*ROW_KEYS, C.impute_constant("Fare", R.FARE_FILL).alias("Fare"),
                     C.log_feature("Fare", R.FARE_FILL).alias("Fare_log"))


def embarked_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per fixed port C, Q, S."""
    df = manifest(spark, data_dir)
    return df.select(*ROW_KEYS, "Embarked", *C.one_hot("Embarked", R.PORTS, "Embarked"))


def title_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title by ordered substring rules, and one flag per title."""
    df = manifest(spark, data_dir).select(*ROW_KEYS, "Name")
    with_title = df.withColumn("Title", R.title("Name"))
    return with_title.select(*ROW_KEYS, "Name", "Title",
                             *[C.flag(F.col("Title") == F.lit(t)).alias(f"Title_{t}") for t in R.TITLES])


def cabin_presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """HasCabin: 1 when any cabin is recorded (empty strings count)."""
    df = manifest(spark, data_dir)
    return df.select(*ROW_KEYS, "Cabin", C.presence_flag("Cabin").alias("HasCabin"))


def land_raw_manifest(spark: SparkSession, data_dir: str, schema: str = "passengers",
                      table: str = "raw_manifest") -> DataFrame:
    """Land the manifest as the raw table ``schema.table``, replacing it whole."""
    location = job_folder(spark, "warehouse", schema, table)
    return land_table(manifest(spark, data_dir), schema, table, location,
                      schema_location=job_folder(spark, "warehouse", schema))


def merge_manifest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current passenger table; conflicting passengers go to a side table.

    Batches (the manifest's landing files) are merged into a stored summary;
    merging is order-free and idempotent, see ``lifeboat.operators.current``.
    """
    summary = cur.summarize(manifest(spark, data_dir))
    stored = write_table(summary, job_folder(spark, "tables", "manifest_merge_summary"))
    write_table(cur.conflicts_from_summary(stored), job_folder(spark, "tables", "manifest_conflicts"))
    return write_table(cur.current_from_summary(stored), job_folder(spark, "tables", "manifest_current"))


def duplicate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers delivered more than once: copies, distinct rows and changed columns."""
    return cur.duplicate_report(manifest(spark, data_dir), R.RAW_COLUMNS[1:])


def manifest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs and rule-breaking values per passenger column."""
    return quality.quality_report(manifest(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing current records with their reasons; writes the clean and quarantine tables."""
    clean, bad = quality.split_valid(current(spark, data_dir))
    write_table(clean, job_folder(spark, "tables", "manifest_clean"))
    return write_table(bad, job_folder(spark, "tables", "manifest_quarantine"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records per Survived value (null included) and each value's share."""
    return profile.value_shares(current(spark, data_dir), "Survived", "label")


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records per title; all five titles appear, with 0 when absent."""
    titles = current(spark, data_dir).select(R.title("Name").alias("title"))
    counts = titles.groupBy("title").agg(F.count(F.lit(1)).alias("n_rows"))
    every = spark.createDataFrame([(t,) for t in R.TITLES + [R.TITLE_DEFAULT]], "title string")
    return every.join(counts, "title", "left").select("title", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def label_rate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per title over current records labelled 0 or 1."""
    df = current(spark, data_dir).where(F.col("Survived").isin(0, 1))
    return df.groupBy(R.title("Name").alias("title")).agg(
        F.count(F.lit(1)).alias("n_labelled"), F.count_if(F.col("Survived") == 1).alias("n_survived"),
    ).withColumn("rate", F.col("n_survived") / F.col("n_labelled"))
