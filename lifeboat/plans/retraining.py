"""Retraining on newly arrived files: one raw table of the manifest and every good arrival line, then the usual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.functions import recipe as R
from lifeboat.plans import features as FT
from lifeboat.plans import training as TRN
from lifeboat.plans.manifest import manifest
from lifeboat.session import job_folder
from lifeboat.sources import csv_lines as CSV
from lifeboat.sources.tables import land_table, read_table, write_table

SCHEMA = "passengers_retrained"


def classified_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrived files' lines, parsed, with the time of their file."""
    return CSV.classify(read_table(spark, data_dir, "arrival_lines"), keep=["file_modified_at"])


def arrived_passengers(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed rows, quarantined lines) of classified lines that carry ``file_modified_at``.

    Rows have the landing columns: a line's file is its source, loaded when the file was last changed. A line without a
    passenger id is quarantined too, as nothing could be merged with it.
    """
    named = F.col(R.ID).isNotNull()
    good = classified.where((F.col("kind") == "good") & named).select(
        *R.RAW_COLUMNS, F.col("file_name").alias("source_file"), F.col("file_modified_at").alias("loaded_at"))
    bad = classified.where((F.col("kind") == "bad") | ((F.col("kind") == "good") & ~named)).select(*CSV.LINE_COLUMNS)
    return good, bad


def with_arrivals(landed: DataFrame, arrived: DataFrame) -> DataFrame:
    return landed.select(*R.LANDING_COLUMNS).unionByName(arrived)


def landed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row and every good arrival line, with the landing columns."""
    return with_arrivals(manifest(spark, data_dir), arrived_passengers(classified_arrivals(spark, data_dir))[0])


def land_with_arrivals(spark: SparkSession, data_dir: str, schema: str = SCHEMA) -> DataFrame:
    """Replace the raw table with the manifest and all arrivals, so that a rerun leaves the same rows; quarantine bad lines."""
    classified = classified_arrivals(spark, data_dir).persist()
    try:
        arrived, bad = arrived_passengers(classified)
        write_table(bad, job_folder(spark, "tables", f"{schema}_quarantine"))
        return _land(with_arrivals(manifest(spark, data_dir), arrived), schema, "raw_passengers")
    finally:
        classified.unpersist()


def _land(table: DataFrame, schema: str, name: str) -> DataFrame:
    spark = table.sparkSession
    return land_table(table, schema, name, job_folder(spark, "warehouse", schema, name), schema_location=job_folder(spark, "warehouse", schema))


def retrain_with_arrivals(spark: SparkSession, data_dir: str, environment: str = "dev", trials: int = 10, seed: int = 42,
                          schema: str = SCHEMA, root: str | None = None) -> DataFrame:
    """From newly arrived files to a gated model version and saved predictions.

    Lands the files beside the manifest, saves the features of the current records, trains on them, publishes the next
    version, gates it and moves Champion to it on a pass. Each step reads the table saved by the one before; a failed one
    stops the rest. Returns the saved predictions of every complete feature row.
    """
    raw = land_with_arrivals(spark, data_dir, schema)
    features = _land(FT.current_features(raw), schema, "features")
    model = f"{schema}.survival_model"
    _, predictions = TRN.publish_from_table(spark, features, root, model, trials, seed=seed)
    TRN.validate_table(spark, features, environment, root, model)
    return _land(predictions, schema, "predictions")
