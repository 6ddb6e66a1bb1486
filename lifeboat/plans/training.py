"""Training, validation and batch scoring jobs for the passenger-survival model.

The jobs share one model store (``lifeboat.operators.model_store``) under the
session's shared folder unless a root is given:

* ``train_and_publish`` splits the feature table exactly, tunes forests on the
  training part, publishes the best fitted model (not refitted) as the next
  version with its trials, parameters, holdout metrics, holdout ids, schema
  and example rows, and writes predictions for every usable feature row.
* ``validate_and_promote`` re-scores the latest version on its saved holdout,
  gates the five metrics, and moves Champion to it only on a pass.
* ``score_published_table`` and ``predict_batch`` score current records with a
  published version chosen by precedence.
* ``run_training_workflow`` runs landing, features, training and validation
  in order; a failing step stops the rest.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.functions import recipe as R
from lifeboat.operators import forest as FO
from lifeboat.operators import metrics as MX
from lifeboat.operators.model_store import ModelStore, NoPublishedVersion
from lifeboat.operators.split import stratified_split as split_rows
from lifeboat.plans import features as FT
from lifeboat.plans import manifest as MF
from lifeboat.session import job_folder, run_folder, scratch_folder, shuffles_released
from lifeboat.sources.tables import write_table

MODEL_NAME = "passenger_survival"
PREDICTION_COLUMNS = [R.ID, R.LABEL, "prediction", "probability"]


class ValidationFailed(RuntimeError):
    """Raised when a model version misses an acceptance threshold."""


def store(spark: SparkSession, root: str | None = None) -> ModelStore:
    return ModelStore(spark, root or job_folder(spark, "model_store"))


def usable(table: DataFrame) -> DataFrame:
    """Feature rows that can be scored: no null model feature."""
    return table.where(R.model_features_complete())


def split_table(spark: SparkSession, table: DataFrame, test_size: float, seed: int, folder: str) -> DataFrame:
    """Labelled feature rows with their split, written once so every trial reads the same rows."""
    labelled = FT.labelled(table).select(R.ID, R.LABEL, *R.FEATURE_COLUMNS)
    split = split_rows(labelled, R.LABEL, R.ID, test_size, seed)
    return write_table(split, os.path.join(folder, "split"))


def _signature(table: DataFrame) -> dict:
    fields = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    return {
        "inputs": [{"name": c, "type": fields[c]} for c in R.FEATURE_COLUMNS],
        "outputs": [{"name": "prediction", "type": "int"}, {"name": "probability", "type": "double"}],
    }


def fit_forest(spark: SparkSession, data_dir: str, n_estimators: int = 100, max_depth: int = 5,
               min_samples_split: int = 2, seed: int = 42) -> DataFrame:
    """Fit one forest on the training split and score the holdout; saves the fitted model."""
    folder = run_folder(spark, "fit_forest")
    split = split_table(spark, FT.written_features(spark, data_dir), 0.2, seed, folder)
    train, holdout = split.where("split = 'train'"), split.where("split = 'holdout'")
    model = FO.fit(train, R.FEATURE_COLUMNS, R.LABEL, FO.ForestParams(n_estimators, max_depth, min_samples_split),
                   R.ID, seed)
    model.write().overwrite().save(os.path.join(folder, "model"))
    return FO.predict(model, holdout, [R.ID, R.LABEL]).select(*PREDICTION_COLUMNS)


def _trials_frame(spark: SparkSession, trials: list[FO.Trial]) -> DataFrame:
    rows = [(t.trial, t.params.n_estimators, t.params.max_depth, t.params.min_samples_split, t.roc_auc)
            for t in sorted(trials, key=lambda t: t.trial)]
    return spark.createDataFrame(
        rows, "trial int, n_estimators int, max_depth int, min_samples_split int, roc_auc double")


def search_forest(spark: SparkSession, data_dir: str, max_evals: int = 10, seed: int = 42,
                  parallelism: int = 4) -> DataFrame:
    """Tune the forest over the project grid; writes and returns the trials table."""
    folder = run_folder(spark, "search_forest")
    split = split_table(spark, FT.written_features(spark, data_dir), 0.2, seed, folder)
    trials, _ = FO.search(split.where("split = 'train'"), split.where("split = 'holdout'"),
                          R.FEATURE_COLUMNS, R.LABEL, R.ID, max_evals, seed, parallelism)
    return write_table(_trials_frame(spark, trials), os.path.join(folder, "trials"))


def tpe_search(spark: SparkSession, data_dir: str, max_evals: int = 10, seed: int = 42,
               parallelism: int = 2) -> DataFrame:
    """Tune the forest with the tree-structured Parzen estimator; writes and returns the trials table."""
    folder = run_folder(spark, "tpe_search")
    split = split_table(spark, FT.written_features(spark, data_dir), 0.2, seed, folder)
    trials, _ = FO.tpe_search(split.where("split = 'train'"), split.where("split = 'holdout'"),
                              R.FEATURE_COLUMNS, R.LABEL, R.ID, max_evals, seed, parallelism=parallelism)
    return write_table(_trials_frame(spark, trials), os.path.join(folder, "trials"))


def publish_from_table(spark: SparkSession, table: DataFrame, root: str | None = None, model_name: str = MODEL_NAME,
                       max_evals: int = 10, test_size: float = 0.2, seed: int = 42,
                       parallelism: int = 4) -> tuple[int, DataFrame]:
    """Train on a feature table and publish the winner; returns (version, predictions)."""
    ms = store(spark, root)
    run_id = uuid.uuid4().hex
    with scratch_folder(spark, "split") as folder:
        split = split_table(spark, table, test_size, seed, folder)
        train, holdout = split.where("split = 'train'"), split.where("split = 'holdout'")
        trials, best = FO.search(train, holdout, R.FEATURE_COLUMNS, R.LABEL, R.ID, max_evals, seed, parallelism)
        holdout_scored = FO.predict(best.model, holdout, [R.ID, R.LABEL])
        version = ms.next_version(model_name)
        art = ms.artifact_dir(model_name, version)
        best.model.write().overwrite().save(os.path.join(art, "model"))
        write_table(_trials_frame(spark, trials), os.path.join(art, "trials"))
        write_table(spark.createDataFrame([(best.trial, *best.params.as_dict().values(), seed)],
                                          "trial int, n_estimators int, max_depth int, min_samples_split int, seed int"),
                    os.path.join(art, "params"))
        write_table(MX.metric_report(holdout_scored), os.path.join(art, "metrics"))
        write_table(holdout.select(R.ID), os.path.join(art, "holdout_ids"))
        write_table(spark.createDataFrame([(json.dumps(_signature(table)),)], "signature string"),
                    os.path.join(art, "signature"))
        write_table(train.orderBy(R.ID).limit(5).select(*R.FEATURE_COLUMNS), os.path.join(art, "examples"))
        ms.register(model_name, version, run_id, "trained by train_and_publish")
    scored = FO.predict(best.model, usable(table), [R.ID, R.LABEL]).select(*PREDICTION_COLUMNS)
    predictions = write_table(scored, os.path.join(ms.root, "predictions", model_name))
    return version, predictions


def train_and_publish(spark: SparkSession, data_dir: str, max_evals: int = 10, seed: int = 42) -> DataFrame:
    """Publish the best of ``max_evals`` forests; returns the predictions table."""
    with scratch_folder(spark, "features") as folder:
        _, predictions = publish_from_table(spark, write_table(FT.features(spark, data_dir), folder), max_evals=max_evals, seed=seed)
    return predictions


def validate_table(spark: SparkSession, table: DataFrame, preset: str = "dev", root: str | None = None,
                   model_name: str = MODEL_NAME) -> DataFrame:
    """Gate the latest published version on its saved holdout; promote it only on a pass."""
    ms = store(spark, root)
    version = ms.latest_version(model_name)
    if version is None:
        raise NoPublishedVersion(f"model {model_name!r} has no published version to validate")
    model = ms.load(model_name, version)
    holdout = usable(table).join(ms.holdout_ids(model_name, version), R.ID, "left_semi")
    scored = FO.predict(model, holdout, [R.ID, R.LABEL])
    gated = MX.gate(MX.metric_report(scored), MX.thresholds_for(preset)).select(
        "metric", "value", "threshold", "passed", "all_passed", F.lit(version).cast("int").alias("version"))
    with shuffles_released(spark):
        rows = gated.collect()
    out = spark.createDataFrame(rows, gated.schema)
    out.withColumn("model_name", F.lit(model_name)).withColumn("preset", F.lit(str(preset))).withColumn(
        "checked_at", F.lit(dt.datetime.now(dt.timezone.utc))).coalesce(1).write.mode("append").parquet(
        os.path.join(ms.root, "gate"))
    if rows and all(r["all_passed"] for r in rows):
        ms.set_alias(model_name, "Champion", version)
        return out
    failed = [r["metric"] for r in rows if not r["passed"]]
    raise ValidationFailed(f"version {version} of {model_name} failed {failed} under preset {preset!r}")


def validate_and_promote(spark: SparkSession, data_dir: str, preset: str = "dev") -> DataFrame:
    """Validate the latest published version on its holdout; move Champion on a pass."""
    return validate_table(spark, FT.features(spark, data_dir), preset)


def check_schema(table: DataFrame, signature: dict) -> None:
    """Fail unless the table carries every published input with its published type."""
    have = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    wrong = [(i["name"], i["type"], have.get(i["name"])) for i in signature["inputs"] if have.get(i["name"]) != i["type"]]
    if wrong:
        raise ValueError(f"input does not match the published schema: {wrong}")


def score_with_version(spark: SparkSession, table: DataFrame, version: int | None = None,
                       root: str | None = None, model_name: str = MODEL_NAME) -> tuple[DataFrame, DataFrame]:
    """(scored rows with their version, quarantined rows) for a version chosen by precedence."""
    ms = store(spark, root)
    chosen, _ = ms.resolve(model_name, version)
    check_schema(table, ms.signature(model_name, chosen))
    model = ms.load(model_name, chosen)
    good, bad = FT.vectors(table)
    scored = FO.predict(model, usable(table), [R.ID, R.LABEL]).withColumn("version", F.lit(chosen).cast("int"))
    return scored, bad


def score_published_table(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Score current records with a published version (requested, else Champion, else latest)."""
    scored, bad = score_with_version(spark, FT.written_features(spark, data_dir), version)
    folder = job_folder(spark, "tables")
    write_table(bad, os.path.join(folder, "scoring_quarantine"))
    return write_table(scored.select(*PREDICTION_COLUMNS, "version"), os.path.join(folder, "scored_passengers"))


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable feature row with the latest published model; overwrites the predictions table."""
    ms = store(spark)
    version = ms.latest_version(MODEL_NAME)
    if version is None:
        raise NoPublishedVersion(f"model {MODEL_NAME!r} has no published version")
    model = ms.load(MODEL_NAME, version)
    scored = FO.predict(model, usable(FT.features(spark, data_dir)), [R.ID, R.LABEL])
    return write_table(scored.select(*PREDICTION_COLUMNS), os.path.join(ms.root, "predictions", MODEL_NAME))


def run_training_workflow(spark: SparkSession, data_dir: str, environment: str = "dev", trials: int = 10,
                          test_size: float = 0.2, seed: int = 42, schema: str | None = None,
                          root: str | None = None) -> DataFrame:
    """Land, build features, train and validate for one environment; a failure stops later steps."""
    MX.thresholds_for(environment)
    schema = schema or f"passenger_{environment}"
    raw = MF.land_raw_manifest(spark, data_dir, schema=schema, table="raw_manifest")
    table = FT.write_and_profile(FT.current_features(raw), job_folder(spark, "tables", f"features_{environment}"))
    version, _ = publish_from_table(spark, table, root, f"{schema}.survival_model", trials, test_size, seed)
    gate = validate_table(spark, table, environment, root, f"{schema}.survival_model")
    return gate.where(F.col("version") == version)
