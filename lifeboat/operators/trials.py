"""The tuning log: one row per trial of a random search over forest settings.

Rows repeating a (run_id, trial) pair are copies and count once. A trial whose
AUC is null or NaN failed and cannot win. The winner of a run has the highest
AUC and, among equal values, the smallest trial number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT = ["n_estimators", "max_depth", "min_samples_split"]


def distinct_trials(log: DataFrame) -> DataFrame:
    """One row per (run_id, trial)."""
    return log.dropDuplicates(["run_id", "trial"])


def valid() -> Column:
    auc = F.col("roc_auc")
    return auc.isNotNull() & ~F.isnan(auc)


def best_trials(log: DataFrame) -> DataFrame:
    """Each run's winning trial and its number of distinct trials (failed ones included)."""
    trials = distinct_trials(log)
    win = F.max(F.when(valid(), F.struct(F.col("roc_auc"), (-F.col("trial")).alias("neg_trial"), *POINT)))
    runs = trials.groupBy("run_id").agg(
        F.min("model_name").alias("model_name"), win.alias("_w"), F.count_distinct("trial").alias("n_trials"))
    return runs.where(F.col("_w").isNotNull()).select(
        "run_id", "model_name", (-F.col("_w.neg_trial")).cast("int").alias("trial"),
        *[F.col(f"_w.{c}").alias(c) for c in POINT], F.col("_w.roc_auc").alias("roc_auc"), "n_trials")


def run_summaries(log: DataFrame) -> DataFrame:
    """Per run: trials, failures, best and mean AUC, grid points tried, start and time spent."""
    trials = distinct_trials(log)
    auc = F.when(valid(), F.col("roc_auc"))
    return trials.groupBy("run_id").agg(
        F.min("model_name").alias("model_name"),
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if(~valid()).alias("n_failed"),
        F.max(auc).alias("best_auc"),
        F.avg(auc).alias("mean_auc"),
        F.count_distinct(*[F.col(c) for c in POINT]).alias("n_points"),
        F.min("started_at").alias("started_at"),
        F.sum("duration_s").alias("total_duration_s"),
    )


def grid_coverage(log: DataFrame) -> DataFrame:
    """Per grid point: trials, runs, failures, mean valid AUC and runs won."""
    trials = distinct_trials(log)
    auc = F.when(valid(), F.col("roc_auc"))
    per_point = trials.groupBy(*POINT).agg(
        F.count(F.lit(1)).alias("n_trials"), F.count_distinct("run_id").alias("n_runs"),
        F.count_if(~valid()).alias("n_failed"), F.avg(auc).alias("mean_auc"))
    wins = best_trials(log).groupBy(*POINT).agg(F.count(F.lit(1)).alias("n_best"))
    return per_point.join(wins, POINT, "left").select(
        *POINT, "n_trials", "n_runs", "n_failed", "mean_auc", F.coalesce("n_best", F.lit(0)).alias("n_best"))


def version_parameters(versions: DataFrame, log: DataFrame) -> DataFrame:
    """Every registered version with the winning trial of the run that produced it."""
    best = best_trials(log).select("run_id", "trial", *POINT, "roc_auc")
    return versions.select("model_name", "version", "run_id").join(best, "run_id", "left").select(
        "model_name", "version", "run_id", "trial", *POINT, "roc_auc")
