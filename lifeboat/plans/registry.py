"""Jobs over the registry export (``model_versions``, ``model_aliases``) and the tuning log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lifeboat.operators import registry as REG
from lifeboat.operators import trials as TR
from lifeboat.sources.tables import read_table


def latest_version_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's numerically latest version (the one validation picks)."""
    return REG.latest_versions(read_table(spark, data_dir, "model_versions"))


def current_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's current Champion version, and whether it is registered."""
    return REG.current_champions(read_table(spark, data_dir, "model_aliases"),
                                 read_table(spark, data_dir, "model_versions"))


def resolve_serving_version(spark: SparkSession, data_dir: str,
                            requested: Mapping[str, int] | None = None) -> DataFrame:
    """The version each model should serve: requested, else Champion, else latest."""
    return REG.resolve_versions(read_table(spark, data_dir, "model_versions"),
                                read_table(spark, data_dir, "model_aliases"), requested)


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tuning run's winning trial."""
    return TR.best_trials(read_table(spark, data_dir, "search_trials"))


def trial_summary_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tuning run: trials, failures, AUCs, points and time."""
    return TR.run_summaries(read_table(spark, data_dir, "search_trials"))


def search_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid point: how often tried, how it scored, how often it won."""
    return TR.grid_coverage(read_table(spark, data_dir, "search_trials"))


def version_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version with its producing run's winning settings."""
    return TR.version_parameters(read_table(spark, data_dir, "model_versions"),
                                 read_table(spark, data_dir, "search_trials"))
