"""Model registry state: versions, alias history and version resolution.

The registry is two tables: ``model_versions`` (one row per registered version)
and ``model_aliases`` (alias assignment events; the highest ``seq`` is an
alias's current state, a null version means the alias was removed). The
functions here work on either a registry export or the registry this library
keeps for its own published models. All are per-model aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHAMPION = "Champion"


def latest_versions(versions: DataFrame) -> DataFrame:
    """Each model's numerically largest version, that row's details, and its version count."""
    top = F.max(F.struct("version", "status", "created_at", "artifact_path"))
    return versions.groupBy("model_name").agg(top.alias("_t"), F.count_distinct("version").alias("n_versions")).select(
        "model_name", F.col("_t.version").alias("version"), F.col("_t.status").alias("status"),
        F.col("_t.created_at").alias("created_at"), F.col("_t.artifact_path").alias("artifact_path"), "n_versions",
    )


def current_alias(aliases: DataFrame, alias: str = CHAMPION) -> DataFrame:
    """Each model's latest event of ``alias`` (exact name): model_name, version, set_at, seq.

    Includes models whose latest event removed the alias (null version).
    """
    events = aliases.where(F.col("alias") == F.lit(alias))
    top = F.max(F.struct("seq", "version", "set_at"))
    return events.groupBy("model_name").agg(top.alias("_t")).select(
        "model_name", F.col("_t.version").alias("version"), F.col("_t.set_at").alias("set_at"),
        F.col("_t.seq").alias("seq"))


def registered_pairs(versions: DataFrame) -> DataFrame:
    """Distinct (model_name, version) pairs of the registry."""
    return versions.select("model_name", "version").distinct()


def current_champions(aliases: DataFrame, versions: DataFrame) -> DataFrame:
    """Models whose current Champion names a version, with whether it is registered."""
    champ = current_alias(aliases).where(F.col("version").isNotNull())
    known = registered_pairs(versions).withColumn("registered", F.lit(True))
    return champ.join(known, ["model_name", "version"], "left").select(
        "model_name", "version", "set_at", "seq", F.coalesce("registered", F.lit(False)).alias("registered"))


def _requested(requested: Mapping[str, int] | None, model: Column) -> Column:
    if not requested:
        return F.lit(None).cast("bigint")
    m = F.create_map(*[x for k, v in requested.items() for x in (F.lit(k), F.lit(int(v)).cast("bigint"))])
    return F.element_at(m, model)


def resolve_versions(versions: DataFrame, aliases: DataFrame, requested: Mapping[str, int] | None = None) -> DataFrame:
    """The version each registered model should serve, by precedence.

    An explicit request wins as is; else the current Champion when its version
    exists in the registry; else the largest version. ``source`` says which.
    """
    champ = current_champions(aliases, versions).where("registered").select(
        "model_name", F.col("version").alias("_champion"))
    latest = latest_versions(versions).select("model_name", F.col("version").alias("_latest"))
    chosen = latest.join(champ, "model_name", "left").withColumn("_asked", _requested(requested, F.col("model_name")))
    chosen = chosen.select(
        "model_name",
        F.coalesce("_asked", "_champion", "_latest").alias("version"),
        F.when(F.col("_asked").isNotNull(), F.lit("explicit"))
        .when(F.col("_champion").isNotNull(), F.lit("alias")).otherwise(F.lit("latest")).alias("source"),
    )
    details = versions.select("model_name", "version", "status", "artifact_path").dropDuplicates(["model_name", "version"])
    return chosen.join(details, ["model_name", "version"], "left").select(
        "model_name", "version", "source", "status", "artifact_path")
