"""Quality of the served models, from the endpoint's scoring capture.

A captured request is evaluable when its status is 'ok' and its label,
prediction and probability are known (probability not NaN); the positive
class is 1. Every metric is reported per served version
(``model_name, model_version``) that has at least one evaluable request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeboat.operators import metrics as MX
from lifeboat.operators.as_of import in_force
from lifeboat.operators.registry import CHAMPION, current_champions
from lifeboat.sources.tables import read_table

VERSION = ["model_name", "model_version"]
HEALTH_CHECK_ID = 0


def scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_log")


def evaluable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluable captured requests, only the columns metrics need."""
    log = scoring_log(spark, data_dir).select(*VERSION, "status", "label", "prediction", "probability")
    return MX.evaluable(log)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn and n per served version."""
    return MX.confusion_counts(evaluable_requests(spark, data_dir), VERSION)


def _one(spark, data_dir, name, expr):
    return confusion_matrix(spark, data_dir).select(*VERSION, expr.alias(name))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tp + tn) / n per served version."""
    return _one(spark, data_dir, "accuracy", MX.accuracy_expr())


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp / (tp + fp) per served version, 0 when nothing was predicted positive."""
    return _one(spark, data_dir, "precision", MX.precision_expr())


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp / (tp + fn) per served version, 0 when no request was positive."""
    return _one(spark, data_dir, "recall", MX.recall_expr())


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 F1, 2tp / (2tp + fp + fn), per served version; 0 when undefined."""
    return _one(spark, data_dir, "f1_score", MX.f1_expr())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per served version, ties counting one half."""
    return MX.roc_auc(evaluable_requests(spark, data_dir), VERSION)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed ROC AUC per served version, with the exact evaluable count."""
    return MX.roc_auc_binned(evaluable_requests(spark, data_dir), VERSION)


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics of every served version in long form."""
    return MX.metric_report(evaluable_requests(spark, data_dir), VERSION)


def acceptance_gate(spark: SparkSession, data_dir: str, preset: str = "dev") -> DataFrame:
    """Every served version's five metrics against a threshold preset."""
    report = metric_report(spark, data_dir)
    return MX.gate(report, MX.thresholds_for(preset), VERSION).select(
        *VERSION, "metric", "value", "threshold", "passed", "all_passed")


def champion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live metrics of each model's current Champion version."""
    champs = current_champions(read_table(spark, data_dir, "model_aliases"),
                               read_table(spark, data_dir, "model_versions")).select(
        "model_name", F.col("version").alias("model_version"))
    rows = evaluable_requests(spark, data_dir).join(champs, VERSION, "left_semi")
    return MX.metric_report(rows, VERSION).select(
        "model_name", F.col("model_version").alias("version"), "metric", "value")


def calibration_by_version(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per served version and probability decile: requests, mean probability and observed survival rate."""
    return MX.calibration(evaluable_requests(spark, data_dir), VERSION, bins)


def choose_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability cutoff with the best class-1 F1 of every served version, against the fixed 0.5."""
    return MX.best_threshold(evaluable_requests(spark, data_dir), VERSION)


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and exact latency percentiles of every endpoint and UTC hour, health checks included."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / 3_600) * 3_600).alias("hour")
    log = scoring_log(spark, data_dir).select("endpoint", hour, "status", "latency_ms")
    return MX.latency_percentiles(log, ["endpoint", "hour"], {"latency_p50": 50, "latency_p95": 95, "latency_p99": 99})


def audit_champion_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served version: requests sent while it was its model's Champion, while another version was, and while none was.

    Every request counts, whatever its status. The Champion at a moment is the version of the alias event with the highest
    ``seq`` among those set by then, which need not be the one set last; a null version means there is none.
    """
    events = read_table(spark, data_dir, "model_aliases").where(F.col("alias") == CHAMPION).select(
        "model_name", "set_at", "seq", "version").distinct()
    requests = scoring_log(spark, data_dir).select(*VERSION, "requested_at")
    champion = F.col("champion.version")
    other = champion != F.col("model_version")
    return in_force(requests, events, ["model_name"], "requested_at", "set_at", "seq", "champion").groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(champion == F.col("model_version")).alias("n_champion"),
        F.count_if(other).alias("n_other"), F.count_if(champion.isNull()).alias("n_none"),
        F.max(F.when(other, F.col("requested_at"))).alias("last_other_at"))


def approx_daily_unique_passengers(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Requests and approximate distinct passengers per served version and UTC day.

    Health-check probes are left out. Distinct passengers come from a
    mergeable HLL sketch (2^lg_config_k registers, about 0.4% standard error
    at the default). Small groups stay in the sketch's exact-coupon mode, so
    they are counted almost exactly rather than by register statistics.
    """
    log = scoring_log(spark, data_dir).where(F.col("PassengerId") != HEALTH_CHECK_ID)
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    return log.groupBy(*VERSION, day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("PassengerId", lg_config_k)).alias("approx_passengers"))
