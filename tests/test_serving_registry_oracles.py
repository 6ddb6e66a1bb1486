"""Serving-capture metrics, registry and tuning-log jobs against reference SQL."""

import pytest

from lifeboat.plans import registry as RG
from lifeboat.plans import serving as SV
from lifeboat.plans.sql import load_sql
from tests.oracle import assert_same, duck

SERVING = ["calibration_by_version", "confusion_matrix", "accuracy", "precision", "recall", "f1_score", "roc_auc", "metric_report",
           "acceptance_gate", "champion_metrics"]
REGISTRY = ["latest_version_per_model", "current_champion", "resolve_serving_version", "best_trial",
            "trial_summary_by_run", "search_grid_coverage", "version_parameters"]


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in SV.roc_auc(spark, sf001).collect()}
    for r in SV.roc_auc_binned(spark, sf001).collect():
        e = exact[(r["model_name"], r["model_version"])]
        if e is None:
            assert r["roc_auc_approx"] is None
        else:
            assert abs(r["roc_auc_approx"] - e) <= 0.01


def test_daily_unique_passengers_within_five_percent(spark, sf001):
    got = SV.approx_daily_unique_passengers(spark, sf001)
    con = duck(sf001)
    exact = {
        (m, v, d): (n, u) for m, v, d, n, u in con.sql(
            "SELECT model_name, model_version, CAST(requested_at AS DATE), count(*), count(DISTINCT PassengerId) "
            "FROM scoring_log WHERE PassengerId <> 0 GROUP BY ALL").fetchall()
    }
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, u = exact[(r["model_name"], r["model_version"], r["day"])]
        assert r["n_requests"] == n
        assert abs(r["approx_passengers"] - u) <= 0.05 * u


def test_gate_presets_and_nan(spark):
    from lifeboat.operators import metrics as MX
    report = spark.createDataFrame(
        [("a", "accuracy", 0.70), ("a", "precision", float("nan")), ("a", "recall", None),
         ("b", "accuracy", 0.71)], "k string, metric string, value double")
    rows = {(r.k, r.metric): r for r in MX.gate(report, {"accuracy": 0.70, "precision": 0.65, "recall": 0.6}, ["k"]).collect()}
    assert rows[("a", "accuracy")].passed is True
    assert rows[("a", "precision")].passed is False
    assert rows[("a", "recall")].passed is False
    assert rows[("a", "accuracy")].all_passed is False
    assert rows[("b", "accuracy")].all_passed is True
    assert MX.thresholds_for("prod")["roc_auc"] == 0.85
    with pytest.raises(ValueError):
        MX.thresholds_for("qa")
