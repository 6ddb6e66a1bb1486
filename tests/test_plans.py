"""Plan shapes: the feature recipe is one shuffle-free JVM projection; scans read only needed columns."""

import os

from lifeboat.functions import recipe as R
from lifeboat.plans import manifest as M
from lifeboat.plans import serving as SV


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_recipe_is_one_projection(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "manifest.parquet"))
    plan = _plan(R.build_features(raw))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_row_jobs_prune_columns(spark, sf001):
    plan = _plan(M.sex_flag(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "Sex" in scan and "Name" not in scan and "Fare" not in scan


def test_serving_filters_reach_the_scan(spark, sf001):
    plan = _plan(SV.confusion_matrix(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PushedFilters" in scan and "IsNotNull(label)" in scan and "EqualTo(stat" in scan
    assert "latency_ms" not in scan
