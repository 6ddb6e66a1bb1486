"""Property tests: exact AUC, exact split sizes, exact medians by distributed selection."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lifeboat.operators import impute, profile
from lifeboat.operators import metrics as MX
from lifeboat.operators.split import stratified_split

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return total / (len(pos) * len(neg))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])),
                min_size=1, max_size=60))
def test_auc_equals_pair_count(spark, rows):
    df = spark.createDataFrame([(y, y, p) for y, p in rows], "label int, prediction int, probability double")
    got = MX.roc_auc(df).first()["roc_auc"]
    want = _brute_auc(rows)
    assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-12)


def test_auc_example_and_small_buckets(spark):
    df = spark.createDataFrame([(0, 0, 0.1), (0, 0, 0.5), (1, 1, 0.5), (1, 1, 0.9)],
                               "label int, prediction int, probability double")
    assert MX.roc_auc(df).first()["roc_auc"] == 0.875
    assert MX.roc_auc(df).first()["roc_auc"] == 0.875


def test_auc_computes_every_score_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        scored.add(1)
        return i % 97 / 97

    df = spark.range(500).select((F.col("id") % 2).alias("label"), score("id").alias("probability"))
    assert 0 < MX.roc_auc(df).first()["roc_auc"] < 1
    assert scored.value == 500
    report = {r.metric: r.value for r in MX.metric_report(df.withColumn("prediction", F.lit(1))).collect()}
    assert scored.value == 1000 and report["accuracy"] == 0.5 and report["recall"] == 1.0


def test_published_confusion_matrix_metrics(spark):
    # Confusion counts TP 51, FP 13, FN 18, TN 97, built as rows for the test.
    rows = [(1, 1)] * 51 + [(0, 1)] * 13 + [(1, 0)] * 18 + [(0, 0)] * 97
    df = spark.createDataFrame([(y, p, 0.5) for y, p in rows], "label int, prediction int, probability double")
    m = MX.classification_metrics(df).first()
    assert round(m.accuracy, 4) == 0.8268 and round(m.precision, 4) == 0.7969
    assert round(m.recall, 4) == 0.7391 and round(m.f1_score, 4) == 0.7669


def test_no_predicted_positives_give_zero(spark):
    df = spark.createDataFrame([(1, 0, 0.2), (0, 0, 0.1)], "label int, prediction int, probability double")
    m = MX.classification_metrics(df).first()
    assert m.precision == 0.0 and m.f1_score == 0.0 and m.recall == 0.0


@SETTINGS
@given(st.lists(st.integers(0, 2), min_size=1, max_size=80), st.integers(1, 7))
def test_split_sizes_and_partition_invariance(spark, labels, parts):
    rows = [(i * 7 + 3, y) for i, y in enumerate(labels)]
    df = spark.createDataFrame(rows, "PassengerId bigint, label int")
    a = {r.PassengerId: r.split for r in stratified_split(df).collect()}
    b = {r.PassengerId: r.split for r in stratified_split(df.repartition(parts)).collect()}
    assert a == b and len(a) == len(rows)
    n = len(rows)
    test = math.ceil(0.2 * n - 1e-9)
    assert sum(1 for s in a.values() if s == "holdout") == test
    t = n - test
    counts = {c: labels.count(c) for c in set(labels)}
    base = {c: counts[c] * t // n for c in counts}
    left = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-(counts[c] * t % n), c))
    quota = {c: base[c] + (1 if c in order[:left] else 0) for c in counts}
    for c in counts:
        train_c = sum(1 for (pid, y) in rows if y == c and a[pid] == "train")
        assert train_c == quota[c]


def test_split_example_sizes(spark):
    rows = [(i, 0) for i in range(549)] + [(1000 + i, 1) for i in range(342)]
    df = spark.createDataFrame(rows, "PassengerId bigint, label int")
    out = stratified_split(df).groupBy("label", "split").count().collect()
    sizes = {(r.label, r.split): r["count"] for r in out}
    assert sizes[(0, "holdout")] == 110 and sizes[(1, "holdout")] == 69


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 50, allow_nan=False),
                          st.sampled_from([1.0, 2.0, 2.0, 3.0])), min_size=1, max_size=120))
def test_exact_median_by_selection(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = sorted(v for v in values if v is not None and not math.isnan(v))
    want = float(np.median(present)) if present else None
    # A coarse sketch forces several rounds of the search.
    for accuracy in (4, 10_000):
        got = impute.exact_median(df, "x", accuracy)
        assert got is None if want is None else math.isclose(got, want, abs_tol=1e-12)


def test_median_of_a_heavy_value_takes_few_jobs(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7.0D, id / 1000D) AS x")
    heavy = spark.range(30_000).selectExpr("if(id % 3 > 0, 7.0D, double(id)) AS x")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("heavy median", "")
    try:
        assert impute.exact_median(heavy, "x") == 7.0
        assert len(tracker.getJobIdsForGroup("heavy median")) <= 8
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert math.isclose(impute.exact_median(df, "x"), float(np.median([7.0 if i % 3 == 0 else i / 1000 for i in range(30_000)])))


def test_correlation_of_constants_and_with_far_rows(spark):
    rows = [(float(i), 2.0 * i, 14.45) for i in range(50)] + [(-1e9, None, 3.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double").repartition(4)
    got = {(r.x, r.y): r["corr"] for r in profile.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert math.isclose(got["x", "y"], 1.0, rel_tol=1e-12) and got["y", "c"] is None and got["y", "x"] == got["x", "y"]
