"""Cross-validation, permutation importance, the Champion's challenge and retraining on arrivals."""

import os

import pytest
from pyspark.sql import functions as F
from lifeboat.operators import metrics as MX
from lifeboat.operators.split import numbered, stratified_folds
from lifeboat.plans import retraining as RT
from lifeboat.plans import training as TRN

SMALL = {"n_estimators": 10, "max_depth": 4}


def test_folds_and_numbers_are_exact_under_any_partitioning(spark):
    rows = spark.range(5_003).select((F.col("id") * 3).alias("i"), F.when(F.col("id") % 7 == 0, "b").when(F.col("id") == 1, "c").otherwise("a").alias("y"))
    folds = stratified_folds(rows, "y", "i", 5)
    sizes = {}
    for r in folds.groupBy("y", "fold").count().collect():
        sizes.setdefault(r.y, []).append(r["count"])
    assert max(sizes["a"]) - min(sizes["a"]) <= 1 and max(sizes["b"]) - min(sizes["b"]) <= 1 and sizes["c"] == [1]
    assert folds.count() == 5_003 and folds.exceptAll(stratified_folds(rows.repartition(13), "y", "i", 5)).isEmpty()
    order = numbered(rows, "i", "x", "n")
    assert sorted(r.n for r in order.collect()) == list(range(1, 5_004))
    assert order.exceptAll(numbered(rows.orderBy(F.rand()), "i", "x", "n")).isEmpty()


def test_retraining_lands_arrivals_once_and_saves_each_table(spark, sf0001, tmp_path):
    landed = RT.land_with_arrivals(spark, sf0001, "again")
    rows = landed.collect()
    assert sorted(map(str, RT.land_with_arrivals(spark, sf0001, "again").collect())) == sorted(map(str, rows))
    predictions = RT.retrain_with_arrivals(spark, sf0001, trials=1, schema="again", root=str(tmp_path))
    assert spark.table("again.raw_passengers").count() == len(rows)
    features = spark.table("again.features")
    assert predictions.count() == TRN.usable(features).count() and predictions.columns == TRN.PREDICTION_COLUMNS
    arrived = RT.arrived_passengers(RT.classified_arrivals(spark, sf0001))[0].select("PassengerId")
    assert predictions.join(arrived, "PassengerId", "left_semi").count() > 0
    assert TRN.store(spark, str(tmp_path)).resolve("again.survival_model") == (1, "alias")
