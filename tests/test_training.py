"""Training, publishing, validation and scoring of forests."""

import os

import pytest
from lifeboat.operators import metrics as MX
from lifeboat.plans import features as FT
from lifeboat.plans import training as TRN
from lifeboat.session import job_folder


@pytest.fixture(scope="module")
def table(spark, sf001):
    return FT.features(spark, sf001).cache()


@pytest.fixture(scope="module")
def split(spark, table, tmp_path_factory):
    return TRN.split_table(spark, table, 0.2, 42, str(tmp_path_factory.mktemp("split"))).cache()


def test_workflow_profiles_the_features_it_trains_on(spark, sf0001, tmp_path):
    gate = TRN.run_training_workflow(spark, sf0001, trials=1, root=str(tmp_path))
    assert gate.count() == 5
    path = job_folder(spark, "tables", "features_dev")
    assert spark.read.parquet(path + "_row_count").first().n_rows == spark.read.parquet(path).count()
    assert spark.read.parquet(path + "_summary").count() == 22 and spark.read.parquet(path + "_label_correlation").count() == 21
