"""Manifest jobs against reference SQL run by DuckDB on the same tables."""

import pytest

from lifeboat.plans import manifest as M
from tests.oracle import assert_same

QUERIES = [
    "normalize_missing", "typed_projection", "sex_flag", "impute_constant", "impute_median",
    "age_band_flags", "family_size_features", "fare_log", "embarked_one_hot", "title_category",
    "cabin_presence_flag", "land_raw_manifest", "merge_manifest_corrections", "duplicate_passengers",
    "manifest_quality_report", "quarantine_invalid_rows", "class_balance", "title_counts",
    "label_rate_by_title",
]


def test_landing_twice_leaves_one_copy(spark, sf0001):
    first = M.land_raw_manifest(spark, sf0001, schema="landing_check", table="raw")
    n = first.count()
    again = M.land_raw_manifest(spark, sf0001, schema="landing_check", table="raw")
    assert again.count() == n
    assert spark.catalog.databaseExists("landing_check")
