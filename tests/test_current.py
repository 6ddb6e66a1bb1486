"""Merging landed batches into the current table: order-free and idempotent."""

import os

from lifeboat.functions import recipe as R
from lifeboat.operators import current as CUR
from lifeboat.plans import features as FT
from tests.oracle import assert_same


def test_conflicts_and_late_rows(spark):
    # Made-up rows for the test: passenger 1 has two different rows at its latest time,
    # passenger 2 gets a late row older than its stored one.
    cols = "PassengerId bigint, Survived bigint, Pclass bigint, Name string, Sex string, Age double, SibSp bigint, " \
           "Parch bigint, Ticket string, Fare double, Cabin string, Embarked string, source_file string, loaded_at timestamp"
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    base = [3, "A, Mr. B", "male", float("nan"), 0, 0, "T", 1.0, None, "S", "f1"]
    a = spark.createDataFrame([(1, 0, *base, t2), (1, 1, *base, t2), (2, 1, *base, t2)], cols)
    late = spark.createDataFrame([(2, 0, *base, t1), (1, 0, *base, t1)], cols)
    summary = CUR.upsert_batch(CUR.upsert_batch(None, a), late)
    cur = {r.PassengerId: r for r in CUR.current_from_summary(summary).collect()}
    conflicts = [r.PassengerId for r in CUR.conflicts_from_summary(summary).collect()]
    assert set(cur) == {2} and cur[2].Survived == 1 and conflicts == [1]
    newer = spark.createDataFrame([(1, 1, *base, dt.datetime(2026, 1, 3))], cols)
    cur = {r.PassengerId: r for r in CUR.current_from_summary(CUR.upsert_batch(summary, newer)).collect()}
    assert set(cur) == {1, 2} and cur[1].Survived == 1


def shuffled_bytes(df):
    """Bytes of the shuffle files that computing ``df`` adds."""
    def files():
        found = df.sparkSession.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
        out = {}
        while found.hasNext():
            file = found.next()
            out[file.getPath()] = file.length()
        return out

    before = files()
    df.write.format("noop").mode("overwrite").save()
    return sum(size for path, size in files().items() if path not in before)


def test_features_are_merged_without_exchanging_records(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "manifest.parquet"))
    merged, values = R.build_features(CUR.current_records(rows)), FT.features(spark, sf001)
    assert values.exceptAll(merged).isEmpty() and merged.exceptAll(values).isEmpty()
    assert 0 < shuffled_bytes(values) < 0.9 * shuffled_bytes(merged)


def test_records_that_differ_in_a_null_are_a_conflict(spark):
    # Made-up rows for the test: the ticket of passenger 1 stands in its cabin's place in a second row of the same time; those of 2 agree.
    base = "3L Pclass, 'A, Mr. B' Name, 'male' Sex, double({}) Age, 0L SibSp, 0L Parch, {} Ticket, 1D Fare, {} Cabin, 'S' Embarked, 'f' source_file, timestamp'2026-01-02' loaded_at"
    rows = spark.sql(" UNION ALL ".join(f"SELECT {i}L PassengerId, 1L Survived, {base.format(*x)}" for i, *x in [
        (1, "1", "'T'", "string(null)"), (1, "1", "string(null)", "'T'"), (2, "'-0.0'", "'T'", "'C'"), (2, "'0.0'", "'T'", "'C'")]))
    assert [r.PassengerId for r in CUR.current_values(rows, R.feature_columns()).collect()] == [2]
    assert [r.PassengerId for r in CUR.current_records(rows).collect()] == [2]
