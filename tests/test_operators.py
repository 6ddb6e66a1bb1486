"""Column rules and small operators on rows the tests build, including odd values."""

import datetime as dt
from pyspark.sql import functions as F

from lifeboat.functions import columns as C
from lifeboat.functions import recipe as R
from lifeboat.operators import registry as REG
from lifeboat.session import CLEANUP_CONF, stored
from lifeboat.sources.tables import land_table, write_table


def test_edge_values(spark):
    rows = [(11.99, None, "male", "C", "Doe, Mrs. Ann (Mr. Bo)", "C1", 0, 0),
            (12.0, 0.0, "Male", "c", "Doe, Mrs. Ann", "", 1, 2),
            (17.99, -1.0, None, None, "Doe, Dr. Al", None, None, 0),
            (18.0, float("nan"), "male", "X", "Doe, Mr Al", None, 1, 0),
            (60.0, 5.0, "female", "S", None, None, 0, 1),
            (float("nan"), 1.0, "female", "Q", "Roe, Master. B", None, 0, 0)]
    df = spark.createDataFrame(rows, "Age double, Fare double, Sex string, Embarked string, Name string, "
                                     "Cabin string, SibSp bigint, Parch bigint")
    out = df.select(
        *C.range_flags("Age", R.AGE_BANDS), C.impute_constant("Age", 28.0).alias("AgeF"),
        C.log_feature("Fare", 14.45).alias("FL"), C.equals_flag("Sex", "male").alias("M"),
        *C.one_hot("Embarked", R.PORTS, "E"), R.title("Name").alias("T"), C.presence_flag("Cabin").alias("H"),
        C.row_sum(["SibSp", "Parch"], 1).alias("FS"), C.zero_sum_flag(["SibSp", "Parch"]).alias("IA")).collect()
    assert [(r.Is_Child, r.Is_Teen, r.Is_Senior) for r in out] == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 0),
                                                                  (0, 0, 1), (0, 0, 0)]
    assert out[5].AgeF == 28.0
    assert round(out[0].FL, 6) == 2.737609 and out[1].FL == 0.0 and out[2].FL is None
    assert round(out[3].FL, 6) == 2.737609
    assert [r.M for r in out] == [1, 0, 0, 1, 0, 0]
    assert [(r.E_C, r.E_Q, r.E_S) for r in out] == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 1), (0, 1, 0)]
    assert [r.T for r in out] == ["Mr", "Mrs", "Other", "Other", "Other", "Master"]
    assert [r.H for r in out] == [1, 1, 0, 0, 0, 0]
    assert [r.FS for r in out] == [1, 4, None, 2, 2, 1]
    assert [r.IA for r in out] == [1, 0, 0, 0, 0, 1]


def test_project_and_normalize(spark):
    df = spark.createDataFrame([(1, float("nan"), "7")], "a bigint, b double, c string")
    p = C.project(df, {"x": ("a", "int"), "y": ("c", "int"), "b": ("b", None)})
    assert p.schema.simpleString() == "struct<x:int,y:int,b:double>"
    assert C.normalize_missing(df).first().b is None


def _registry(spark, versions, aliases):
    v = spark.createDataFrame([("m", x, dt.datetime(2026, 1, x), "r", f"p{x}", "READY", None) for x in versions],
                              "model_name string, version bigint, created_at timestamp, run_id string, "
                              "artifact_path string, status string, description string")
    a = spark.createDataFrame(aliases, "model_name string, alias string, version bigint, set_at timestamp, seq bigint")
    return v, a


def test_version_precedence(spark):
    t = dt.datetime(2026, 2, 1)
    v, a = _registry(spark, [1, 2, 3], [("m", "Champion", 2, t, 1), ("m", "champion", 3, t, 2)])
    assert REG.resolve_versions(v, a, {"m": 1}).first()[1:3] == (1, "explicit")
    assert REG.resolve_versions(v, a).first()[1:3] == (2, "alias")
    v2, a2 = _registry(spark, [1, 2, 3], [("m", "Champion", 2, t, 1), ("m", "Champion", None, t, 2)])
    assert REG.resolve_versions(v2, a2).first()[1:3] == (3, "latest")
    v3, a3 = _registry(spark, [9, 10], [])
    assert REG.latest_versions(v3).first().version == 10


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP_CONF)
    tables = [write_table(counts, str(tmp_path / "written")), stored(counts, "counts"),
              land_table(counts, "released", "counts", str(tmp_path / "landed"), schema_location=str(tmp_path / "schema"))]
    assert shuffle_files(spark) <= before and spark.conf.get(CLEANUP_CONF) == setting
    assert all(t.agg(F.sum("count")).first()[0] == 1000 for t in tables)
