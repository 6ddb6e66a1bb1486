"""Joins with what was known at a moment, outcome training rows, and metrics by passenger group."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from lifeboat.operators.as_of import in_force
from lifeboat.operators.current import current_records
from lifeboat.plans import outcomes as OUT
from lifeboat.plans import retraining as RT
from lifeboat.plans import serving as SV
from lifeboat.plans.sql import load_sql
from lifeboat.session import job_folder
from tests.oracle import assert_same

START = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("name", ["choose_decision_threshold", "endpoint_health", "audit_champion_serving"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_serving_jobs_against_sql(spark, data_root, which, name):
    folder = os.path.join(data_root, which)
    assert_same(getattr(SV, name)(spark, folder), load_sql(name), folder)


@pytest.mark.parametrize("slot", [60, 3_600, 10**9])
def test_event_in_force_has_the_highest_rank_so_far(spark, slot):
    r = random.Random(slot)
    moment = lambda: START + dt.timedelta(seconds=30 * r.randint(0, 2_000))
    events = [(r.choice(["a", "b", None]), moment(), rank, r.choice([1, 2, None])) for rank in range(150)] + [("a", None, 999, 1), ("a", START, None, 1)]
    rows = [(i, r.choice(["a", "b", "c", None]), moment()) for i in range(500)] + [(-1, "a", None)]
    got = in_force(spark.createDataFrame(rows, "i long, k string, at timestamp"),
                   spark.createDataFrame(events, "k string, since timestamp, rank long, v long"), ["k"], "at", "since", "rank", slot_seconds=slot)
    want = {i: max(((rank, v) for key, since, rank, v in events if since and at and rank is not None and key == k and since <= at),
                   key=lambda e: e[0], default=None) if k else None for i, k, at in rows}
    assert {x.i: x.known and (x.known["rank"], x.known.v) for x in got.collect()} == want and got.count() == len(rows)


def landed(rows):
    """Made-up landing rows: (PassengerId, Age, loaded after so many hours)."""
    return [(i, 1, 3, "Doe, Mr. A", "male", float(age), 0, 0, "T", 7.5, None, "S", "f.csv", START + dt.timedelta(hours=h)) for i, age, h in rows]


def write_tables(spark, folder, passengers, requests):
    """Made-up manifest, arrivals and scoring log; requests are (request_id, PassengerId, hours, label)."""
    from lifeboat.functions.recipe import RAW_SCHEMA
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields) + ", source_file string, loaded_at timestamp"
    spark.createDataFrame(landed(passengers), schema).write.parquet(os.path.join(folder, "manifest.parquet"))
    lines = [("new.csv", n, line, START + dt.timedelta(hours=5)) for n, line in enumerate([
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked", '7,,3,"Roe, Miss. B",female,4,0,0,T,7.5,,S\r',
        ',,3,"Nobody, Mr. C",male,4,0,0,T,7.5,,S', '8,,x,"Poe, Mr. D",male,4,0,0,T,7.5,,S'], 1)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string, file_modified_at timestamp").write.parquet(
        os.path.join(folder, "arrival_lines.parquet"))
    rows = [(r, p, "m", 1, START + dt.timedelta(hours=h), "ok", 1, 0.75, label) for r, p, h, label in requests]
    spark.createDataFrame(rows, "request_id long, PassengerId long, model_name string, model_version long, requested_at timestamp, "
                          "status string, prediction int, probability double, label int").write.parquet(os.path.join(folder, "scoring_log.parquet"))


def test_training_rows_hold_what_was_known_at_the_request(spark, tmp_path):
    passengers = [(1, 20, 0), (1, 21, 10), (1, 22, 20), (1, 99, 20), (1, 23, 30), (2, 40, 50), (3, 5, 1), (3, 5, 1)]
    many = [(1_000 + i, 1, 10 + i / 1_000, 1) for i in range(9_000)]
    requests = [(1, 1, 0, 0), (2, 1, 9.9, 1), (3, 1, 10, 1), (4, 1, 25, 1), (5, 1, 31, 1), (6, 2, 49, 1), (7, 2, 50, None), (8, 0, 50, 1),
                (9, 3, 2, 0), (10, 7, 4, 1), (11, 7, 6, 1), (12, 8, 60, 1)]
    write_tables(spark, str(tmp_path), passengers, requests + many)
    got = {r.request_id: (r.Age, r.label) for r in OUT.build_outcome_training_set(spark, str(tmp_path)).collect()}
    assert {k: v for k, v in got.items() if k < 1_000} == {1: (20, 0), 2: (20, 1), 3: (21, 1), 5: (23, 1), 9: (5, 0), 11: (4, 1)}
    assert all(got[k] == (21, 1) for k, *_ in many)
    side = spark.read.parquet(job_folder(spark, "tables", "outcome_requests_without_record"))
    assert sorted(r.request_id for r in side.collect()) == [4, 6, 10, 12]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_outcome_rows_against_a_plain_join(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = {r.request_id: (r.label, r.loaded_at, r.Pclass, r.Sex_male) for r in OUT.build_outcome_training_set(spark, folder).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("landed", RT.landed_passengers(spark, folder).toArrow())
    rows = con.sql(f"""
        WITH asked AS (SELECT * FROM '{folder}/scoring_log.parquet' WHERE label IS NOT NULL AND PassengerId <> 0),
        latest AS (SELECT request_id, max(loaded_at) AS t FROM asked JOIN landed USING (PassengerId) WHERE loaded_at <= requested_at GROUP BY ALL),
        found AS (SELECT DISTINCT request_id, asked.label, landed.* FROM latest JOIN asked USING (request_id)
                  JOIN landed ON landed.PassengerId = asked.PassengerId AND landed.loaded_at = t)
        SELECT request_id, any_value(label), any_value(loaded_at), any_value(Pclass), any_value(Sex) FROM found GROUP BY ALL HAVING count(*) = 1""").fetchall()
    assert got == {i: (label, t.replace(tzinfo=None), c, int(sex == "male")) for i, label, t, c, sex in rows}


def test_group_metrics_equal_those_of_each_group_alone(spark, sf001):
    got = {(r.model_name, r.model_version, r.dimension, r.passenger_group, r.metric): (r.value, r.n)
           for r in OUT.metrics_by_passenger_group(spark, sf001).collect()}
    log = SV.MX.evaluable(SV.scoring_log(spark, sf001).where("PassengerId <> 0"))
    people = current_records(RT.landed_passengers(spark, sf001)).select("PassengerId", "Sex", "Pclass", "Age")
    joined = log.join(people, "PassengerId", "left").cache()
    alone = {("sex", "female"): "Sex = 'female'", ("class", "2"): "Pclass = 2", ("age", "adult"): "Age >= 18 and Age < 60",
             ("age", "unknown"): "Age is null or isnan(Age)", ("sex", "unknown"): "Sex is null or Sex not in ('male', 'female')"}
    for (dimension, group), rule in alone.items():
        part = joined.where(rule)
        sizes = {(r.model_name, r.model_version): r["count"] for r in part.groupBy(*SV.VERSION).count().collect()}
        for r in SV.MX.metric_report(part, SV.VERSION).collect():
            value, n = got.pop((r.model_name, r.model_version, dimension, group, r.metric))
            assert n == sizes[r.model_name, r.model_version] and value == pytest.approx(r.value, abs=1e-12)
        assert not any(k[2:4] == (dimension, group) for k in got)


def test_thresholds_try_every_score(spark):
    r = random.Random(5)
    rows = [(g, round(r.random() ** 20, 12), r.randint(0, 1)) for g in "ab" for _ in range(400)] + [("none", 0.3, 0), ("one", 0.2, 1), ("one", 1.0, 0), ("one", 0.0, 0)]
    df = spark.createDataFrame(rows, "g string, probability double, label int")

    def f1(own, t):
        tp = sum(y for p, y in own if p >= t)
        return 2 * tp / (sum(p >= t for p, _ in own) + sum(y for _, y in own))

    got = {x.g: x for x in SV.MX.best_threshold(df, ["g"]).collect()}
    assert sorted(got) == ["a", "b", "one"]
    for g, x in got.items():
        own = [(p, y) for k, p, y in rows if k == g]
        assert (x.f1_score, x.threshold) == max((f1(own, t), t) for t, _ in own)
        assert x.f1_score >= x.default_f1 == f1(own, 0.5 + 1e-12)


def test_latency_percentiles_of_ties_and_failures(spark):
    rows = [("e", "ok", 5)] * 19 + [("e", "ok", 900), ("e", "error", 10_000), ("f", "timeout", 3), ("g", "ok", 1), ("g", None, 2)]
    got = SV.MX.latency_percentiles(spark.createDataFrame(rows, "e string, status string, latency_ms int"), ["e"], {"p50": 50, "p95": 95, "p99": 99})
    assert {tuple(x) for x in got.collect()} == {("e", 21, 1, 1 / 21, 5, 5, 900), ("f", 1, 1, 1.0, None, None, None), ("g", 2, 1, 0.5, 1, 1, 1)}
