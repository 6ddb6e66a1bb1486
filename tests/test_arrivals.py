"""Arrival CSV ingest and audit against a plain-Python reading of the same rules."""

import collections
import os
import random

import duckdb
import pytest

from lifeboat.plans import arrivals as A
from lifeboat.sources import csv_lines as CSV
from tests import brute_csv


def _lines(data_dir):
    path = os.path.join(data_dir, "arrival_lines.parquet")
    return duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_and_audit_match_brute_force(spark, data_root, which):
    d = os.path.join(data_root, which)
    want_good, want_audit = {}, collections.defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for f, n, line in _lines(d):
        kind, vals = brute_csv.classify(line)
        a = want_audit[f]
        a[0] += 1
        a[{"header": 1, "blank": 2, "good": 3, "bad": 4}[kind]] += 1
        if kind == "good":
            want_good[(f, n)] = vals
            a[5] += vals[1] is not None
    got = {(r.file_name, r.line_no): list(r)[2:] for r in A.ingest_arrival_csv(spark, d).collect()}
    assert got == want_good
    audit = {r.file_name: [r.n_lines, r.n_header, r.n_blank, r.n_good, r.n_bad, r.labelled]
             for r in A.csv_line_audit(spark, d).collect()}
    assert audit == dict(want_audit)


def test_edge_lines(spark):
    # Made-up lines for the test, covering quoting, null tokens, BOM, CR and breakage.
    lines = [
        ("f", 1, "﻿PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r"),
        ("f", 2, '1,,3,"Doe, Miss. A ""B"" C",female,NA,0,0,T1,nan,,'),
        ("f", 3, '2,1,x,"Roe, Mr. B",male,30,0,0,T2,7.5,C1,S'),
        ("f", 4, '3,0,1,"Unterminated, Mr. C,male,30,0,0,T3,7.5,C1,S'),
        ("f", 5, "\r"),
        ("f", 6, '4,0,1,"Poe, Mr. D",male,30,0,0,T4,7.5,"NA",S,EXTRA'),
        ("f", 7, '5,0,1,"Poe, Mr. E",male,N/A,0,0,T5,7.5,"NA", S'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    kinds = {r.line_no: r.kind for r in CSV.classify(df).collect()}
    assert kinds == {1: "header", 2: "good", 3: "bad", 4: "bad", 5: "blank", 6: "bad", 7: "good"}
    good, bad = CSV.parse(df)
    rows = {r.line_no: r for r in good.collect()}
    assert rows[2].Name == 'Doe, Miss. A "B" C' and rows[2].Age is None and rows[2].Fare is None
    assert rows[2].Cabin is None and rows[2].Embarked is None and rows[2].Survived is None
    assert rows[7].Cabin == "NA" and rows[7].Embarked == " S" and rows[7].Age is None
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 6]


def test_read_lines_from_files(spark, tmp_path):
    folder = tmp_path / "arrivals"
    (folder / "day=1").mkdir(parents=True)
    (folder / "day=1" / "a.csv").write_text("h\nx,y\n\n", encoding="utf-8")
    (folder / "b.csv").write_text("one\r\ntwo", encoding="utf-8")
    got = sorted(tuple(r) for r in CSV.read_lines(spark, str(folder)).collect())
    assert got == [("b.csv", 1, "one\r"), ("b.csv", 2, "two"), ("day=1/a.csv", 1, "h"),
                   ("day=1/a.csv", 2, "x,y"), ("day=1/a.csv", 3, "")]


def test_type_suffixes_are_no_numbers_and_names_stay(spark, tmp_path):
    # Made-up lines: a fare with a type suffix must not count as a number.
    folder = tmp_path / "in box"
    folder.mkdir()
    (folder / "a b+c.csv").write_text('1,0,3,"A, Mr. B",male,22,1,0,T,7.5d,,S\n2,0,3,"A, Mr. B",male,.5,1,0,T,7.5e1,,S\n', encoding="utf-8")
    good, bad = CSV.parse(CSV.read_lines(spark, str(folder)))
    assert [(r.file_name, r.line_no) for r in bad.collect()] == [("a b+c.csv", 1)]
    assert [(r.Age, r.Fare) for r in good.collect()] == [(0.5, 75.0)]


def test_line_numbers_hold_wherever_a_file_is_cut(spark, tmp_path):
    r = random.Random(4)
    folder = tmp_path / "in"
    (folder / "a b+c").mkdir(parents=True)
    want = set()
    for i in range(6):
        lines = ["é" * r.randint(0, 9) + "x\r" * r.randint(0, 1) for _ in range(r.randint(1, 80))] + ["end"]
        name = f"a b+c/{i}.csv" if i % 2 else f"{i}.csv"
        (folder / name).write_bytes(("\n".join(lines) + "\n" * (i % 3 == 0)).encode())
        want |= {(name, n, line) for n, line in enumerate(lines, 1)}
    (folder / "empty.csv").write_bytes(b"")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for cut in ("1", "7", "64", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
            rows = CSV.read_lines(spark, str(folder)).collect()
            assert len(rows) == len(want) and {tuple(x) for x in rows} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_one_trailing_carriage_return_is_dropped(spark):
    # Made-up lines: the second ends in two carriage returns, so one stays in its last field.
    lines = [("f", 1, "1,,,,,,,,,,,S\r"), ("f", 2, "2,,,,,,,,,,,S\r\r"), ("f", 3, "\r\r")]
    got = {r.line_no: (r.kind, r.Embarked) for r in CSV.classify(spark.createDataFrame(lines, "file_name string, line_no bigint, line string")).collect()}
    assert got == {1: ("good", "S"), 2: ("good", "S\r"), 3: ("bad", None)}
