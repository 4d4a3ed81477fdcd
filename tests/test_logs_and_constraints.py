"""Logs over several relations, declared constraints, dependencies and clean loading.

All rows here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from quarry.operators import changelog, coursework, quality
from quarry.sources import loader

LOG = [
    [7, "START"], [7, "UPDATE", "stock", "s1", "amount", "4", "9"], [8, "START"], [7, "UPDATE", "prices", "p1", "cents", "50", "60"],
    [8, "UPDATE", "stock", "s2", "amount", "1", "2"], [9, "START"], [9, "UPDATE", "stock", "s3", "amount", "5", "6"], [9, "COMMIT"],
]


def _log(spark):
    rows = [(i, json.dumps(r)) for i, r in enumerate(LOG, start=1)]
    return changelog.parse_change_log(spark.createDataFrame(rows, "lsn long, record string"))


def test_closing_records_name_the_relation_and_attribute_they_restore(spark):
    comp = changelog.compensation_records(_log(spark))
    lines = changelog.compensation_as_log_records(comp, F.lit(9)).orderBy("lsn").collect()
    assert [r.lsn for r in lines] == list(range(9, 15))
    assert [json.loads(r.record) for r in lines] == [
        [7, "CLR", "prices", "p1", "cents", "50"], [7, "CLR", "stock", "s1", "amount", "4"], [7, "ABORT"],
        [8, "CLR", "stock", "s2", "amount", "1"], [8, "ABORT"], [-1, "CHECKPOINT", []],
    ]


def test_only_chosen_transactions_in_flight_are_rolled_back(spark):
    image = spark.createDataFrame([("s1", "9"), ("s2", "2"), ("s3", "6")], "id string, a string")
    chosen = spark.createDataFrame([(8,), (9,)], "txn_id long")
    undone = lambda **more: dict(map(tuple, changelog.rollback_transactions(image, _log(spark), relation="stock", **more).collect()))
    assert undone() == {"s1": "4", "s2": "1", "s3": "6"}
    assert undone(chosen=chosen) == {"s1": "9", "s2": "1", "s3": "6"}


def test_checks_and_not_null_on_any_column(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("b", -1, "x"), ("c", None, None)], "id string, n int, note string")
    checks = [("t", "n_positive", F.col("n") > 0), ("t", "note_not_null", F.col("note").isNotNull())]
    got = quality.constraint_violations({"t": df}, {"t": "id"}, [], checks).collect()
    assert {tuple(r) for r in got} == {("t", "n_positive", "b", 1), ("t", "note_not_null", "c", 1)}


def test_witnesses_of_a_broken_dependency(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (1, None), (2, "z"), (2, "z")], "k int, v string")
    assert [(r.k, r.one.v, r.other.v) for r in quality.fd_witnesses(df, ["k"], ["v"]).collect()] == [(1, None, "y")]


def test_left_sides_of_three_columns_are_split_too(spark):
    rows = [(a, b, c, (a + b + c) % 2, e) for a in (0, 1) for b in (0, 1) for c in (0, 1) for e in (0, 1)]
    parts = quality.normalize_table(spark.createDataFrame(rows, "a int, b int, c int, d int, e int")).collect()
    assert len(parts) == 2 and all(p.lossless for p in parts)
    assert sorted((len(p.key), p.n_rows) for p in parts) == [(3, 8), (4, 16)]


def test_scores_compare_answers_by_position(spark):
    keys = spark.createDataFrame([("q", 1, True), ("q", 2, False), ("q", 3, True)], "assignment_id string, question_no int, trueorfalse boolean")
    sheets = [(1, "q", "ann", "true false true"), (2, "q", "bob", "true  false"), (3, "q", "cy", "true"), (4, "other", "di", "true")]
    got = coursework.score_submissions(spark.createDataFrame(sheets, "id int, assignment_id string, student_id string, answers string"), keys)
    assert {(r.submission_id, r.score, r.n_questions) for r in got.collect()} == {(1, 3, 3), (2, 1, 3), (3, 1, 1), (4, 0, 0)}


def test_good_row_loads_beside_a_bad_one_with_the_same_trimmed_id(spark):
    day = dt.date(2020, 1, 1)
    customers = spark.createDataFrame([("c1", "Ann", day, "XX"), ("c1 ", "Bea", day, "??"), ("c2", "Cyd", day, None)], "customerid string, name string, birthdate date, frequentflieron string")
    airlines = spark.createDataFrame([("XX",)], "airlineid string")
    good, bad = loader.split_customers(loader.clean(customers, "customers"), airlines)
    assert {(r.customerid, r.name) for r in good.collect()} == {("c1", "Ann"), ("c2", "Cyd")}
    assert {(r.customerid, r.name) for r in bad.collect()} == {("c1", "Bea")}
