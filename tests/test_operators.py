"""Operators on small hand-built tables, including empty, NULL, duplicate and tied inputs."""

import contextlib
import datetime as dt
import io
import json
import random
import statistics
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import projections, scalar
from quarry.operators import aggregates as agg
from quarry.operators import changes, changelog, coursework, joins, quality, relational, text, travel, udfs
from quarry.sources.store import create_table_as


def table(seed, rows, *tops):
    """Random small numbers, one in six NULL, in columns below the given tops."""
    rnd = random.Random(seed)
    return [tuple(None if rnd.random() < 1 / 6 else rnd.randrange(t) for t in tops) for _ in range(rows)]


LEFT, RIGHT = table(1, 14, 6, 50), table(2, 11, 8, 50)


@pytest.fixture(scope="module")
def left(spark):
    return spark.createDataFrame(LEFT, "k int, x int")


@pytest.fixture(scope="module")
def right(spark):
    return spark.createDataFrame(RIGHT, "k int, y int")


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_joins_equal_nested_loops(left, right):
    pairs = [(a, b) for a in LEFT for b in RIGHT if a[0] is not None and a[0] == b[0]]
    inner = Counter((*a, b[1]) for a, b in pairs)
    lonely = Counter((*a, None) for a in LEFT if a not in [p[0] for p in pairs])
    strangers = Counter((b[0], None, b[1]) for b in RIGHT if b not in [p[1] for p in pairs])
    assert rows_of(joins.natural_join(left, right)) == inner
    assert rows_of(joins.left_outer_join(left, right, "k").select("k", "x", "y")) == inner + lonely
    assert rows_of(joins.right_outer_join(left, right, "k").select("k", "x", "y")) == inner + strangers
    assert rows_of(joins.full_outer_join(left, right, "k").select("k", "x", "y")) == inner + lonely + strangers
    assert joins.cross_join(left, right, "l", "r").count() == len(LEFT) * len(RIGHT)
    for strategy in ["hash", "merge", "broadcast"]:
        assert joins.equi_join(left, right, ["k"], ["k"], strategy=strategy).count() == len(pairs)
    assert joins.nested_loop_join(left, right, "k", "k").count() == len(pairs)
    below = sum(a[1] < b[1] for a in LEFT for b in RIGHT if None not in (a[1], b[1]))
    assert joins.theta_join(left.alias("l"), right.alias("r"), F.col("l.x") < F.col("r.y")).count() == below
    either = sum(a[0] == b[0] or None in (a[0], b[0]) for a in LEFT for b in RIGHT)
    assert joins.null_wildcard_join(left, right, "k", "k").count() == either
    semi, anti = joins.semi_join(left, right, "k"), joins.anti_join(left, right, "k")
    assert rows_of(semi) + rows_of(anti) == Counter(LEFT) and rows_of(semi) == Counter(a for a in LEFT if a in [p[0] for p in pairs])


def test_not_in_with_nulls_and_empty_sets(left, right):
    not_in = lambda r: rows_of(joins.anti_join(left, r, "k", null_aware=True))
    keys = {k for k, _ in RIGHT}
    assert not_in(right) == Counter()
    assert not_in(right.where("k is not null")) == Counter(a for a in LEFT if a[0] is not None and a[0] not in keys)
    assert not_in(right.limit(0)) == Counter(LEFT)


def test_aggregates_equal_plain_python(left):
    xs = [x for _, x in LEFT if x is not None]
    one = agg.global_aggregate(left, [("count", "*", "n"), ("count", "x", "nx"), ("sum", "x", "sx"), ("avg", "x", "ax")]).first()
    assert (one.n, one.nx, one.sx) == (len(LEFT), len(xs), sum(xs)) and one.ax == pytest.approx(sum(xs) / len(xs))
    assert agg.average(left, "x").first()[0] == pytest.approx(statistics.mean(xs))
    assert agg.median(left, "x").first()[0] == statistics.median(xs)
    assert agg.mode(left, "x").first()[0] == min(statistics.multimode(xs))
    groups = {k: [x for g, x in LEFT if g == k and x is not None] for k, _ in LEFT}
    assert {r.k: r.total for r in agg.null_aware_aggregate(left, ["k"], "x").collect()} == {k: sum(v) if v else None for k, v in groups.items()}
    assert {r.k: r["median"] for r in agg.median(left, "x", ["k"]).collect()} == {k: statistics.median(v) if v else None for k, v in groups.items()}


def test_group_of_nulls_has_a_null_median_and_mode(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 4)], "k string, v int")
    assert rows_of(agg.median(df, "v", ["k"])) == Counter([("a", None), ("b", 4.0)])
    assert rows_of(agg.mode(df, "v", ["k"])) == Counter([("a", None), ("b", 4)])


def test_truth_and_null_filters(left):
    truth = Counter("UNKNOWN" if None in r else str(r[0] == r[1]).upper() for r in LEFT)
    assert Counter(r.truth for r in relational.three_valued_logic(left, F.col("k") == F.col("x")).collect()) == truth
    assert relational.filter_columns(left, "k", "<", "x").count() == sum(None not in r and r[0] < r[1] for r in LEFT)
    assert relational.filter_null(left, "k").count() == sum(k is None for k, _ in LEFT)
    assert relational.filter_null(left, "k", negate=True).count() == sum(k is not None for k, _ in LEFT)


def test_set_operations_equal_counters(spark):
    a, b = table(5, 20, 3, 3), table(6, 20, 3, 4)
    x, y = (spark.createDataFrame(t, "p int, q int") for t in (a, b))
    assert rows_of(relational.union_distinct(x, y)) == Counter(set(a) | set(b))
    assert rows_of(relational.intersect(x, y)) == Counter(set(a) & set(b))
    assert rows_of(relational.except_distinct(x, y)) == Counter(set(a) - set(b))
    assert rows_of(relational.except_all(x, y)) == Counter(a) - Counter(b)
    assert relational.project_distinct(x, ["p"]).count() == len({p for p, _ in a})


def test_floor_division_is_exact(spark):
    cases = [(9007199254740993, 1), (7, 2), (-7, 2), (7, -2), (-7, -2), (6, -3), (5, 0), (None, 2)]
    got = spark.createDataFrame(cases, "a long, b long").select("a", "b", scalar.floor_div("a", "b").alias("q")).collect()
    assert all(r.q == (None if r.a is None or not r.b else r.a // r.b) for r in got)


def test_updates_beyond_64_bits_and_unknown_ones_fail(spark):
    kv = spark.createDataFrame([("a", "3")], "id string, a string")
    for ops in (["double"] * 64, ["halve"]):
        updates = spark.createDataFrame([("a", op, 1, i) for i, op in enumerate(ops)], "id string, op string, amount long, seq int")
        with pytest.raises(Exception, match="64 bits|unknown update"):
            changes.update_rows(kv, updates).collect()


def test_user_aggregate_sees_none_for_null(spark):
    df = spark.createDataFrame([("a", 2**60 + 1), ("a", None), ("b", None)], "k string, v long")
    add = lambda s, v: s if v is None else s + v
    got = udfs.reduce_udaf(df, ["k"], "v", lambda: 0, add, lambda a, b: a + b, lambda s: s, T.LongType(), "total")
    assert rows_of(got) == Counter([("a", 2**60 + 1), ("b", 0)])


def test_a_users_table_survives_a_store_table_of_its_name(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS counts_of_mine USING parquet AS SELECT 7 AS kept")
    create_table_as(spark, spark.range(3), "counts_of_mine")
    assert spark.table("counts_of_mine").first().kept == 7
    assert spark.table("quarry_store.counts_of_mine").count() == 3


def test_empty_input_aggregates(spark):
    empty = spark.createDataFrame([], "k string, v int")
    one = agg.global_aggregate(empty, [("count", "*", "n"), ("sum", "v", "s"), ("min", "v", "lo")]).first()
    assert (one.n, one.s, one.lo) == (0, None, None)
    assert agg.median(empty, "v").first()[0] is None


def test_median_even_count_and_mode_ties(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 7), ("b", 7), ("b", 9), ("b", 9)], "k string, v int")
    med = {r.k: r.median for r in agg.median(df, "v", ["k"]).collect()}
    assert med == {"a": 2.5, "b": 8.0}
    assert {r.k: r.mode for r in agg.mode(df, "v", ["k"]).collect()} == {"a": 1, "b": 7}


def test_rank_ties_skip(spark):
    counts = [24, 14, 13, 12, 9, 9, 8, 8]
    df = spark.createDataFrame([(f"k{i}", n) for i, n in enumerate(counts)], "k string, n long")
    ranks = [r["rank"] for r in agg.rank_by_count(None, "k", counts=df).orderBy(F.desc("n"), "k").collect()]
    assert ranks == [1, 2, 3, 4, 5, 5, 7, 7]


def test_rows_at_max_and_argmax(spark):
    df = spark.createDataFrame([("x", 1, 5), ("y", 1, 5), ("z", 2, 3)], "name string, g int, v int")
    assert {r.name for r in agg.rows_at_max(df, "v").collect()} == {"x", "y"}
    assert {r.name for r in agg.argmax_per_group(df, ["g"], "v").collect()} == {"x", "y", "z"}


def test_count_with_zeros_filters_before_the_outer_join(spark):
    parent = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "id string, grp int")
    child = spark.createDataFrame([("a",), ("a",), ("c",)], "id string")
    got = {r.id: r.n for r in agg.count_with_zeros(parent, child, "id", F.col("grp") == 1).collect()}
    assert got == {"a": 2, "b": 0}


def test_consecutive_day_pair_across_month_end(spark):
    rows = [("u1", dt.date(2015, 1, 31)), ("u1", dt.date(2015, 2, 1)), ("u2", dt.date(2015, 1, 1)), ("u2", dt.date(2015, 1, 3))]
    df = spark.createDataFrame(rows, "e string, d date")
    assert [r.e for r in agg.consecutive_day_pair(df, "e", "d").collect()] == ["u1"]


def test_either_key_join_counts_a_row_once(spark):
    flights = spark.createDataFrame([("f1", "A", "B"), ("f2", "A", "A")], "id string, source string, dest string")
    airports = spark.createDataFrame([("A",), ("B",)], "code string")
    got = joins.either_key_join(flights, ["source", "dest"], airports, "code")
    assert sorted((r.id, r.code) for r in got.collect()) == [("f1", "A"), ("f1", "B"), ("f2", "A")]


def test_trigger_style_count_maintenance(spark):
    names = spark.createDataFrame([(f"cust{i}", f"name{i}") for i in range(4)], "customerid string, customername string")
    summary = spark.createDataFrame([("cust0", "name0", 3), ("cust1", "name1", 2)], "customerid string, customername string, numflights long")
    steps = [("cust2", 1), ("cust1", -1), ("cust1", -1)]
    expected = [{"cust0": 3, "cust1": 2, "cust2": 1}, {"cust0": 3, "cust1": 1, "cust2": 1}, {"cust0": 3, "cust2": 1}]
    for (cid, d), exp in zip(steps, expected):
        delta = spark.createDataFrame([(cid, d)], "customerid string, delta int")
        summary = changes.maintain_counts(summary, delta, names)
        assert {r.customerid: r.numflights for r in summary.collect()} == exp


def test_change_feed_last_change_wins_and_duplicates_are_harmless(spark):
    t = dt.datetime
    current = spark.createDataFrame([("f", "c1", dt.date(2015, 1, 1))], "flightid string, customerid string, flightdate date")
    rows = [
        (1, "delete", "f", "c1", dt.date(2015, 1, 1), t(2015, 7, 1, 1)),
        (2, "insert", "f", "c1", dt.date(2015, 1, 1), t(2015, 7, 1, 2)),
        (3, "insert", "f", "c2", dt.date(2015, 1, 2), t(2015, 7, 1, 3)),
        (4, "delete", "f", "c2", dt.date(2015, 1, 2), t(2015, 7, 1, 4)),
        (5, "delete", "f", "c9", dt.date(2015, 1, 2), t(2015, 7, 1, 5)),
    ]
    schema = "change_id long, op string, flightid string, customerid string, flightdate date, changed_at timestamp"
    feed = spark.createDataFrame(rows + rows[:2], schema)
    got = {tuple(r) for r in changes.apply_change_feed(current, feed).collect()}
    assert got == {("f", "c1", dt.date(2015, 1, 1))}


def test_keyed_updates_compose_in_order(spark):
    table = spark.createDataFrame([("k", "10"), ("z", "5")], "id string, a string")
    ups = spark.createDataFrame([("k", 1, "add", 5), ("k", 2, "double", 0), ("k", 3, "subtract", 1)], "id string, seq int, op string, amount long")
    got = {r.id: (r.old_value, r.new_value) for r in changes.update_rows(table, ups).collect()}
    assert got == {"k": (10, 29), "z": (5, 5)}


def test_delete_with_references_set_null_and_cascade(spark):
    parent = spark.createDataFrame([("d1", 1), ("d2", 2)], "dept string, budget int")
    child = spark.createDataFrame([("i1", "d1"), ("i2", "d2"), ("i3", None)], "id string, dept string")
    kept, nulled = quality.delete_with_references(parent, child, "dept", "dept", F.col("budget") == 1, "set_null")
    assert kept.count() == 1
    assert {tuple(r) for r in nulled.collect()} == {("i1", None), ("i2", "d2"), ("i3", None)}
    _, cascaded = quality.delete_with_references(parent, child, "dept", "dept", F.col("budget") == 1, "cascade")
    assert {r.id for r in cascaded.collect()} == {"i2", "i3"}


def test_fd_check_on_fixture(spark):
    df = spark.createDataFrame([(1, 2, 3), (2, 2, 3)], "A int, B int, C int")
    assert quality.fd_violations(df, ["C"], ["A"]).count() == 1
    assert quality.fd_violations(df, ["A"], ["B"]).count() == 0
    assert quality.fd_violations(df, ["A"], ["B", "C"]).count() == 0


def test_change_log_fixture(spark):
    # A short transaction log made up for the test.
    records = [
        '[1, "START"]', '[1, "UPDATE", "accounts", "0", "A", "10", "20"]', '[2, "START"]',
        '[2, "UPDATE", "accounts", "1", "A", "10", "7"]', '[1, "COMMIT"]',
        '[3, "START"]', '[3, "UPDATE", "accounts", "2", "A", "10", "5"]', '[3, "CLR", "accounts", "2", "A", "10"]',
        '[3, "ABORT"]', '[2, "UPDATE", "accounts", "1", "A", "7", "3"]', '[-1, "CHECKPOINT", [2]]',
    ]
    log = changelog.parse_change_log(spark.createDataFrame(list(enumerate(records, 1)), "lsn long, record string"))
    snap = spark.createDataFrame([(str(i), "10") for i in range(3)], "id string, a string")
    status = {r.txn_id: r.status for r in changelog.transaction_status(log).collect()}
    assert status == {1: "committed", 2: "in_flight", 3: "aborted"}
    rec = {r.id: r.a for r in changelog.replay_change_log(snap, log).collect()}
    assert rec == {"0": "20", "1": "10", "2": "10"}
    comp = [(r.seq, r.kind, r.row_id, r.restored) for r in changelog.compensation_records(log).orderBy("seq").collect()]
    assert comp == [(1, "CLR", "1", "7"), (2, "CLR", "1", "10"), (3, "ABORT", None, None), (4, "CHECKPOINT", None, None)]
    cp = log.where("kind = 'CHECKPOINT'").first()
    assert cp.active_txns == [2]


def test_text_operators(spark):
    docs = spark.createDataFrame([(1, "a b  c\nx y"), (2, None), (3, "solo")], "doc_id long, text string")
    bigrams = {(r.first, r.second): r.n for r in text.bigram_counts(docs).collect()}
    assert bigrams == {("a", "b"): 1, ("b", ""): 1, ("", "c\nx"): 1, ("c\nx", "y"): 1}
    lines = text.long_lines(docs, more_than=1).collect()
    assert [(r.doc_id, r.line_no, r.first_word, r.n_words) for r in lines] == [(1, 1, "a", 3), (1, 2, "x", 2)]
    logs = spark.createDataFrame(
        [("h1", "d1", "/a", 1), ("h1", "d2", "/b", 2), ("h1", "d1", "/c", 0), ("h2", "d1", "/x", 3)],
        "host string, day string, path string, line_id long",
    )
    pairs = text.cogroup_days(logs, "host", "day", "path", "line_id", "d1", "d2").collect()
    assert [(r.host, r.values_day1, r.values_day2) for r in pairs] == [("h1", ["/c", "/a"], ["/b"])]
    assert [r.host for r in text.present_on_all(logs, "host", "day", ["d1", "d2", "d1"]).collect()] == ["h1"]
    assert text.present_on_all(logs, "host", "day", ["d1"], exact=True).collect()[0].host == "h2"


def test_user_function_paths(spark):
    df = spark.createDataFrame([("k1", 1.0), ("k1", 2.0), ("k2", 5.0), ("k1", 3.0)], "k string, v double")
    out = udfs.map_udf(df, lambda s: s * 2, T.DoubleType(), ["v"], "twice")
    assert sorted(r.twice for r in out.collect()) == [2.0, 4.0, 6.0, 10.0]
    flat = udfs.flat_map_udtf(df, lambda r: [{"k": r["k"], "i": i} for i in range(int(r["v"]))], "k string, i long")
    assert flat.count() == 11
    mean = udfs.reduce_udaf(
        df.repartition(3), ["k"], "v", lambda: (0.0, 0), lambda s, v: (s[0] + v, s[1] + 1),
        lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda s: s[0] / s[1], T.DoubleType(), "mean",
    )
    assert {r.k: r.mean for r in mean.collect()} == {"k1": 2.0, "k2": 5.0}


def test_scalar_projections(spark):
    df = spark.createDataFrame([("Hello  World", "09:00:00", "11:30:00", 7, 2, ["b", "a", "c"], '{"x": 1}')],
                               "s string, t0 string, t1 string, a int, b int, arr array<string>, j string")
    row = projections.string_functions(df, "s").first()
    assert (row.s_length, row.s_lower, row.s_words_joined) == (12, "hello  world", "Hello World")
    assert projections.tokenize(df, "s", "space").first().tokens == ["Hello", "", "World"]
    tr = projections.time_arithmetic(df, "t0", "t1").first()
    assert (tr.duration_hours, tr.duration_minutes) == (2, 30)
    m = projections.math_functions(df, "a", "b").first()
    assert (m.floor_quotient, m.abs, m.round_trip) == (3, 7, 7)
    ar = projections.array_functions(df, "arr").first()
    assert (ar.n, ar.minimum, ar.sorted) == (3, "a", ["a", "b", "c"])
    js = projections.json_fields(df, "j", "x int, y int", ["x", "y"]).first()
    assert (js.x, js.has_x, js.has_y) == (1, True, False)
    d = spark.createDataFrame([("2015-02-30",), ("2015-02-28",), ("02/28/2015",)], "d string")
    assert [r.d_date for r in projections.parse_dates(d, "d").collect()] == [None, dt.date(2015, 2, 28), None]


def test_coursework_reports(spark):
    # A small course catalogue made up for the test.
    courses = spark.createDataFrame([(1, "DB", 10), (2, "OS", 11)], "id long, title string, instructor_id long")
    assignments = spark.createDataFrame(
        [(100, 1, 1, dt.datetime(2020, 1, 10)), (101, 1, 2, dt.datetime(2020, 3, 1)), (200, 2, 1, dt.datetime(2020, 2, 1))],
        "id long, course_id long, assignment_no int, due_date timestamp",
    )
    enrollment = spark.createDataFrame([(7, 1), (8, 1), (7, 2)], "student_id long, course_id long")
    answers = spark.createDataFrame([(100, 7, 2, "False"), (100, 7, 1, "true")], "assignment_id long, student_id long, question_no int, answer string")
    sheet = coursework.assemble_submissions(answers).first()
    assert (sheet.answers, sheet.score) == ("true False", -1)
    subs = spark.createDataFrame([(1, 100, 7, "true false", -1), (2, 200, 7, "true", 1)], "id long, assignment_id long, student_id long, answers string, score int")
    questions = spark.createDataFrame([(100, 1, True), (100, 2, False)], "assignment_id long, question_no int, trueorfalse boolean")
    assert coursework.score_submissions(subs, questions).where("submission_id = 1").first().score == 2
    pend = {r.course_id: r.pending for r in coursework.pending_grading(courses, assignments, subs).collect()}
    assert pend == {1: 1, 2: 0}
    as_of = F.lit(dt.datetime(2020, 2, 1))
    status = {r.assignment_id: r.status for r in coursework.deadline_status(assignments, as_of).collect()}
    assert status == {100: "past_due", 101: "active", 200: "active"}
    roster = {(r.student_id, r.assignment_id): r.state for r in coursework.submission_roster(enrollment, assignments, subs, as_of).collect()}
    assert roster == {(7, 100): "ungraded", (7, 101): "missing", (8, 100): "missing", (8, 101): "missing", (7, 200): "scored"}


def test_top_k_and_sort(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", None)], "k string, n int")
    top = relational.top_k(df, [F.desc_nulls_last("n"), "k"], 2, "position").collect()
    assert [(r.k, r.position) for r in top] == [("a", 1), ("b", 2)]
    assert [r.k for r in relational.sort(df, [F.asc_nulls_last("n"), "k"]).collect()] == ["c", "a", "b", "d"]


def test_read_edges_and_with_cte(spark):
    from quarry.sources.text import read_edges

    # Made-up rating lines, including a double space and a one-field line.
    lines = spark.createDataFrame([("u1 p1 5",), ("u1 p1 4",), ("u2  p3 1",), ("u3",), ("u4 p2",)], "line string")
    assert sorted(map(tuple, read_edges(lines).collect())) == [("u1", "p1"), ("u4", "p2")]
    e = read_edges(lines)
    out = relational.with_cte(
        spark, {"edges": e, "deg": "SELECT src, count(*) AS n FROM edges GROUP BY src"},
        "SELECT d.src, d.n FROM deg d JOIN edges e ON e.src = d.src WHERE d.n = 1",
    )
    assert sorted(map(tuple, out.collect())) == [("u1", 1), ("u4", 1)]


def test_apply_transfers_conserves_the_total(spark):
    balances = spark.createDataFrame([("a", "10"), ("b", "5"), ("c", "0")], "id string, a string")
    transfers = spark.createDataFrame(
        [("a", "b", 3, "committed"), ("b", "c", 4, "aborted"), ("b", "z", 2, "committed"), ("c", "a", 1, "in_flight")],
        "source string, dest string, amount long, status string",
    )
    out = {r.id: (r.old_balance, r.new_balance) for r in changes.apply_transfers(balances, transfers).collect()}
    assert out == {"a": (10, 7), "b": (5, 6), "c": (0, 0), "z": (0, 2)}
    assert sum(v[0] for v in out.values()) == sum(v[1] for v in out.values())


def test_formats_with_a_time_give_timestamps(spark):
    d = spark.createDataFrame([("2015-02-28 13:45:10",), ("2015-02-30 13:45:10",), ("2015-02-28",), (None,)], "d string")
    got = projections.parse_dates(d, "d", "yyyy-MM-dd HH:mm:ss")
    assert dict(got.dtypes)["d_date"] == "timestamp"
    assert [r.t for r in got.selectExpr("string(d_date) AS t").collect()] == ["2015-02-28 13:45:10", None, None, None]
    assert dict(projections.parse_dates(d, "d", "'Heard' dd/MM/yyyy").dtypes)["d_date"] == "date"


def tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id().alias("part")).distinct().count()


def groups_before_dealing_out(df) -> bool:
    """Whether rows are grouped where they are read, before the first shuffle."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return "Aggregate" in plan.getvalue().rpartition("Exchange")[2]


def test_fd_check_deals_rows_out_before_grouping(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, None), (None, "x"), (None, "y"), (2, "x"), (2, "x")], "A int, B string")
    found = quality.fd_violations(df, ["A"], ["B"])
    assert {tuple(r) for r in found.collect()} == {(1, 2, 3), (None, 2, 2)}
    assert not groups_before_dealing_out(found)


def test_travel_summary_spreads_customers_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(agg, "ROWS_PER_TASK", 20, raising=False)
    # Flights, cities and customers made up for the test; the last flight joins airports that are not listed.
    airports = spark.createDataFrame([("A", "Ayton  "), ("B", "Beeford"), ("C", "Ayton")], "airportid string, city string")
    flights = spark.createDataFrame([("F1", "A", "B", "X"), ("F2", "A", "C", "Y"), ("F4", "Q", "Q", "Y")], "flightid string, source string, dest string, airlineid string")
    day = lambda d: dt.date(2015, 1, d)
    taken = [("F1", day(1)), ("F1", day(1)), ("F2", day(3)), ("F4", day(2)), ("F1", day(4)), ("F9", day(9))]
    flewon = spark.createDataFrame([(f, f"c{i}", d) for i in range(100) for f, d in taken] + [("F4", "d", day(5)), ("F1", "gone", day(5))], "flightid string, customerid string, flightdate date")
    customers = spark.createDataFrame([(f"c{i}",) for i in range(100)] + [("c1",), ("d",), ("idle",)], "customerid string")
    summary = travel.customer_travel_summary(customers, flewon, flights, airports)
    expected = {(f"c{i}", 4, 2, 2, day(1), day(4), "X") for i in range(100)} | {("d", 1, 1, 0, day(5), day(5), "Y")}
    assert sorted(tuple(r) for r in summary.collect()) == sorted(expected)
    assert tasks_with_rows(summary) > 10
    assert not groups_before_dealing_out(travel.trips(flewon))
