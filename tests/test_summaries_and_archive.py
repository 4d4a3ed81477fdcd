"""Bounded summaries, sequential table functions and the message archive against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from quarry.operators.udfs import change_points, frequent_values
from quarry.plans import feeds, weblogs
from quarry.sources.tables import Tables
from quarry.sources.text import parse_access_log
from tests.oracle import duckdb_connection
from tests.test_intervals_and_grid import opened_files


def check_bounds(rows, exact, share, allowed):
    """``rows`` of (key, value, total, n, max_error) against exact counts of each key."""
    for key, counts in exact.items():
        total, got = sum(counts.values()), {v: (n, e) for k, v, t, n, e in rows if k == key and t == sum(counts.values())}
        assert {v for v, n in counts.items() if n >= share * total} <= set(got)
        for v, (n, error) in got.items():
            assert counts[v] <= n <= counts[v] + error and error <= allowed * total and counts[v] >= (share - allowed) * total
    assert len(rows) == len({r[:2] for r in rows})


def test_frequent_values_keep_their_bounds_over_many_partitions(spark):
    rng = random.Random(6)
    rows = [(rng.choice("aab"), str(rng.choice([rng.randint(0, 5), rng.randint(0, 40), rng.randint(0, 10**6)]))) for _ in range(20_000)] + [("a", None)] * 50
    exact = defaultdict(Counter)
    for k, v in rows:
        exact[k].update([v] if v else [])
    got = frequent_values(spark.createDataFrame(rows, "k string, v string").repartition(70), ["k"], "v", share=0.05, allowed=0.02).collect()
    check_bounds([tuple(r) for r in got], exact, 0.05, 0.02)
    assert any(r.max_error for r in got)


def test_popular_paths_agree_with_exact_counts(spark, sf001):
    exact = defaultdict(Counter)
    for day, path, n in duckdb_connection(sf001).execute(weblogs.EXACT_PATHS_PER_DAY_SQL).fetchall():
        exact[day][path] = n
    got = weblogs.popular_paths_per_day(spark, sf001)
    assert got.columns == ["local_date", "path", "day_requests", "n_requests", "max_error"]
    check_bounds([tuple(r) for r in got.collect()], exact, 0.01, 0.001)


def plain_change_points(ratings):
    products = defaultdict(list)
    for product, user, stars, seconds in ratings:
        products[product].append((seconds, user, stars))
    found = set()
    for product, rows in products.items():
        segment, seen, up, down = 1, [], Fraction(0), Fraction(0)
        for seconds, _, stars in sorted(rows):
            seen.append(stars)
            if len(seen) <= 30:
                continue
            base = Fraction(sum(seen[:30]), 30)
            up, down = max(0, up + stars - base - Fraction(1, 2)), max(0, down + base - stars - Fraction(1, 2))
            if up > 10 or down > 10:
                found.add((product, segment, seconds, "up" if up > 10 else "down", len(seen), float(base)))
                segment, seen, up, down = segment + 1, [], Fraction(0), Fraction(0)
    return found


def test_change_points_equal_a_plain_loop(spark, sf001):
    rng = random.Random(7)
    ratings = [(f"product{p}", f"user{rng.randint(1, 99)}", min(5, max(1, rng.randint(1, 3) + 2 * (at // 70 % 2))), at // 2) for p in (1, 2) for at in range(400)]
    ratings += [("product3", f"user{i}", 1 if i < 30 else 5, 7) for i in range(33)] + [("product4", "user1", 5, 1)]
    shown = lambda df: [(r[0], r[1], int(r[2].replace(tzinfo=dt.timezone.utc).timestamp()), *r[3:]) for r in df.withColumn("changed_at", F.to_timestamp_ntz(F.date_format("changed_at", "yyyy-MM-dd HH:mm:ss"))).collect()]
    got = shown(change_points(spark.createDataFrame(ratings, "product_id string, user_id string, stars int, seconds long")))
    assert len(got) == len(set(got)) > 5 and set(got) == plain_change_points(ratings)
    lines = {r.line for r in Tables(spark, sf001).ratings.collect()}
    fields = [line.split(" ") for line in lines if line.count(" ") == 3]
    whole = [f for f in fields if f[0][:4] == "user" and f[0][4:].isdigit() and f[1][:7] == "product" and f[1][7:].isdigit() and f[2] in "12345" and f[2] and f[3].isdigit()]
    assert set(shown(weblogs.rating_change_points(spark, sf001))) == plain_change_points([(f[1], f[0], int(f[2]), int(f[3])) for f in whole])


def test_archive_keeps_bodies_and_opens_one_day(spark, tmp_path):
    # Made-up bodies: cut short, with line breaks, quotes, blanks and escapes.
    bodies = ['{"a": 1', ' {"a":\r\n "é\\u00e9"} ', "", '"\\', "{} \x01\t", "日本"]
    at = lambda i: dt.datetime(2015, 6, 1 + i % 3, 23, 59, 59, 999_999, tzinfo=dt.timezone.utc)
    messages = spark.createDataFrame([(i, at(i), b) for i, b in enumerate(bodies)], "msg_id long, received_at timestamp, body string")
    path = str(tmp_path / "archive")
    feeds.archive_messages(messages, path)
    read = feeds.read_archive(spark, path)
    assert sorted(read.select("msg_id", "received_at", "body").collect()) == sorted(messages.collect())
    rows, files = opened_files(read.where(F.col("received_date") == dt.date(2015, 6, 2)))
    assert {r.msg_id for r in rows} == {1, 4} and files == 1
    (tmp_path / "archive" / "received_date=2015-06-02" / "more.json").write_text('{"msg_id": 9, "bo\n')
    damaged = feeds.read_archive(spark, path).where("damaged is not null").collect()
    assert [r.damaged for r in damaged] == ['{"msg_id": 9, "bo']


def test_a_line_with_an_unreal_date_parses_without_times(spark):
    lines = [f'h - - [{day}/2016:10:00:00 +0000] "GET /a HTTP/1.0" 200 5' for day in ("31/Feb", "28/Feb", "31/Fob")] + [None]
    got = parse_access_log(spark.createDataFrame(list(enumerate(lines)), "line_id int, line string")).orderBy("line_id").collect()
    assert [r.bad for r in got] == [False, False, True, True]
    assert [(r.host, r.ts is None, r.local_date is None) for r in got] == [("h", True, True), ("h", False, False), (None, True, True), (None, True, True)]
