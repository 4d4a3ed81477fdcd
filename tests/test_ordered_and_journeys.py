"""Running values over split groups, journeys, extended matchings and appended tables.

All rows here are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from quarry.operators import changelog, graph, itineraries, ordered
from quarry.plans import flights, weblogs
from quarry.sources.store import TableStore
from quarry.sources.tables import Tables


def _best_journeys(legs, layover):
    """Every journey found by following flights in order of landing, best start first."""
    best, starts = {}, {}
    for source, dest, leaves, lands in sorted(legs, key=lambda leg: leg[2]):
        found = {source: (leaves, -1)}
        for (origin, airport), options in starts.items():
            ready = [worth for landed, worth in options if landed + layover <= leaves]
            if airport == source and origin != dest and ready:
                departed, minus = max(ready)
                found[origin] = max(found.get(origin, (-1, 0)), (departed, minus - 1))
        for origin, worth in found.items():
            if origin != dest:
                starts.setdefault((origin, dest), []).append((lands, worth))
                option = (lands - worth[0], -worth[1])
                best[origin, dest] = min(best.get((origin, dest), option), option)
    return best


def _minutes(text):
    return int(text[:2]) * 60 + int(text[3:5])


def test_fastest_itineraries_equal_a_search_in_order_of_departure(spark, sf001):
    legs = [
        (f.source, f.dest, _minutes(f.local_departing_time), _minutes(f.local_arrival_time))
        for f in Tables(spark, sf001).flights.collect()
    ]
    got = {(r.origin, r.destination): (r.minutes, r.n_flights) for r in flights.fastest_itineraries(spark, sf001).collect()}
    assert got == _best_journeys(legs, 45)


def test_itineraries_keep_layovers_and_prefer_fewer_flights(spark):
    rows = [
        ("A", "B", "08:00:00", "09:00:00"), ("B", "C", "09:45:00", "11:00:00"), ("B", "D", "09:44:00", "10:00:00"),
        ("A", "C", "08:00:00", "11:00:00"), ("C", "E", "23:00:00", "01:00:00"), ("A", "B", "08:00:00", "09:00:00"),
    ]
    df = spark.createDataFrame(rows, "source string, dest string, local_departing_time string, local_arrival_time string")
    got = {tuple(r) for r in itineraries.fastest_itineraries(df).collect()}
    assert got == {("A", "B", 60, 1), ("B", "C", 75, 1), ("B", "D", 16, 1), ("A", "C", 180, 1)}
    assert itineraries.fastest_itineraries(df.limit(0)).collect() == []


def test_running_max_is_the_same_for_every_span_width(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), i - 40, rng.choice([None, *range(30)])) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, at long, v int")
    for inclusive in (False, True):
        want = {}
        for k, at, _ in rows:
            seen = [v for k2, at2, v in rows if k2 == k and v is not None and (at2 < at or inclusive and at2 == at)]
            want[k, at] = max(seen, default=None)
        for width in (1, 7, 1000):
            out = ordered.running_max(df, "top", F.col("v"), ["at"], ["k"], width, inclusive)
            assert {(r.k, r.at): r.top for r in out.collect()} == want


def test_conflicting_writes_equal_a_walk_through_the_log(spark):
    rng = random.Random(5)
    log, closed = [], set()
    for lsn in range(300):
        txn = rng.randrange(lsn // 20, lsn // 20 + 6)
        kind = rng.choice(["UPDATE"] * 5 + ["COMMIT", "ABORT"])
        if txn not in closed:
            log.append((lsn, txn, kind, "r", rng.choice(["x", "y", None]) if kind == "UPDATE" else None, "a"))
            closed |= {txn} if kind != "UPDATE" else set()
    want, writers = set(), {}
    for lsn, txn, kind, _, row, _ in log:
        if kind == "UPDATE":
            if writers.setdefault(row, set()) - {txn}:
                want.add(lsn)
            writers[row].add(txn)
        else:
            for open_writers in writers.values():
                open_writers.discard(txn)
    df = spark.createDataFrame(log, "lsn long, txn_id long, kind string, relation string, row_id string, attribute string")
    assert want and {r.lsn for r in changelog.conflicting_writes(df).collect()} == want


def test_empty_log_needs_no_recovery(spark):
    log = changelog.parse_change_log(spark.createDataFrame([], "lsn long, record string"))
    row = changelog.restart_check(log, changelog.conflicting_writes(log)).first()
    assert tuple(row) == (0, False, 0, 0)
    assert changelog.long_open(log, 3).collect() == []


def test_extended_matching_keeps_stored_pairs_and_leaves_no_free_edge(spark, sf001):
    got = weblogs.extend_matching(spark, sf001).collect()
    stored = {(r.user_id, r.product_id) for r in TableStore(spark).read_latest("matching").collect()}
    assert stored == {(r.user_id, r.product_id) for r in got if r.round == 0}
    users, products = {r.user_id for r in got}, {r.product_id for r in got}
    assert len(users) == len(products) == len(got)
    assert max(r.round for r in got) > 0
    edges = weblogs.parsers.timed_rating_edges(Tables(spark, sf001).ratings, weblogs.STORED_BEFORE).collect()
    assert all(e.user_id in users or e.product_id in products for e in edges)


def test_matching_starts_from_given_pairs(spark):
    edges = spark.createDataFrame([("u1", "p1"), ("u1", "p2"), ("u2", "p1"), ("u3", "p2"), ("u3", "p3")], "user_id string, product_id string")
    start = spark.createDataFrame([("u1", "p2")], "user_id string, product_id string")
    assert {tuple(r) for r in graph.greedy_matching(edges, start=start).collect()} == {("u1", "p2", 0), ("u2", "p1", 1), ("u3", "p3", 1)}


def test_append_writes_added_rows_only_and_once(spark, tmp_path):
    path = str(tmp_path / "stored.parquet")
    spark.range(5).write.parquet(path)
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        store.append(path, spark.range(5, 7), "grown")
        assert sorted(r.id for r in spark.table("quarry_store.grown").collect()) == list(range(7))
    assert store.read_latest("grown_added").count() == 2
