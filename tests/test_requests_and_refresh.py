"""Requested transactions against a plain loop, and the refresh of the flight database by its parts."""

import random

from pyspark.sql import functions as F

from quarry.operators import changelog, quality, requests
from quarry.plans import feeds, transactions
from quarry.sources.store import TableStore
from quarry.sources.tables import Tables

REQUEST = "request_id long, action string, id string, to_id string, amount int, aborts boolean"


def one_after_another(values, rows):
    """Every value set by the requests, by a loop in their order."""
    values, out = dict(values), []
    for number, action, key, to, amount, aborts in sorted(rows, key=lambda r: r[0]):
        moves = action in ("move", "move_fifth")
        if aborts or key not in values or (moves and (to not in values or to == key)):
            continue
        if action in ("add", "subtract", "move") and amount is None:
            continue
        if moves:
            amount = values[key] // 5 + 1 if action == "move_fifth" else amount
            steps = [(key, values[key] - amount), (to, values[to] + amount)]
        else:
            steps = [(key, {"add": lambda v: v + amount, "subtract": lambda v: v - amount, "double": lambda v: 2 * v}[action](values[key]))]
        for k, new in steps:
            out.append((number, k, values[k], new))
            values[k] = new
    return sorted(out), values


def test_requests_run_as_if_one_after_another(spark):
    rng = random.Random(4)
    values = {str(i): rng.randint(-50, 50) for i in range(12)}
    ids = [*values, "0", "0", "0", "missing", None]
    rows = [
        (n, rng.choice(["add", "add", "subtract", "double", "move", "move_fifth", "move_fifth"]) if n % 40 else "double",
         rng.choice(ids), rng.choice(ids), rng.choice([1, 7, 10, None]), rng.choice([False] * 9 + [True, None]))
        for n in range(300)
    ]
    rows = [r if r[1] != "double" or n % 4 == 0 else (r[0], "add", *r[2:]) for n, r in enumerate(rows)]
    table = spark.createDataFrame(list(values.items()), "id string, value long")
    asked = spark.createDataFrame(rows, REQUEST)
    expected, after = one_after_another(values, rows)
    changed = requests.run_requests(table, asked, span=37)
    assert sorted(map(tuple, changed.collect())) == expected
    assert dict(map(tuple, requests.values_after(table, changed).collect())) == after
    assert requests.run_requests(table, asked.limit(0)).count() == 0


def test_waiting_requests_write_values_and_a_readable_log(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        t = Tables(spark, f"{data_dir}/{folder}")
        got = sorted(map(tuple, transactions.run_transactions(spark, t.root).collect()))
        rows = [(r.request_id, r.action, r.id, r.to_id, r.amount, r.aborts) for r in t.txn_requests.collect()]
        expected, after = one_after_another({r.id: int(r.a) for r in t.kv_rows.collect()}, rows)
        assert got == expected
        store = TableStore(spark)
        assert {r.id: int(r.a) for r in store.read_latest("kv_rows_after_requests").collect()} == after
        log = changelog.parse_change_log(store.read_latest("request_log"))
        updates = log.where("kind = 'UPDATE'").select("txn_id", "row_id", F.col("old_value").cast("long"), F.col("new_value").cast("long"))
        assert sorted(map(tuple, updates.collect())) == expected
        ended = dict(map(tuple, log.where("kind in ('COMMIT', 'ABORT')").select("txn_id", "kind").collect()))
        changed = {r[0] for r in expected}
        assert ended == {r[0]: "COMMIT" if r[0] in changed else "ABORT" for r in rows}


def test_refresh_reports_trips_after_both_feeds(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        t = Tables(spark, f"{data_dir}/{folder}")
        got = {r.customerid: r for r in feeds.refresh_flight_database(spark, t.root).collect()}
        names = {r.customerid: r.name for r in t.customers.collect()}
        added = {r.customerid: r.name for r in feeds.ingest_new_customers(spark, t.root).collect()}
        trips = {(r.flightid, r.customerid, r.flightdate) for r in t.flewon.collect()}
        trips |= {(r.flightid, r.customerid, r.flightdate) for r in feeds.ingest_flight_manifests(spark, t.root).collect()}
        for c in sorted(set(t.flewon_changes.collect()), key=lambda c: (c.changed_at, c.change_id)):
            (trips.add if c.op == "insert" else trips.discard)((c.flightid, c.customerid, c.flightdate))
        assert set(got) == set(names) | set(added) and not set(names) & set(added)
        flown = {}
        for _, customer, date in trips:
            flown.setdefault(customer, []).append(date)
        for key, row in got.items():
            name = names.get(key, added.get(key))
            assert row.customername == (name and name.rstrip(" ")) and row.is_new == (key not in names)
            assert (row.n_trips, row.last_flight) == (len(flown.get(key, [])), max(flown.get(key, []), default=None))


def test_profile_counts_nulls_empty_strings_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1), ("a", None), ("", 2), (None, None)], "name string, `odd.number` int")
    got = {r[0]: tuple(r[1:]) for r in quality.profile_columns(rows).collect()}
    assert got == {"name": (4, 1, 2, 2), "odd.number": (4, 2, 2, 1)}
    assert {tuple(r[1:]) for r in quality.profile_columns(rows.limit(0)).collect()} == {(0, 0, 0, 0)}
