"""Jobs without a SQL statement, checked against plain-Python versions on the same tables."""

import itertools
import json
import os

import duckdb
import pandas as pd
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import changelog, graph, quality
from quarry.plans import schema, transactions, weblogs
from quarry.sources.tables import Tables


def _pdf(root, table):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(root, table)}.parquet')").df()


def _sequential_ingest(messages: pd.DataFrame, customers: pd.DataFrame, airlines: pd.DataFrame, flewon: pd.DataFrame):
    """Replays the feed one message at a time, as the rules are written."""
    import datetime as dt
    import re

    def iso(s):
        if not isinstance(s, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None

    known = set(customers.customerid)
    names = {}
    for code, name in zip(airlines.airlineid, airlines.name):
        names.setdefault(name.rstrip(" "), code)
    trips = set(zip(flewon.flightid, flewon.customerid, pd.to_datetime(flewon.flightdate).dt.date))
    outcomes, added_c, added_t = {}, {}, {}
    for mid, body in sorted(zip(messages.msg_id, messages.body)):
        try:
            obj = json.loads(body)
        except ValueError:
            obj = None
        if isinstance(obj, dict) and "newcustomer" in obj:
            nc = obj["newcustomer"] or {}
            cid = nc.get("customerid")
            if cid in known:
                outcomes[mid] = ("rejected", "duplicate_id")
            elif nc.get("frequentflieron") not in names:
                outcomes[mid] = ("rejected", "unknown_airline")
            else:
                outcomes[mid] = ("accepted", None)
                known.add(cid)
                added_c[cid] = (cid, nc.get("name"), iso(nc.get("birthdate")), names[nc["frequentflieron"]], mid)
        elif isinstance(obj, dict) and "flightinfo" in obj and iso((obj["flightinfo"] or {}).get("flightdate")):
            fi = obj["flightinfo"]
            day = iso(fi["flightdate"])
            outcomes[mid] = ("accepted", None)
            for p in fi.get("customers") or []:
                cid = p.get("customer_id")
                if cid not in known:
                    known.add(cid)
                    added_c[cid] = (cid, p.get("name"), iso(p.get("birthdate")), p.get("frequentflieron"), mid)
                key = (fi.get("flightid"), cid, day)
                if key not in trips:
                    trips.add(key)
                    added_t[key] = key + (mid,)
        else:
            outcomes[mid] = ("invalid", None)
    return outcomes, added_c, added_t


def _brute_fds(pdf: pd.DataFrame, cols, max_lhs):
    def holds(x, a):
        if not x:
            return pdf[a].nunique(dropna=False) <= 1
        g = pdf.groupby(list(x), dropna=False)[a].nunique(dropna=False)
        return bool((g <= 1).all())

    out = set()
    for a in cols:
        if holds((), a):
            continue
        for k in range(1, max_lhs + 1):
            for x in itertools.combinations(sorted(c for c in cols if c != a), k):
                if holds(x, a) and not any(holds(s, a) for j in range(1, k) for s in itertools.combinations(x, j)):
                    out.add((x, a))
    return out


def test_discovered_fds_and_keys_equal_brute_force(spark, sf001):
    view = schema.route_view(spark, sf001)
    pdf = view.toPandas()
    cols = schema.ROUTE_COLUMNS
    got = {(tuple(r.lhs), r.rhs) for r in schema.discover_fds(spark, sf001).collect()}
    assert got == _brute_fds(pdf, cols, 2)
    keys = {tuple(r.cols): r.minimal for r in schema.discover_keys(spark, sf001).collect()}
    expect = {}
    for k in range(1, 4):
        for s in itertools.combinations(sorted(cols), k):
            if not pdf.duplicated(list(s), keep=False).any():
                expect[s] = True
    for s in expect:
        expect[s] = not any(set(u) < set(s) for u in expect)
    assert keys == expect
    bcnf = {(tuple(r.lhs), r.rhs): r.redundant_rows for r in schema.bcnf_violations(spark, sf001).collect()}
    for (x, a), n in bcnf.items():
        distinct_x = len(pdf.drop_duplicates(list(x)))
        assert n == len(pdf) - distinct_x > 0


def test_fixture_dependencies_and_normalization(spark):
    # Rows made up for the test, satisfying exactly A -> B, BC -> D, D -> A (candidate keys AC, BC, CD).
    rows = [(1, 10, 100, 5), (1, 10, 101, 5), (2, 20, 100, 6), (3, 10, 102, 7), (2, 20, 103, 6)]
    df = spark.createDataFrame(rows, "A int, B int, C int, D int")
    keys = {tuple(r.cols) for r in quality.discover_keys(df, ["A", "B", "C", "D"]).collect() if r.minimal}
    assert keys == {("A", "C"), ("B", "C"), ("C", "D")}
    parts = quality.normalize_table(df, ["A", "B", "C", "D"]).collect()
    assert all(p.lossless for p in parts)
    assert len(parts) >= 2


# Lock snapshots made up for the test: waits-for scenarios with known deadlocks.
def plain_cycles(edges):
    """Groups of nodes that reach each other, by transitive closure."""
    reach = {n: {b for a, b in edges if a == n} for n in {n for e in edges for n in e}}
    for _ in reach:
        for n in reach:
            reach[n] = reach[n].union(*(reach[m] for m in reach[n]))
    return {frozenset(m for m in reach[n] if n in reach[m]) for n in reach if n in reach[n]}


def plain_victims(edges):
    """The highest transaction of every cycle group, round by round."""
    victims, number = {}, 0
    while groups := plain_cycles(edges):
        number += 1
        victims |= {max(g): number for g in groups}
        edges = [e for e in edges if not victims.keys() & set(e)]
    return victims


def random_waits(seed, nodes=9, count=16):
    rnd = random.Random(seed)
    return sorted({tuple(rnd.sample(range(1, nodes + 1), 2)) for _ in range(count)})


def _locks_from_edges(spark, edges):
    rows = set()
    for w, h in edges:
        obj = f"accounts:{h}"
        rows.add((obj, h, "X", True))
        rows.add((obj, w, "X", False))
    return spark.createDataFrame(sorted(rows), "object_id string, txn_id bigint, mode string, granted boolean")


@pytest.mark.parametrize("seed,count", [(1, 16), (2, 12), (3, 6)])
def test_victims_equal_a_plain_search(spark, seed, count):
    edges = random_waits(seed, count=count)
    locks = _locks_from_edges(spark, edges)
    assert {tuple(r) for r in graph.waits_for_edges(locks).collect()} == set(edges)
    assert {r.txn_id: r.round for r in graph.deadlock_victims(locks).collect()} == plain_victims(edges)


def test_self_loop_is_a_cycle(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "c"), ("c", "b"), ("b", "b")], "src string, dst string")
    assert {tuple(r) for r in graph.find_cycles(df).collect()} == {("a", "a"), ("b", "b"), ("c", "b")}


def test_self_wait_is_not_a_deadlock(spark):
    # Made-up snapshot: txn 1 holds S and waits for X on the same row; txn 2 waits behind it.
    rows = [("accounts:1", 1, "S", True), ("accounts:1", 1, "X", False), ("accounts:1", 2, "X", False)]
    locks = spark.createDataFrame(rows, "object_id string, txn_id bigint, mode string, granted boolean")
    assert graph.deadlock_cycles(locks).count() == 0


def test_matching_is_valid_maximal_and_resumes(spark, sf001, tmp_path):
    from quarry.sources import text as parsers

    edges = parsers.rating_edges(Tables(spark, sf001).ratings)
    full = graph.greedy_matching(edges).collect()
    users = [r.user_id for r in full]
    prods = [r.product_id for r in full]
    assert len(users) == len(set(users)) and len(prods) == len(set(prods))
    e = edges.toPandas()
    free = e[~e.user_id.isin(users) & ~e.product_id.isin(prods)]
    assert free.empty
    first = {r.user_id: (r.product_id, r.round) for r in weblogs.matching_round(spark, sf001).withColumn("round", F.lit(1)).collect()}
    assert {u: v for u, v in ((r.user_id, (r.product_id, r.round)) for r in full) if v[1] == 1} == first
    state = str(tmp_path / "matching")
    partial = graph.greedy_matching(edges, state_path=state, max_rounds=2).collect()
    assert max(r.round for r in partial) == 2
    resumed = graph.greedy_matching(edges, state_path=state).collect()
    assert sorted(map(tuple, resumed)) == sorted(map(tuple, full))


def test_recovery_is_idempotent_with_closing_records(spark, sf001):
    t = Tables(spark, sf001)
    log = changelog.parse_change_log(t.txn_log)
    recovered = changelog.replay_change_log(t.kv_rows, log, relation="accounts")
    comp = changelog.compensation_records(log, "accounts")
    next_lsn = t.txn_log.agg(F.max("lsn") + 1).first()[0]
    closing = changelog.compensation_as_log_records(comp, next_lsn)
    log2 = changelog.parse_change_log(t.txn_log.select("lsn", "record").unionByName(closing))
    again = changelog.replay_change_log(recovered, log2, relation="accounts")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, recovered.collect()))
    assert changelog.in_flight(log2).count() == 0
    assert changelog.check_single_inflight_writer(log).count() == 0


def test_cluster_files_hold_disjoint_ranges(spark, sf001):
    df = schema.cluster_flewon_by_customer(spark, sf001)
    ranges = (
        df.withColumn("f", F.input_file_name()).groupBy("f").agg(F.min("customerid").alias("lo"), F.max("customerid").alias("hi"))
        .orderBy("lo").collect()
    )
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi < b.lo


def test_victims_on_table_leave_no_cycle(spark, sf001):
    locks = Tables(spark, sf001).locks
    v = graph.deadlock_victims(locks)
    rest = locks.join(v.select("txn_id"), "txn_id", "left_anti")
    assert graph.deadlock_cycles(rest).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_brute_force_reachability(spark, seed):
    import random

    rnd = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(18)]
    edges = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(26)}
    edges = {(a, b) for a, b in edges if a != b}
    reach = {n: {n} for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            new = reach[b] - reach[a]
            if new:
                reach[a] |= new
                changed = True
    expect = {}
    for n in nodes:
        comp = sorted(m for m in nodes if m in reach[n] and n in reach[m])
        if len(comp) > 1:
            expect[n] = comp[0]
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {r.node: r.component for r in graph.strongly_connected_components(df).collect()}
    assert got == expect
