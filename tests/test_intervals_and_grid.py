"""Interval joins against nested loops, and how little a search of stored trips opens."""

import datetime as dt
import random

from quarry.operators.joins import interval_join
from quarry.plans import journeys
from quarry.sources.tables import Tables


def test_interval_join_equals_a_nested_loop(spark):
    rng = random.Random(3)
    points = [(i, rng.choice([rng.randint(-50, 50), rng.randint(-(1 << 40), 1 << 40), 7])) for i in range(300)] + [(900, None), (901, (1 << 62) + 1)]
    spans = [(i, at := rng.randint(-60, 60), at + rng.choice([0, 1, 2, 3, 8, 9, 40])) for i in range(200)]
    spans += [(500, -(1 << 41), 1 << 41), (501, 7, 8), (502, 9, 5), (503, None, 8), (504, 3, None), (505, 1 << 62, (1 << 62) + 2)]
    got = interval_join(spark.createDataFrame(points, "p int, at long"), spark.createDataFrame(spans, "s int, a long, b long"), "at", "a", "b")
    expect = {(p, s) for p, at in points for s, a, b in spans if None not in (at, a, b) and a <= at < b}
    rows = [(r.p, r.s) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expect
    assert got.columns == ["p", "at", "s", "a", "b"]


def test_traffic_in_the_air_needs_no_nested_loop(spark, sf001):
    plan = journeys.passengers_in_air(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def opened_files(df):
    """Rows of a plain scan and the number of files it opened."""
    rows = df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return rows, scan.metrics().apply("numFiles").value()


def test_searches_by_customer_and_by_date_open_few_files_of_one_layout(spark, sf001):
    trips = Tables(spark, sf001).flewon
    rows, files = opened_files(journeys.search_trips(spark, sf001))
    assert sorted(rows) == sorted(trips.collect()) and files == 16 * 6
    day = dt.date(2015, 3, 5)
    for search, most in (({"customers": ["cust1"]}, 6), ({"days": [day]}, 16), ({"customers": ["cust1", "cust1"], "days": [day]}, 1)):
        rows, files = opened_files(journeys.search_trips(spark, sf001, **search))
        expect = [t for t in trips.collect() if t.customerid in search.get("customers", [t.customerid]) and t.flightdate in search.get("days", [t.flightdate])]
        assert sorted(rows) == sorted(expect) and files <= most


def test_a_changed_trip_table_is_stored_anew(spark, tmp_path):
    table = spark.createDataFrame([("F1", "c1", dt.date(2015, 1, 1))], "flightid string, customerid string, flightdate date")
    table.write.parquet(str(tmp_path / "flewon.parquet"))
    first = journeys.trip_grid(spark, str(tmp_path))
    assert journeys.trip_grid(spark, str(tmp_path)) == first
    table.write.mode("append").parquet(str(tmp_path / "flewon.parquet"))
    assert journeys.trip_grid(spark, str(tmp_path)) != first and journeys.search_trips(spark, str(tmp_path), ["c1"]).count() == 2
