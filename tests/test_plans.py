"""Plan shape of the jobs: no cartesian products, no Python evaluation, filters in the scan."""

import inspect
import json

import pytest
from pyspark.sql import functions as F

from quarry.plans import feeds, flights, schema, transactions, weblogs
from quarry.sources import layout, store
from quarry.sources.text import read_json_lines
from quarry.operators import aggregates as agg
from quarry.operators import joins, relational
from quarry.sources.tables import Tables

SKIP = {"stream_flights_taken", "stream_ingest_messages", "greedy_matching", "deadlock_cycles", "deadlock_victims",
        "discover_fds", "discover_keys", "bcnf_violations", "normalize_table", "route_view", "rating_change_points"}
JOBS = [
    (m, name)
    for m in (flights, weblogs, transactions, feeds, schema)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_") and name not in SKIP
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cartesian_product_or_python(spark, data_dir, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_point_and_range_filters_reach_the_scan(spark, sf001):
    plan = _plan(flights.trips_of_customer(spark, sf001))
    assert "PushedFilters: [IsNotNull(customerid), EqualTo(customerid,cust42)]" in plan
    t = Tables(spark, sf001)
    rng = _plan(layout.range_lookup(t.flewon, "flightdate", "2015-01-01", "2015-01-31"))
    assert "GreaterThanOrEqual(flightdate" in rng and "LessThanOrEqual(flightdate" in rng
    assert "ReadSchema: struct<customerid:string,name:string>" in _plan(flights.customers_in_name_range(spark, sf001))


def test_point_lookup_on_clustered_layout_reads_one_file(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    path = layout.cluster_by_key(t.flewon, "customerid", str(tmp_path / "clustered"), partitions=8)
    clustered = spark.read.parquet(path)
    hit = layout.point_lookup(clustered, "customerid", "cust42")
    files = hit.select(F.input_file_name()).distinct().count()
    assert files == 1
    assert sorted(map(tuple, hit.collect())) == sorted(map(tuple, layout.point_lookup(t.flewon, "customerid", "cust42").collect()))


def test_json_lines_keep_corrupt_records(spark, tmp_path):
    # Documents made up for the test; the second line is truncated on purpose.
    p = tmp_path / "prizes.json"
    p.write_text(json.dumps({"category": "physics", "laureates": [{"surname": "A"}, {"surname": ""}]}) + "\n" + '{"category": "che\n')
    schema = "category string, laureates array<struct<surname: string, motivation: string>>"

    df = read_json_lines(spark, str(p), spark.createDataFrame([], schema).schema)
    rows = df.collect()
    assert len(rows) == 2
    assert sum(1 for r in rows if r["_corrupt_record"] is not None) == 1
    from quarry.operators.text import distinct_nested_values

    names = {r.surname for r in distinct_nested_values(df, "laureates", "surname").collect()}
    assert names == {"A", ""}


def test_table_versions_replace_without_overwriting(spark):
    s = store.TableStore(spark)
    first = s.write_version(spark.range(3), "versions_demo")
    second = s.write_version(spark.range(5), "versions_demo")
    assert first.count() == 3 and second.count() == 5
    assert spark.table("quarry_store.versions_demo").count() == 5
    assert len(s.versions("versions_demo")) == 2
    again = s.write_version(spark.range(7), "keyed_demo", key=1)
    retried = s.write_version(spark.range(9), "keyed_demo", key=1)
    assert again.count() == retried.count() == 7
    made = store.create_table_as(spark, spark.range(2), "created_demo", "if_not_exists")
    kept = store.create_table_as(spark, spark.range(4), "created_demo", "if_not_exists")
    assert made.count() == kept.count() == 2


def test_having_count_distinct_rename_and_multiway(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 1)], "k string, v int")
    h = agg.having(df, ["k"], [("count", "*", "n"), ("sum", "v", "s")], F.col("s") > 2, drop=["s"])
    assert [tuple(r) for r in h.collect()] == [("a", 2)]
    assert {r.k: r.n_distinct for r in agg.count_distinct(df, ["k"], "v").collect()} == {"a": 2, "b": 1}
    r = relational.rename(df, "t", {"v": "value"})
    assert r.columns == ["k", "value"]
    a = spark.createDataFrame([(1, "x")], "id int, p string")
    b = spark.createDataFrame([(1, "y")], "id int, q string")
    c = spark.createDataFrame([(1, "z")], "id int, s string")
    m = joins.multiway_join([a, b, c], ["id", "id"])
    assert [tuple(x) for x in m.collect()] == [(1, "x", "y", "z")]
