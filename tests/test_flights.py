"""Flight jobs against their reference SQL, on regular and on dirty tables."""

import pytest

from quarry.plans import flights as jobs
from tests.oracle import assert_same, duckdb_connection

CASES = [
    "frequent_routes", "airports_by_city", "long_l_names", "birthday_travelers", "top_loyalty_airline",
    "route_durations", "empty_flights", "route_daily_load", "loyalty_mismatch", "consecutive_day_pair",
    "most_cities_visited", "airport_departure_rank", "airport_in_out_counts", "flights_never_booked",
    "customers_never_flown", "customer_airline_wildcard_pairs", "trips_after_deletes",
    "customers_in_both_months", "trips_per_customer_stats", "airline_member_counts",
    "distinct_customers_per_route", "loyalty_match_truth_counts", "top_customers_by_trips",
    "customer_travel_summary", "airline_monthly_share", "all_customer_ids", "airports_with_growth",
    "name_prefix_trip_counts", "join_cardinality_profile", "connecting_flights", "trips_of_customer",
    "customers_in_name_range", "fd_violations", "two_hop_destinations", "longest_trip_gap",
    "airline_hub_share", "airport_daily_throughput",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, root)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    assert_same(df, duckdb_connection(root), sql)


def test_approx_trip_quantiles_rank_error(spark, sf001):
    """Each quantile is a value of the group whose rank is within 1% of the exact rank."""
    import math

    from quarry.operators.travel import customer_trip_counts
    from quarry.sources.tables import Tables

    t = Tables(spark, sf001)
    got = {r["frequentflieron"]: r for r in jobs.approx_trip_quantiles(spark, sf001).collect()}
    per = customer_trip_counts(t.customers, t.flewon).groupBy("frequentflieron").agg(
        __import__("pyspark.sql.functions", fromlist=["F"]).sort_array(
            __import__("pyspark.sql.functions", fromlist=["F"]).collect_list("n")
        ).alias("ns")
    )
    for row in per.collect():
        ns = row["ns"]
        g = got[row["frequentflieron"]]
        assert g["n_customers"] == len(ns)
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            exact_rank = math.ceil(q * len(ns))
            v = g[name]
            ranks = [i + 1 for i, x in enumerate(ns) if x == v]
            assert ranks, (name, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * len(ns) + 1e-9


def test_route_daily_load_zero_rows_are_empty_flights(spark, sf001):
    from pyspark.sql import functions as F

    zero = jobs.route_daily_load(spark, sf001).where(F.col("passengers") == 0).select("flightid", "flightdate")
    empty = jobs.empty_flights(spark, sf001)
    assert zero.exceptAll(empty).count() == 0 and empty.exceptAll(zero).count() == 0


def test_route_durations_filter_commutes(spark, sf001):
    from pyspark.sql import functions as F

    from quarry.operators.travel import route_durations
    from quarry.sources.tables import Tables

    t = Tables(spark, sf001)
    some = t.flights.select("source", "dest").first()
    filtered = route_durations(t.flights, t.airlines, some["source"], some["dest"])
    after = jobs.route_durations(spark, sf001).where(
        (F.col("source") == some["source"]) & (F.col("dest") == some["dest"])
    )
    assert sorted(filtered.collect()) == sorted(after.collect())
