"""Flight-booking analytics over customers, flights, airports, airlines and trips.

Conventions shared by every operator here:

* A *trip* is a distinct ``(flightid, customerid, flightdate)`` row of the
  trip table; exact repeats count once (``trips``).
* Customer rows that agree on ``customerid`` are copies; ``customers_once``
  keeps one, hash-partitioned on the id so later joins on it reuse the layout.
* Fixed-width names and cities are output with trailing blanks removed.
* Dimension tables (flights, airports, airlines) are joined without hints:
  Spark broadcasts them when their measured size is under the broadcast
  threshold and falls back to a shuffle join when they grow past it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import hms_seconds, rtrim_blanks, same_day_of_year, truth_value
from quarry.operators import aggregates as agg
from quarry.operators.joins import interval_join

TRIP_KEY = ["flightid", "customerid", "flightdate"]


def trips(
    flewon: DataFrame, also: Sequence[str] = (), by: Sequence[str] = TRIP_KEY, n_rows: int | None = None
) -> DataFrame:
    """Distinct trips with the columns ``also``, dealt out by the columns ``by``.

    ``n_rows`` saves counting ``flewon`` where its number of rows is known.
    """
    return agg.spread_groups(flewon.select(*TRIP_KEY, *also), by, n_rows).distinct()


def customers_once(customers: DataFrame) -> DataFrame:
    return customers.dropDuplicates(["customerid"])


def trip_counts(flewon: DataFrame, name: str = "n") -> DataFrame:
    """Distinct trips per customer id (customers with no trip are absent)."""
    return trips(flewon, by=["customerid"]).groupBy("customerid").agg(F.count(F.lit(1)).alias(name))


def customer_trip_counts(customers: DataFrame, flewon: DataFrame, name: str = "n") -> DataFrame:
    """Every distinct customer with its trip count, 0 when it has none."""
    c = customers_once(customers)
    return c.join(trip_counts(flewon, name), "customerid", "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(0)).cast("long")
    )


def flight_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``(flightid, city)`` for the source and dest cities of each flight, trimmed, distinct."""
    ap = airports.select(F.col("airportid"), rtrim_blanks("city").alias("city"))
    ends = flights.select("flightid", F.explode(F.array("source", "dest")).alias("airportid"))
    return ends.join(ap, "airportid").select("flightid", "city").distinct()


# ---------------------------------------------------------------- listings


def airports_by_city(airports: DataFrame) -> DataFrame:
    return airports.select("airportid", rtrim_blanks("city").alias("city")).orderBy("city")


def long_names_with_second_letter(
    customers: DataFrame, min_length: int = 15, second: str = "l"
) -> DataFrame:
    """Customers whose trimmed name is long enough and has an exact second character."""
    c = customers_once(customers).select("customerid", rtrim_blanks("name").alias("name"))
    return c.where((F.char_length("name") >= min_length) & (F.substring("name", 2, 1) == F.lit(second))).orderBy(
        "name", "customerid"
    )


def customers_in_name_range(customers: DataFrame, lo: str, hi: str) -> DataFrame:
    """Customers with ``lo <= name <= hi`` on trimmed names, in name order."""
    c = customers_once(customers).select("customerid", rtrim_blanks("name").alias("name"))
    return c.where(F.col("name").between(F.lit(lo), F.lit(hi))).orderBy("name", "customerid")


def airports_with_growth(airports: DataFrame) -> DataFrame:
    return airports.where(F.col("total2012") > F.col("total2011")).select(
        "airportid",
        "total2011",
        "total2012",
        (F.col("total2012").cast("long") - F.col("total2011").cast("long")).alias("growth"),
    )


# ---------------------------------------------------------------- flights queries


def birthday_travelers(customers: DataFrame, flewon: DataFrame) -> DataFrame:
    """One row per trip flown on the customer's birthday (month and day)."""
    c = customers_once(customers)
    j = trips(flewon).join(c, "customerid")
    return (
        j.where(same_day_of_year("flightdate", "birthdate"))
        .select(
            "customerid",
            rtrim_blanks("name").alias("name"),
            "birthdate",
            "frequentflieron",
            "flightid",
            "flightdate",
        )
        .orderBy("name", "customerid", "flightdate")
    )


def frequent_routes(flights: DataFrame, airports: DataFrame, min_count: int = 2) -> DataFrame:
    """Airport pairs served by at least ``min_count`` flights, with both cities."""
    routes = (
        flights.groupBy("source", "dest")
        .agg(F.count(F.lit(1)).alias("number_of_flights"))
        .where(F.col("number_of_flights") >= min_count)
    )
    src = airports.select(F.col("airportid").alias("source"), rtrim_blanks("city").alias("source_city"))
    dst = airports.select(F.col("airportid").alias("dest"), rtrim_blanks("city").alias("dest_city"))
    return (
        routes.join(src, "source")
        .join(dst, "dest")
        .select("source_city", "source", "dest_city", "dest", "number_of_flights")
        .orderBy(F.desc("number_of_flights"), "source_city", "dest_city")
    )


def member_counts(customers: DataFrame, airlines: DataFrame) -> DataFrame:
    """Distinct members per airline, 0 for airlines without members."""
    members = (
        customers_once(customers)
        .where(F.col("frequentflieron").isNotNull())
        .groupBy(F.col("frequentflieron").alias("airlineid"))
        .agg(F.count(F.lit(1)).alias("num_members"))
    )
    return airlines.join(members, "airlineid", "left").withColumn(
        "num_members", F.coalesce("num_members", F.lit(0)).cast("long")
    )


def top_loyalty_airline(customers: DataFrame, airlines: DataFrame) -> DataFrame:
    counts = member_counts(customers, airlines)
    return (
        agg.rows_at_max(counts, "num_members")
        .select("airlineid", rtrim_blanks("name").alias("name"), "num_members")
        .orderBy("name")
    )


def route_durations(
    flights: DataFrame, airlines: DataFrame, source: str | None = None, dest: str | None = None
) -> DataFrame:
    """Scheduled duration of every flight in whole hours and remaining minutes."""
    f = flights
    if source is not None:
        f = f.where(F.col("source") == source)
    if dest is not None:
        f = f.where(F.col("dest") == dest)
    secs = hms_seconds("local_arrival_time") - hms_seconds("local_departing_time")
    al = airlines.select("airlineid", rtrim_blanks("name").alias("airline_name"))
    return (
        f.join(al, "airlineid")
        .withColumn("__secs", secs)
        .select(
            "flightid",
            "source",
            "dest",
            "airline_name",
            F.floor(F.col("__secs") / 3600).cast("int").alias("hours"),
            F.floor((F.col("__secs") % 3600) / 60).cast("int").alias("minutes"),
        )
        .orderBy("flightid")
    )


def _all_dates(flewon: DataFrame):
    """The distinct trip dates as one sorted array (a scalar subquery).

    Its size is bounded by the calendar span of the data, not by the row count.
    """
    return flewon.agg(F.array_sort(F.collect_set("flightdate"))).scalar()


def empty_flights(flights: DataFrame, flewon: DataFrame) -> DataFrame:
    """Every (flight, date) over the trip dates on which the flight carried nobody, in that order."""
    return _empty_days(flights, flewon).orderBy("flightid", "flightdate")


def _empty_days(flights: DataFrame, flewon: DataFrame) -> DataFrame:
    """The rows of :func:`empty_flights` in any order.

    Per flight, the set of dates it was flown (bounded by the calendar) is
    subtracted from the set of all dates; no flight-by-date product is built
    beyond the missing pairs themselves.
    """
    flown = flewon.groupBy("flightid").agg(F.collect_set("flightdate").alias("__flown"))
    per_flight = flights.select("flightid").join(flown, "flightid", "left")
    missing = F.array_except(_all_dates(flewon), F.coalesce(F.col("__flown"), F.array().cast("array<date>")))
    return per_flight.select("flightid", F.explode(missing).alias("flightdate"))


def route_daily_load(flights: DataFrame, flewon: DataFrame) -> DataFrame:
    """Distinct passengers per flight and date, zero rows included, over the trip dates."""
    known = flewon.join(flights.select("flightid"), "flightid", "left_semi")
    loads = known.groupBy("flightid", "flightdate").agg(F.count_distinct("customerid").alias("passengers"))
    zeros = _empty_days(flights, flewon).select("flightid", "flightdate", F.lit(0).cast("long").alias("passengers"))
    return loads.unionByName(zeros)


def passengers_in_air(flights: DataFrame, flewon: DataFrame) -> DataFrame:
    """For every departure, the other flights in the air at that moment and their passengers.

    Which flights are up is the same every day and comes from one interval join.
    Passengers change by day: they are a running total over the day's departures
    and landings, so no pair of flights is repeated for each date.
    """
    times = flights.select("flightid", hms_seconds("local_departing_time").alias("leaves"), hms_seconds("local_arrival_time").alias("lands"))
    others = times.select(F.col("flightid").alias("other"), F.col("leaves").alias("from"), F.col("lands").alias("until"))
    up = interval_join(times.select("flightid", "leaves"), others, "leaves", "from", "until").where("flightid <> other")
    n_up = up.groupBy("flightid").agg(F.count("*").alias("flights_in_air"))

    loads = route_daily_load(flights, flewon).join(times, "flightid")
    own = F.when(F.col("leaves") < F.col("lands"), F.col("passengers")).otherwise(0)
    events = loads.select("flightid", "flightdate", F.inline(F.array(
        F.struct(F.col("leaves").alias("at"), own.alias("change"), F.lit(True).alias("departs")),
        F.struct(F.col("lands").alias("at"), (-own).alias("change"), F.lit(False).alias("departs")),
    )))
    total = F.sum("change").over(Window.partitionBy("flightdate").orderBy("at"))  # all events of the same second included
    on_board = events.withColumn("total", total).where("departs")
    return on_board.join(n_up, "flightid", "left").select(
        "flightid", "flightdate", F.coalesce("flights_in_air", F.lit(0)).alias("flights_in_air"), (F.col("total") - F.col("change")).alias("passengers_in_air")
    )


def fellow_travelers(trips_of: DataFrame, trips_on: DataFrame) -> DataFrame:
    """Everyone who shared a flight with the customers of ``trips_of``, by ``trips_on``, all trips of those days."""
    flight = ["flightid", "flightdate"]
    both = trips_of.distinct().join(trips_on.distinct().withColumnRenamed("customerid", "fellow_id"), flight)
    return both.where("customerid <> fellow_id").groupBy("customerid", "fellow_id").agg(
        F.count("*").alias("n_shared"), F.min("flightdate").alias("first_shared"), F.max("flightdate").alias("last_shared")
    )


def loyalty_mismatch(customers: DataFrame, flewon: DataFrame, flights: DataFrame, airline: str) -> DataFrame:
    """Customers whose top airline by trips (ties count) is ``airline`` but who belong to another."""
    per = (
        trips(flewon)
        .join(flights.select("flightid", "airlineid"), "flightid")
        .groupBy("customerid", "airlineid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per.groupBy("customerid").agg(
        F.max("n").alias("__best"),
        F.max(F.when(F.col("airlineid") == airline, F.col("n"))).alias("num_flights"),
    )
    c = customers_once(customers).where(
        F.col("frequentflieron").isNotNull() & (F.col("frequentflieron") != airline)
    )
    return (
        best.where(F.col("num_flights") == F.col("__best"))
        .join(c, "customerid")
        .select("customerid", rtrim_blanks("name").alias("name"), "num_flights")
        .orderBy("customerid")
    )


def consecutive_day_travelers(customers: DataFrame, flewon: DataFrame) -> DataFrame:
    """Customers with exactly two trips, on consecutive calendar days."""
    pairs = agg.consecutive_day_pair(trips(flewon), "customerid", "flightdate")
    return (
        pairs.join(customers_once(customers), "customerid")
        .select("customerid", rtrim_blanks("name").alias("name"))
        .orderBy("name", "customerid")
    )


def most_cities_visited(
    customers: DataFrame, flewon: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Customers touching the most distinct cities as departure or arrival, ties kept."""
    visits = (
        flewon.select("customerid", "flightid")
        .join(flight_cities(flights, airports), "flightid")
        .select("customerid", "city")
        .distinct()
    )
    c = customers_once(customers)
    counts = (
        visits.groupBy("customerid")
        .agg(F.count(F.lit(1)).alias("num_cities"))
        .join(c, "customerid")
    )
    return (
        agg.rows_at_max(counts, "num_cities")
        .select("customerid", rtrim_blanks("name").alias("name"), "num_cities")
        .orderBy("name")
    )


def airport_departure_rank(flights: DataFrame) -> DataFrame:
    counts = flights.groupBy(F.col("source").alias("airportid")).agg(F.count(F.lit(1)).alias("num_flights"))
    return (
        agg.rank_by_count(None, "airportid", "num_flights", "airport_rank", counts=counts)
        .select("airportid", "num_flights", "airport_rank")
        .orderBy("airport_rank", "airportid")
    )


# ---------------------------------------------------------------- joins and sets


def airport_in_out_counts(flights: DataFrame) -> DataFrame:
    deps = flights.groupBy(F.col("source").alias("airportid")).agg(F.count(F.lit(1)).alias("departures"))
    arrs = flights.groupBy(F.col("dest").alias("airportid")).agg(F.count(F.lit(1)).alias("arrivals"))
    return deps.join(arrs, "airportid", "full").select("airportid", "departures", "arrivals")


def flights_never_booked(flights: DataFrame, flewon: DataFrame) -> DataFrame:
    return flights.join(flewon.select("flightid"), "flightid", "left_anti").select(
        "flightid", "source", "dest", "airlineid"
    )


def customers_never_flown(customers: DataFrame, flewon: DataFrame, start, end) -> DataFrame:
    """Customers with no trip in ``[start, end]``, by null-aware ``NOT IN``."""
    from quarry.operators.joins import anti_join

    period = flewon.where(F.col("flightdate").between(F.lit(start), F.lit(end))).select("customerid")
    c = customers_once(customers)
    return anti_join(c, period, "customerid", "customerid", null_aware=True).select(
        "customerid", rtrim_blanks("name").alias("name")
    )


def customer_airline_wildcard_pairs(customers: DataFrame, airlines: DataFrame) -> DataFrame:
    """(customer, airline) where the codes are equal, or the customer's code is NULL.

    A NULL code matches every airline; the NULL branch pairs those customers
    with the airline dimension only.
    """
    c = customers_once(customers).select("customerid", "frequentflieron")
    a = airlines.select("airlineid")
    equal = c.join(a, c["frequentflieron"] == a["airlineid"]).select(
        "customerid", "airlineid", F.lit(False).alias("wildcard")
    )
    wild = (
        c.where(F.col("frequentflieron").isNull())
        .crossJoin(a)
        .select("customerid", "airlineid", F.lit(True).alias("wildcard"))
    )
    return equal.unionByName(wild)


def trips_after_deletes(flewon: DataFrame, changes: DataFrame) -> DataFrame:
    """Bag difference: each delete (distinct by change id) removes one copy of its trip."""
    deletes = (
        changes.dropDuplicates(["change_id"]).where(F.col("op") == "delete").select(*TRIP_KEY)
    )
    return flewon.select(*TRIP_KEY).exceptAll(deletes)


def customers_in_both_periods(flewon: DataFrame, first: tuple, second: tuple) -> DataFrame:
    def ids(lo, hi):
        return flewon.where(F.col("flightdate").between(F.lit(lo), F.lit(hi))).select("customerid")

    return ids(*first).intersect(ids(*second))


def all_customer_ids(customers: DataFrame, flewon: DataFrame) -> DataFrame:
    """Set union of customer ids, flagged by presence in the customer table."""
    a = customers.select("customerid", F.lit(True).alias("in_customers"))
    b = flewon.select("customerid", F.lit(False).alias("in_customers"))
    return a.unionByName(b).groupBy("customerid").agg(F.bool_or("in_customers").alias("in_customers"))


# ---------------------------------------------------------------- aggregates


def trips_per_customer_stats(customers: DataFrame, flewon: DataFrame) -> DataFrame:
    """Mean, exact median and lowest mode of trips per customer, per frequent-flier code.

    Customers are first reduced to a histogram ``(code, n) -> customers``; the
    statistics are read from it, so no group's members are held together.
    """
    per = customer_trip_counts(customers, flewon)
    hist = per.groupBy("frequentflieron", F.col("n").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    keys = ["frequentflieron"]
    base = hist.groupBy(*keys).agg(
        F.sum("cnt").cast("long").alias("n_customers"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).cast("double").alias("mean_trips"),
    )
    med = agg.median_from_counts(hist, keys, "median_trips")
    mod = agg.mode_from_counts(hist, keys, "mode_trips")
    return _join_null_safe(_join_null_safe(base, med, keys), mod, keys).select("frequentflieron", "n_customers", "mean_trips", "median_trips", F.col("mode_trips").cast("long"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join where NULL keys match each other (NULL forms one group)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def approx_trip_quantiles(
    customers: DataFrame, flewon: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of trips per customer per code (rank error about 1/accuracy)."""
    per = customer_trip_counts(customers, flewon)
    g = per.groupBy("frequentflieron").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.percentile_approx("n", list(quantiles), accuracy).alias("__q"),
    )
    names = [f"q{int(round(q * 100))}" for q in quantiles]
    return g.select(
        "frequentflieron", "n_customers", *[F.col("__q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def airline_member_counts(customers: DataFrame) -> DataFrame:
    return customers.groupBy("frequentflieron").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("birthdate").alias("n_birthdates"),
        F.min("birthdate").alias("min_birthdate"),
        F.max("birthdate").alias("max_birthdate"),
    )


def distinct_customers_per_route(flewon: DataFrame, flights: DataFrame) -> DataFrame:
    t = trips(flewon).join(flights.select("flightid", "source", "dest"), "flightid")
    return t.groupBy("source", "dest").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("customerid").alias("n_customers"),
        F.count_distinct("flightdate").alias("n_days"),
    )


def loyalty_match_truth_counts(flewon: DataFrame, flights: DataFrame, customers: DataFrame) -> DataFrame:
    t = (
        trips(flewon)
        .join(flights.select("flightid", "airlineid"), "flightid")
        .join(customers_once(customers).select("customerid", "frequentflieron"), "customerid")
    )
    return t.groupBy(truth_value(F.col("airlineid") == F.col("frequentflieron")).alias("truth")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )


def top_customers_by_trips(flewon: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    from quarry.operators.relational import top_k

    c = customers_once(customers).select("customerid", rtrim_blanks("name").alias("name"))
    counts = trip_counts(flewon, "n_trips").join(c, "customerid")
    return top_k(counts, [F.desc("n_trips"), F.asc("customerid")], k, "position").select(
        "customerid", "name", "n_trips", "position"
    )


def customer_travel_summary(
    customers: DataFrame, flewon: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Per customer: trips, airlines, cities, first and last date and the top airline.

    Each trip gives one row for its airline and one for each of its cities, so
    that one pass over a customer's trips counts both.
    """
    cities = flight_cities(flights, airports).groupBy("flightid").agg(F.sort_array(F.collect_set("city")).alias("cities"))
    known = flewon.join(flights.select("flightid", "airlineid").join(cities, "flightid", "left"), "flightid")
    t = trips(known, ["airlineid", "cities"], ["customerid"], flewon.count())
    airline = F.array(F.struct(F.lit(False).alias("is_city"), F.col("airlineid").alias("value")))
    stops = F.transform("cities", lambda city: F.struct(F.lit(True).alias("is_city"), city.alias("value")))
    seen = (
        t.select("customerid", "flightdate", F.inline(F.concat(airline, F.coalesce(stops, F.array().cast("array<struct<is_city:boolean,value:string>>")))))
        .groupBy("customerid", "is_city", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("flightdate").alias("first_date"), F.max("flightdate").alias("last_date"))
    )
    of_airline = lambda column: F.when(~F.col("is_city"), column)
    summary = seen.groupBy("customerid").agg(
        F.sum(of_airline(F.col("n"))).alias("n_trips"),
        F.count(of_airline(F.col("value"))).alias("n_airlines"),
        F.count_if("is_city").alias("n_cities"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by("value", of_airline(F.struct(-F.col("n"), F.col("value")))).alias("top_airline"),
    )
    return summary.join(customers_once(customers).select("customerid"), "customerid")


def airline_monthly_share(flewon: DataFrame, flights: DataFrame) -> DataFrame:
    t = trips(flewon).join(flights.select("flightid", "airlineid"), "flightid")
    per = t.groupBy(F.trunc("flightdate", "month").alias("month"), "airlineid").agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    w = Window.partitionBy("month")
    return per.withColumn("share", F.col("n_trips") / F.sum("n_trips").over(w))


def name_prefix_trip_counts(customers: DataFrame, flewon: DataFrame, prefix: str) -> DataFrame:
    c = customers_once(customers).where(F.col("name").startswith(prefix))
    return (
        agg.count_with_zeros(c, trips(flewon), "customerid", name="trip_count")
        .select("customerid", rtrim_blanks("name").alias("name"), F.col("trip_count").cast("long"))
        .orderBy("customerid")
    )


def flights_join_profile(flewon: DataFrame, flights: DataFrame) -> DataFrame:
    prof = agg.join_cardinality_profile(flewon, flights, "flightid", "airlineid")
    return prof.select(
        "airlineid",
        F.col("left_rows").alias("flewon_rows"),
        "join_rows",
        "distinct_keys",
        "max_key_rows",
        "hot_key",
    )


def connecting_flights(flights: DataFrame, min_layover: int = 45) -> DataFrame:
    """Same-day connections through an airport with at least ``min_layover`` minutes."""
    a = flights.select(
        F.col("flightid").alias("first_flightid"),
        F.col("source").alias("origin"),
        F.col("dest").alias("via"),
        hms_seconds("local_arrival_time").alias("__arr"),
    )
    b = flights.select(
        F.col("flightid").alias("second_flightid"),
        F.col("source").alias("via"),
        F.col("dest").alias("destination"),
        hms_seconds("local_departing_time").alias("__dep"),
    )
    gap = F.col("__dep") - F.col("__arr")
    return (
        a.join(b, "via")
        .where((F.col("destination") != F.col("origin")) & (gap >= min_layover * 60))
        .select(
            "first_flightid",
            "second_flightid",
            "via",
            "origin",
            "destination",
            F.floor(gap / 60).cast("int").alias("layover_minutes"),
        )
    )


def trips_of_customer(flewon: DataFrame, customerid: str) -> DataFrame:
    return flewon.where(F.col("customerid") == customerid).select(*TRIP_KEY)


def per_customer_flights_taken(customers: DataFrame, flewon: DataFrame) -> DataFrame:
    """The stored trip-count table: customers with at least one trip and their count."""
    c = customers_once(customers).select("customerid", rtrim_blanks("name").alias("customername"))
    return trip_counts(flewon, "numflights").join(c, "customerid").select("customerid", "customername", "numflights")


def two_hop_destinations(flights: DataFrame) -> DataFrame:
    """Airports reachable from an origin with exactly two flights but with no direct flight.

    ``(origin, destination, n_vias)``: the number of distinct middle airports.
    Routes are reduced to distinct airport pairs before the self-join, so its
    size depends on the route network, not on how many flights fly a route.
    """
    from quarry.operators.joins import two_hop_join

    routes = flights.select("source", "dest").distinct().where(F.col("source") != F.col("dest"))
    hops = two_hop_join(routes, "source", "dest").where(F.col("src") != F.col("dst"))
    direct = routes.select(F.col("source").alias("src"), F.col("dest").alias("dst"))
    return (
        hops.join(direct, ["src", "dst"], "left_anti")
        .groupBy(F.col("src").alias("origin"), F.col("dst").alias("destination"))
        .agg(F.count_distinct("mid").alias("n_vias"))
    )


def longest_trip_gap(customers: DataFrame, flewon: DataFrame) -> DataFrame:
    """Per customer with at least two trip days: the longest gap in days between consecutive trip days."""
    days = flewon.select("customerid", "flightdate").distinct()
    w = Window.partitionBy("customerid").orderBy("flightdate")
    gaps = days.withColumn("__gap", F.datediff("flightdate", F.lag("flightdate").over(w)))
    per = gaps.groupBy("customerid").agg(
        F.max("__gap").alias("longest_gap_days"), F.count(F.lit(1)).alias("trip_days")
    ).where(F.col("trip_days") >= 2)
    c = customers_once(customers).select("customerid", rtrim_blanks("name").alias("name"))
    return per.join(c, "customerid").select("customerid", "name", "trip_days", F.col("longest_gap_days").cast("int"))


def airline_hub_share(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline with flights: departures, departures from its hub, and their share.

    An airline without a hub (NULL) has no hub departures, so its share is 0.
    """
    al = airlines.select("airlineid", rtrim_blanks("hub").alias("__hub"))
    j = flights.select("airlineid", "source").join(al, "airlineid")
    return j.groupBy("airlineid").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("source") == F.col("__hub")).alias("hub_departures"),
    ).withColumn("hub_share", F.col("hub_departures") / F.col("departures"))


def airport_daily_throughput(flewon: DataFrame, flights: DataFrame) -> DataFrame:
    """Per airport and day: passengers departing and arriving, from distinct trips on known flights.

    Each trip is counted at both of its ends by exploding it into two
    ``(airport, direction)`` rows, so one grouped count answers both sides.
    """
    t = trips(flewon).join(flights.select("flightid", "source", "dest"), "flightid")
    ends = t.select(
        "flightdate",
        F.explode(F.array(
            F.struct(F.col("source").alias("airportid"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("dest").alias("airportid"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )).alias("e"),
    )
    return ends.groupBy(F.col("e.airportid").alias("airportid"), "flightdate").agg(
        F.sum("e.dep").cast("long").alias("departing"), F.sum("e.arr").cast("long").alias("arriving")
    )
