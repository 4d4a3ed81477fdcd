"""Jobs over the flight-booking tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding one Parquet file per table. Parameters that
the analyses fix (an airline, a name prefix, a period) are module constants
and keyword arguments. Beside each job is its reference SQL: the same answer
stated as one DuckDB query over views named after the tables, used by the
test-suite as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import itineraries, travel
from quarry.sources.tables import Tables

LOYALTY_AIRLINE = "QV"
NAME_PREFIX = "Mar"
NAME_RANGE = ("M", "S")
NEVER_FLOWN_PERIOD = (dt.date(2015, 1, 1), dt.date(2015, 1, 31))
FIRST_MONTH = (dt.date(2015, 1, 1), dt.date(2015, 1, 31))
LAST_MONTH = (dt.date(2015, 6, 1), dt.date(2015, 6, 30))
LOOKUP_CUSTOMER = "cust42"
TOP_K = 10
MIN_LAYOVER_MINUTES = 45


def frequent_routes(spark: SparkSession, root: str) -> DataFrame:
    """Airport pairs served by at least two daily flights, with both cities."""
    t = Tables(spark, root)
    return travel.frequent_routes(t.flights, t.airports, min_count=2)


FREQUENT_ROUTES_SQL = """
SELECT rtrim(a1.city) AS source_city, r.source, rtrim(a2.city) AS dest_city, r.dest,
       r.n AS number_of_flights
FROM (SELECT source, dest, count(*) AS n FROM flights GROUP BY source, dest HAVING count(*) >= 2) r
JOIN airports a1 ON a1.airportid = r.source
JOIN airports a2 ON a2.airportid = r.dest
"""


def airports_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Every airport code with its trimmed city, ordered by city."""
    return travel.airports_by_city(Tables(spark, root).airports)


AIRPORTS_BY_CITY_SQL = "SELECT airportid, rtrim(city) AS city FROM airports"


def long_l_names(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a name of at least 15 characters whose second letter is 'l'."""
    return travel.long_names_with_second_letter(Tables(spark, root).customers, 15, "l")


LONG_L_NAMES_SQL = """
SELECT DISTINCT customerid, rtrim(name) AS name FROM customers
WHERE length(rtrim(name)) >= 15 AND substring(rtrim(name), 2, 1) = 'l'
"""


def birthday_travelers(spark: SparkSession, root: str) -> DataFrame:
    """Trips flown on the customer's birthday (same month and day)."""
    t = Tables(spark, root)
    return travel.birthday_travelers(t.customers, t.flewon)


BIRTHDAY_TRAVELERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers), f AS (SELECT DISTINCT * FROM flewon)
SELECT c.customerid, rtrim(c.name) AS name, c.birthdate, c.frequentflieron, f.flightid, f.flightdate
FROM c JOIN f ON c.customerid = f.customerid
WHERE month(c.birthdate) = month(f.flightdate) AND day(c.birthdate) = day(f.flightdate)
"""


def top_loyalty_airline(spark: SparkSession, root: str) -> DataFrame:
    """The airline(s) with the most frequent-flier members, ties kept."""
    t = Tables(spark, root)
    return travel.top_loyalty_airline(t.customers, t.airlines)


TOP_LOYALTY_AIRLINE_SQL = """
WITH m AS (
  SELECT a.airlineid, rtrim(a.name) AS name,
         (SELECT count(DISTINCT c.customerid) FROM customers c WHERE c.frequentflieron = a.airlineid) AS num_members
  FROM airlines a)
SELECT * FROM m WHERE num_members = (SELECT max(num_members) FROM m)
"""


def route_durations(spark: SparkSession, root: str) -> DataFrame:
    """Every flight with its airline name and scheduled hours and minutes."""
    t = Tables(spark, root)
    return travel.route_durations(t.flights, t.airlines)


ROUTE_DURATIONS_SQL = """
WITH d AS (
  SELECT f.flightid, f.source, f.dest, rtrim(a.name) AS airline_name,
         date_diff('second', CAST(f.local_departing_time AS TIME), CAST(f.local_arrival_time AS TIME)) AS s
  FROM flights f JOIN airlines a ON a.airlineid = f.airlineid)
SELECT flightid, source, dest, airline_name, CAST(s // 3600 AS INTEGER) AS hours,
       CAST((s % 3600) // 60 AS INTEGER) AS minutes
FROM d
"""


def empty_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every daily flight and trip date on which the flight carried no passenger."""
    t = Tables(spark, root)
    return travel.empty_flights(t.flights, t.flewon)


EMPTY_FLIGHTS_SQL = """
SELECT f.flightid, d.flightdate
FROM flights f, (SELECT DISTINCT flightdate FROM flewon) d
WHERE NOT EXISTS (SELECT 1 FROM flewon w WHERE w.flightid = f.flightid AND w.flightdate = d.flightdate)
"""


def route_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct passengers per flight and trip date, zero-passenger pairs included."""
    t = Tables(spark, root)
    return travel.route_daily_load(t.flights, t.flewon)


ROUTE_DAILY_LOAD_SQL = """
SELECT f.flightid, d.flightdate, count(DISTINCT w.customerid) AS passengers
FROM flights f CROSS JOIN (SELECT DISTINCT flightdate FROM flewon) d
LEFT JOIN flewon w ON w.flightid = f.flightid AND w.flightdate = d.flightdate
GROUP BY f.flightid, d.flightdate
"""


def loyalty_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Customers who flew most on the given airline but belong to another one."""
    t = Tables(spark, root)
    return travel.loyalty_mismatch(t.customers, t.flewon, t.flights, LOYALTY_AIRLINE)


LOYALTY_MISMATCH_SQL = """
WITH t AS (SELECT DISTINCT * FROM flewon),
per AS (SELECT t.customerid, f.airlineid, count(*) AS n FROM t JOIN flights f ON f.flightid = t.flightid
        GROUP BY t.customerid, f.airlineid),
best AS (SELECT customerid, max(n) AS m FROM per GROUP BY customerid),
c AS (SELECT DISTINCT * FROM customers)
SELECT c.customerid, rtrim(c.name) AS name, p.n AS num_flights
FROM per p JOIN best b ON b.customerid = p.customerid AND p.n = b.m
JOIN c ON c.customerid = p.customerid
WHERE p.airlineid = 'QV' AND c.frequentflieron IS NOT NULL AND c.frequentflieron <> 'QV'
"""


def consecutive_day_pair(spark: SparkSession, root: str) -> DataFrame:
    """Customers with exactly two trips, flown on consecutive days."""
    t = Tables(spark, root)
    return travel.consecutive_day_travelers(t.customers, t.flewon)


CONSECUTIVE_DAY_PAIR_SQL = """
WITH t AS (SELECT DISTINCT * FROM flewon),
g AS (SELECT customerid FROM t GROUP BY customerid
      HAVING count(*) = 2 AND date_diff('day', min(flightdate), max(flightdate)) = 1)
SELECT DISTINCT c.customerid, rtrim(c.name) AS name FROM g JOIN customers c ON c.customerid = g.customerid
"""


def most_cities_visited(spark: SparkSession, root: str) -> DataFrame:
    """Customers touching the most distinct cities, ties kept."""
    t = Tables(spark, root)
    return travel.most_cities_visited(t.customers, t.flewon, t.flights, t.airports)


MOST_CITIES_VISITED_SQL = """
WITH v AS (
  SELECT DISTINCT w.customerid, rtrim(a.city) AS city
  FROM flewon w JOIN flights f ON f.flightid = w.flightid
  JOIN airports a ON a.airportid = f.source OR a.airportid = f.dest),
n AS (SELECT v.customerid, count(*) AS num_cities FROM v
      WHERE v.customerid IN (SELECT customerid FROM customers) GROUP BY v.customerid),
c AS (SELECT DISTINCT customerid, name FROM customers)
SELECT n.customerid, rtrim(c.name) AS name, n.num_cities
FROM n JOIN c ON c.customerid = n.customerid
WHERE n.num_cities = (SELECT max(num_cities) FROM n)
"""


def airport_departure_rank(spark: SparkSession, root: str) -> DataFrame:
    """Airports ranked by departing daily flights; ties share a rank."""
    return travel.airport_departure_rank(Tables(spark, root).flights)


AIRPORT_DEPARTURE_RANK_SQL = """
SELECT source AS airportid, count(*) AS num_flights,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS airport_rank
FROM flights GROUP BY source
"""


def airport_in_out_counts(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals per airport, a missing side NULL."""
    return travel.airport_in_out_counts(Tables(spark, root).flights)


AIRPORT_IN_OUT_COUNTS_SQL = """
SELECT coalesce(d.airportid, a.airportid) AS airportid, d.departures, a.arrivals
FROM (SELECT source AS airportid, count(*) AS departures FROM flights GROUP BY source) d
FULL OUTER JOIN (SELECT dest AS airportid, count(*) AS arrivals FROM flights GROUP BY dest) a
ON d.airportid = a.airportid
"""


def flights_never_booked(spark: SparkSession, root: str) -> DataFrame:
    """Daily flights that appear in no trip."""
    t = Tables(spark, root)
    return travel.flights_never_booked(t.flights, t.flewon)


FLIGHTS_NEVER_BOOKED_SQL = """
SELECT flightid, source, dest, airlineid FROM flights
WHERE flightid NOT IN (SELECT flightid FROM flewon)
"""


def customers_never_flown(spark: SparkSession, root: str) -> DataFrame:
    """Customers without a trip in January 2015, by null-aware NOT IN."""
    t = Tables(spark, root)
    return travel.customers_never_flown(t.customers, t.flewon, *NEVER_FLOWN_PERIOD)


CUSTOMERS_NEVER_FLOWN_SQL = """
SELECT DISTINCT customerid, rtrim(name) AS name FROM customers
WHERE customerid NOT IN (SELECT customerid FROM flewon
                         WHERE flightdate BETWEEN DATE '2015-01-01' AND DATE '2015-01-31')
"""


def customer_airline_wildcard_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Customers paired with airlines; a NULL code matches every airline."""
    t = Tables(spark, root)
    return travel.customer_airline_wildcard_pairs(t.customers, t.airlines)


CUSTOMER_AIRLINE_WILDCARD_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT customerid, frequentflieron FROM customers)
SELECT c.customerid, a.airlineid, c.frequentflieron IS NULL AS wildcard
FROM c JOIN airlines a ON c.frequentflieron = a.airlineid OR c.frequentflieron IS NULL
"""


def trips_after_deletes(spark: SparkSession, root: str) -> DataFrame:
    """The trip table minus deleted trips as a bag difference."""
    t = Tables(spark, root)
    return travel.trips_after_deletes(t.flewon, t.flewon_changes)


TRIPS_AFTER_DELETES_SQL = """
SELECT flightid, customerid, flightdate FROM flewon
EXCEPT ALL
SELECT flightid, customerid, flightdate FROM
  (SELECT DISTINCT change_id, flightid, customerid, flightdate FROM flewon_changes WHERE op = 'delete')
"""


def customers_in_both_months(spark: SparkSession, root: str) -> DataFrame:
    """Customers who flew in both January and June 2015."""
    return travel.customers_in_both_periods(Tables(spark, root).flewon, FIRST_MONTH, LAST_MONTH)


CUSTOMERS_IN_BOTH_MONTHS_SQL = """
SELECT customerid FROM flewon WHERE flightdate BETWEEN DATE '2015-01-01' AND DATE '2015-01-31'
INTERSECT
SELECT customerid FROM flewon WHERE flightdate BETWEEN DATE '2015-06-01' AND DATE '2015-06-30'
"""


def trips_per_customer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and mode of trips per customer for each frequent-flier code."""
    t = Tables(spark, root)
    return travel.trips_per_customer_stats(t.customers, t.flewon)


TRIPS_PER_CUSTOMER_STATS_SQL = """
WITH t AS (SELECT customerid, count(*) AS n FROM (SELECT DISTINCT * FROM flewon) GROUP BY customerid),
c AS (SELECT DISTINCT customerid, frequentflieron FROM customers),
p AS (SELECT c.frequentflieron, coalesce(t.n, 0) AS n FROM c LEFT JOIN t ON t.customerid = c.customerid)
SELECT frequentflieron, count(*) AS n_customers, avg(n) AS mean_trips,
       CAST(median(n) AS DOUBLE) AS median_trips,
       CAST((SELECT q.n FROM p q WHERE q.frequentflieron IS NOT DISTINCT FROM p.frequentflieron
             GROUP BY q.n ORDER BY count(*) DESC, q.n LIMIT 1) AS BIGINT) AS mode_trips
FROM p GROUP BY frequentflieron
"""


def airline_member_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and birthdates per frequent-flier code, NULL codes as one group."""
    return travel.airline_member_counts(Tables(spark, root).customers)


AIRLINE_MEMBER_COUNTS_SQL = """
SELECT frequentflieron, count(*) AS n_rows, count(birthdate) AS n_birthdates,
       min(birthdate) AS min_birthdate, max(birthdate) AS max_birthdate
FROM customers GROUP BY frequentflieron
"""


def distinct_customers_per_route(spark: SparkSession, root: str) -> DataFrame:
    """Trips, distinct passengers and distinct days per route."""
    t = Tables(spark, root)
    return travel.distinct_customers_per_route(t.flewon, t.flights)


DISTINCT_CUSTOMERS_PER_ROUTE_SQL = """
SELECT f.source, f.dest, count(*) AS n_trips, count(DISTINCT t.customerid) AS n_customers,
       count(DISTINCT t.flightdate) AS n_days
FROM (SELECT DISTINCT * FROM flewon) t JOIN flights f ON f.flightid = t.flightid
GROUP BY f.source, f.dest
"""


def loyalty_match_truth_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips by whether the flight's airline equals the customer's: TRUE, FALSE, UNKNOWN."""
    t = Tables(spark, root)
    return travel.loyalty_match_truth_counts(t.flewon, t.flights, t.customers)


LOYALTY_MATCH_TRUTH_COUNTS_SQL = """
SELECT CASE WHEN (f.airlineid = c.frequentflieron) IS NULL THEN 'UNKNOWN'
            WHEN f.airlineid = c.frequentflieron THEN 'TRUE' ELSE 'FALSE' END AS truth,
       count(*) AS n_trips
FROM (SELECT DISTINCT * FROM flewon) t
JOIN flights f ON f.flightid = t.flightid
JOIN (SELECT DISTINCT customerid, frequentflieron FROM customers) c ON c.customerid = t.customerid
GROUP BY 1
"""


def top_customers_by_trips(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the most trips."""
    t = Tables(spark, root)
    return travel.top_customers_by_trips(t.flewon, t.customers, TOP_K)


TOP_CUSTOMERS_BY_TRIPS_SQL = """
WITH n AS (SELECT t.customerid, count(*) AS n_trips FROM (SELECT DISTINCT * FROM flewon) t
           WHERE t.customerid IN (SELECT customerid FROM customers) GROUP BY t.customerid),
c AS (SELECT DISTINCT customerid, name FROM customers)
SELECT n.customerid, rtrim(c.name) AS name, n.n_trips,
       CAST(row_number() OVER (ORDER BY n.n_trips DESC, n.customerid) AS INTEGER) AS position
FROM n JOIN c ON c.customerid = n.customerid
ORDER BY n.n_trips DESC, n.customerid LIMIT 10
"""


def customer_travel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: trips, airlines, cities, first and last date, top airline."""
    t = Tables(spark, root)
    return travel.customer_travel_summary(t.customers, t.flewon, t.flights, t.airports)


CUSTOMER_TRAVEL_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT w.*, f.airlineid, f.source, f.dest FROM flewon w JOIN flights f ON f.flightid = w.flightid
           WHERE w.customerid IN (SELECT customerid FROM customers)),
pa AS (SELECT customerid, airlineid, count(*) AS n FROM t GROUP BY customerid, airlineid),
top AS (SELECT customerid, arg_min(airlineid, (-n, airlineid)) AS top_airline FROM pa GROUP BY customerid),
ci AS (SELECT t.customerid, count(DISTINCT rtrim(a.city)) AS n_cities FROM t
       JOIN airports a ON a.airportid = t.source OR a.airportid = t.dest GROUP BY t.customerid)
SELECT t.customerid, count(*) AS n_trips, count(DISTINCT t.airlineid) AS n_airlines,
       coalesce(any_value(ci.n_cities), 0) AS n_cities, min(t.flightdate) AS first_date,
       max(t.flightdate) AS last_date, any_value(top.top_airline) AS top_airline
FROM t JOIN top ON top.customerid = t.customerid LEFT JOIN ci ON ci.customerid = t.customerid
GROUP BY t.customerid
"""


def airline_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's share of the month's trips."""
    t = Tables(spark, root)
    return travel.airline_monthly_share(t.flewon, t.flights)


AIRLINE_MONTHLY_SHARE_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', t.flightdate) AS DATE) AS month, f.airlineid, count(*) AS n_trips
           FROM (SELECT DISTINCT * FROM flewon) t JOIN flights f ON f.flightid = t.flightid GROUP BY 1, 2)
SELECT month, airlineid, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY month) AS share FROM p
"""


def approx_trip_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of trips per customer, per code."""
    t = Tables(spark, root)
    return travel.approx_trip_quantiles(t.customers, t.flewon)


def all_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every customer id from the customer table or the trip table."""
    t = Tables(spark, root)
    return travel.all_customer_ids(t.customers, t.flewon)


ALL_CUSTOMER_IDS_SQL = """
SELECT u.customerid, u.customerid IN (SELECT customerid FROM customers) AS in_customers
FROM (SELECT customerid FROM customers UNION SELECT customerid FROM flewon) u
"""


def airports_with_growth(spark: SparkSession, root: str) -> DataFrame:
    """Airports whose 2012 passenger total exceeds the 2011 total."""
    return travel.airports_with_growth(Tables(spark, root).airports)


AIRPORTS_WITH_GROWTH_SQL = """
SELECT airportid, total2011, total2012, CAST(total2012 AS BIGINT) - total2011 AS growth
FROM airports WHERE total2012 > total2011
"""


def name_prefix_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per customer whose name starts with 'Mar', zero included."""
    t = Tables(spark, root)
    return travel.name_prefix_trip_counts(t.customers, t.flewon, NAME_PREFIX)


NAME_PREFIX_TRIP_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT customerid, name FROM customers WHERE starts_with(name, 'Mar'))
SELECT c.customerid, rtrim(c.name) AS name,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flewon) t WHERE t.customerid = c.customerid) AS trip_count
FROM c
"""


def join_cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and key skew of the trip-to-flight join, per airline."""
    t = Tables(spark, root)
    return travel.flights_join_profile(t.flewon, t.flights)


JOIN_CARDINALITY_PROFILE_SQL = """
WITH k AS (SELECT flightid, count(*) AS n FROM flewon GROUP BY flightid),
j AS (SELECT f.airlineid, f.flightid, coalesce(k.n, 0) AS n FROM flights f LEFT JOIN k ON k.flightid = f.flightid)
SELECT airlineid, CAST(sum(n) AS BIGINT) AS flewon_rows, CAST(sum(n) AS BIGINT) AS join_rows,
       count(*) FILTER (WHERE n > 0) AS distinct_keys, max(n) AS max_key_rows,
       arg_min(flightid, (-n, flightid)) FILTER (WHERE n > 0) AS hot_key
FROM j GROUP BY airlineid
"""


def connecting_flights(spark: SparkSession, root: str) -> DataFrame:
    """Same-day connections with at least 45 minutes between flights."""
    return travel.connecting_flights(Tables(spark, root).flights, MIN_LAYOVER_MINUTES)


CONNECTING_FLIGHTS_SQL = """
WITH f AS (SELECT flightid, source, dest,
                  date_diff('minute', TIME '00:00:00', CAST(local_departing_time AS TIME)) AS dep,
                  date_diff('minute', TIME '00:00:00', CAST(local_arrival_time AS TIME)) AS arr
           FROM flights)
SELECT a.flightid AS first_flightid, b.flightid AS second_flightid, a.dest AS via, a.source AS origin,
       b.dest AS destination, CAST(b.dep - a.arr AS INTEGER) AS layover_minutes
FROM f a JOIN f b ON a.dest = b.source
WHERE b.dest <> a.source AND b.dep - a.arr >= 45
"""


def trips_of_customer(spark: SparkSession, root: str) -> DataFrame:
    """All trip rows of one customer, repeats kept."""
    return travel.trips_of_customer(Tables(spark, root).flewon, LOOKUP_CUSTOMER)


TRIPS_OF_CUSTOMER_SQL = "SELECT flightid, customerid, flightdate FROM flewon WHERE customerid = 'cust42'"


def customers_in_name_range(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose trimmed name lies between 'M' and 'S', in name order."""
    return travel.customers_in_name_range(Tables(spark, root).customers, *NAME_RANGE)


CUSTOMERS_IN_NAME_RANGE_SQL = """
SELECT DISTINCT customerid, rtrim(name) AS name FROM customers WHERE rtrim(name) BETWEEN 'M' AND 'S'
"""


def fd_violations(spark: SparkSession, root: str) -> DataFrame:
    """Customer-days with more than one distinct flight."""
    from quarry.operators.quality import fd_violations as check

    v = check(Tables(spark, root).flewon, ["customerid", "flightdate"], ["flightid"], "n_flights")
    return v.select("customerid", "flightdate", "n_flights", "n_rows")


FD_VIOLATIONS_SQL = """
SELECT customerid, flightdate, count(DISTINCT flightid) AS n_flights, count(*) AS n_rows
FROM flewon GROUP BY customerid, flightdate HAVING count(DISTINCT flightid) > 1
"""


def two_hop_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Airports two flights away from an origin that no direct flight serves."""
    return travel.two_hop_destinations(Tables(spark, root).flights)


TWO_HOP_DESTINATIONS_SQL = """
WITH r AS (SELECT DISTINCT source, dest FROM flights WHERE source <> dest)
SELECT a.source AS origin, b.dest AS destination, count(DISTINCT a.dest) AS n_vias
FROM r a JOIN r b ON a.dest = b.source
WHERE a.source <> b.dest AND NOT EXISTS (SELECT 1 FROM r d WHERE d.source = a.source AND d.dest = b.dest)
GROUP BY a.source, b.dest
"""


def longest_trip_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's longest stretch of days between two consecutive trip days."""
    t = Tables(spark, root)
    return travel.longest_trip_gap(t.customers, t.flewon)


LONGEST_TRIP_GAP_SQL = """
WITH d AS (SELECT DISTINCT customerid, flightdate FROM flewon),
g AS (SELECT customerid, date_diff('day', lag(flightdate) OVER (PARTITION BY customerid ORDER BY flightdate), flightdate) AS gap
      FROM d),
p AS (SELECT customerid, count(*) AS trip_days, max(gap) AS longest FROM g GROUP BY customerid HAVING count(*) >= 2),
c AS (SELECT DISTINCT customerid, name FROM customers)
SELECT p.customerid, rtrim(c.name) AS name, p.trip_days, CAST(p.longest AS INTEGER) AS longest_gap_days
FROM p JOIN c ON c.customerid = p.customerid
"""


def airline_hub_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each airline's daily flights that depart from its hub airport."""
    t = Tables(spark, root)
    return travel.airline_hub_share(t.flights, t.airlines)


AIRLINE_HUB_SHARE_SQL = """
SELECT f.airlineid, count(*) AS departures, count(*) FILTER (WHERE f.source = rtrim(a.hub)) AS hub_departures,
       count(*) FILTER (WHERE f.source = rtrim(a.hub)) / count(*) AS hub_share
FROM flights f JOIN airlines a ON a.airlineid = f.airlineid GROUP BY f.airlineid
"""


def airport_daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Passengers departing from and arriving at each airport per day."""
    t = Tables(spark, root)
    return travel.airport_daily_throughput(t.flewon, t.flights)


AIRPORT_DAILY_THROUGHPUT_SQL = """
WITH t AS (SELECT DISTINCT w.flightid, w.customerid, w.flightdate, f.source, f.dest
           FROM flewon w JOIN flights f ON f.flightid = w.flightid),
e AS (SELECT source AS airportid, flightdate, 1 AS dep, 0 AS arr FROM t
      UNION ALL SELECT dest, flightdate, 0, 1 FROM t)
SELECT airportid, flightdate, CAST(sum(dep) AS BIGINT) AS departing, CAST(sum(arr) AS BIGINT) AS arriving
FROM e GROUP BY airportid, flightdate
"""


def fastest_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """The fastest same-day journey between any two airports, with as many connections as it takes."""
    return itineraries.fastest_itineraries(Tables(spark, root).flights)
