"""Jobs about who and what is under way: traffic in the air, shared flights and reachable airports."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import travel
from quarry.operators.relational import with_cte
from quarry.session import store_dir
from quarry.sources import layout
from quarry.sources.store import inputs_key, list_dirs, path_exists
from quarry.sources.tables import Tables, table_path

GIVEN_CUSTOMERS = [f"cust{n}" for n in range(1, 10)]
SHARED_PERIOD = (dt.date(2015, 2, 1), dt.date(2015, 4, 30))


def passengers_in_air(spark: SparkSession, root: str) -> DataFrame:
    """For every departure, how many other flights and passengers are in the air at that moment."""
    t = Tables(spark, root)
    return travel.passengers_in_air(t.flights, t.flewon)


PASSENGERS_IN_AIR_SQL = """
WITH load AS (SELECT flightid, flightdate, count(DISTINCT customerid) AS n FROM flewon GROUP BY ALL),
air AS (SELECT f.flightid, g.flightid AS other FROM flights f JOIN flights g ON g.flightid <> f.flightid
          AND g.local_departing_time <= f.local_departing_time AND g.local_arrival_time > f.local_departing_time),
up AS (SELECT flightid, count(*) AS n FROM air GROUP BY flightid),
people AS (SELECT air.flightid, flightdate, sum(n) AS n FROM air JOIN load ON load.flightid = other GROUP BY ALL)
SELECT f.flightid, d.flightdate, coalesce(up.n, 0) AS flights_in_air, coalesce(people.n, 0) AS passengers_in_air
FROM flights f CROSS JOIN (SELECT DISTINCT flightdate FROM flewon) d LEFT JOIN up ON up.flightid = f.flightid
LEFT JOIN people ON people.flightid = f.flightid AND people.flightdate = d.flightdate
"""


def trip_grid(spark: SparkSession, root: str) -> str:
    """Folder of the stored trips, searchable by customer and by date; written once for each state of the trip table."""
    home = posixpath.join(store_dir(spark, "trip_grid"), inputs_key(spark, [table_path(root, "flewon")]))
    done = [posixpath.join(home, v) for v in list_dirs(spark, home) if path_exists(spark, posixpath.join(home, v, "_SUCCESS"))]
    if done:
        return done[-1]
    rows = Tables(spark, root).flewon.select("flightid", "customerid", "flightdate")
    return layout.write_grid(rows, "customerid", "flightdate", posixpath.join(home, layout.new_version_name()))


def search_trips(spark: SparkSession, root: str, customers=None, days=None) -> DataFrame:
    """Stored trips of some customers, on some days, or both."""
    schema = "flightid string, customerid string, flightdate date"
    return layout.search_grid(spark, trip_grid(spark, root), schema, "customerid", "flightdate", customers, days)


def fellow_travelers(spark: SparkSession, root: str) -> DataFrame:
    """Everyone who shared a flight with nine given customers from February to April 2015.

    The trips of the given customers are searched first; then only the days
    on which they flew, of which there are no more than days in the period.
    """
    first, last = SHARED_PERIOD
    period = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    given = search_trips(spark, root, GIVEN_CUSTOMERS, period)
    flown = [r.flightdate for r in given.select("flightdate").distinct().collect()]
    return travel.fellow_travelers(given, search_trips(spark, root, days=flown))


FELLOW_TRAVELERS_SQL = """
WITH t AS (SELECT DISTINCT flightid, customerid, flightdate FROM flewon WHERE flightdate BETWEEN '2015-02-01' AND '2015-04-30')
SELECT a.customerid, b.customerid AS fellow_id, count(*) AS n_shared, min(a.flightdate) AS first_shared, max(a.flightdate) AS last_shared
FROM t a JOIN t b ON a.flightid = b.flightid AND a.flightdate = b.flightdate AND a.customerid <> b.customerid
WHERE a.customerid IN ('cust1', 'cust2', 'cust3', 'cust4', 'cust5', 'cust6', 'cust7', 'cust8', 'cust9') GROUP BY ALL
"""

REACH = """
WITH RECURSIVE reach(airlineid, served, origin, n_flights, landed, seen) MAX RECURSION LEVEL 100000 AS (
  SELECT airlineid, served, origin, 0, array(origin), array(origin) FROM network LATERAL VIEW explode(map_keys(served)) AS origin
  UNION ALL
  SELECT airlineid, served, origin, n_flights + 1, next, concat(seen, next) FROM (
    SELECT *, array_except(flatten(transform(landed, a -> coalesce(served[a], array()))), seen) AS next FROM reach)
  WHERE size(next) > 0)
SELECT airlineid, origin, explode(landed) AS destination, n_flights FROM reach WHERE n_flights > 0
"""


def single_airline_reach(spark: SparkSession, root: str) -> DataFrame:
    """Airports that each airline reaches from every airport on its own flights, and with how few.

    A recursive query keeps one row for each airline and origin: the airports
    first reached by the last flight, and all reached so far. It ends when no
    row reaches a new one, however many flights that takes.
    """
    flights = Tables(spark, root).flights.where("airlineid is not null and source is not null and dest is not null")
    lines = flights.groupBy("airlineid", "source").agg(F.collect_set("dest").alias("dests"))
    network = lines.groupBy("airlineid").agg(F.map_from_entries(F.collect_list(F.struct("source", "dests"))).alias("served"))
    return with_cte(spark, {"network": network}, REACH)


SINGLE_AIRLINE_REACH_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT airlineid, source AS origin, dest AS destination, 1 AS n FROM flights
  UNION
  SELECT r.airlineid, r.origin, f.dest, r.n + 1 FROM r JOIN flights f ON f.airlineid = r.airlineid AND f.source = r.destination WHERE r.n < 30)
SELECT airlineid, origin, destination, CAST(min(n) AS INTEGER) AS n_flights FROM r WHERE origin <> destination GROUP BY ALL
"""
