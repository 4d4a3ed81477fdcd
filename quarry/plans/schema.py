"""Schema jobs: validated loading, declared-constraint checks, key layout and dependency analysis."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import rtrim_blanks
from quarry.operators import quality
from quarry.sources import layout, loader
from quarry.sources.tables import PRIMARY_KEYS, SCHEMAS, Tables
from quarry.session import store_dir

ROUTE_COLUMNS = ["flightid", "source", "dest", "airlineid", "source_city", "airline_name", "hub"]

#: Declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("airlines", "hub", "airports", "airportid"),
    ("flights", "source", "airports", "airportid"),
    ("flights", "dest", "airports", "airportid"),
    ("flights", "airlineid", "airlines", "airlineid"),
    ("customers", "frequentflieron", "airlines", "airlineid"),
    ("flewon", "flightid", "flights", "flightid"),
    ("flewon", "customerid", "customers", "customerid"),
]


def load_flight_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the five flight tables cleaned and de-duplicated; quarantine rows that break keys."""
    return loader.load_flight_tables(spark, root)


LOAD_FLIGHT_TABLES_SQL = """
WITH c AS (SELECT DISTINCT rtrim(customerid) AS customerid, rtrim(name) AS name, birthdate,
                  rtrim(frequentflieron) AS frequentflieron FROM customers),
bad_c AS (SELECT * FROM c WHERE frequentflieron IS NOT NULL
          AND frequentflieron NOT IN (SELECT rtrim(airlineid) FROM airlines)),
good_c AS (SELECT * FROM c WHERE customerid NOT IN (SELECT customerid FROM bad_c)),
t AS (SELECT DISTINCT rtrim(flightid) AS flightid, rtrim(customerid) AS customerid, flightdate FROM flewon),
good_t AS (SELECT * FROM t WHERE flightid IN (SELECT rtrim(flightid) FROM flights)
           AND customerid IN (SELECT customerid FROM good_c))
SELECT 'airports' AS table_name, (SELECT count(*) FROM airports) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT rtrim(airportid), rtrim(city), rtrim(name), total2011, total2012 FROM airports)) AS rows_loaded,
       0 AS rows_quarantined
UNION ALL SELECT 'airlines', (SELECT count(*) FROM airlines),
       (SELECT count(*) FROM (SELECT DISTINCT rtrim(airlineid), rtrim(name), rtrim(hub) FROM airlines)), 0
UNION ALL SELECT 'flights', (SELECT count(*) FROM flights),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)), 0
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM good_c), (SELECT count(*) FROM bad_c)
UNION ALL SELECT 'flewon', (SELECT count(*) FROM flewon), (SELECT count(*) FROM good_t),
       (SELECT count(*) FROM t) - (SELECT count(*) FROM good_t)
"""


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the flight schema's primary-key, not-null and foreign-key constraints."""
    t = Tables(spark, root)
    tables = {name: getattr(t, name) for name in ["airports", "airlines", "flights", "customers", "flewon"]}
    return quality.constraint_violations(tables, PRIMARY_KEYS, FOREIGN_KEYS)


CONSTRAINT_VIOLATIONS_SQL = """
WITH pk AS (
  SELECT 'airports' AS t, rtrim(airportid) AS k FROM airports UNION ALL
  SELECT 'airlines', rtrim(airlineid) FROM airlines UNION ALL
  SELECT 'flights', rtrim(flightid) FROM flights UNION ALL
  SELECT 'customers', rtrim(customerid) FROM customers),
fk AS (
  SELECT 'airlines' AS t, 'fk_hub' AS c, rtrim(hub) AS k FROM airlines WHERE hub IS NOT NULL
    AND rtrim(hub) NOT IN (SELECT rtrim(airportid) FROM airports WHERE airportid IS NOT NULL) UNION ALL
  SELECT 'flights', 'fk_source', rtrim(source) FROM flights WHERE source IS NOT NULL
    AND rtrim(source) NOT IN (SELECT rtrim(airportid) FROM airports WHERE airportid IS NOT NULL) UNION ALL
  SELECT 'flights', 'fk_dest', rtrim(dest) FROM flights WHERE dest IS NOT NULL
    AND rtrim(dest) NOT IN (SELECT rtrim(airportid) FROM airports WHERE airportid IS NOT NULL) UNION ALL
  SELECT 'flights', 'fk_airlineid', rtrim(airlineid) FROM flights WHERE airlineid IS NOT NULL
    AND rtrim(airlineid) NOT IN (SELECT rtrim(airlineid) FROM airlines WHERE airlineid IS NOT NULL) UNION ALL
  SELECT 'customers', 'fk_frequentflieron', rtrim(frequentflieron) FROM customers WHERE frequentflieron IS NOT NULL
    AND rtrim(frequentflieron) NOT IN (SELECT rtrim(airlineid) FROM airlines WHERE airlineid IS NOT NULL) UNION ALL
  SELECT 'flewon', 'fk_flightid', rtrim(flightid) FROM flewon WHERE flightid IS NOT NULL
    AND rtrim(flightid) NOT IN (SELECT rtrim(flightid) FROM flights WHERE flightid IS NOT NULL) UNION ALL
  SELECT 'flewon', 'fk_customerid', rtrim(customerid) FROM flewon WHERE customerid IS NOT NULL
    AND rtrim(customerid) NOT IN (SELECT rtrim(customerid) FROM customers WHERE customerid IS NOT NULL))
SELECT t AS table_name, 'pk' AS constraint_name, k AS row_key, count(*) AS n_rows
FROM pk WHERE k IS NOT NULL GROUP BY t, k HAVING count(*) > 1
UNION ALL
SELECT t, 'not_null', NULL, count(*) FROM pk WHERE k IS NULL GROUP BY t
UNION ALL
SELECT t, c, k, count(*) FROM fk GROUP BY t, c, k
"""


#: Longest text each column may hold, trailing blanks aside.
MAX_LENGTHS = [("airports", "city", 20), ("airports", "name", 100), ("airlines", "name", 20), ("customers", "name", 30)]
#: Columns other than keys that need a value.
REQUIRED = [("airports", "total2011"), ("airports", "total2012"), ("customers", "name"), ("customers", "birthdate")]


def value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose values are missing, too long, or land before they depart."""
    t = Tables(spark, root)
    rules = [(table, c, "not_null", F.col(c).isNotNull()) for table, c in REQUIRED]
    rules += [(table, c, "max_length", F.char_length(rtrim_blanks(c)) <= n) for table, c, n in MAX_LENGTHS]
    rules.append(("flights", "local_arrival_time", "check", F.col("local_arrival_time") > F.col("local_departing_time")))
    return quality.value_violations({name: getattr(t, name) for name in PRIMARY_KEYS}, PRIMARY_KEYS, rules)


VALUE_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'airports' AS table_name, 'total2011' AS column_name, 'not_null' AS rule, airportid AS row_key
  FROM airports WHERE total2011 IS NULL UNION ALL
  SELECT 'airports', 'total2012', 'not_null', airportid FROM airports WHERE total2012 IS NULL UNION ALL
  SELECT 'customers', 'name', 'not_null', customerid FROM customers WHERE name IS NULL UNION ALL
  SELECT 'customers', 'birthdate', 'not_null', customerid FROM customers WHERE birthdate IS NULL UNION ALL
  SELECT 'airports', 'city', 'max_length', airportid FROM airports WHERE length(rtrim(city)) > 20 UNION ALL
  SELECT 'airports', 'name', 'max_length', airportid FROM airports WHERE length(rtrim(name)) > 100 UNION ALL
  SELECT 'airlines', 'name', 'max_length', airlineid FROM airlines WHERE length(rtrim(name)) > 20 UNION ALL
  SELECT 'customers', 'name', 'max_length', customerid FROM customers WHERE length(rtrim(name)) > 30 UNION ALL
  SELECT 'flights', 'local_arrival_time', 'check', flightid FROM flights WHERE local_arrival_time <= local_departing_time)
SELECT *, count(*) AS n_rows FROM v GROUP BY ALL
"""


def cluster_flewon_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the trip table range-partitioned and sorted by customer id; returns the written rows."""
    t = Tables(spark, root)
    path = posixpath.join(store_dir(spark, "flewon_by_customer"), layout.new_version_name())
    layout.cluster_by_key(t.flewon, "customerid", path)
    return spark.read.parquet(path).select("flightid", "customerid", "flightdate")


CLUSTER_FLEWON_BY_CUSTOMER_SQL = "SELECT flightid, customerid, flightdate FROM flewon"


def route_view(spark: SparkSession, root: str) -> DataFrame:
    """Each flight with its source city and its airline's name and hub."""
    t = Tables(spark, root)
    ap = t.airports.select(F.col("airportid").alias("source"), rtrim_blanks("city").alias("source_city"))
    al = t.airlines.select("airlineid", rtrim_blanks("name").alias("airline_name"), "hub")
    return t.flights.join(ap, "source").join(al, "airlineid").select(*ROUTE_COLUMNS)


def discover_fds(spark: SparkSession, root: str) -> DataFrame:
    """Minimal dependencies with one- or two-column left sides holding on the route view."""
    return quality.discover_fds(route_view(spark, root), ROUTE_COLUMNS, max_lhs=2)


def discover_keys(spark: SparkSession, root: str) -> DataFrame:
    """Column sets of up to three columns that identify route-view rows, minimal ones flagged."""
    return quality.discover_keys(route_view(spark, root), ROUTE_COLUMNS, max_size=3)


def bcnf_violations(spark: SparkSession, root: str) -> DataFrame:
    """Holding dependencies whose left side is not a key, with the rows they make redundant."""
    return quality.bcnf_violations(route_view(spark, root), ROUTE_COLUMNS, max_lhs=2)


def normalize_table(spark: SparkSession, root: str) -> DataFrame:
    """BCNF decomposition of the route view, with a lossless-rejoin check."""
    return quality.normalize_table(route_view(spark, root), ROUTE_COLUMNS)


FLIGHT_TABLES = {name: SCHEMAS[name].names for name in ("airports", "airlines", "flights", "customers", "flewon")}


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """How full every column of the flight tables is, how many values it has and how uneven they are."""
    t = Tables(spark, root)
    profiles = [
        quality.profile_columns(getattr(t, name).select(*columns)).select(F.lit(name).alias("table_name"), "*")
        for name, columns in FLIGHT_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS n_null, count(v) AS n_distinct,
       coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_rows
FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY ALL)"""
    for table, columns in FLIGHT_TABLES.items()
    for column in columns
)
