"""Jobs over the message feed and the trip change feed, and the stored trip-count table."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import is_recent, rtrim_blanks
from quarry.operators import changes, ingest, travel
from quarry.operators.ordered import late_changes
from quarry.operators.quality import delete_with_references
from quarry.session import materialize, store_dir
from quarry.sources.layout import new_version_name
from quarry.sources.store import TableStore, create_table_as, inputs_key, resumable_run
from quarry.sources.tables import Tables, table_path
from quarry.sources.text import read_json_lines
from quarry.streaming import flights_taken as counting
from quarry.streaming import ingest as ingesting
from quarry.streaming.sources import read_table_stream

RECENT_AS_OF = dt.datetime(2015, 6, 30, tzinfo=dt.timezone.utc)
RECENT_DAYS = 7
CASCADE_AIRLINE = "ZZ"
FLIGHTS_TAKEN = "flights_taken"


# ---------------------------------------------------------------- messages


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed messages against the declared schema; corrupt bodies flagged and quarantined."""
    msgs = Tables(spark, root).messages
    out = ingest.read_messages(msgs)
    store = TableStore(spark)
    written = store.write_version(out, "messages_read")
    store.write_version(msgs.join(written.where("corrupt").select("msg_id"), "msg_id", "left_semi"), "messages_quarantine")
    return written


_MSG_SQL = """
m AS (SELECT msg_id, received_at, body, json_valid(body) AS ok FROM messages),
k AS (SELECT *, CASE WHEN NOT ok THEN NULL
                     WHEN json_exists(body, '$.newcustomer') THEN 'newcustomer'
                     WHEN json_exists(body, '$.flightinfo') THEN 'flightinfo' ELSE 'other' END AS kind FROM m)
"""

READ_MESSAGES_SQL = (
    "WITH " + _MSG_SQL + """
SELECT msg_id, received_at, kind,
       CASE WHEN kind = 'newcustomer' THEN json_extract_string(body, '$.newcustomer.customerid') END AS customerid,
       CASE WHEN kind = 'flightinfo' THEN json_extract_string(body, '$.flightinfo.flightid') END AS flightid,
       CASE WHEN kind = 'flightinfo' THEN json_extract_string(body, '$.flightinfo.flightdate') END AS flightdate,
       CASE WHEN kind = 'flightinfo' THEN CAST(json_array_length(body, '$.flightinfo.customers') AS INTEGER) END
         AS n_passengers,
       NOT ok AS corrupt
FROM k
"""
)


def distinct_passenger_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct passenger names across all manifests' nested passenger arrays."""
    return ingest.distinct_passenger_names(Tables(spark, root).messages)


DISTINCT_PASSENGER_NAMES_SQL = (
    "WITH " + _MSG_SQL + """,
p AS (SELECT unnest(CAST(json_extract(body, '$.flightinfo.customers') AS JSON[])) AS c FROM k WHERE kind = 'flightinfo')
SELECT DISTINCT json_extract_string(c, '$.name') AS name FROM p WHERE json_extract_string(c, '$.name') IS NOT NULL
"""
)


def passengers_by_flight(spark: SparkSession, root: str) -> DataFrame:
    """Per flight, its manifest passenger ids in message and array order."""
    return ingest.passengers_by_flight(Tables(spark, root).messages)


PASSENGERS_BY_FLIGHT_SQL = (
    "WITH " + _MSG_SQL + """,
f AS (SELECT msg_id, json_extract_string(body, '$.flightinfo.flightid') AS flightid,
             CAST(json_extract(body, '$.flightinfo.customers') AS JSON[]) AS cs
      FROM k WHERE kind = 'flightinfo' AND json_extract_string(body, '$.flightinfo.flightid') IS NOT NULL),
p AS (SELECT flightid, msg_id, unnest(cs) AS c, unnest(range(len(cs))) AS pos FROM f)
SELECT f.flightid,
       coalesce((SELECT list(json_extract_string(p.c, '$.customer_id') ORDER BY p.msg_id, p.pos)
                 FROM p WHERE p.flightid = f.flightid), []) AS passenger_ids
FROM (SELECT DISTINCT flightid FROM f) f
"""
)


def recent_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages received in the seven days up to 2015-06-30T00:00 UTC."""
    msgs = Tables(spark, root).messages
    as_of = F.timestamp_seconds(F.lit(int(RECENT_AS_OF.timestamp())))
    return msgs.where(is_recent("received_at", as_of, RECENT_DAYS)).select("msg_id", "received_at")


RECENT_MESSAGES_SQL = """
SELECT msg_id, received_at FROM messages
WHERE received_at BETWEEN TIMESTAMPTZ '2015-06-23 00:00:00+00' AND TIMESTAMPTZ '2015-06-30 00:00:00+00'
"""


def _ingest(spark: SparkSession, root: str, once: bool = False):
    t = Tables(spark, root)
    parsed = ingest.parse_messages(t.messages)
    if once:
        parsed = materialize(parsed, "parsed_messages")
    return ingest.ingest_parsed(parsed, t.customers, t.airlines, t.flewon)


def ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Apply the message feed to customers and trips and record each message's outcome.

    Writes the added customers and trips and publishes them together with the
    stored ones, and the rejected and invalid messages with their reasons. The
    inputs are read from ``root`` and never modified, so a rerun publishes the
    same rows again instead of adding them twice.
    """
    t = Tables(spark, root)
    outcomes, added_customers, added_trips = _ingest(spark, root, once=True)
    store = TableStore(spark)
    written = store.write_version(outcomes, "message_outcomes")
    store.append(table_path(root, "customers"), added_customers.drop("source_msg_id"), "customers_ingested")
    store.append(table_path(root, "flewon"), added_trips.drop("source_msg_id"), "flewon_ingested")
    store.write_version(
        t.messages.join(written.where(F.col("outcome") != "accepted"), "msg_id"), "message_rejects"
    )
    return written


def ingest_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers the message feed adds, with the message that added each."""
    return _ingest(spark, root)[1]


def ingest_flight_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Trips the flight manifests add, with the first message that added each."""
    return _ingest(spark, root)[2]


# ---------------------------------------------------------------- trip change feed


def apply_flewon_changes(spark: SparkSession, root: str) -> DataFrame:
    """The trip table after the insert/delete feed, written as a new version."""
    t = Tables(spark, root)
    new = changes.apply_change_feed(t.flewon, t.flewon_changes)
    return TableStore(spark).write_version(new, "flewon_changed")


APPLY_FLEWON_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM flewon_changes),
last AS (SELECT flightid, customerid, flightdate, arg_max(op, (changed_at, change_id)) AS op
         FROM c GROUP BY flightid, customerid, flightdate),
t AS (SELECT DISTINCT flightid, customerid, flightdate FROM flewon)
SELECT flightid, customerid, flightdate FROM t
WHERE (flightid, customerid, flightdate) NOT IN (SELECT (flightid, customerid, flightdate) FROM last)
UNION ALL
SELECT flightid, customerid, flightdate FROM last WHERE op = 'insert'
"""


def build_flights_taken(spark: SparkSession, root: str) -> DataFrame:
    """Create the stored per-customer trip-count table, replacing any earlier version."""
    t = Tables(spark, root)
    return TableStore(spark).write_version(travel.per_customer_flights_taken(t.customers, t.flewon), FLIGHTS_TAKEN)


BUILD_FLIGHTS_TAKEN_SQL = """
WITH c AS (SELECT DISTINCT customerid, name FROM customers)
SELECT t.customerid, rtrim(c.name) AS customername, count(*) AS numflights
FROM (SELECT DISTINCT * FROM flewon) t JOIN c ON c.customerid = t.customerid GROUP BY t.customerid, c.name
"""


def _names(customers: DataFrame) -> DataFrame:
    return travel.customers_once(customers).select("customerid", rtrim_blanks("name").alias("customername"))


def _stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts before the change feed, counted once for each state of the two tables behind them."""
    t = Tables(spark, root)
    key = inputs_key(spark, [table_path(root, "customers"), table_path(root, "flewon")])
    counts = travel.per_customer_flights_taken(t.customers, t.flewon)
    return create_table_as(spark, counts, f"{FLIGHTS_TAKEN}_{key}", mode="if_not_exists")


def maintain_flights_taken(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored trip counts up to date with the change feed.

    Only the customers touched by changes are adjusted, and the result is
    published as the current counts. The stored counts are built anew only when
    the customer or trip table has changed.
    """
    t = Tables(spark, root)
    last = changes.last_changes(t.flewon_changes)
    deltas = changes.presence_deltas(t.flewon, last)
    updated = changes.maintain_counts(_stored_counts(spark, root), deltas, _names(t.customers))
    return TableStore(spark).write_version(updated, FLIGHTS_TAKEN)


MAINTAIN_FLIGHTS_TAKEN_SQL = (
    "WITH f AS (" + APPLY_FLEWON_CHANGES_SQL + """),
c AS (SELECT DISTINCT customerid, name FROM customers)
SELECT f.customerid, rtrim(c.name) AS customername, count(*) AS numflights
FROM f JOIN c ON c.customerid = f.customerid GROUP BY f.customerid, c.name
"""
)


def delete_customers_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete customers on airline code 'ZZ' and, by cascade, their trips; returns the remaining trips."""
    t = Tables(spark, root)
    kept, trips = delete_with_references(
        t.customers, t.flewon, "customerid", "customerid", F.col("frequentflieron") == CASCADE_AIRLINE, "cascade"
    )
    store = TableStore(spark)
    store.write_version(kept, "customers_after_delete")
    return store.write_version(trips.select(*changes.TRIP_KEY), "flewon_after_delete")


DELETE_CUSTOMERS_CASCADE_SQL = """
SELECT flightid, customerid, flightdate FROM flewon
WHERE customerid NOT IN (SELECT customerid FROM customers WHERE frequentflieron = 'ZZ')
"""


# ---------------------------------------------------------------- streams


def stream_flights_taken(spark: SparkSession, root: str) -> DataFrame:
    """Keep trip counts current while the change feed is read as a stream; publish the counts.

    A run that was stopped goes on where it left off at the next call.
    """
    t = Tables(spark, root)
    with resumable_run(spark, "stream_flights_taken", [table_path(root, n) for n in ("customers", "flewon")]) as state:
        counting.run(
            spark, read_table_stream(spark, root, "flewon_changes"), t.customers, t.flewon,
            f"{state}/tables", f"{state}/checkpoint", stored_counts=_stored_counts(spark, root),
        ).awaitTermination()
        return TableStore(spark).write_version(counting.current_counts(spark, f"{state}/tables", t.customers), FLIGHTS_TAKEN)


STREAM_FLIGHTS_TAKEN_SQL = MAINTAIN_FLIGHTS_TAKEN_SQL


def stream_ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the message feed as a stream; returns every message's outcome.

    The customers and trips it added are published together with the stored
    ones. A run that was stopped goes on where it left off at the next call.
    """
    t = Tables(spark, root)
    bases = [table_path(root, n) for n in ("customers", "airlines", "flewon")]
    with resumable_run(spark, "stream_ingest_messages", bases) as state:
        tables = f"{state}/tables"
        ingesting.run(
            spark, read_table_stream(spark, root, "messages"), t.customers, t.airlines, t.flewon,
            tables, f"{state}/checkpoint",
        ).awaitTermination()
        for name, added in (("customers", "added_customers"), ("flewon", "added_trips")):
            rows = ingesting.rows(spark, tables, added)
            if rows is not None:
                TableStore(spark).append(table_path(root, name), rows.drop("source_msg_id"), f"{name}_streamed")
        return ingesting.outcomes(spark, tables)


ARCHIVE_COLUMNS = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("received_at", T.TimestampType()), T.StructField("body", T.StringType())])
#: Keeps microseconds, which the default format drops.
ARCHIVE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def archive_messages(messages: DataFrame, path: str) -> None:
    """Write the feed as lines of JSON, one folder for each UTC day of receipt, bodies unchanged."""
    dated = messages.select("msg_id", "received_at", "body", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("received_date"))
    dated.repartition("received_date").write.partitionBy("received_date").option("timestampFormat", ARCHIVE_TIME).json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived messages; a filter on ``received_date`` opens only the files of those days.

    A line that is no longer JSON keeps its text in ``damaged``.
    """
    schema = T.StructType([*ARCHIVE_COLUMNS, T.StructField("received_date", T.DateType())])
    return read_json_lines(spark, path, schema, "damaged", timestampFormat=ARCHIVE_TIME)


def message_archive(spark: SparkSession, root: str) -> DataFrame:
    """Keep the message feed as a text archive by day; returns what each day of it holds.

    A rerun writes a new archive beside the old one, so nothing is stored twice in one.
    """
    path = posixpath.join(store_dir(spark, "message_archive"), new_version_name())
    archive_messages(Tables(spark, root).messages, path)
    return ingest.parse_messages(read_archive(spark, path)).groupBy("received_date").agg(
        F.count("*").alias("n_messages"), F.count_if("corrupt").alias("n_corrupt"), F.sum(F.octet_length("body")).alias("body_bytes"),
        F.min("msg_id").alias("first_msg_id"), F.max("msg_id").alias("last_msg_id"),
    )


MESSAGE_ARCHIVE_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS n_messages, count(*) FILTER (NOT json_valid(body)) AS n_corrupt,
       CAST(sum(strlen(body)) AS BIGINT) AS body_bytes, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM messages GROUP BY 1
"""


def customer_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that the customer table and the message feed give different names for."""
    t = Tables(spark, root)
    return ingest.name_conflicts(t.customers, t.messages)


CUSTOMER_NAME_CONFLICTS_SQL = (
    "WITH " + _MSG_SQL + """,
p AS (SELECT msg_id, unnest(CAST(json_extract(body, '$.flightinfo.customers') AS JSON[])) AS c FROM k WHERE ok),
told AS (
  SELECT customerid, name, NULL AS msg_id FROM customers
  UNION ALL SELECT json_extract_string(body, '$.newcustomer.customerid'), json_extract_string(body, '$.newcustomer.name'), msg_id
            FROM k WHERE ok
  UNION ALL SELECT json_extract_string(c, '$.customer_id'), json_extract_string(c, '$.name'), msg_id FROM p),
n AS (SELECT customerid, rtrim(name) AS name, min(msg_id) AS msg FROM told
      WHERE customerid IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2)
SELECT a.customerid, a.name AS name_a, b.name AS name_b, a.msg AS msg_a, b.msg AS msg_b
FROM n a JOIN n b ON a.customerid = b.customerid AND a.name < b.name
"""
)


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the trip changes that arrived after a change with a later time, and how late they were."""
    return late_changes(Tables(spark, root).flewon_changes)


LATE_CHANGE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT change_id, changed_at FROM flewon_changes),
s AS (SELECT changed_at, max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM c),
d AS (SELECT CAST(changed_at AS DATE) AS change_date,
             CASE WHEN latest > changed_at THEN (epoch_us(latest) - epoch_us(changed_at)) / 1e6 END AS delay FROM s)
SELECT change_date, count(*) AS n_changes, count(delay) AS n_late, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY change_date
"""


def refresh_flight_database(spark: SparkSession, root: str) -> DataFrame:
    """Apply the message feed and then the trip changes, and report every customer's trips.

    Publishes customers and trips as they stand afterwards, and the rejected
    and invalid messages with their reasons. Everything is worked out from the
    inputs, which stay as they are, so a rerun replaces its output.
    """
    t, store = Tables(spark, root), TableStore(spark)
    outcomes, added, added_trips = _ingest(spark, root, once=True)
    store.write_version(t.messages.join(outcomes.where(F.col("outcome") != "accepted"), "msg_id"), "refresh_rejects")
    store.append(table_path(root, "customers"), added.drop("source_msg_id"), "customers_refreshed")
    new = store.read_latest("customers_refreshed_added")
    trips = t.flewon.select(*changes.TRIP_KEY).unionByName(added_trips.select(*changes.TRIP_KEY))
    trips = store.write_version(changes.apply_change_feed(trips, t.flewon_changes), "flewon_refreshed")

    old = t.customers.groupBy("customerid").agg(F.min("name").alias("name"), F.lit(False).alias("is_new"))
    known = old.unionByName(new.select("customerid", "name", F.lit(True).alias("is_new")))
    flown = trips.groupBy("customerid").agg(F.count("*").alias("n_trips"), F.max("flightdate").alias("last_flight"))
    return known.join(flown, "customerid", "left").select(
        "customerid", rtrim_blanks("name").alias("customername"), "is_new",
        F.coalesce("n_trips", F.lit(0)).alias("n_trips"), "last_flight",
    )
