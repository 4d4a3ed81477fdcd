"""Continuous ingestion of the message feed into customers and trips.

Each micro-batch is ingested with the same set-based rules as the batch job,
against the customers and trips known after the previous batch. Those are kept
in two logs, seeded once from the tables and split into buckets by customer id;
a batch opens only the buckets of the ids that its messages name. Added rows and
the batch's outcomes are written as versions keyed by the batch id, so a retried
batch skips its finished writes and a restarted query, resuming from its
checkpoint, neither loses nor repeats a message. Files are expected to land
in ``msg_id`` order, as the feed is numbered on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ingest as rules
from quarry.session import materialize
from quarry.sources.keyed_log import KeyedLog
from quarry.sources.store import TableStore


def known_customers(spark: SparkSession, state_root: str) -> KeyedLog:
    """Ids of all customers so far."""
    return KeyedLog(spark, f"{state_root}/known_customers", "customerid string", ["customerid"], DataFrame.distinct)


def known_trips(spark: SparkSession, state_root: str) -> KeyedLog:
    """Keys of all trips so far, in the buckets of their customers."""
    schema = "flightid string, customerid string, flightdate date"
    return KeyedLog(spark, f"{state_root}/known_trips", schema, ["customerid"], DataFrame.distinct)


def named_buckets(parsed: DataFrame, log: KeyedLog) -> list[int]:
    """Buckets of all customer ids that a batch of parsed messages names."""
    passengers = F.transform("msg.flightinfo.customers", lambda p: p["customer_id"])
    ids = F.concat(F.array("msg.newcustomer.customerid"), F.coalesce(passengers, F.array().cast("array<string>")))
    found = parsed.select(F.explode(ids).alias("id")).where("id is not null").select(log.bucket("id").alias("bucket")).distinct()
    return sorted(r.bucket for r in found.collect())


def run(
    spark: SparkSession,
    message_stream: DataFrame,
    customers: DataFrame,
    airlines: DataFrame,
    flewon: DataFrame,
    state_root: str,
    checkpoint: str,
    trigger_once: bool = True,
):
    """Start (or resume) the ingestion stream; returns the ``StreamingQuery``."""
    store = TableStore(spark, state_root)
    ids, trips = known_customers(spark, state_root), known_trips(spark, state_root)
    ids.append(0, customers.select("customerid").distinct())
    trips.append(0, flewon.select("flightid", "customerid", "flightdate").distinct())

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        key = batch_id + 1
        parsed = materialize(rules.parse_messages(batch), "message_batch")
        buckets = named_buckets(parsed, ids)
        outcomes, added_c, added_t = rules.ingest_parsed(parsed, ids.before(key, buckets), airlines, trips.before(key, buckets))
        added_c = store.write_version(added_c, "added_customers", key=key)
        added_t = store.write_version(added_t, "added_trips", key=key)
        outcomes = store.write_version(outcomes, "outcomes", key=key)
        ids.append(key, added_c.select("customerid"))
        trips.append(key, added_t.select("flightid", "customerid", "flightdate"))
        store.write_version(
            batch.join(outcomes.where("outcome <> 'accepted'"), "msg_id"), "rejects", key=key
        )

    writer = message_stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def rows(spark: SparkSession, state_root: str, name: str) -> DataFrame | None:
    """All rows written so far under ``name`` (``outcomes``, ``added_customers``, ``added_trips``, ``rejects``)."""
    paths = TableStore(spark, state_root).paths_before(name, 1 << 62)
    return spark.read.parquet(*paths) if paths else None


def outcomes(spark: SparkSession, state_root: str) -> DataFrame:
    """Every message's outcome so far: ``msg_id, outcome, reason``."""
    found = rows(spark, state_root, "outcomes")
    if found is None:
        return spark.createDataFrame([], "msg_id bigint, outcome string, reason string")
    return found.select("msg_id", "outcome", "reason")
