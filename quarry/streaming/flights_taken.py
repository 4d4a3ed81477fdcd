"""Per-customer trip counts kept current while the trip change feed streams in.

State lives in two logs to which a micro-batch adds only what it changes:

* ``trips``: the last change seen per changed trip (``struct(changed_at,
  change_id, op)``). Taking the larger of the stored and the incoming last
  change is commutative and idempotent, so late rows and rows delivered twice
  need no watermark and no de-duplication state.
* ``customers``: by how much each customer's number of trips changed.

The counts are the stored table built before the feed plus those changes. Batch
``b`` reads the logs up to batch ``b - 1``; a batch that is retried after a
failure skips what it had already written, and Spark's checkpoint makes a
restarted query resume at the first uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import changes, travel
from quarry.functions.scalar import rtrim_blanks
from quarry.session import materialize
from quarry.sources.keyed_log import KeyedLog
from quarry.sources.store import TableStore

TRIP_KEY = changes.TRIP_KEY


def trip_log(spark: SparkSession, state_root: str, **sizes: int) -> KeyedLog:
    """The last change of every changed trip."""
    schema = "flightid string, customerid string, flightdate date, last struct<changed_at: timestamp, change_id: bigint, op: string>"
    merge = lambda rows: rows.groupBy(*TRIP_KEY).agg(F.max("last").alias("last"))
    return KeyedLog(spark, f"{state_root}/trips", schema, TRIP_KEY, merge, **sizes)


def customer_log(spark: SparkSession, state_root: str, **sizes: int) -> KeyedLog:
    """Changes of each customer's number of trips."""
    merge = lambda rows: rows.groupBy("customerid").agg(F.sum("delta").alias("delta"))
    return KeyedLog(spark, f"{state_root}/customers", "customerid string, delta bigint", ["customerid"], merge, **sizes)


def run(
    spark: SparkSession,
    changes_stream: DataFrame,
    customers: DataFrame,
    flewon: DataFrame,
    state_root: str,
    checkpoint: str,
    trigger_once: bool = True,
    stored_counts: DataFrame | None = None,
):
    """Start (or resume) the stream; returns the ``StreamingQuery``.

    The counts start from ``stored_counts``, or are counted from ``flewon``.

    ``state_root`` holds the logs and the first counts, ``checkpoint`` the
    stream's own progress. With ``trigger_once`` the query processes all
    available input and stops.
    """
    store = TableStore(spark, state_root)
    if store.read_before("counts", 1) is None:
        if stored_counts is None:
            stored_counts = travel.per_customer_flights_taken(customers, flewon)
        store.write_version(stored_counts, "counts", key=0)
    trips, counts = trip_log(spark, state_root), customer_log(spark, state_root)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        last = changes.last_changes(batch)
        before = trips.merge(trips.before(batch_id).join(last.select(*TRIP_KEY), TRIP_KEY, "left_semi"))
        deltas = materialize(changes.presence_deltas(flewon, last, before=before), "trip_changes")
        trips.append(batch_id, deltas.select(*TRIP_KEY, "last"))
        moved = deltas.where("delta <> 0").groupBy("customerid").agg(F.sum("delta").alias("delta"))
        counts.append(batch_id, moved)

    writer = changes_stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, state_root: str, customers: DataFrame) -> DataFrame:
    """The counts after all finished batches: ``customerid, customername, numflights``."""
    names = travel.customers_once(customers).select("customerid", rtrim_blanks("name").alias("customername"))
    first, log = TableStore(spark, state_root).read_latest("counts"), customer_log(spark, state_root)
    counts = changes.maintain_counts(first, log.before(log.next_batch()), names)
    return counts.select("customerid", "customername", "numflights")
