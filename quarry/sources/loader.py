"""Clean loading of the flight-booking tables with quarantine of rows that break keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import time_of_day
from quarry.session import materialize
from quarry.sources.store import TableStore
from quarry.sources.tables import read_table

FLIGHT_TABLES = ["airports", "airlines", "flights", "customers", "flewon"]
TIME_COLUMNS = {"flights": ["local_departing_time", "local_arrival_time"]}


def clean(df: DataFrame, table: str) -> DataFrame:
    """Trailing blanks removed from every string column; ``HH:MM:SS`` times as intervals."""
    times = TIME_COLUMNS.get(table, [])
    cols = []
    for f in df.schema.fields:
        if f.name in times:
            cols.append(time_of_day(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.rtrim(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def split_customers(customers: DataFrame, airlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers to load, and those whose non-NULL airline code names no airline.

    Each row is judged by itself, so one that shares its id with a bad row still loads.
    """
    codes = airlines.select(F.col("airlineid").alias("__code")).distinct()
    flagged = customers.join(codes, F.col("frequentflieron") == F.col("__code"), "left")
    known = F.col("frequentflieron").isNull() | F.col("__code").isNotNull()
    return flagged.where(known).select(*customers.columns), flagged.where(~known).select(*customers.columns)


def load_flight_tables(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Read, clean, de-duplicate and validate the five tables, then write clean and quarantined rows.

    A customer row is quarantined when its non-NULL airline code names no
    airline; a trip row when its flight is unknown or its customer was not
    loaded. Returns ``table_name, rows_read, rows_loaded, rows_quarantined``.
    Every run writes new versions, so a rerun replaces the previous output.
    """
    store = store or TableStore(spark)
    raw = {name: read_table(spark, root, name) for name in FLIGHT_TABLES}
    distinct = {name: clean(df, name).distinct() for name, df in raw.items()}

    good_cust, bad_cust = split_customers(distinct["customers"], distinct["airlines"])
    good_cust = store.write_version(good_cust, "clean_customers")

    trips = distinct["flewon"]
    flight_ids = distinct["flights"].select("flightid").distinct().withColumn("__f", F.lit(True))
    loaded_ids = good_cust.select("customerid").distinct().withColumn("__c", F.lit(True))
    flagged = materialize(
        trips.join(flight_ids, "flightid", "left").join(loaded_ids, "customerid", "left").select(
            *trips.columns, (F.coalesce("__f", F.lit(False)) & F.coalesce("__c", F.lit(False))).alias("__ok")
        ),
        "flewon_checked",
    )
    good_trips = flagged.where("__ok").select(*trips.columns)
    bad_trips = flagged.where(~F.col("__ok")).select(*trips.columns)

    loaded = {
        "airports": distinct["airports"],
        "airlines": distinct["airlines"],
        "flights": distinct["flights"],
        "customers": good_cust,
        "flewon": good_trips,
    }
    written = {name: store.write_version(df, f"clean_{name}") if name != "customers" else df
               for name, df in loaded.items()}

    def tagged(df: DataFrame, table: str, reason: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
        )

    quarantine = tagged(bad_cust, "customers", "unknown_airline").unionByName(
        tagged(bad_trips, "flewon", "unknown_flight_or_customer")
    )
    q = store.write_version(quarantine, "quarantine")

    counts = []
    for name in FLIGHT_TABLES:
        counts.append(
            raw[name].agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table_name"), "rows_read"
            )
        )
    read = counts[0]
    for c in counts[1:]:
        read = read.unionByName(c)
    loaded_counts = None
    for name in FLIGHT_TABLES:
        c = written[name].agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), "rows_loaded"
        )
        loaded_counts = c if loaded_counts is None else loaded_counts.unionByName(c)
    qcounts = q.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return (
        read.join(loaded_counts, "table_name")
        .join(qcounts, "table_name", "left")
        .select("table_name", "rows_read", "rows_loaded", F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"))
    )
