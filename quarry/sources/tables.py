"""Declared schemas for the flight-booking database and its feeds, and readers.

Every source is read with its schema stated up front, so a file with a
drifted column type fails at read time instead of deep inside a job.
``read_table`` returns a lazy scan; filters and column selections placed on
it reach the Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "airports": T.StructType(
        [
            T.StructField("airportid", _S),
            T.StructField("city", _S),
            T.StructField("name", _S),
            T.StructField("total2011", T.IntegerType()),
            T.StructField("total2012", T.IntegerType()),
        ]
    ),
    "airlines": T.StructType(
        [T.StructField("airlineid", _S), T.StructField("name", _S), T.StructField("hub", _S)]
    ),
    "flights": T.StructType(
        [
            T.StructField("flightid", _S),
            T.StructField("source", _S),
            T.StructField("dest", _S),
            T.StructField("airlineid", _S),
            T.StructField("local_departing_time", _S),
            T.StructField("local_arrival_time", _S),
        ]
    ),
    "customers": T.StructType(
        [
            T.StructField("customerid", _S),
            T.StructField("name", _S),
            T.StructField("birthdate", T.DateType()),
            T.StructField("frequentflieron", _S),
        ]
    ),
    "flewon": T.StructType(
        [
            T.StructField("flightid", _S),
            T.StructField("customerid", _S),
            T.StructField("flightdate", T.DateType()),
        ]
    ),
    "flewon_changes": T.StructType(
        [
            T.StructField("change_id", T.LongType()),
            T.StructField("op", _S),
            T.StructField("flightid", _S),
            T.StructField("customerid", _S),
            T.StructField("flightdate", T.DateType()),
            T.StructField("changed_at", T.TimestampType()),
        ]
    ),
    "messages": T.StructType(
        [
            T.StructField("msg_id", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("body", _S),
        ]
    ),
    "access_log": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", _S)]),
    "ratings": T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", _S)]),
    "txn_log": T.StructType([T.StructField("lsn", T.LongType()), T.StructField("record", _S)]),
    "kv_rows": T.StructType([T.StructField("id", _S), T.StructField("a", _S)]),
    "locks": T.StructType(
        [
            T.StructField("object_id", _S),
            T.StructField("txn_id", T.LongType()),
            T.StructField("mode", _S),
            T.StructField("granted", T.BooleanType()),
        ]
    ),
    "documents": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", _S),
            T.StructField("lang", _S),
            T.StructField("source", _S),
            T.StructField("n_chars", T.LongType()),
        ]
    ),
    "nation": T.StructType(
        [
            T.StructField("n_nationkey", T.IntegerType()),
            T.StructField("n_name", _S),
            T.StructField("n_regionkey", T.IntegerType()),
        ]
    ),
    "supplier": T.StructType(
        [
            T.StructField("s_suppkey", T.LongType()),
            T.StructField("s_name", _S),
            T.StructField("s_nationkey", T.IntegerType()),
            T.StructField("s_acctbal", T.DoubleType()),
        ]
    ),
}

#: Primary-key column of each table whose rows a key identifies.
PRIMARY_KEYS = {
    "airports": "airportid",
    "airlines": "airlineid",
    "flights": "flightid",
    "customers": "customerid",
}


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables under one folder: ``Tables(spark, root).flewon``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
