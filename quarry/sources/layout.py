"""Key-ordered table layouts and the lookups that benefit from them.

A table written range-partitioned and sorted on a key keeps each file to a
disjoint key range, and Parquet row groups carry min/max statistics, so a
point or range filter on the key skips every file and row group whose range
cannot match. This is the scan-side equivalent of an ordered index.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def cluster_by_key(df: DataFrame, key: str, path: str, partitions: int | None = None) -> str:
    """Write ``df`` range-partitioned and sorted by ``key``; each file covers a disjoint key range.

    ``partitions`` defaults to the session's shuffle partition count;
    more partitions give smaller files. A partition is one file, so all rows
    of a key stay together.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, F.col(key))
        .sortWithinPartitions(key)
        .write.mode("errorifexists")
        .parquet(path)
    )
    return path


def point_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """All rows with ``key = value``; pushed to the scan as a Parquet filter."""
    return df.where(F.col(key) == F.lit(value))


def range_lookup(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= key <= hi`` in key order."""
    return df.where(F.col(key).between(F.lit(lo), F.lit(hi))).orderBy(key)


# ---------------------------------------------------------------- one layout for two keys

#: Buckets of the point key in a grid.
GRID_BUCKETS = 16


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_grid(df: DataFrame, key: str, day: str, path: str, buckets: int = GRID_BUCKETS) -> str:
    """Write ``df`` as a grid of folders: a bucket of ``key`` by a month of the date ``day``.

    One copy of the rows then serves both searches: for some values of ``key``
    only their buckets are read, for some days only their months. Within a file
    rows are sorted by day, so row groups of other days are skipped, and
    a Bloom filter tells row groups that lack a value of ``key``.
    """
    placed = df.withColumns({"key_bucket": _bucket(F.col(key), buckets), "month": F.date_format(day, "yyyy-MM")})
    dealt = placed.repartition("key_bucket", "month").sortWithinPartitions("key_bucket", "month", day, key)
    dealt.write.partitionBy("key_bucket", "month").option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path)
    return path


def search_grid(
    spark: SparkSession, path: str, schema: str, key: str, day: str, keys: Iterable | None = None, days: Iterable | None = None,
    buckets: int = GRID_BUCKETS,
) -> DataFrame:
    """Rows of a grid with one of the given ``keys`` and one of the given ``days``; None asks for all."""
    rows = spark.read.schema(f"{schema}, key_bucket int, month string").parquet(path)
    if keys is not None:
        found = sorted(set(keys))
        holders = [_bucket(F.lit(k), buckets) for k in found]
        rows = rows.where(F.col(key).isin(found) & F.col("key_bucket").isin(holders))
    if days is not None:
        found = sorted(set(days))
        rows = rows.where(F.col(day).isin(found) & F.col("month").isin(sorted({d.strftime("%Y-%m") for d in found})))
    return rows.drop("key_bucket", "month")
