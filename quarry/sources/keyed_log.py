"""Keyed state that a stream appends to, so that a batch costs what it changes.

Each batch adds one run of rows, split into buckets of their key. When
``fanout`` runs of one length are complete, they are merged into one run of
``fanout`` times that length, and so on; a reader takes the few longest runs
that cover the batches it asks for. Over all batches a row is rewritten once for
each length, however large the state has grown.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.store import list_dirs, path_exists


class KeyedLog:
    """Runs of rows under ``root``, with columns ``schema`` and in buckets of ``key``.

    ``merge`` turns all rows of a key into those that replace them; it may be
    applied in any grouping and order. Batches are numbered from 0 without gaps.
    Replaced runs stay in storage until its owner clears them.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, key: Sequence[str], merge: Callable[[DataFrame], DataFrame],
        buckets: int = 16, fanout: int = 8,
    ):
        self.spark, self.root, self.schema, self.key = spark, root, schema, list(key)
        self.merge, self.buckets, self.fanout = merge, buckets, fanout

    def bucket(self, *key: Column | str) -> Column:
        """Bucket of a row with these key values."""
        return F.pmod(F.xxhash64(*(key or self.key)), F.lit(self.buckets)).cast("int")

    def _run(self, first: int, length: int) -> str | None:
        """Folder of the complete run of ``length`` batches from ``first``; a write cut short leaves none."""
        home = posixpath.join(self.root, f"from-{first}-length-{length}")
        attempts = (posixpath.join(home, a) for a in list_dirs(self.spark, home))
        return next((a for a in attempts if path_exists(self.spark, posixpath.join(a, "_SUCCESS"))), None)

    def _write(self, rows: DataFrame, first: int, length: int) -> None:
        path = posixpath.join(self.root, f"from-{first}-length-{length}", uuid.uuid4().hex)
        dealt = rows.withColumn("bucket", self.bucket()).repartition("bucket")
        dealt.write.partitionBy("bucket").parquet(path)

    def runs(self, first: int, end: int) -> list[str]:
        """The longest complete runs that together hold the batches from ``first`` up to ``end``."""
        found = []
        while first < end:
            length = 1
            while first % (length * self.fanout) == 0 and first + length * self.fanout <= end:
                length *= self.fanout
            while (run := self._run(first, length)) is None:
                if length == 1:
                    raise ValueError(f"batch {first} is missing from {self.root}")
                length //= self.fanout
            found.append(run)
            first += length
        return found

    def next_batch(self) -> int:
        """Number of the first batch that is not complete."""
        batch = 0
        while True:
            length = 1
            while batch % (length * self.fanout) == 0 and self._run(batch, length * self.fanout):
                length *= self.fanout
            if self._run(batch, length) is None:
                return batch
            batch += length

    def _read(self, runs: list[str]) -> DataFrame:
        schema = f"{self.schema}, bucket int"
        scans = [self.spark.read.schema(schema).parquet(run) for run in runs]
        return reduce(DataFrame.union, scans) if runs else self.spark.createDataFrame([], schema)

    def append(self, batch: int, rows: DataFrame) -> None:
        """Add the rows of one batch, unless an earlier attempt has, and merge the runs that it completes."""
        if self._run(batch, 1) is None:
            self._write(rows, batch, 1)
        length = self.fanout
        while (batch + 1) % length == 0:
            first = batch + 1 - length
            if self._run(first, length) is None:
                parts = [run for at in range(first, batch + 1, length // self.fanout) for run in self.runs(at, at + length // self.fanout)]
                self._write(self.merge(self._read(parts).drop("bucket")), first, length)
            length *= self.fanout

    def before(self, batch: int, buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of all batches before ``batch``, not merged with each other.

        With ``buckets``, files of other buckets are not opened.
        """
        rows = self._read(self.runs(0, batch))
        return (rows if buckets is None else rows.where(F.col("bucket").isin(list(buckets)))).drop("bucket")
