"""Versioned table writes.

Every write lands in a new version folder ``<root>/<name>/v<ordinal>`` and
the table ``<name>`` of the catalog database ``quarry_store`` is re-pointed at
it. That database holds nothing else, so tables of other databases are never
touched. A job never
overwrites its own input and a rerun replaces the current version instead of
adding to it. Nothing here deletes a version; retention is left to the
operator of the storage.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import state_dir, store_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folder names of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def inputs_key(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present state of some inputs: it changes when files are added, removed or rewritten."""
    marks = []
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            marks.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    marks.sort()
    return hashlib.sha256(repr(marks).encode()).hexdigest()[:16]


@contextmanager
def resumable_run(spark: SparkSession, job: str, inputs: list[str]) -> Iterator[str]:
    """State folder for one run of ``job``.

    It is that of the newest run cut off on the same unchanged inputs, else a
    new one. A run that ends well is marked finished and never picked up again.
    Runs of one job on the same inputs must not overlap.
    """
    home = state_dir(spark, job, inputs_key(spark, inputs))
    cut_off = [r for r in list_dirs(spark, home) if not path_exists(spark, posixpath.join(home, r, "_FINISHED"))]
    run = posixpath.join(home, cut_off[-1] if cut_off else f"{time.time_ns():020d}")
    yield run
    fs, marker = _fs_and_path(spark, posixpath.join(run, "_FINISHED"))
    fs.create(marker).close()


#: Catalog database whose tables point at the newest versions.
DATABASE = "quarry_store"


class TableStore:
    """Named, versioned Parquet tables under one shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or store_dir(spark)

    def _table_dir(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def versions(self, name: str) -> list[str]:
        """Completed versions of ``name`` (those with a ``_SUCCESS`` marker), oldest first."""
        table = self._table_dir(name)
        return [
            d
            for d in list_dirs(self.spark, table)
            if d.startswith("v") and path_exists(self.spark, posixpath.join(table, d, "_SUCCESS"))
        ]

    def latest_path(self, name: str) -> str | None:
        vs = self.versions(name)
        return posixpath.join(self._table_dir(name), vs[-1]) if vs else None

    def paths_before(self, name: str, key: int) -> list[str]:
        """Completed versions of ``name`` written with a key smaller than ``key``, oldest first."""
        bound = f"v{key:020d}"
        return [posixpath.join(self._table_dir(name), v) for v in self.versions(name) if v < bound]

    def read_before(self, name: str, key: int) -> DataFrame | None:
        """The newest version of ``name`` whose key is smaller than ``key``."""
        paths = self.paths_before(name, key)
        return self.spark.read.parquet(paths[-1]) if paths else None

    def read_latest(self, name: str) -> DataFrame | None:
        path = self.latest_path(name)
        return self.spark.read.parquet(path) if path else None

    def write_version(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, key: int | None = None
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name``, register it, and return a scan of it.

        ``key`` orders versions explicitly (for example a stream's batch id):
        when a completed version with that key exists, the write is skipped,
        so a retried batch does not write twice. An attempt that died half way
        leaves an incomplete folder, which is ignored.
        """
        ordinal = f"{key:020d}" if key is not None else f"{time.time_ns():020d}"
        table = self._table_dir(name)
        if key is not None:
            done = [v for v in self.versions(name) if v.startswith(f"v{ordinal}-")]
            if done:
                path = posixpath.join(table, done[0])
                self.register(name, path)
                return self.spark.read.parquet(path)
        path = posixpath.join(table, f"v{ordinal}-{uuid.uuid4().hex[:8]}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.register(name, path)
        return self.spark.read.parquet(path)

    def append(self, stored_path: str, added: DataFrame, name: str) -> None:
        """Publish the Parquet rows at ``stored_path`` together with ``added`` as the view ``name``.

        Only the added rows are written; the stored ones are read where they
        lie. A rerun adds to the same stored rows, so nothing is added twice.
        """
        fs, stored = _fs_and_path(self.spark, stored_path)
        self.write_version(added, f"{name}_added")
        columns = ", ".join(f"`{c}`" for c in added.columns)
        scans = [
            f"SELECT {columns} FROM parquet.`{path}`"
            for path in (fs.makeQualified(stored).toString(), self.latest_path(f"{name}_added"))
        ]
        full = f"{DATABASE}.`{name}`"
        if self.spark.catalog.tableExists(full) and self.spark.catalog.getTable(full).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {full}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS {' UNION ALL '.join(scans)}")

    def register(self, name: str, path: str) -> None:
        """Point the store's catalog table ``name`` at ``path`` (an external Parquet table)."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        self.spark.sql(f"DROP TABLE IF EXISTS {DATABASE}.`{name}`")
        self.spark.catalog.createTable(f"{DATABASE}.`{name}`", path=path, source="parquet")


def create_table_as(spark: SparkSession, df: DataFrame, name: str, mode: str = "replace") -> DataFrame:
    """Store a query result under ``name``.

    ``replace`` writes a new version and points the name at it;
    ``if_not_exists`` keeps an existing table and writes only when absent.
    """
    store = TableStore(spark)
    if mode == "if_not_exists" and store.latest_path(name):
        return store.read_latest(name)
    if mode not in ("replace", "if_not_exists"):
        raise ValueError(f"unknown mode {mode!r}")
    return store.write_version(df, name)
