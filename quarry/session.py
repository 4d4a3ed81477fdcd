"""Session construction and the shared folders a job writes to.

Jobs never pick a machine-local folder on their own. Checkpoints go to the
folder named by ``spark.checkpoint.dir``; table versions go to the folder
named by ``quarry.store.dir`` or, when that is unset, under the session's
warehouse folder. Both are shared storage on a cluster.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    The session time zone is UTC so that timestamps print and compare the same
    everywhere; AQE is on so joins and partition counts adapt at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _to_uri(spark: SparkSession, path: str) -> str:
    """Full URI of a path; one without a scheme lies on the cluster's default file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(found).toString()


def warehouse_dir(spark: SparkSession) -> str:
    return _to_uri(spark, spark.conf.get("spark.sql.warehouse.dir"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, from ``spark.checkpoint.dir``.

    When the setting is unset, a folder under the warehouse is chosen and
    registered, so ``DataFrame.checkpoint()`` works in every session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = posixpath.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(_to_uri(spark, configured))
    return sc.getCheckpointDir() or configured


def store_dir(spark: SparkSession, *parts: str) -> str:
    """Root of written table versions, with optional sub-folders."""
    root = spark.conf.get("quarry.store.dir", None)
    root = _to_uri(spark, root) if root else posixpath.join(warehouse_dir(spark), "quarry_store")
    return posixpath.join(root, *parts) if parts else root


def state_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for resumable job state (matching rounds, stream checkpoints)."""
    return posixpath.join(checkpoint_dir(spark), "quarry_state", *parts)


def materialize(df, label: str = "state", partition_by: str | None = None, compression: str | None = None):
    """Write ``df`` once under the checkpoint folder and return a scan of the files.

    This cuts the lineage like ``DataFrame.checkpoint()``, but computes the
    plan a single time (a reliable checkpoint of an uncached plan computes
    it twice). Iterative jobs use it for their per-round state, so a lost
    executor only costs the current round.
    """
    import uuid

    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), "quarry_rounds", f"{label}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_once(df):
    """Reliable checkpoint of ``df`` that computes its plan once.

    The plan is cached while the checkpoint files are written (an uncached
    plan would be computed a second time for the write), then uncached; the
    returned DataFrame reads the checkpoint files in ``spark.checkpoint.dir``.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
