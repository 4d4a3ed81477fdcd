"""Streaming readers over Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.store import is_dir
from quarry.sources.tables import SCHEMAS, table_path


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file in a folder.

    New files landing in the folder are picked up in later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(root, name), SCHEMAS[name], max_files_per_trigger)
