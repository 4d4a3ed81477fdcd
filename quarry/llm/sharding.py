"""Shards of equal bytes by histogram sort."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_table
from quarry.session import materialize

LOW, HIGH = -(2**63), 2**63 - 1
#: Probes whose bytes are counted in one round: so many for each splitter, but no more than this in all.
PROBES_EACH, PROBES = 63, 1_000_000


def group_key(group: Column, row_id: Column) -> Column:
    """A 64-bit sort key that puts equal groups side by side.

    The high 40 bits hash the group, the low 24 bits the row, so a group that
    is larger than a shard can still be cut. The last ten bits differ between
    copies of a row that also share their id.
    """
    row = F.xxhash64(row_id).bitwiseAND(F.lit(0xFFFC00)).bitwiseOR(
        F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(0x3FF))
    )
    return F.xxhash64(group).bitwiseAND(F.lit(-0x1000000)).bitwiseOR(row)


def _below(keyed: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact rows and bytes whose key lies below each of the sorted probes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            cell = np.searchsorted(probes, batch.column(0).to_numpy(), side="right")
            rows += np.bincount(cell, minlength=len(rows))
            np.add.at(size, cell, batch.column(1).to_numpy())
        full = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(rows[full]), pa.array(size[full])], names=["cell", "n", "b"])

    cells = keyed.select("key", "size").mapInArrow(count, "cell long, n long, b long")
    found = cells.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("b").alias("b")).toArrow()
    rows, size = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    rows[found["cell"].to_numpy()], size[found["cell"].to_numpy()] = found["n"].to_numpy(), found["b"].to_numpy()
    return rows.cumsum()[:-1], size.cumsum()[:-1]


def find_splitters(keyed: DataFrame, targets: np.ndarray, tolerance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each target, in bytes, the key below which about so many bytes lie, and the rows below it.

    Each round counts the exact bytes below evenly spaced probes inside the
    brackets of all unsettled splitters, then narrows each bracket to the two
    keys around its target. A splitter settles when it is within its tolerance
    or its bracket holds a single key. The driver sees one count per probe,
    never rows, and looks all splitters up at once.
    """
    n_rows, n_bytes = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    keys, rows, size = np.array([LOW, HIGH]), np.array([0, n_rows]), np.array([0, n_bytes])
    while True:
        after = np.clip(np.searchsorted(size, targets, side="right"), 1, len(keys) - 1)
        nearer = np.where(targets - size[after - 1] <= size[after] - targets, after - 1, after)
        width = keys[after].astype(np.uint64) - keys[after - 1].astype(np.uint64)
        unsettled = (np.abs(size[nearer] - targets) > tolerance) & (width > 1)
        if not unsettled.any():
            return keys[nearer], rows[nearer]
        start, which = np.unique(keys[after - 1][unsettled], return_index=True)
        width = width[unsettled][which]
        each = max(1, min(PROBES_EACH * len(targets), PROBES) // len(start))
        step = np.arange(1, each + 1, dtype=np.uint64)
        inside = width[:, None] // (each + 1) * step + width[:, None] % (each + 1) * step // (each + 1)
        new = np.setdiff1d((start.astype(np.uint64)[:, None] + inside).view(np.int64), keys)
        more = _below(keyed, new)
        keys = np.concatenate([keys, new])
        order = np.argsort(keys)
        keys, rows, size = keys[order], np.concatenate([rows, more[0]])[order], np.concatenate([size, more[1]])[order]


def shard_by_bytes(rows: DataFrame, key: Column, size: Column, shards: int, part_bytes: int = 256 << 20) -> DataFrame:
    """Deal rows into ``shards`` of near-equal bytes, each in key order.

    ``key`` is a 64-bit integer and ``size`` the bytes of a row. Returns the
    rows as struct ``row`` with ``shard`` and ``slot``, the gapless position
    within the shard. Shards are cut into parts of about ``part_bytes`` so that
    each task sorts one part; the histogram already knows the rows before each
    part, which gives the slots without another pass. Shards differ by no more
    than 0.2% of their mean plus the largest row. With fewer rows than shards
    some shards stay empty; an empty table gives an empty result.
    """
    keyed = materialize(rows.select(F.struct("*").alias("row"), key.alias("key"), size.cast("long").alias("size")), "keyed")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    parts_each = max(1, math.ceil(total / shards / part_bytes))
    parts = shards * parts_each
    ends = np.arange(1, parts)
    targets = np.array([total * int(k) // parts for k in ends], np.int64)
    tolerance = np.where(ends % parts_each == 0, min(total // shards // 1000, total // parts // 20), total // parts // 20)
    cuts, rows_below = find_splitters(keyed, targets, tolerance)
    before = np.concatenate([[0], rows_below])
    before -= np.repeat(before[::parts_each], parts_each)

    @F.pandas_udf("part int, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(cuts, keys.to_numpy(), side="right")
        return pd.DataFrame({"part": part.astype(np.int32), "before": before[part]})

    placed = keyed.withColumn("at", place("key")).select("row", "key", F.col("at.part").alias("part"), F.col("at.before").alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    return placed.select(
        "row", F.expr(f"part div {parts_each}").cast("int").alias("shard"), (F.col("before") + within).cast("long").alias("slot")
    )


def training_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document; copies of a text lie side by side."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    out = shard_by_bytes(docs, group_key(F.col("text_hash"), F.col("doc_id")), F.col("size"), shards)
    return out.select("row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
