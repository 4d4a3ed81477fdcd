"""Column expressions and small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialize

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's text falls in one fold; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def number_rows(docs: DataFrame, **computed: Column) -> DataFrame:
    """Rows packed as ``doc`` with a unique ``row_no``, written once to shared storage.

    ``computed`` columns are worked out in the same pass and stand beside them.

    Writing makes the numbers stable, so a join back on ``row_no`` is right
    even when ids are null or repeated, and no input column can clash with a
    working column.
    """
    return materialize(
        docs.select(
            F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_no"), *[c.alias(n) for n, c in computed.items()]
        ),
        "numbered",
    )


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column, null as empty."""
    return [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]


def map_texts(
    docs: DataFrame, fields: str, score: Callable[[list[bytes]], Iterable], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Apply ``score`` to the texts of each Arrow batch.

    ``score`` gets the UTF-8 texts (null as empty) and returns one sequence
    per field of ``fields``, a DDL string. The id column is passed through.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    added = T._parse_datatype_string(fields)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *added])
    kinds = [pa.int64() if f.dataType == T.LongType() else pa.int32() if f.dataType == T.IntegerType() else pa.float64() if f.dataType == T.DoubleType() else pa.string() for f in added]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = score(as_bytes(batch.column(1)))
            arrays = [pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    return source.mapInArrow(run, schema)


def linear_svm(x: np.ndarray, y: np.ndarray, c: float = 1.0, epochs: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    Dual coordinate descent on rows ``x`` with labels ``y`` of +1 and -1. The
    bias is learned as the weight of a constant feature.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    w, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    diagonal = (x * x).sum(1) + 0.5 / c
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (w @ x[i]) - 1 + alpha[i] * 0.5 / c) / diagonal[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                w += step * y[i] * x[i]
    return w[:-1], float(w[-1])


def labelled_sample(rows: DataFrame, most: int, per_label: bool = False) -> list[tuple[bytes, object]]:
    """At most ``most`` texts for fitting a classifier, as (text, label) pairs.

    ``rows`` has ``id``, ``text`` and ``label``; rows with a null text or label
    are passed over. They are taken in the order of a hash of their id, so the
    sample is random but the same in every run. With ``per_label`` the bound
    holds for each label, which keeps rare labels in.
    """
    known = rows.where("text is not null and label is not null").withColumn("order", F.xxhash64("id"))
    if per_label:
        place = F.row_number().over(Window.partitionBy("label").orderBy("order", "id"))
        known = known.withColumn("place", place).where(F.col("place") <= most)
    else:
        known = known.orderBy("order", "id").limit(most)
    found = known.select("order", "text", "label").collect()
    return [(text.encode(), label) for _, text, label in sorted(found, key=lambda r: (r[0], r[1]))]
