"""User code as Spark operators: per-row maps, flat maps and user-defined aggregates.

These are the slow path and exist for logic that built-in expressions cannot
state. All three move data to Python in Arrow batches, never row by row
across the JVM boundary.

``reduce_udaf`` aggregates in two phases like Spark's own aggregates: each
partition first folds its rows into one partial state per key, and only the
partial states are shuffled and merged, so a key holding a third of the rows
ships one state per partition instead of its rows. States are merged in a tree:
a task takes those of every ``BRANCHES``-th partition, then one task per key the
results, so no task holds the states of all partitions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Groups of partitions whose partial states are merged apart.
BRANCHES = 64


def map_udf(df: DataFrame, fn: Callable[..., pd.Series], return_type, input_cols: Sequence[str], name: str) -> DataFrame:
    """Add column ``name`` = ``fn(*input series)``, evaluated on whole Arrow batches."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in input_cols]))


def flat_map_udtf(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str) -> DataFrame:
    """Zero or more output rows per input row; ``fn`` maps a row dict to row dicts."""
    out_schema = df.sparkSession.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [r for rec in pdf.to_dict("records") for r in fn(rec)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def reduce_udaf(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    init: Callable[[], Any],
    update: Callable[[Any, Any], Any],
    merge: Callable[[Any, Any], Any],
    final: Callable[[Any], Any],
    result_type: T.DataType,
    name: str = "result",
) -> DataFrame:
    """Aggregate ``value`` per ``keys`` with user functions ``init/update/merge/final``.

    Partial states are pickled into a binary column between the two phases.
    """
    keys = list(keys)
    partial_schema = T.StructType(
        [f for f in df.select(*keys).schema.fields] + [T.StructField("__state", T.BinaryType())]
    )

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, fields = {}, []
        for batch in batches:  # plain Python values, so a NULL is None and integers stay integers
            fields = list(batch.schema)[:-1]
            for *k, v in zip(*(c.to_pylist() for c in batch.columns)):
                k = tuple(k)
                states[k] = update(states[k] if k in states else init(), v)
        if states:
            rows = [pa.array([k[i] for k in states], f.type) for i, f in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([*rows, pa.array([pickle.dumps(s) for s in states.values()], pa.binary())], names=keys + ["__state"])

    part = df.select(*keys, value).mapInArrow(partials, partial_schema).withColumn("__branch", F.spark_partition_id() % BRANCHES)
    out_schema = T.StructType(
        [f for f in df.select(*keys).schema.fields] + [T.StructField(name, result_type)]
    )

    def merged(pdf: pd.DataFrame) -> Any:
        state = init()
        for blob in pdf["__state"]:
            state = merge(state, pickle.loads(blob))
        return state

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[keys].head(1).assign(__state=pickle.dumps(merged(pdf)))

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        row = {k: pdf[k].iloc[0] for k in keys}
        row[name] = final(merged(pdf))
        return pd.DataFrame([row], columns=keys + [name])

    branches = part.groupBy(*keys, "__branch").applyInPandas(combine, partial_schema)
    return branches.groupBy(*keys).applyInPandas(finish, out_schema)


def frequent_values(
    df: DataFrame, keys: Sequence[str], value: str, share: float = 0.01, allowed: float = 0.001, name: str = "n"
) -> DataFrame:
    """Values that make up at least ``share`` of a key's rows, in memory that doesn't grow with their number.

    Each state keeps up to ``2 / allowed`` counters. When it holds more than twice
    as many, all are lowered by the largest that must go, and the state's error grows by as much; merging two
    states adds their counters and errors. So no count is off by more than
    ``allowed`` of the rows. A value below ``share - allowed`` never appears.

    Returns the keys, the value, ``total`` rows of the key, ``n``, which is never
    below the true count, and ``max_error``, by which it may exceed it. NULL values take no part.
    """
    most = int(2 / allowed)

    def trimmed(state: tuple) -> tuple:
        total, error, counts = state
        if len(counts) <= 2 * most:
            return state
        cut = sorted(counts.values(), reverse=True)[most]
        return total, error + cut, {v: n - cut for v, n in counts.items() if n > cut}

    def update(state: tuple, v: Any) -> tuple:
        total, error, counts = state
        counts[v] = counts.get(v, 0) + 1
        return trimmed((total + 1, error, counts))

    def merge(a: tuple, b: tuple) -> tuple:
        counts = dict(a[2])
        for v, n in b[2].items():
            counts[v] = counts.get(v, 0) + n
        return trimmed((a[0] + b[0], a[1] + b[1], counts))

    def final(state: tuple) -> list[dict]:
        total, error, counts = state
        return [{value: v, "total": total, name: n + error, "max_error": error} for v, n in counts.items() if n + error >= share * total]

    kind = T.ArrayType(T.StructType([T.StructField(value, df.schema[value].dataType), *[T.StructField(n, T.LongType()) for n in ("total", name, "max_error")]]))
    known = df.where(F.col(value).isNotNull())
    found = reduce_udaf(known, keys, value, lambda: (0, 0, {}), update, merge, final, kind, "found")
    return found.select(*keys, F.inline("found"))


def change_points(ratings: DataFrame, baseline: int = 30, slack: float = 0.5, limit: float = 10.0) -> DataFrame:
    """Ratings at which a product turned lastingly better or worse, by cumulative sums.

    The first ``baseline`` ratings of a segment give its mean. Each later one adds
    what it lies above (or below) that mean by more than ``slack`` to a sum that
    never falls under zero; the rating that lifts a sum over ``limit`` ends the segment.
    Sums are kept as whole multiples of one over ``2 * baseline``, so they are exact.

    ``ratings`` has ``product_id, user_id, stars, seconds``. Every rating depends on
    those before it, so a table function reads each product in order, keeping a few numbers only.
    """
    unit = 2 * baseline
    slack_units, limit_units = round(slack * unit), round(limit * unit)

    class Follow:
        def __init__(self):
            self.segment, self.n, self.total, self.up, self.down = 1, 0, 0, 0, 0

        def eval(self, row):
            self.n += 1
            if self.n <= baseline:
                self.total += row["stars"]
                return
            above = row["stars"] * unit - 2 * self.total
            self.up, self.down = max(0, self.up + above - slack_units), max(0, self.down - above - slack_units)
            if max(self.up, self.down) > limit_units:
                yield row["product_id"], self.segment, row["seconds"], "up" if self.up > limit_units else "down", self.n, self.total / baseline
                self.segment, self.n, self.total, self.up, self.down = self.segment + 1, 0, 0, 0, 0

    follow = F.udtf(Follow, returnType="product_id string, segment int, seconds long, direction string, n_ratings long, baseline double")
    enough = F.count("*").over(Window.partitionBy("product_id"))
    rated = ratings.select("product_id", "user_id", "stars", "seconds", enough.alias("n")).where(F.col("n") > baseline).drop("n")
    found = follow(rated.asTable().partitionBy("product_id").orderBy("seconds", "user_id", "stars"))
    return found.select("product_id", "segment", F.timestamp_seconds("seconds").alias("changed_at"), "direction", "n_ratings", "baseline")
