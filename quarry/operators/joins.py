"""Join kinds: equi, outer, theta, natural, semi/anti, and rewritten OR joins.

Join algorithms are Spark's choice by default. Spark broadcasts a side only
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles both sides; AQE re-plans from measured sizes and
splits skewed partitions. The ``strategy`` arguments only add a hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HINTS = {"hash": "shuffle_hash", "merge": "merge", "broadcast": "broadcast", "nested_loop": "shuffle_replicate_nl"}


def _hinted(df: DataFrame, strategy: str | None) -> DataFrame:
    if strategy is None:
        return df
    return df.hint(_HINTS[strategy])


def qualify(df: DataFrame, name: str) -> DataFrame:
    """Prefix every column with ``name_`` so both sides of a join stay addressable."""
    return df.select(*[F.col(c).alias(f"{name}_{c}") for c in df.columns])


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Equality join on paired key lists; both sides' key columns are kept."""
    r = _hinted(right, strategy)
    cond = [left[lk] == r[rk] for lk, rk in zip(left_keys, right_keys)]
    return left.join(r, cond, how)


def hash_join(left, right, left_key, right_key):
    """Inner equi-join with the right side built into a hash table."""
    return equi_join(left, right, [left_key], [right_key], "inner", "hash")


def sort_merge_join(left, right, left_key, right_key):
    """Inner many-to-many equi-join by sorting both sides."""
    return equi_join(left, right, [left_key], [right_key], "inner", "merge")


def nested_loop_join(left, right, left_key, right_key, force: bool = False):
    """Inner equi-join; ``force`` asks for a replicated nested loop (quadratic)."""
    return equi_join(left, right, [left_key], [right_key], "inner", "nested_loop" if force else None)


def left_outer_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def right_outer_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "right")


def full_outer_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Both sides kept, NULL where a side has no match; chainable."""
    return left.join(right, on, "full")


def theta_join(left: DataFrame, right: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join on an arbitrary condition such as ``a < b`` or ``a + b = 40``.

    With no equality in the condition Spark must compare all pairs; keep the
    smaller side small (Spark broadcasts it when its size allows), or use
    :func:`interval_join` where the condition asks what lies within a span.
    """
    return left.join(right, condition, how)


def interval_join(points: DataFrame, spans: DataFrame, point: str, start: str, end: str) -> DataFrame:
    """Rows of ``points`` with the rows of ``spans`` whose ``start <= point < end``; whole numbers.

    Such a condition holds no equality, so Spark would compare all pairs. Here
    spans of similar length share a level, on which time is cut into bins as
    wide as the longest of them: a span touches two bins at most, a point lies
    in one, and they meet by an equality on level and bin. A NULL or empty span
    holds no point. Column names of both sides must differ.
    """
    length = F.col(end) - F.col(start)
    level = F.length(F.bin(length - 1))  # the least power of two that is no shorter than the span
    bin_of = lambda value, level: F.call_function("shiftright", value.cast("long"), level)
    placed = spans.where(length > 0).withColumn("__level", level)
    levels = F.array_sort(F.collect_set("__level"))  # at most 64, as lengths are 64-bit numbers
    used = placed.agg(levels).scalar()
    first, last = bin_of(F.col(start), F.col("__level")), bin_of(F.col(end) - 1, F.col("__level"))
    binned = placed.withColumn("__bin", F.explode(F.array_distinct(F.array(first, last))))
    asked = points.withColumn("__level", F.explode(used)).withColumn("__bin", bin_of(F.col(point), F.col("__level")))
    within = (F.col(start) <= F.col(point)) & (F.col(point) < F.col(end))
    return asked.join(binned, ["__level", "__bin"]).where(within).drop("__level", "__bin")


def cross_join(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """All pairs, columns qualified by relation name (quadratic by definition)."""
    return qualify(left, left_name).crossJoin(qualify(right, right_name))


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equality on every shared column name, one copy of each kept."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("natural join needs at least one shared column")
    return left.join(right, shared, how)


def multiway_join(frames: Sequence[DataFrame], conditions: Sequence, how: str = "inner") -> DataFrame:
    """Chain ``frames[0] ⋈ frames[1] ⋈ ...`` with ``conditions[i]`` joining frame ``i+1``."""
    out = frames[0]
    for frame, cond in zip(frames[1:], conditions):
        out = out.join(frame, cond, how)
    return out


def two_hop_join(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Self-join: every ``(src, dst)`` reached in exactly two hops, with the middle node."""
    a = edges.select(F.col(src).alias("src"), F.col(dst).alias("mid"))
    b = edges.select(F.col(src).alias("mid"), F.col(dst).alias("dst"))
    return a.join(b, "mid").select("src", "mid", "dst")


def semi_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows with at least one match (``IN``/``EXISTS``); never duplicates a left row."""
    return left.join(right, on, "left_semi").select(*left.columns)


def anti_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None, null_aware: bool = False
) -> DataFrame:
    """Left rows with no match.

    ``null_aware`` gives SQL ``NOT IN``: a NULL among the right keys makes
    every comparison UNKNOWN and empties the result, and a NULL left key
    qualifies only when there is no right row at all. Otherwise this is ``NOT EXISTS``.
    """
    right_key = right_key or left_key
    if not null_aware:
        return left.join(right, left[left_key] == right[right_key], "left_anti")
    rk = right.select(F.col(right_key).alias("__rk"))
    has_null = rk.where(F.col("__rk").isNull()).limit(1).select(F.lit(True).alias("__null"))
    any_row = rk.limit(1).select(F.lit(True).alias("__any"))
    kept = left.where(F.col(left_key).isNotNull()).join(rk, F.col(left_key) == F.col("__rk"), "left_anti")
    unknown = left.where(F.col(left_key).isNull()).join(any_row, how="left_anti")
    return kept.join(has_null, how="left_anti").unionByName(unknown)


def null_wildcard_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Match when keys are equal or either is NULL (NULL matches everything).

    Written as three disjoint branches so no branch needs an OR condition:
    equal non-NULL keys, NULL on the left, and NULL on the right.
    """
    lk, rk = left[left_key], right[right_key]
    equal = left.join(right, lk == rk, "inner")
    left_null = left.where(lk.isNull()).crossJoin(right)
    right_null = left.where(lk.isNotNull()).crossJoin(right.where(rk.isNull()))
    return equal.union(left_null).union(right_null)


def either_key_join(
    left: DataFrame, keys: Sequence[str], right: DataFrame, right_key: str, name: str = "matched_key"
) -> DataFrame:
    """Join where ``right_key`` equals any of ``keys`` (``a = id OR b = id``).

    Each left row is exploded to its distinct key values first, so the join is
    a plain equi-join and a row matching through two keys appears once.
    """
    exploded = left.withColumn(name, F.explode(F.array_distinct(F.array(*[F.col(k) for k in keys]))))
    return exploded.join(right, exploded[name] == right[right_key], "inner")
