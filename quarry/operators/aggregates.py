"""Aggregates, subquery-shaped filters and ranking.

Group state stays bounded: medians and modes are computed from value counts
(a histogram per group) rather than by holding every value of a group, and
global ranks are computed over the histogram of counts rather than in one
unpartitioned window over all keys. ``spread_groups`` deals a large table out
before it is grouped, so that no task holds more groups as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {
    "count": F.count,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "avg": F.avg,
    "count_distinct": F.count_distinct,
}

#: Rows that one task groups after ``spread_groups``, and the most where that would take over ``DIRECT_PARTS`` parts.
ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 1_250_000

#: Up to so many parts, Spark writes rows of a shuffle straight to their part; for more it first sorts a whole split in memory.
DIRECT_PARTS = 200


def spread_groups(df: DataFrame, keys: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys`` into parts of bounded size.

    A grouping on ``keys``, or on more columns, needs no further shuffle. It
    holds the groups of one part in memory, where grouping straight from the
    files holds those of a whole split. Rows are counted unless ``n_rows`` says
    how many there are.
    """
    n = df.count() if n_rows is None else n_rows
    parts = min(math.ceil(n / ROWS_PER_TASK), max(DIRECT_PARTS, math.ceil(n / MOST_ROWS_PER_TASK)))
    return df.repartition(max(1, parts), *keys)


def _agg_exprs(aggs: Sequence[tuple[str, str, str]]) -> list[Column]:
    """``(function, column, alias)`` triples to aggregate expressions; ``*`` counts rows."""
    out = []
    for fn, column, alias in aggs:
        if fn == "count" and column == "*":
            out.append(F.count(F.lit(1)).alias(alias))
        else:
            out.append(_AGGS[fn](F.col(column)).alias(alias))
    return out


def global_aggregate(df: DataFrame, aggs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row: COUNT is 0 on empty input, every other aggregate NULL."""
    return df.agg(*_agg_exprs(aggs))


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The same per group; partial aggregation runs before the shuffle."""
    return df.groupBy(*keys).agg(*_agg_exprs(aggs))


def average(df: DataFrame, column: str, keys: Sequence[str] = (), name: str = "average") -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(column).alias(name))


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """``keys + (value, cnt)``: how often each non-NULL value occurs per group."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def median_from_counts(counts: DataFrame, keys: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median per group from value counts: the middle value, or the mean of the two middles.

    Counts are merged before the shuffle, so a group with billions of rows but
    few distinct values costs no more than its distinct values.
    """
    return counts.groupBy(*keys).agg(F.percentile("value", F.lit(0.5), F.col("cnt")).alias(name))


def mode_from_counts(counts: DataFrame, keys: Sequence[str] = (), name: str = "mode") -> DataFrame:
    """Most frequent value per group, the lowest value on ties."""
    best = F.min_by(F.col("value"), F.struct(-F.col("cnt"), F.col("value")))
    return counts.groupBy(*keys).agg(best.alias(name))


def _counts_with_nulls(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Value counts in which a NULL counts zero times, so a group of NULLs is still there."""
    return df.groupBy(*keys, F.col(column).alias("value")).agg(F.count(column).alias("cnt"))


def median(df: DataFrame, column: str, keys: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median per group (NULLs ignored; NULL for an empty group)."""
    return median_from_counts(_counts_with_nulls(df, column, keys), keys, name)


def mode(df: DataFrame, column: str, keys: Sequence[str] = (), name: str = "mode") -> DataFrame:
    """Most frequent non-NULL value per group, lowest on ties."""
    return mode_from_counts(_counts_with_nulls(df, column, keys), keys, name)


def having(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[tuple[str, str, str]], condition: Column,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Group, keep groups where ``condition`` holds, then drop helper aggregates."""
    return group_aggregate(df, keys, aggs).where(condition).drop(*drop)


def count_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str = "n_distinct") -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def null_aware_aggregate(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """``count(*)`` against ``count(col)``, ``sum(col)``; NULL keys form one group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(column).alias("n_values"),
        F.sum(column).alias("total"),
    )


def count_with_zeros(
    parent: DataFrame, child: DataFrame, on: str, where: Column | None = None, name: str = "n"
) -> DataFrame:
    """Child count per (filtered) parent row, parents without children shown with 0.

    The parent is filtered before the outer join, so the filter cannot turn
    the outer join into an inner one.
    """
    p = parent if where is None else parent.where(where)
    counts = child.groupBy(on).agg(F.count(F.lit(1)).alias(name))
    return p.join(counts, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose value equals the global maximum (a scalar subquery)."""
    return df.where(F.col(column) == df.agg(F.max(column)).scalar())


def rank_by_count(
    df: DataFrame, key: str, count_name: str = "n", rank_name: str = "rank", counts: DataFrame | None = None
) -> DataFrame:
    """Rank keys by row count; ties share a rank and the next ranks are skipped.

    rank = 1 + number of keys with a strictly larger count. The ordered window
    runs over the histogram of counts (one row per distinct count), which is
    far smaller than the key set, and the ranks are joined back.
    """
    if counts is None:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    hist = counts.groupBy(count_name).agg(F.count(F.lit(1)).alias("__keys"))
    w = Window.orderBy(F.desc(count_name)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        count_name, (F.coalesce(F.sum("__keys").over(w), F.lit(0)) + 1).cast("int").alias(rank_name)
    )
    return counts.join(ranks, count_name)


def argmax_per_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Rows at their group's maximum of ``column``, ties kept."""
    best = df.groupBy(*keys).agg(F.max(column).alias("__best"))
    return df.join(best, list(keys)).where(F.col(column) == F.col("__best")).drop("__best")


def consecutive_day_pair(df: DataFrame, entity: str, date: str, distinct_on: str | None = None) -> DataFrame:
    """Entities with exactly two rows, dated on consecutive calendar days.

    With ``distinct_on`` the two rows must also differ in that column.
    """
    aggs = [
        F.count(F.lit(1)).alias("__n"),
        F.min(date).alias("__first"),
        F.max(date).alias("__last"),
    ]
    if distinct_on:
        aggs.append(F.count_distinct(distinct_on).alias("__k"))
    g = df.groupBy(entity).agg(*aggs)
    cond = (F.col("__n") == 2) & (F.datediff("__last", "__first") == 1)
    if distinct_on:
        cond = cond & (F.col("__k") == 2)
    return g.where(cond).select(entity)


def join_cardinality_profile(
    left: DataFrame, right: DataFrame, on: str, by: str
) -> DataFrame:
    """Actual join size and key skew of ``left ⋈ right`` per ``by`` slice of ``right``.

    Keys are counted on each side first and only the per-key counts are
    joined, so the profile never materialises the join itself.
    """
    lcounts = left.groupBy(on).agg(F.count(F.lit(1)).alias("nl"))
    rcounts = right.groupBy(by, on).agg(F.count(F.lit(1)).alias("nr"))
    j = rcounts.join(lcounts, on, "left").fillna(0, ["nl"])
    hot = F.when(F.col("nl") > 0, F.struct(-F.col("nl"), F.col(on)))
    return j.groupBy(by).agg(
        F.sum("nl").cast("long").alias("left_rows"),
        F.sum(F.col("nl") * F.col("nr")).cast("long").alias("join_rows"),
        F.count(F.when(F.col("nl") > 0, F.col(on))).alias("distinct_keys"),
        F.coalesce(F.max("nl"), F.lit(0)).cast("long").alias("max_key_rows"),
        F.min(hot).getField(on).alias("hot_key"),
    )
