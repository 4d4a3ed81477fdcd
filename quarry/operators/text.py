"""Text, nested-document and web-log analyses.

Lists are collected only where the list *is* the answer (per-host paths,
per-key name lists); their order comes from an explicit sequence column,
never from the order rows happen to arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalar import split_lines, split_single_space, words


def long_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", more_than: int = 10) -> DataFrame:
    """Lines with more than ``more_than`` words: doc id, line number, first word, line, word count."""
    lines = docs.where(F.col(text).isNotNull()).select(
        F.col(doc_id), F.posexplode(split_lines(text)).alias("pos", "line")
    )
    w = lines.withColumn("__w", words("line"))
    return w.where(F.size("__w") > more_than).select(
        F.col(doc_id),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.get("__w", 0).alias("first_word"),
        "line",
        F.size("__w").cast("int").alias("n_words"),
    )


def bigram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each adjacent token pair, tokens split at every single space.

    Pairs are built inside each text by zipping the token array with itself
    shifted by one, so a pair never spans two texts; counting is a partial
    then final aggregation.
    """
    toks = docs.where(F.col(text).isNotNull()).select(split_single_space(text).alias("t"))
    n = F.size("t") - 1
    pairs = toks.where(F.size("t") > 1).select(
        F.explode(F.arrays_zip(F.slice("t", 1, n).alias("first"), F.slice("t", 2, n).alias("second"))).alias("p")
    )
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_nested_values(docs: DataFrame, array: str, field: str, name: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``field`` across every element of the nested ``array``."""
    name = name or field
    return (
        docs.select(F.explode(F.col(array)).alias("__e"))
        .select(F.col("__e").getField(field).alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
    )


def collect_nested_by_key(
    docs: DataFrame, key: str, array: str, field: str, order: str, name: str = "values"
) -> DataFrame:
    """Per key, ``field`` of every element of ``array``, ordered by ``order`` then array position.

    Repeats and NULL values are kept.
    """
    e = docs.select(F.col(key), F.col(order).alias("__o"), F.posexplode(F.col(array)).alias("__p", "__e"))
    g = e.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("__o", "__p", F.col("__e").getField(field).alias("v")))).alias("__l")
    )
    return g.select(key, F.transform("__l", lambda s: s["v"]).alias(name))


def present_on_all(df: DataFrame, entity: str, column: str, values: Sequence, exact: bool = False) -> DataFrame:
    """Entities seen with every listed value (relational division); repeats in the list count once.

    With ``exact`` the entity's set of values must equal the list.
    """
    wanted = sorted(set(values))
    if exact:
        g = df.groupBy(entity).agg(F.array_sort(F.collect_set(column)).alias("__s"))
        return g.where(F.col("__s") == F.array(*[F.lit(v) for v in wanted])).select(entity)
    hits = df.where(F.col(column).isin(wanted)).groupBy(entity).agg(F.count_distinct(column).alias("__k"))
    return hits.where(F.col("__k") == len(wanted)).select(entity)


def cogroup_days(
    logs: DataFrame, entity: str, day_col: str, value: str, order: str, day1, day2,
    names: tuple[str, str] = ("values_day1", "values_day2"),
) -> DataFrame:
    """For entities seen on both days, each day's values ordered by ``order``, repeats kept."""
    d = logs.where(F.col(day_col).isin(day1, day2))

    def day_list(day):
        return F.collect_list(F.when(F.col(day_col) == F.lit(day), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))

    g = d.groupBy(entity).agg(day_list(day1).alias("__a"), day_list(day2).alias("__b"))
    return g.where((F.size("__a") > 0) & (F.size("__b") > 0)).select(
        entity,
        F.transform(F.array_sort("__a"), lambda s: s["v"]).alias(names[0]),
        F.transform(F.array_sort("__b"), lambda s: s["v"]).alias(names[1]),
    )


def daily_status_counts(parsed: DataFrame) -> DataFrame:
    """Hits, distinct hosts and bytes per local day and status of parsed log rows."""
    ok = parsed.where(~F.col("bad"))
    return ok.groupBy("local_date", "status").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("host").alias("hosts"),
        F.sum("size").cast("long").alias("bytes"),
    )


def approx_distinct_per_day(parsed: DataFrame, column: str = "host", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` per local day (relative std. error ``rsd``)."""
    ok = parsed.where(~F.col("bad"))
    return ok.groupBy("local_date").agg(F.approx_count_distinct(column, rsd).cast("double").alias(f"approx_{column}s"))
