"""Running values over ordered groups of any size, and jobs built on them.

A plain window sends a whole group to one task. Here a group is cut into spans
of its order column: each span is worked on by itself, and only one total per
span goes through a window over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

HOUR_MICROS = 3_600_000_000


def running_max(df: DataFrame, name: str, value: Column, order: Sequence[str], keys: Sequence[str] = (),
                width: int = 1_000_000, inclusive: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``value`` on the rows before each row of its group.

    ``order`` lists columns that order a group's rows without ties, the first
    one a whole number that is cut into spans of ``width``. NULL values are
    passed over, NULL keys form a group, and a row with nothing before it gets
    NULL. With ``inclusive`` the row's own value counts too.
    """
    # A struct of the keys is never NULL itself, so groups with NULL keys join like others.
    cut = df.withColumns({
        "__group": F.struct(F.lit(0).alias("all"), *keys),
        "__span": F.floor(F.col(order[0]) / width),
        "__value": value,
    })
    totals = cut.groupBy("__group", "__span").agg(F.max("__value").alias("__total"))
    spans = Window.partitionBy("__group").orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("__group", "__span", F.max("__total").over(spans).alias("__earlier"))
    rows = Window.partitionBy("__group", "__span").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    out = cut.withColumn("__within", F.max("__value").over(rows)).join(earlier, ["__group", "__span"])
    return out.select(*df.columns, F.greatest("__within", "__earlier").alias(name))


def web_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per host: a request more than ``gap_minutes`` after the host's previous one opens a new visit.

    ``requests`` holds parsed log rows (``line_id, host, ts, path, size``). They
    are ordered by instant, so lines written late count at their own time.
    """
    rows = materialize(
        requests.select("line_id", "host", "path", "size", "ts", F.unix_micros("ts").alias("at")), "requests"
    )
    order = ["at", "line_id"]
    rows = running_max(rows, "previous", F.col("at"), order, ["host"], HOUR_MICROS)
    opens = F.col("previous").isNull() | (F.col("at") - F.col("previous") > gap_minutes * 60_000_000)
    rows = running_max(rows, "opened", F.when(opens, F.col("at")), order, ["host"], HOUR_MICROS, inclusive=True)
    return rows.groupBy("host", "opened").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("path").alias("n_paths"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
        F.min_by("path", F.struct("at", "line_id")).alias("entry_path"),
    ).drop("opened")


def late_changes(changes: DataFrame) -> DataFrame:
    """Per UTC day, the changes that arrived after one with a later time, and their delays in seconds.

    ``change_id`` is the order of arrival; a repeated delivery counts once.
    """
    at = F.unix_micros("changed_at")
    once = changes.select("change_id", at.alias("at")).dropDuplicates(["change_id"])
    seen = running_max(once, "latest", F.col("at"), ["change_id"])
    delay = F.when(F.col("latest") > F.col("at"), F.col("latest") - F.col("at"))
    day = F.date_from_unix_date(F.floor(F.col("at") / (24 * HOUR_MICROS)).cast("int"))
    return seen.groupBy(day.alias("change_date")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(delay).alias("n_late"),
        (F.avg(delay) / 1_000_000).alias("mean_delay_s"),
        (F.max(delay) / 1_000_000).alias("max_delay_s"),
    )
