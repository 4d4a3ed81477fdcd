"""Column-expression helpers built only from Spark built-ins.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words in free text: space, tab, CR, LF, FF, VT.
WORD_PATTERN = r"[^ \t\r\n\f\u000B]+"

# Strict ISO calendar date as written, before it is parsed.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_blanks(c) -> Column:
    """Remove trailing blanks, as a fixed-width ``char(n)`` column is read."""
    return F.rtrim(col(c))


def hms_seconds(c) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` string; NULL when malformed."""
    s = col(c)
    ok = s.rlike(r"^\d{2}:\d{2}:\d{2}$")
    secs = (
        F.substring(s, 1, 2).cast("int") * 3600
        + F.substring(s, 4, 2).cast("int") * 60
        + F.substring(s, 7, 2).cast("int")
    )
    return F.when(ok, secs)


def time_of_day(c) -> Column:
    """An ``HH:MM:SS`` string as a day-time interval since midnight."""
    return F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), hms_seconds(c).cast("decimal(18,6)")
    )


def strict_iso_date(c) -> Column:
    """A ``yyyy-MM-dd`` string as a date; any other form or an impossible date gives NULL."""
    s = col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def words(c) -> Column:
    """Maximal runs of non-whitespace characters, as an array."""
    return F.regexp_extract_all(col(c), F.lit(WORD_PATTERN), 0)


def split_single_space(c) -> Column:
    """Split at every single space; repeated spaces leave empty tokens."""
    return F.split(col(c), " ", -1)


def split_lines(c) -> Column:
    """Split text at ``\\n``; a trailing newline leaves an empty last line."""
    return F.split(col(c), "\n", -1)


def date_parts(c) -> list[Column]:
    d = col(c)
    return [F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year")]


def same_day_of_year(a, b) -> Column:
    """True when two dates share month and day of month, the year ignored."""
    return (F.month(col(a)) == F.month(col(b))) & (F.dayofmonth(col(a)) == F.dayofmonth(col(b)))


def is_recent(c, as_of: Column, days: int) -> Column:
    """Timestamp within ``days`` before ``as_of``, both ends included."""
    ts = col(c)
    lower = as_of - F.make_dt_interval(F.lit(days))
    return (ts >= lower) & (ts <= as_of)


def floor_div(a, b) -> Column:
    """Floor division of integers; NULL on a zero divisor, NULL inputs propagate."""
    n, d = col(a).cast("long"), F.nullif(col(b).cast("long"), F.lit(0))
    below = (n % d != 0) & ((n < 0) != (d < 0))
    return F.call_function("div", n, d) - below.cast("long")


def truth_value(predicate: Column) -> Column:
    """A nullable boolean as the SQL truth value 'TRUE', 'FALSE' or 'UNKNOWN'."""
    return (
        F.when(predicate.isNull(), F.lit("UNKNOWN"))
        .when(predicate, F.lit("TRUE"))
        .otherwise(F.lit("FALSE"))
    )
