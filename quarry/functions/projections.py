"""Table-wide projections of the scalar functions, each made of Spark built-ins only."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalar import (
    floor_div, hms_seconds, split_lines, split_single_space, strict_iso_date, words,
)


def string_functions(df: DataFrame, column: str) -> DataFrame:
    """Length, a slice, lower case, concatenation and space-joined words of a text column."""
    c = F.col(column)
    return df.select(
        "*",
        F.char_length(c).alias(f"{column}_length"),
        F.substring(c, 2, 11).alias(f"{column}_slice"),
        F.lower(c).alias(f"{column}_lower"),
        F.concat(c, F.lit("!")).alias(f"{column}_concat"),
        F.array_join(words(c), " ").alias(f"{column}_words_joined"),
    )


def tokenize(df: DataFrame, column: str, mode: str = "whitespace", name: str = "tokens") -> DataFrame:
    """Tokens of a text column: ``whitespace`` runs, every ``space`` (empty tokens kept) or ``lines``."""
    splitters = {"whitespace": words, "space": split_single_space, "lines": split_lines}
    return df.withColumn(name, splitters[mode](column))


def date_parts(df: DataFrame, column: str) -> DataFrame:
    d = F.col(column)
    return df.select("*", F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"))


def parse_dates(df: DataFrame, column: str, fmt: str = "yyyy-MM-dd", name: str | None = None) -> DataFrame:
    """Text to date, or to timestamp if the format has a time of day.

    Text not in the format, or an impossible date or time, gives NULL. The new
    column is named ``<column>_date`` by default, for timestamps too.

    Month is ``MM`` and minute ``mm``: a pattern written ``yyyy-mm-dd`` would
    read minutes and silently give January.
    """
    name = name or f"{column}_date"
    if fmt == "yyyy-MM-dd":
        parsed = strict_iso_date(column)
    elif re.search("[ahHkKmsS]", re.sub("'[^']*'", "", fmt)):
        parsed = F.try_to_timestamp(F.col(column), F.lit(fmt))
    else:
        parsed = F.try_to_date(F.col(column), fmt)
    return df.withColumn(name, parsed)


def time_arithmetic(df: DataFrame, start: str, end: str) -> DataFrame:
    """Two ``HH:MM:SS`` columns: start plus one hour, end minus start, its hours and minutes."""
    s, e = hms_seconds(start), hms_seconds(end)
    dur = e - s
    return df.select(
        "*",
        F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (s + 3600).cast("decimal(18,6)")).alias("start_plus_1h"),
        F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), dur.cast("decimal(18,6)")).alias("duration"),
        F.floor(dur / 3600).cast("int").alias("duration_hours"),
        F.floor((dur % 3600) / 60).cast("int").alias("duration_minutes"),
    )


def math_functions(df: DataFrame, a: str, b: str) -> DataFrame:
    """Arithmetic with NULL propagation, ``abs``, floor division and safe casts."""
    x, y = F.col(a), F.col(b)
    return df.select(
        "*",
        (x + y).alias("sum"),
        (x - y).alias("difference"),
        (x * y).alias("product"),
        F.try_divide(x, y).alias("quotient"),
        F.abs(x).alias("abs"),
        floor_div(a, b).alias("floor_quotient"),
        x.cast("string").alias("as_text"),
        x.cast("string").try_cast("long").alias("round_trip"),
    )


def array_functions(df: DataFrame, column: str) -> DataFrame:
    """Size, first element, sorted copy, minimum, membership and difference of an array column."""
    a = F.col(column)
    return df.select(
        "*",
        F.size(a).alias("n"),
        F.get(a, 0).alias("first"),
        F.array_sort(a).alias("sorted"),
        F.array_min(a).alias("minimum"),
        F.array_contains(a, F.get(a, 0)).alias("has_first"),
        F.filter(a, lambda v: v != F.get(a, 0)).alias("without_first"),
    )


def json_fields(df: DataFrame, column: str, schema, fields: list[str]) -> DataFrame:
    """Parse a JSON text column against ``schema``; add each field and whether it is present."""
    parsed = F.from_json(F.col(column), schema)
    cols = []
    for f in fields:
        cols.append(parsed.getField(f).alias(f))
        cols.append(parsed.getField(f).isNotNull().alias(f"has_{f}"))
    return df.select("*", *cols)
