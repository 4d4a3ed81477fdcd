"""Readers and parsers for raw text: lines, JSON lines, web-server logs and rating lines.

Parsing is done with Spark's regular-expression and date functions, so a
malformed line costs one failed match, never a Python call; lines that do
not parse are kept and flagged instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import split_single_space

# Common Log Format with single spaces:
#   host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "method path protocol" status size
# The month is an English abbreviation, status three digits, size digits or '-'.
ACCESS_LOG_PATTERN = (
    r"^(\S+) (\S+) (\S+) \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4})"
    r":(\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] \"(\S+) (\S+) (\S+)\" (\d{3}) (\d+|-)\z"
)

ACCESS_LOG_COLUMNS = [
    "host", "ident", "user_name", "ts", "local_date", "method", "path", "protocol", "status", "size",
]

# A rating line starts with a user id and a product id, e.g. "user12 product8 4 1342700025".
USER_ID_PATTERN = r"^user\d+\z"
PRODUCT_ID_PATTERN = r"^product\d+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, corrupt: str = "_corrupt_record", **options: str) -> DataFrame:
    """One nested document per line, parsed against ``schema``; bad lines keep their text in ``corrupt``.

    ``options`` go to Spark's JSON reader.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    return (
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .options(**options)
        .json(path)
    )


def parse_access_log(logs: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Typed access-log rows; a line that does not match gets ``bad = true`` and NULL fields.

    ``ts`` is the UTC instant (the written offset applied); ``local_date`` is
    the calendar date as written, before the offset, which is the day the
    server's own clock showed. A line that matches but names no real date, such
    as 31 February, is good and has neither.
    """
    line = F.col(line_col)
    good = F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))
    # A matching line splits at single spaces into exactly ten tokens:
    # host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "method path protocol" status size
    t = F.split(line, " ", -1)

    def tok(i: int):
        return F.get(t, i)

    stamp = F.concat(F.substring(tok(3), 2, 20), F.lit(" "), F.substring(tok(4), 1, 5))
    ts = F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    local_date = F.try_to_date(F.substring(tok(3), 2, 11), "dd/MMM/yyyy")
    size = F.when(tok(9) == "-", F.lit(0).cast("long")).otherwise(tok(9).try_cast("long"))
    fields = {
        "host": tok(0),
        "ident": tok(1),
        "user_name": tok(2),
        "ts": ts,
        "local_date": local_date,
        "method": F.substr(tok(5), F.lit(2), F.length(tok(5)) - 1),
        "path": tok(6),
        "protocol": F.substr(tok(7), F.lit(1), F.length(tok(7)) - 1),
        "status": tok(8).try_cast("int"),
        "size": size,
    }
    return logs.select(
        F.col(id_col),
        *[F.when(good, expr).alias(name) for name, expr in fields.items()],
        (~good).alias("bad"),
    )


def read_edges(lines: DataFrame, line_col: str = "line", src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct edges from the first two single-space fields of each line; ids stay strings.

    Lines with fewer than two fields, or an empty field, give no edge.
    """
    parts = split_single_space(line_col)
    return (
        lines.select(F.get(parts, 0).alias(src), F.get(parts, 1).alias(dst))
        .where((F.length(src) > 0) & (F.length(dst) > 0))
        .distinct()
    )


def rating_edges(ratings: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct ``(user_id, product_id)`` edges from rating lines.

    Fields are the pieces between single spaces; a line yields an edge only
    when its first two fields are a user id and a product id. Ids stay strings.
    """
    e = read_edges(ratings, line_col, "user_id", "product_id")
    return e.where(F.col("user_id").rlike(USER_ID_PATTERN) & F.col("product_id").rlike(PRODUCT_ID_PATTERN))


def rating_events(ratings: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct ``(user_id, product_id, stars, seconds)`` from lines of exactly these four fields, stars 1 to 5."""
    parts = split_single_space(line_col)
    fields = [F.get(parts, i).alias(name) for i, name in enumerate(("user_id", "product_id", "stars", "seconds"))]
    whole = F.col("stars").rlike(r"^[1-5]\z") & F.col("seconds").rlike(r"^\d+\z")
    events = ratings.where(F.size(parts) == 4).select(*fields).distinct()
    events = events.where(F.col("user_id").rlike(USER_ID_PATTERN) & F.col("product_id").rlike(PRODUCT_ID_PATTERN) & whole)
    return events.select("user_id", "product_id", F.col("stars").cast("int").alias("stars"), F.col("seconds").cast("long").alias("seconds"))


def timed_rating_edges(ratings: DataFrame, before: int, line_col: str = "line") -> DataFrame:
    """``(user_id, product_id, old)`` from rating lines of four fields: user, product, stars and unix seconds.

    An edge is old when one of its lines is older than ``before``.
    """
    parts = split_single_space(line_col)
    return (
        ratings.where(F.size(parts) == 4)
        .select(F.get(parts, 0).alias("user_id"), F.get(parts, 1).alias("product_id"), F.get(parts, 3).alias("seconds"))
        .where(
            F.col("user_id").rlike(USER_ID_PATTERN) & F.col("product_id").rlike(PRODUCT_ID_PATTERN)
            & F.col("seconds").rlike(r"^\d+\z")
        )
        .groupBy("user_id", "product_id")
        .agg(F.coalesce(F.bool_or(F.col("seconds").try_cast("long") < before), F.lit(False)).alias("old"))
    )
