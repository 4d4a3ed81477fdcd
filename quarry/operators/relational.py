"""Selections, projections, renames, sorts, limits and set operations.

Each function is a thin, declarative composition: Catalyst pushes the
filters into the scan and prunes columns, so these cost nothing beyond what
the plan needs.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.scalar import col, truth_value

_COMPARISONS = {
    "==": operator.eq,
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def compare(left: Column, op: str, right) -> Column:
    try:
        return _COMPARISONS[op](left, right)
    except KeyError:
        raise ValueError(f"unknown comparison {op!r}") from None


def scan(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """All rows, or those where ``predicate`` is TRUE."""
    return df if predicate is None else df.where(predicate)


def filter_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Rows where ``column op value`` is TRUE (UNKNOWN rows are dropped)."""
    return df.where(compare(F.col(column), op, F.lit(value)))


def filter_columns(df: DataFrame, a: str, op: str, b: str) -> DataFrame:
    """Rows where one column compares TRUE against another."""
    return df.where(compare(F.col(a), op, F.col(b)))


def project(df: DataFrame, *exprs) -> DataFrame:
    """Bag projection; columns or computed expressions."""
    return df.select(*exprs)


def project_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Set projection: the distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def rename(df: DataFrame, name: str | None = None, columns: dict[str, str] | None = None) -> DataFrame:
    """Rename the relation (alias) and/or some of its columns."""
    out = df.withColumnsRenamed(columns) if columns else df
    return out.alias(name) if name else out


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """SQL ``LIKE`` with ``%`` and ``_``."""
    return df.where(F.col(column).like(pattern))


def filter_null(df: DataFrame, column: str, negate: bool = False) -> DataFrame:
    """``IS NULL`` or, with ``negate``, ``IS NOT NULL``."""
    c = F.col(column)
    return df.where(c.isNotNull() if negate else c.isNull())


def three_valued_logic(df: DataFrame, predicate: Column, name: str = "truth") -> DataFrame:
    """Add the predicate's SQL truth value as 'TRUE', 'FALSE' or 'UNKNOWN'."""
    return df.withColumn(name, truth_value(predicate))


def sort(df: DataFrame, keys: Sequence) -> DataFrame:
    """Order by several keys; pass ``F.desc_nulls_first(...)`` etc. for directions."""
    return df.orderBy(*[col(k) for k in keys])


def limit(df: DataFrame, n: int) -> DataFrame:
    return df.limit(n)


def top_k(df: DataFrame, keys: Sequence, k: int, position: str | None = None) -> DataFrame:
    """First ``k`` rows in ``keys`` order; each partition keeps only its own top ``k``.

    With ``position`` the rank 1..k is added; it is computed over the at most
    ``k`` surviving rows only.
    """
    ordering = [col(c) for c in keys]
    top = df.orderBy(*ordering).limit(k)
    if position:
        from pyspark.sql import Window

        top = top.withColumn(position, F.row_number().over(Window.orderBy(*ordering)))
    return top


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Positional set union."""
    return left.union(right).distinct()


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Positional bag union."""
    return left.union(right)


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set intersection."""
    return left.intersect(right)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set difference: distinct left rows absent from the right."""
    return left.subtract(right)


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag difference: each row ``max(m - n, 0)`` times."""
    return left.exceptAll(right)


def with_cte(spark, named: dict[str, DataFrame], query: str) -> DataFrame:
    """Run SQL over named intermediate results, as ``WITH name AS (...)`` would.

    Each DataFrame is registered as a temporary view under its name, so the
    query may chain and reuse them; Catalyst inlines them and reuses shared
    exchanges. Pass SQL text as a value to register it as a view too.
    """
    for name, df in named.items():
        (spark.sql(df) if isinstance(df, str) else df).createOrReplaceTempView(name)
    return spark.sql(query)
