"""Constraint checks, functional dependencies, keys and BCNF decomposition, from table contents.

Dependencies are *observed*: ``X -> A`` holds on an instance when rows equal
on ``X`` are equal on ``A``, which is the case exactly when ``X`` and
``X ∪ {A}`` have the same number of distinct value combinations. NULL equals
NULL throughout, because combinations are compared as structs.

The search itself, in ``quarry.operators.dependencies``, groups all rows only by
the few column sets that a sample of rows can't rule out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import rtrim_blanks
from quarry.operators.aggregates import spread_groups
from quarry.operators.dependencies import DependencySearch, all_dependencies
from quarry.session import materialize


def fd_violations(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str], count_name: str = "n_rhs") -> DataFrame:
    """Groups that agree on ``lhs`` but hold more than one ``rhs`` combination.

    Returns the ``lhs`` columns, ``count_name`` (distinct ``rhs``
    combinations) and ``n_rows`` (rows in the group, repeats included).
    Exact repeated rows alone never violate.
    """
    rows = spread_groups(df.select(*lhs, F.struct(*rhs).alias("__rhs")), [*lhs, "__rhs"])
    combinations = rows.groupBy(*lhs, "__rhs").agg(F.count(F.lit(1)).alias("__n"))
    g = combinations.groupBy(*lhs).agg(F.count(F.lit(1)).alias(count_name), F.sum("__n").alias("n_rows"))
    return g.where(F.col(count_name) > 1)


def fd_witnesses(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """For each group that breaks ``lhs -> rhs``, two ``rhs`` combinations that disagree.

    They are the least and the greatest of the group, as the structs ``one``
    and ``other``.
    """
    g = df.groupBy(*lhs).agg(F.min(F.struct(*rhs)).alias("one"), F.max(F.struct(*rhs)).alias("other"))
    return g.where(~F.col("one").eqNullSafe(F.col("other")))


def discover_fds(df: DataFrame, cols: Sequence[str] | None = None, max_lhs: int = 2) -> DataFrame:
    """Minimal non-trivial FDs ``X -> A`` with ``1 <= |X| <= max_lhs`` that hold on ``df``."""
    found = all_dependencies(DependencySearch(df, cols or df.columns), max_lhs)
    return df.sparkSession.createDataFrame([(list(x), a) for x, a in found], "lhs array<string>, rhs string")


def discover_keys(df: DataFrame, cols: Sequence[str] | None = None, max_size: int = 3) -> DataFrame:
    """Column sets of up to ``max_size`` columns whose combinations are all distinct."""
    found = DependencySearch(df, cols or df.columns).keys(max_size)
    return df.sparkSession.createDataFrame([(list(s), minimal) for s, minimal in found], "cols array<string>, minimal boolean")


def bcnf_violations(df: DataFrame, cols: Sequence[str] | None = None, max_lhs: int = 2) -> DataFrame:
    """Holding minimal FDs whose left side is not unique, with ``rows - distinct(X)`` redundant rows."""
    search = DependencySearch(df, cols or df.columns)
    n_rows = search.rows.count()
    rows = [(list(x), a, n_rows - search.facts[x].n_values) for x, a in all_dependencies(search, max_lhs) if not search.facts[x].unique]
    return df.sparkSession.createDataFrame(rows, "lhs array<string>, rhs string, redundant_rows long")


def _null_safe_natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    shared = [c for c in left.columns if c in right.columns]
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in shared else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in shared]
    joined = left.join(r, cond, "inner") if cond else left.crossJoin(r)
    return joined.drop(*[f"__r_{c}" for c in shared])


def normalize_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """BCNF decomposition of the distinct rows of ``df`` on observed dependencies.

    Repeatedly takes the violating FD with the smallest left side (ties by
    column names), splits the part into ``X ∪ Y`` (``Y``: every column ``X``
    determines there) and ``part - Y``, and re-checks both parts. Finally the
    parts are rejoined on their shared columns and compared with the original
    both ways. One row per final part: ``part_id``, ``columns``, ``key``
    (smallest unique column set), ``n_rows``, and ``lossless`` (the same for
    every row). Left sides of every size are looked at, so each part is in BCNF.
    """
    cols = list(cols or df.columns)
    base = materialize(df.select(*cols).distinct(), "normalized")
    pending: list[list[str]] = [cols]
    final: list[list[str]] = []
    described: list[tuple[list[str], int]] = []
    while pending:
        part = pending.pop(0)
        search = DependencySearch(base.select(*part).distinct(), part)
        levels = ([x for x, _ in sorted(found) if not search.facts[x].unique] for found in search.dependencies(len(part) - 1))
        x = next((found[0] for found in levels if found), None)
        if x is None:
            key = next(s for s, _ in search.keys(len(part)))
            final.append(part)
            described.append((list(key), search.rows.count()))
            continue
        ys = search.facts[x].determined - set(x) - search.facts[()].determined
        left = [c for c in part if c in x or c in ys]
        right = [c for c in part if c not in ys]
        pending.extend([left, right])
    parts = [base.select(*p).distinct() for p in final]
    rejoined = parts[0]
    for p in parts[1:]:
        rejoined = _null_safe_natural_join(rejoined, p)
    rejoined = rejoined.select(*cols)
    lost = base.exceptAll(rejoined).limit(1).count()
    extra = rejoined.exceptAll(base).limit(1).count()
    lossless = lost == 0 and extra == 0
    rows = [(i, list(p), key, n, lossless) for i, (p, (key, n)) in enumerate(zip(final, described), start=1)]
    schema = T.StructType(
        [
            T.StructField("part_id", T.IntegerType()),
            T.StructField("columns", T.ArrayType(T.StringType())),
            T.StructField("key", T.ArrayType(T.StringType())),
            T.StructField("n_rows", T.LongType()),
            T.StructField("lossless", T.BooleanType()),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


# ---------------------------------------------------------------- declared constraints


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, and rows whose key is NULL."""
    k = rtrim_blanks(key).alias("row_key")
    counts = df.groupBy(k).agg(F.count(F.lit(1)).alias("n_rows"))
    dup = counts.where(F.col("row_key").isNotNull() & (F.col("n_rows") > 1)).select(
        F.lit(table).alias("table_name"), F.lit("pk").alias("constraint_name"), "row_key", "n_rows"
    )
    nulls = counts.where(F.col("row_key").isNull()).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("constraint_name"), "row_key", "n_rows"
    )
    return dup.unionByName(nulls)


def foreign_key_violations(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Non-NULL foreign-key values with no parent row (NULL passes)."""
    k = rtrim_blanks(column).alias("row_key")
    counts = child.where(F.col(column).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("n_rows"))
    keys = parent.select(rtrim_blanks(parent_key).alias("row_key")).distinct()
    return counts.join(keys, "row_key", "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(f"fk_{column}").alias("constraint_name"), "row_key", "n_rows"
    )


def check_violations(df: DataFrame, table: str, key: str, name: str, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is FALSE, by their key; NULL passes, as for CHECK in SQL.

    With ``isNotNull()`` as the condition this is NOT NULL on any column.
    """
    counts = df.where(~condition).groupBy(rtrim_blanks(key).alias("row_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "row_key", "n_rows")


def constraint_violations(
    tables: dict[str, DataFrame],
    primary_keys: dict[str, str],
    foreign_keys: Sequence[tuple[str, str, str, str]],
    checks: Sequence[tuple[str, str, Column]] = (),
) -> DataFrame:
    """Every row group breaking a PRIMARY KEY, NOT NULL, FOREIGN KEY or CHECK.

    ``foreign_keys`` holds ``(child_table, column, parent_table, parent_key)``,
    ``checks`` holds ``(table, constraint name, condition)`` for tables with a
    primary key. Key columns are checked for NULL without being named.
    """
    parts = [primary_key_violations(tables[t], t, k) for t, k in primary_keys.items()]
    parts += [
        foreign_key_violations(tables[c], c, col, tables[p], pk) for c, col, p, pk in foreign_keys
    ]
    parts += [check_violations(tables[t], t, primary_keys[t], name, condition) for t, name, condition in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_violations(
    tables: dict[str, DataFrame], primary_keys: dict[str, str], rules: Sequence[tuple[str, str, str, Column]]
) -> DataFrame:
    """Rows whose values break a rule, counted per table, column, rule and row key.

    ``rules`` holds ``(table, column, rule name, condition)``. A row breaks a
    rule when the condition is false; NULL passes. Each table is read once for
    all its rules.
    """
    parts = []
    for table in dict.fromkeys(r[0] for r in rules):
        broken = [
            F.when(~condition, F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("rule")))
            for t, column, name, condition in rules if t == table
        ]
        rows = tables[table].select(
            F.lit(table).alias("table_name"), F.col(primary_keys[table]).alias("row_key"),
            F.explode(F.array_compact(F.array(*broken))).alias("broken"),
        )
        parts.append(rows.groupBy("table_name", "broken.column_name", "broken.rule", "row_key").agg(
            F.count(F.lit(1)).alias("n_rows")
        ))
    return reduce(DataFrame.unionByName, parts)


def delete_with_references(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    condition,
    action: str = "cascade",
) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows where ``condition`` is TRUE and apply the referential action.

    ``cascade`` removes child rows that referenced a deleted parent;
    ``set_null`` keeps them with the reference set to NULL. Child rows whose
    reference matches no parent are untouched. Returns ``(parent, child)``.
    """
    doomed_flag = F.coalesce(condition, F.lit(False))
    kept = parent.where(~doomed_flag)
    doomed = parent.where(doomed_flag).select(F.col(parent_key).alias("__gone")).distinct()
    if action == "cascade":
        new_child = child.join(doomed, child[child_key] == doomed["__gone"], "left_anti")
    elif action == "set_null":
        j = child.join(doomed, child[child_key] == doomed["__gone"], "left")
        new_child = j.withColumn(
            child_key, F.when(F.col("__gone").isNull(), F.col(child_key))
        ).drop("__gone").select(*child.columns)
    else:
        raise ValueError(f"unknown referential action {action!r}")
    return kept, new_child


def profile_columns(table: DataFrame) -> DataFrame:
    """Per column: rows, nulls, different values and the rows that hold the most frequent value.

    Values compare as stored; an empty string is one and null is none. Equal
    values are counted before they are exchanged, so a frequent one costs no
    more than a rare one. An empty table gives a row of zeros for each column.
    """
    # Every column has a row without a value and without rows, so it shows up in an empty table too.
    none = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n")
    )
    cells = table.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in table.columns])
    counts = cells.unpivot([], [F.col(f"`{c}`") for c in table.columns], "column_name", "value").groupBy("column_name", "value").agg(
        F.count("*").alias("n")
    )
    held = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    return counts.unionByName(none).groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.col("n") - held).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.max(held).alias("top_rows"),
    )
