"""Table changes: inserts, deletes, keyed updates, transfers and change-feed maintenance.

Plain Parquet tables cannot be updated in place, so every operator returns
the new version as a DataFrame and the caller writes it as a new version.

A change feed of ``insert``/``delete`` rows against a set of keys is applied
by looking only at each key's *last* change in ``(changed_at, change_id)``
order: inserting a present key and deleting an absent one change nothing,
so the last change alone decides whether a key is present afterwards. The
last change is a ``max`` over a struct, which is commutative and idempotent:
rows delivered twice or late give the same answer, in batch or in a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRIP_KEY = ["flightid", "customerid", "flightdate"]


# ---------------------------------------------------------------- plain changes


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows (matched by column name)."""
    return table.unionByName(rows)


def delete_rows(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is TRUE; rows where it is UNKNOWN stay."""
    return table.where(~F.coalesce(condition, F.lit(False)))


def delete_keys(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Delete every row whose key appears in ``keys``."""
    return table.join(keys.select(*on).distinct(), list(on), "left_anti")


def update_rows(
    table: DataFrame, updates: DataFrame, key: str = "id", value: str = "a", seq: str = "seq"
) -> DataFrame:
    """Apply ordered keyed updates ``(key, op, amount, seq)``; ops are ``add``, ``subtract``, ``double``.

    Each op is an affine map ``v -> m*v + b`` (add: ``(1, a)``, subtract:
    ``(1, -a)``, double: ``(2, 0)``). A key's updates compose to one map,
    ``m = prod(m_i)`` and ``b = sum(b_i * prod_{j>i} m_j)``, computed with a
    window over that key's updates, so any number of updates per key is
    applied without a sequential loop. An unknown op and a value beyond 64 bits
    are errors. Returns ``key, old_value, new_value,
    n_updates`` for every table row (keys without updates are unchanged).
    """
    doubles = (F.col("op") == "double").cast("int")
    b = (
        F.when(F.col("op") == "add", F.col("amount"))
        .when(F.col("op") == "subtract", -F.col("amount"))
        .when(F.col("op") == "double", F.lit(0))
        .otherwise(F.raise_error(F.concat(F.lit("unknown update: "), F.coalesce("op", F.lit("NULL")))).cast("long"))
        .cast("long")
    )

    def power(n: str) -> Column:
        """Two to the power of ``n``, an error from 2**63."""
        beyond = F.raise_error(F.lit("updated value exceeds 64 bits")).cast("long")
        return F.when(F.col(n) > 62, beyond).otherwise(F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST({n} AS INT))"))

    u = updates.select(
        key, seq, doubles.alias("__dbl"), b.alias("b")
    )
    # Doublings that come after each update scale its offset.
    later = Window.partitionBy(key).orderBy(F.desc(seq)).rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("__later", F.coalesce(F.sum("__dbl").over(later), F.lit(0)))
    u = u.withColumn("__scaled", F.col("b") * F.when(F.col("b") != 0, power("__later")).otherwise(F.lit(0)))
    comp = u.groupBy(key).agg(
        F.sum("__dbl").cast("int").alias("__doublings"),
        F.sum("__scaled").alias("__offset"),
        F.count(F.lit(1)).alias("n_updates"),
    )
    old = F.col(value).try_cast("long")
    j = table.join(comp, key, "left")
    new = F.when(
        F.col("n_updates").isNotNull(),
        F.when(old != 0, old * power("__doublings")).otherwise(old) + F.col("__offset"),
    ).otherwise(old)
    return j.select(
        key, old.alias("old_value"), new.alias("new_value"), F.coalesce("n_updates", F.lit(0)).alias("n_updates")
    )


def apply_transfers(
    balances: DataFrame, transfers: DataFrame, key: str = "id", value: str = "a"
) -> DataFrame:
    """Move ``amount`` from ``source`` to ``dest`` for every transfer whose ``status`` is committed.

    Each transfer becomes two signed legs; legs are summed per key and joined
    to the balances, so the grand total is unchanged. Keys only named by a
    transfer start from 0. Returns ``key, old_balance, new_balance``.
    """
    ok = transfers.where(F.col("status") == "committed")
    legs = ok.select(F.col("source").alias(key), (-F.col("amount")).alias("d")).unionByName(
        ok.select(F.col("dest").alias(key), F.col("amount").alias("d"))
    )
    delta = legs.groupBy(key).agg(F.sum("d").alias("__d"))
    j = balances.select(key, F.col(value).try_cast("long").alias("old_balance")).join(delta, key, "full")
    return j.select(
        key,
        F.coalesce("old_balance", F.lit(0)).alias("old_balance"),
        (F.coalesce("old_balance", F.lit(0)) + F.coalesce("__d", F.lit(0))).alias("new_balance"),
    )


# ---------------------------------------------------------------- change feeds


def last_changes(changes: DataFrame, key: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Per key, its last change ``struct(changed_at, change_id, op)`` as ``last``."""
    return changes.groupBy(*key).agg(F.max(F.struct("changed_at", "change_id", "op")).alias("last"))


def apply_change_feed(current: DataFrame, changes: DataFrame, key: Sequence[str] = TRIP_KEY) -> DataFrame:
    """The key set after applying the feed: unchanged keys plus keys whose last change inserts."""
    last = last_changes(changes, key)
    base = current.select(*key).distinct()
    kept = base.join(last.select(*key), list(key), "left_anti")
    inserted = last.where(F.col("last.op") == "insert").select(*key)
    return kept.unionByName(inserted)


def presence_deltas(
    current: DataFrame, last: DataFrame, key: Sequence[str] = TRIP_KEY, before: DataFrame | None = None
) -> DataFrame:
    """Per changed key: ``delta`` = present after (+1) minus present before (1 or 0).

    ``before`` optionally carries the previously known last change per key
    (``prev``); without it presence before is membership in ``current``, of
    which only the changed keys are looked at.
    """
    present = current.select(*key).join(last.select(*key), list(key), "left_semi").distinct()
    flagged = last.join(present.withColumn("__in", F.lit(True)), list(key), "left")
    if before is not None:
        flagged = flagged.join(before.select(*key, F.col("last").alias("prev")), list(key), "left")
        was = F.when(F.col("prev").isNotNull(), F.col("prev.op") == "insert").otherwise(
            F.coalesce("__in", F.lit(False))
        )
        now = F.when(F.col("prev").isNull() | (F.col("last") > F.col("prev")), F.col("last")).otherwise(F.col("prev"))
    else:
        was = F.coalesce("__in", F.lit(False))
        now = F.col("last")
    return flagged.select(
        *key,
        now.alias("last"),
        ((now.getField("op") == "insert").cast("int") - was.cast("int")).alias("delta"),
    )


def maintain_counts(
    summary: DataFrame,
    deltas: DataFrame,
    names: DataFrame,
    key: str = "customerid",
    count: str = "numflights",
    name: str = "customername",
) -> DataFrame:
    """Apply signed per-key changes to a stored count table.

    A key reaching zero is removed; a key first appearing is added with its
    name from ``names``; keys absent from ``names`` are ignored.
    """
    d = deltas.groupBy(key).agg(F.sum("delta").alias("__d"))
    j = summary.join(d, key, "full").join(names.select(key, F.col(name).alias("__nm")), key, "inner")
    n = (F.coalesce(F.col(count), F.lit(0)) + F.coalesce(F.col("__d"), F.lit(0))).cast("long")
    return j.select(key, F.coalesce(F.col(name), F.col("__nm")).alias(name), n.alias(count)).where(
        F.col(count) > 0
    )
