"""Running a batch of requested transactions as if one after another.

A request adds to a value, doubles it, or moves an amount between two values.
Most changes are a fixed amount: the value they meet follows from running
totals, without looking at any other row. Only doublings and moves of a fifth
depend on the value itself; these few are worked through in rounds, each of
which follows every value up to a fifth that is still unknown.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

#: Requests whose running totals are summed in one task; longer histories of a value are split.
SPAN = 1_000_000


def request_legs(values: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request and value it sets: ``request_id, id, kind, amount``.

    ``kind`` is ``fixed``, ``double``, ``give`` or ``get``, the last two being
    the sides of a moved fifth; only ``fixed`` has an amount other than 0. A
    request gives no row if it aborts, lacks an id or amount that it needs,
    names an id without a value, moves to its own id or has an unknown action.
    """
    known = values.select("id")
    moves = F.col("action").isin("move", "move_fifth")
    amount = F.when(F.col("action").isin("double", "move_fifth"), 0).otherwise(F.col("amount")).cast("long")
    live = requests.where(~F.coalesce("aborts", F.lit(False))).select("request_id", "action", "id", "to_id", amount.alias("amount"))
    live = live.where("amount is not null").join(known, "id", "left_semi")
    single = live.where(~moves)
    double = live.where(moves & (F.col("id") != F.col("to_id"))).join(known.withColumnRenamed("id", "to_id"), "to_id", "left_semi")

    def leg(key: str, kind: str, change: str):
        return F.struct(F.col(key).alias("id"), F.lit(kind).alias("kind"), F.expr(change).cast("long").alias("amount"))

    one = F.when(F.col("action") == "add", leg("id", "fixed", "amount")).when(
        F.col("action") == "subtract", leg("id", "fixed", "-amount")
    ).when(F.col("action") == "double", leg("id", "double", "0"))
    two = F.when(F.col("action") == "move", F.array(leg("id", "fixed", "-amount"), leg("to_id", "fixed", "amount"))).otherwise(
        F.array(leg("id", "give", "0"), leg("to_id", "get", "0"))
    )
    return single.select("request_id", one.alias("leg")).where("leg is not null").select("request_id", "leg.*").unionByName(
        double.select("request_id", F.inline(two))
    )


def earlier_totals(legs: DataFrame, span: int = SPAN) -> DataFrame:
    """Add ``total``, the fixed amounts of the earlier legs of the same value, and ``turn``, how many others there were.

    The history of a value is summed in spans of request ids and the spans are
    added up, so a value that a large part of all requests change is shared
    among tasks.
    """
    parts = legs.withColumn("part", F.floor(F.col("request_id") / span)).withColumn("other", (F.col("kind") != "fixed").cast("long"))
    whole = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("id", "part").agg(F.sum("amount").alias("amount"), F.sum("other").alias("other")).select(
        "id", "part", F.sum("amount").over(whole).alias("total_before"), F.sum("other").over(whole).alias("turn_before")
    )
    within = Window.partitionBy("id", "part").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.withColumn("total", F.sum("amount").over(within)).withColumn("turn", F.sum("other").over(within))
    add = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return sums.join(before, ["id", "part"]).select(
        "request_id", "id", "kind", "amount", add("total", "total_before").alias("total"), add("turn", "turn_before").alias("turn")
    )


def follow_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow each value through its turns in order, up to the first unknown fifth.

    ``base`` is the value without the fixed amounts. It stands in the first row
    of each id and is handed on from there, across batches too. A row that is
    reached gets ``old_value`` and ``new_value``; the one that blocks an id
    keeps the base found so far.
    """
    at, base = None, None
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.id != at:
                at, base = row.id, int(row.base)
            old = new = None
            kept = base
            if base is not None and (row.kind != "get" or not pd.isna(row.moved)):
                old = base + row.total
                fifth = old // 5 + 1
                new = {"double": 2 * old, "give": old - fifth}[row.kind] if row.kind != "get" else old + int(row.moved)
                base = new - row.total
            else:
                base = None
            out.append((row.request_id, row.id, row.kind, row.total, row.turn, kept, old, new))
        yield pd.DataFrame(out, columns=["request_id", "id", "kind", "total", "turn", "base", "old_value", "new_value"]).astype(
            dict.fromkeys(["base", "old_value", "new_value"], "Int64")
        )


def run_requests(values: DataFrame, requests: DataFrame, span: int = SPAN) -> DataFrame:
    """Run requests in order of ``request_id`` and return every value they set.

    ``values`` has ``id`` and a whole number ``value``; ``requests`` has
    ``request_id, action, id, to_id, amount, aborts``. Actions are ``add``,
    ``subtract``, ``double``, ``move`` and ``move_fifth``, which takes a fifth
    of the value rounded down, plus 1. Returns ``request_id, id, old_value,
    new_value``. A value beyond 64 bits is an error. There are as many rounds
    as the longest chain of moved fifths in which each waits for the last.
    """
    legs = materialize(earlier_totals(request_legs(values, requests), span), "legs")
    start = values.select("id", F.col("value").alias("base"))
    left = legs.where("kind <> 'fixed'").join(start.withColumn("turn", F.lit(0).cast("long")), ["id", "turn"], "left")
    left = left.withColumn("moved", F.lit(None).cast("long"))
    done = None
    columns = "request_id long, id string, kind string, total long, turn long, base long, old_value long, new_value long"
    while True:
        ordered = left.select("request_id", "id", "kind", "total", "turn", "base", "moved").repartition("id").sortWithinPartitions("id", "turn")
        seen = materialize(ordered.mapInPandas(follow_values, columns), "turns")
        reached = seen.where("old_value is not null")
        done = reached if done is None else done.unionByName(reached)
        left = seen.where("old_value is null").drop("old_value", "new_value")
        if left.isEmpty():
            break
        fifths = done.where("kind = 'give'").select("request_id", (F.col("old_value") - F.col("new_value")).alias("moved"))
        left = left.join(fifths, "request_id", "left")
    bases = start.withColumn("turn", F.lit(0).cast("long")).unionByName(
        done.select("id", (F.col("new_value") - F.col("total")).alias("base"), (F.col("turn") + 1).alias("turn"))
    )
    old = F.col("base") + F.col("total")
    fixed = legs.where("kind = 'fixed'").join(bases, ["id", "turn"])
    return fixed.select("request_id", "id", old.alias("old_value"), (old + F.col("amount")).alias("new_value")).unionByName(
        done.select("request_id", "id", "old_value", "new_value")
    )


def values_after(values: DataFrame, changes: DataFrame) -> DataFrame:
    """``id`` and ``value`` of every stored value once the changes of ``run_requests`` are made."""
    last = changes.groupBy("id").agg(F.max_by("new_value", "request_id").alias("last"))
    return values.join(last, "id", "left").select("id", F.coalesce("last", "value").alias("value"))


def request_log(requests: DataFrame, changes: DataFrame, relation: str, attribute: str) -> DataFrame:
    """Log records of a run, ``lsn`` and ``record``: start, updates and a commit, or an abort for a request without effect.

    Each request has the transaction id of its own number. Updates of one
    request are logged in order of their ids; ``lsn`` leaves gaps.
    """
    place = F.row_number().over(Window.partitionBy("request_id").orderBy("id"))
    text = lambda c: F.col(c).cast("string")
    updates = changes.select("request_id", place.alias("step"), F.array(
        text("request_id"), F.lit("UPDATE"), F.lit(relation), F.col("id"), F.lit(attribute), text("old_value"), text("new_value")
    ).alias("fields"))
    ran = requests.select("request_id").join(changes.select("request_id").distinct().withColumn("ran", F.lit(True)), "request_id", "left")
    frame = ran.select("request_id", F.inline(F.array(
        F.struct(F.lit(0).alias("step"), F.array(text("request_id"), F.lit("START")).alias("fields")),
        F.struct(F.lit(3).alias("step"), F.array(text("request_id"), F.when(F.col("ran"), "COMMIT").otherwise("ABORT")).alias("fields")),
    )))
    record = F.concat(F.lit("["), F.get("fields", 0), F.lit(", "), F.substr(F.to_json(F.slice("fields", 2, 6)), F.lit(2)))
    return frame.unionByName(updates).select((F.col("request_id") * 4 + F.col("step")).alias("lsn"), record.alias("record"))
