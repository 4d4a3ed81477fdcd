"""Change-log analysis and replay: parse, transaction outcomes, rollback, restart recovery.

A log is a table with an explicit sequence column ``lsn``; nothing relies on
the order rows are read in. Replay is set-based: per cell, the value after
recovery is chosen by ``min_by``/``max_by`` over ``lsn`` instead of walking
the log record by record. Values are wrapped in structs while they are
chosen, so a NULL value is still a value and not "no record".

The rules assume strict two-phase locking, as the writer of such logs does:
a cell has at most one in-flight writer and it is the cell's last writer.
``check_single_inflight_writer`` reports logs that break this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordered import running_max

LOG_COLUMNS = [
    "lsn", "txn_id", "kind", "relation", "row_id", "attribute", "old_value", "new_value", "active_txns",
]


def parse_change_log(records: DataFrame, record: str = "record", lsn: str = "lsn") -> DataFrame:
    """JSON-array log records to a typed table.

    ``[txn, "UPDATE", rel, id, attr, old, new]``, ``[txn, "CLR", rel, id, attr, restored]``
    (restored value in ``new_value``), ``[txn, "START" | "COMMIT" | "ABORT"]`` and
    ``[-1, "CHECKPOINT", [active txns]]``. Fields a kind lacks are NULL; values stay strings.
    """
    arr = F.from_json(F.col(record), "array<string>")
    a = records.select(F.col(lsn).alias("lsn"), arr.alias("__a"))
    kind = F.get("__a", 1)
    upd = kind == "UPDATE"
    clr = kind == "CLR"
    has_cell = upd | clr
    return a.select(
        "lsn",
        F.get("__a", 0).try_cast("long").alias("txn_id"),
        kind.alias("kind"),
        F.when(has_cell, F.get("__a", 2)).alias("relation"),
        F.when(has_cell, F.get("__a", 3)).alias("row_id"),
        F.when(has_cell, F.get("__a", 4)).alias("attribute"),
        F.when(upd, F.get("__a", 5)).alias("old_value"),
        F.when(upd, F.get("__a", 6)).when(clr, F.get("__a", 5)).alias("new_value"),
        F.when(kind == "CHECKPOINT", F.from_json(F.get("__a", 2), "array<bigint>")).alias("active_txns"),
    )


def transaction_status(log: DataFrame) -> DataFrame:
    """Per transaction (id -1 excluded): committed, aborted or in flight; lsn span; update count."""
    t = log.where(F.col("txn_id") != -1)
    g = t.groupBy("txn_id").agg(
        F.bool_or(F.col("kind") == "COMMIT").alias("__c"),
        F.bool_or(F.col("kind") == "ABORT").alias("__a"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.count_if(F.col("kind") == "UPDATE").alias("n_updates"),
    )
    status = F.when(F.col("__c"), "committed").when(F.col("__a"), "aborted").otherwise("in_flight")
    return g.select("txn_id", status.alias("status"), "first_lsn", "last_lsn", "n_updates")


def in_flight(log: DataFrame) -> DataFrame:
    return transaction_status(log).where(F.col("status") == "in_flight").select("txn_id")


def _first_inflight_old(log: DataFrame, relation: str | None, chosen: DataFrame | None = None) -> DataFrame:
    """Per cell written by an in-flight transaction: the old value of its earliest UPDATE."""
    upd = log.where(F.col("kind") == "UPDATE")
    if relation is not None:
        upd = upd.where(F.col("relation") == relation)
    upd = upd.join(in_flight(log), "txn_id", "left_semi")
    if chosen is not None:
        upd = upd.join(chosen, "txn_id", "left_semi")
    return upd.groupBy("row_id").agg(F.min_by(F.struct(F.col("old_value").alias("v")), "lsn").alias("undo"))


def rollback_transactions(snapshot: DataFrame, log: DataFrame, key: str = "id", value: str = "a",
                          relation: str | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Undo in-flight transactions' writes on a stored image; other cells are kept.

    ``chosen`` (``txn_id``) names the transactions to roll back; without it all
    in-flight ones are. Finished transactions are never undone.
    """
    undo = _first_inflight_old(log, relation, chosen)
    j = snapshot.join(undo, snapshot[key] == undo["row_id"], "left")
    return j.select(
        F.col(key),
        F.when(F.col("undo").isNotNull(), F.col("undo.v")).otherwise(F.col(value)).alias(value),
    )


def replay_change_log(snapshot: DataFrame, log: DataFrame, key: str = "id", value: str = "a",
                      relation: str | None = None) -> DataFrame:
    """Consistent table from a stale or dirty image plus the log, as restart recovery gives.

    Per cell: if an in-flight transaction wrote it, the old value of that
    transaction's earliest UPDATE (undo); otherwise the value of the last
    UPDATE or CLR naming it (redo); otherwise the stored value. Cells named
    only by the log are added.
    """
    writes = log.where(F.col("kind").isin("UPDATE", "CLR"))
    if relation is not None:
        writes = writes.where(F.col("relation") == relation)
    redo = writes.groupBy("row_id").agg(F.max_by(F.struct(F.col("new_value").alias("v")), "lsn").alias("redo"))
    undo = _first_inflight_old(log, relation)
    cells = redo.join(undo, "row_id", "full")
    j = snapshot.join(cells, snapshot[key] == cells["row_id"], "full")
    chosen = (
        F.when(F.col("undo").isNotNull(), F.col("undo.v"))
        .when(F.col("redo").isNotNull(), F.col("redo.v"))
        .otherwise(F.col(value))
    )
    return j.select(F.coalesce(F.col(key), F.col("row_id")).alias(key), chosen.alias(value))


def compensation_records(log: DataFrame, relation: str | None = None) -> DataFrame:
    """Records that close the log: those of ``abort_records`` for every in-flight
    transaction, then one empty CHECKPOINT."""
    body = abort_records(log, in_flight(log), relation)
    checkpoint = body.agg((F.count(F.lit(1)) + 1).alias("seq")).select(
        "seq", F.lit(-1).cast("long").alias("txn_id"), F.lit("CHECKPOINT").alias("kind"),
    )
    return body.unionByName(checkpoint, allowMissingColumns=True)


def abort_records(log: DataFrame, txns: DataFrame, relation: str | None = None) -> DataFrame:
    """Records that abort ``txns`` (``txn_id``): per transaction (ascending id), a CLR per UPDATE
    newest first restoring its old value, then ABORT.

    ``seq`` numbers the records 1, 2, ... The global numbering is built from
    per-transaction offsets (a window over these transactions only)
    plus a row number inside each transaction, so no single task orders all
    records.
    """
    upd = log.where(F.col("kind") == "UPDATE").join(txns, "txn_id", "left_semi")
    if relation is not None:
        upd = upd.where(F.col("relation") == relation)
    clrs = upd.select(
        "txn_id", F.lit("CLR").alias("kind"), "row_id", F.col("old_value").alias("restored"),
        "relation", "attribute", F.col("lsn").alias("__order"),
    )
    aborts = txns.select("txn_id", F.lit("ABORT").alias("kind"))
    recs = clrs.unionByName(aborts, allowMissingColumns=True)
    per_txn = recs.groupBy("txn_id").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_txn.select(
        "txn_id",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("txn_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    within = Window.partitionBy("txn_id").orderBy(F.desc_nulls_last("__order"))
    numbered = recs.withColumn("__rn", F.row_number().over(within)).join(offsets, "txn_id")
    return numbered.select(
        (F.col("__off") + F.col("__rn")).cast("long").alias("seq"), "txn_id", "kind", "row_id", "restored",
        "relation", "attribute",
    )


def long_open(log: DataFrame, max_age: int) -> DataFrame:
    """In-flight transactions whose first record is followed by more than ``max_age`` others in the log."""
    newest = log.select("lsn").orderBy(F.desc("lsn")).limit(max_age + 1)
    bound = newest.agg(F.when(F.count(F.lit(1)) > max_age, F.min("lsn"))).scalar()
    open_txns = transaction_status(log).where(F.col("status") == "in_flight")
    return open_txns.where(F.col("first_lsn") < bound).select("txn_id")


CELL = ["relation", "row_id", "attribute"]


def committed_versions(log: DataFrame) -> DataFrame:
    """Every committed value of every updated cell with the span of the log in which it held.

    The value before the log comes first, with ``txn_id`` -1 and no ``from_lsn``.
    A transaction's own version is the last value it wrote to the cell.
    """
    writes = log.where(F.col("kind").isin("UPDATE", "CLR"))
    is_update = F.col("kind") == "UPDATE"
    last = writes.groupBy(*CELL, "txn_id").agg(
        F.max_by(F.struct("new_value"), "lsn").alias("last"), F.bool_or(is_update).alias("updated")
    ).where("updated")
    commits = log.where(F.col("kind") == "COMMIT").groupBy("txn_id").agg(F.min("lsn").alias("from_lsn"))
    versions = last.join(commits, "txn_id").select(*CELL, "txn_id", F.col("last.new_value").alias("value"), "from_lsn")
    first = writes.where(is_update).groupBy(*CELL).agg(F.min_by(F.struct("old_value"), "lsn").alias("first")).select(
        *CELL, F.lit(-1).cast("long").alias("txn_id"), F.col("first.old_value").alias("value"),
        F.lit(None).cast("long").alias("from_lsn"),
    )
    # Counting backwards, the next version is the greatest of those before; the first one comes last.
    back = F.coalesce(-F.col("from_lsn"), F.lit(1 << 52))
    ordered = running_max(versions.unionByName(first).withColumn("back", back), "next", F.col("back"), ["back"], CELL)
    return ordered.select(*CELL, "txn_id", "value", "from_lsn", (-F.col("next")).alias("to_lsn"))


def conflicting_writes(log: DataFrame) -> DataFrame:
    """UPDATE records on a cell that another transaction had updated and not yet closed."""
    closed = log.where(F.col("kind").isin("COMMIT", "ABORT")).groupBy("txn_id").agg(F.min("lsn").alias("closed"))
    upd = log.where(F.col("kind") == "UPDATE").select("lsn", "txn_id", *CELL).join(closed, "txn_id", "left")
    # The earlier writer that stays open longest, and the longest among all others beside it.
    stay = F.struct(F.coalesce("closed", F.lit((1 << 63) - 1)).alias("until"), F.col("txn_id").alias("txn"))
    upd = running_max(upd.withColumn("stay", stay), "longest", F.col("stay"), ["lsn"], CELL)
    beaten = F.when(F.col("longest.txn") != F.col("txn_id"), F.least("stay", "longest"))
    upd = running_max(upd, "second", beaten, ["lsn"], CELL)
    other = F.when(F.col("longest.txn") != F.col("txn_id"), F.col("longest.until")).otherwise(F.col("second.until"))
    return upd.where(other > F.col("lsn")).select("lsn", "txn_id", *CELL)


def restart_check(log: DataFrame, conflicts: DataFrame) -> DataFrame:
    """One row: the highest transaction id, whether recovery is needed, and what it has to face."""
    last = F.max_by(F.struct("kind", "active_txns"), "lsn")
    clean = (F.col("last.kind") == "CHECKPOINT") & (F.size("last.active_txns") == 0)
    return log.agg(F.greatest(F.max("txn_id"), F.lit(0)).alias("last_txn_id"), last.alias("last")).select(
        "last_txn_id",
        (F.col("last").isNotNull() & ~F.coalesce(clean, F.lit(False))).alias("needs_recovery"),
        in_flight(log).agg(F.count(F.lit(1))).scalar().alias("in_flight"),
        conflicts.agg(F.count(F.lit(1))).scalar().alias("conflicting_writes"),
    )


def compensation_as_log_records(comp: DataFrame, next_lsn) -> DataFrame:
    """Closing records rendered as JSON-array log lines, numbered from ``next_lsn``."""
    def tail(*cols):
        # '["CLR","accounts",...]' without its opening bracket, to follow the numeric txn id.
        return F.substring(F.to_json(F.array(*cols)), 2, 1 << 30)

    txn = F.col("txn_id").cast("string")
    clr = F.concat(F.lit("["), txn, F.lit(","),
                   tail(F.lit("CLR"), F.col("relation"), F.col("row_id"), F.col("attribute"), F.col("restored")))
    body = (
        F.when(F.col("kind") == "CLR", clr)
        .when(F.col("kind") == "ABORT", F.concat(F.lit("["), txn, F.lit(',"ABORT"]')))
        .otherwise(F.lit('[-1,"CHECKPOINT",[]]'))
    )
    return comp.select((F.col("seq") + F.lit(next_lsn) - 1).cast("long").alias("lsn"), body.alias("record"))


def check_single_inflight_writer(log: DataFrame) -> DataFrame:
    """Cells written by more than one in-flight transaction (should be empty under 2PL)."""
    upd = log.where(F.col("kind") == "UPDATE").join(in_flight(log), "txn_id", "left_semi")
    return upd.groupBy("row_id").agg(F.count_distinct("txn_id").alias("writers")).where(F.col("writers") > 1)
