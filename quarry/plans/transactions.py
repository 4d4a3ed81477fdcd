"""Jobs over the transaction log, the stored table image and the lock-table snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import changelog, graph, requests
from quarry.session import materialize
from quarry.sources.store import TableStore
from quarry.sources.tables import Tables, table_path

#: The relation whose stored image is ``kv_rows``; the log may name others.
RELATION = "accounts"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return changelog.parse_change_log(Tables(spark, root).txn_log)


def parse_change_log(spark: SparkSession, root: str) -> DataFrame:
    """JSON-array log records as a typed change-log table."""
    return _log(spark, root)


_PARSED_SQL = """
p AS (
  SELECT lsn, record, CAST(json_extract_string(record, '$[0]') AS BIGINT) AS txn_id,
         json_extract_string(record, '$[1]') AS kind FROM txn_log),
log AS (
  SELECT lsn, txn_id, kind,
         CASE WHEN kind IN ('UPDATE', 'CLR') THEN json_extract_string(record, '$[2]') END AS relation,
         CASE WHEN kind IN ('UPDATE', 'CLR') THEN json_extract_string(record, '$[3]') END AS row_id,
         CASE WHEN kind IN ('UPDATE', 'CLR') THEN json_extract_string(record, '$[4]') END AS attribute,
         CASE WHEN kind = 'UPDATE' THEN json_extract_string(record, '$[5]') END AS old_value,
         CASE WHEN kind = 'UPDATE' THEN json_extract_string(record, '$[6]')
              WHEN kind = 'CLR' THEN json_extract_string(record, '$[5]') END AS new_value,
         CASE WHEN kind = 'CHECKPOINT' THEN CAST(json_extract(record, '$[2]') AS BIGINT[]) END AS active_txns
  FROM p),
st AS (
  SELECT txn_id, bool_or(kind = 'COMMIT') AS c, bool_or(kind = 'ABORT') AS a
  FROM log WHERE txn_id <> -1 GROUP BY txn_id),
live AS (SELECT txn_id FROM st WHERE NOT c AND NOT a)
"""

PARSE_CHANGE_LOG_SQL = "WITH " + _PARSED_SQL + "SELECT * FROM log"


def transaction_status(spark: SparkSession, root: str) -> DataFrame:
    """Committed, aborted or in flight, with the lsn span and update count of each transaction."""
    return changelog.transaction_status(_log(spark, root))


TRANSACTION_STATUS_SQL = (
    "WITH " + _PARSED_SQL + """
SELECT txn_id,
       CASE WHEN bool_or(kind = 'COMMIT') THEN 'committed' WHEN bool_or(kind = 'ABORT') THEN 'aborted'
            ELSE 'in_flight' END AS status,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn, count(*) FILTER (WHERE kind = 'UPDATE') AS n_updates
FROM log WHERE txn_id <> -1 GROUP BY txn_id
"""
)


def rollback_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The stored image with every in-flight transaction's writes undone."""
    t = Tables(spark, root)
    return changelog.rollback_transactions(t.kv_rows, _log(spark, root), "id", "a", RELATION)


ROLLBACK_TRANSACTIONS_SQL = (
    "WITH " + _PARSED_SQL + """,
undo AS (SELECT row_id, arg_min(old_value, lsn) AS v FROM log
         WHERE kind = 'UPDATE' AND relation = 'accounts' AND txn_id IN (SELECT txn_id FROM live) GROUP BY row_id)
SELECT k.id, CASE WHEN u.row_id IS NOT NULL THEN u.v ELSE k.a END AS a
FROM kv_rows k LEFT JOIN undo u ON u.row_id = k.id
"""
)


def restart_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Consistent table after a crash: redo every write, undo in-flight ones, close the log.

    Writes the recovered table as a new version and publishes the log with the
    compensation records and a final checkpoint appended.
    """
    t = Tables(spark, root)
    log = _log(spark, root)
    recovered = changelog.replay_change_log(t.kv_rows, log, "id", "a", RELATION)
    store = TableStore(spark)
    out = store.write_version(recovered, "kv_rows_recovered")
    store.append(table_path(root, "txn_log"), _as_log(t, changelog.compensation_records(log)), "txn_log_closed")
    return out


def _as_log(t: Tables, records: DataFrame) -> DataFrame:
    """Numbered records as log lines that follow the stored log."""
    next_lsn = t.txn_log.agg(F.coalesce(F.max("lsn"), F.lit(0)) + 1).scalar()
    return changelog.compensation_as_log_records(records, next_lsn)


RESTART_RECOVERY_SQL = (
    "WITH " + _PARSED_SQL + """,
w AS (SELECT row_id, arg_max(new_value, lsn) AS v FROM log
      WHERE kind IN ('UPDATE', 'CLR') AND relation = 'accounts' GROUP BY row_id),
undo AS (SELECT row_id, arg_min(old_value, lsn) AS v FROM log
         WHERE kind = 'UPDATE' AND relation = 'accounts' AND txn_id IN (SELECT txn_id FROM live) GROUP BY row_id),
ids AS (SELECT id FROM kv_rows UNION SELECT row_id FROM w)
SELECT ids.id,
       CASE WHEN u.row_id IS NOT NULL THEN u.v WHEN w.row_id IS NOT NULL THEN w.v ELSE k.a END AS a
FROM ids LEFT JOIN kv_rows k ON k.id = ids.id LEFT JOIN w ON w.row_id = ids.id LEFT JOIN undo u ON u.row_id = ids.id
"""
)


def compensation_records(spark: SparkSession, root: str) -> DataFrame:
    """Undo records and aborts for in-flight transactions, then a final checkpoint."""
    return changelog.compensation_records(_log(spark, root)).drop("relation", "attribute")


COMPENSATION_RECORDS_SQL = (
    "WITH " + _PARSED_SQL + """,
r AS (
  SELECT txn_id, 'CLR' AS kind, row_id, old_value AS restored, lsn AS o FROM log
  WHERE kind = 'UPDATE' AND txn_id IN (SELECT txn_id FROM live)
  UNION ALL
  SELECT txn_id, 'ABORT', NULL, NULL, NULL FROM live),
n AS (SELECT row_number() OVER (ORDER BY txn_id, o DESC NULLS LAST) AS seq, txn_id, kind, row_id, restored FROM r)
SELECT * FROM n
UNION ALL
SELECT (SELECT count(*) FROM r) + 1, -1, 'CHECKPOINT', NULL, NULL
"""
)


#: Records of the log that may follow a transaction's first one before it counts as open too long.
MAX_AGE = 20


def abort_long_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Log records that abort the transactions open too long, leaving other open ones running.

    Writes the stored image with their writes undone and publishes the log with
    the records appended.
    """
    t = Tables(spark, root)
    log = _log(spark, root)
    store = TableStore(spark)
    doomed = materialize(changelog.long_open(log, MAX_AGE), "long_open")
    records = store.write_version(changelog.abort_records(log, doomed), "long_transaction_aborts")
    image = changelog.rollback_transactions(t.kv_rows, log, "id", "a", RELATION, doomed)
    store.write_version(image, "kv_rows_long_aborted")
    store.append(table_path(root, "txn_log"), _as_log(t, records), "txn_log_long_aborted")
    return records.select("seq", "txn_id", "kind", "relation", "row_id", "attribute", "restored")


ABORT_LONG_TRANSACTIONS_SQL = (
    "WITH " + _PARSED_SQL + """,
begun AS (SELECT txn_id, min(lsn) AS first_lsn FROM log WHERE txn_id IN (SELECT txn_id FROM live) GROUP BY txn_id),
old AS (SELECT txn_id FROM begun WHERE (SELECT count(*) FROM log WHERE lsn > first_lsn) > 20),
r AS (
  SELECT txn_id, 'CLR' AS kind, relation, row_id, attribute, old_value AS restored, lsn AS o FROM log
  WHERE kind = 'UPDATE' AND txn_id IN (SELECT txn_id FROM old)
  UNION ALL SELECT txn_id, 'ABORT', NULL, NULL, NULL, NULL, NULL FROM old)
SELECT row_number() OVER (ORDER BY txn_id, o DESC NULLS LAST) AS seq, txn_id, kind, relation, row_id, attribute, restored
FROM r
"""
)


def committed_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every committed version of every stored value with the span of the log in which it held."""
    return changelog.committed_versions(_log(spark, root))


COMMITTED_VALUE_HISTORY_SQL = (
    "WITH " + _PARSED_SQL + """,
w AS (SELECT relation, row_id, attribute, txn_id, arg_max(struct_pack(v := new_value), lsn).v AS value
      FROM log WHERE kind IN ('UPDATE', 'CLR') GROUP BY ALL HAVING bool_or(kind = 'UPDATE')),
v AS (
  SELECT w.*, c.lsn AS from_lsn FROM w JOIN log c ON c.txn_id = w.txn_id AND c.kind = 'COMMIT'
  UNION ALL
  SELECT relation, row_id, attribute, -1, arg_min(struct_pack(v := old_value), lsn).v, NULL
  FROM log WHERE kind = 'UPDATE' GROUP BY relation, row_id, attribute)
SELECT *, lead(from_lsn) OVER (PARTITION BY relation, row_id, attribute ORDER BY from_lsn NULLS FIRST) AS to_lsn FROM v
"""
)


def log_restart_check(spark: SparkSession, root: str) -> DataFrame:
    """One row: whether the log calls for recovery, the highest transaction id, and writes recovery can't trust.

    The conflicting writes themselves are written to a table.
    """
    log = _log(spark, root)
    conflicts = TableStore(spark).write_version(changelog.conflicting_writes(log), "conflicting_writes")
    return changelog.restart_check(log, conflicts)


LOG_RESTART_CHECK_SQL = (
    "WITH " + _PARSED_SQL + """,
ends AS (SELECT txn_id, min(lsn) AS closed FROM log WHERE kind IN ('COMMIT', 'ABORT') GROUP BY txn_id),
u AS (SELECT log.*, closed FROM log LEFT JOIN ends USING (txn_id) WHERE kind = 'UPDATE')
SELECT greatest(coalesce((SELECT max(txn_id) FROM log), 0), 0) AS last_txn_id,
       coalesce((SELECT NOT (kind = 'CHECKPOINT' AND len(active_txns) = 0) FROM log ORDER BY lsn DESC LIMIT 1), false)
         AS needs_recovery,
       (SELECT count(*) FROM live) AS in_flight,
       (SELECT count(*) FROM u WHERE EXISTS (
          SELECT 1 FROM u o WHERE o.relation IS NOT DISTINCT FROM u.relation AND o.row_id IS NOT DISTINCT FROM u.row_id
            AND o.attribute IS NOT DISTINCT FROM u.attribute AND o.txn_id <> u.txn_id AND o.lsn < u.lsn
            AND (o.closed IS NULL OR o.closed > u.lsn))) AS conflicting_writes
"""
)


def lock_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Waiting requests paired with other transactions' granted locks on the object."""
    return graph.lock_conflicts(Tables(spark, root).locks)


LOCK_CONFLICTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM locks)
SELECT w.object_id, w.txn_id AS waiter_txn, w.mode AS waiter_mode, h.txn_id AS holder_txn, h.mode AS holder_mode,
       (least(w.mode, h.mode) || '-' || greatest(w.mode, h.mode)) IN ('IS-IS', 'IS-S', 'IS-IX', 'S-S', 'IX-IX')
         AS compatible
FROM l w JOIN l h ON w.object_id = h.object_id AND w.txn_id <> h.txn_id
WHERE NOT w.granted AND h.granted
"""


def waits_for_edges(spark: SparkSession, root: str) -> DataFrame:
    """Waits-for graph edges from each waiting transaction to each other holder."""
    return graph.waits_for_edges(Tables(spark, root).locks)


_WAITS_SQL = """
e AS (SELECT DISTINCT w.txn_id AS waiter, h.txn_id AS holder
      FROM locks w JOIN locks h ON w.object_id = h.object_id AND w.txn_id <> h.txn_id
      WHERE NOT w.granted AND h.granted)
"""

WAITS_FOR_EDGES_SQL = "WITH " + _WAITS_SQL + "SELECT waiter, holder FROM e"


def deadlock_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Transactions on a waits-for cycle, grouped by strongly connected component."""
    return graph.deadlock_cycles(Tables(spark, root).locks)


DEADLOCK_CYCLES_SQL = (
    "WITH RECURSIVE " + _WAITS_SQL + """,
reach(a, b) AS (SELECT waiter, holder FROM e UNION SELECT r.a, e.holder FROM reach r JOIN e ON e.waiter = r.b)
SELECT r1.a AS txn_id, min(r1.b) AS component
FROM reach r1 JOIN reach r2 ON r2.a = r1.b AND r2.b = r1.a
GROUP BY r1.a
"""
)


def deadlock_victims(spark: SparkSession, root: str) -> DataFrame:
    """Transactions to abort, round by round, until no waits-for cycle remains."""
    return graph.deadlock_victims(Tables(spark, root).locks)


def run_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Run the waiting transaction requests on the stored values and return every value they set.

    Writes the values after the run and the run's log, which ``parse_change_log``
    reads, as new versions; the stored image itself stays as it is.
    """
    t, store = Tables(spark, root), TableStore(spark)
    values = t.kv_rows.select("id", F.col("a").try_cast("long").alias("value"))
    changed = store.write_version(requests.run_requests(values, t.txn_requests), "request_changes")
    after = requests.values_after(values, changed)
    store.write_version(after.select("id", F.col("value").cast("string").alias("a")), "kv_rows_after_requests")
    store.write_version(requests.request_log(t.txn_requests, changed, RELATION, "A"), "request_log")
    return changed
