"""State kept in merged runs: batches write what they change and open the buckets they name."""

import re

from pyspark.sql import functions as F
from quarry.sources.keyed_log import KeyedLog
from quarry.streaming import flights_taken


def counts_of(spark, root, fanout=2):
    merge = lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n"))
    return KeyedLog(spark, str(root), "id string, n bigint", ["id"], merge, buckets=4, fanout=fanout)


def test_reads_equal_all_appended_rows_in_few_runs(spark, tmp_path):
    log = counts_of(spark, tmp_path)
    for batch in range(7):
        log.append(batch, spark.createDataFrame([("a", 1), (f"b{batch}", batch)], "id string, n bigint"))
        log.append(batch, spark.createDataFrame([("a", 99)], "id string, n bigint"))  # a retried batch adds nothing
        got = {r.id: r.n for r in log.merge(log.before(batch + 1)).collect()}
        assert got == {"a": batch + 1} | {f"b{i}": i for i in range(batch + 1)}
    assert [re.search("from-.*-length-[0-9]+", r).group() for r in log.runs(0, 7)] == ["from-0-length-4", "from-4-length-2", "from-6-length-1"]
    assert log.next_batch() == 7 and log.before(0).count() == 0


def test_an_unfinished_or_missing_merge_falls_back_to_its_parts(spark, tmp_path):
    log = counts_of(spark, tmp_path)
    log.append(0, spark.createDataFrame([("a", 1)], "id string, n bigint"))
    log._write(spark.createDataFrame([], "id string, n bigint"), 1, 1)  # an empty batch, stopped before its merge
    (tmp_path / "from-0-length-2" / "cut-short").mkdir(parents=True)
    assert len(log.runs(0, 2)) == 2 and [tuple(r) for r in log.before(2).collect()] == [("a", 1)]
    log.append(1, spark.createDataFrame([], "id string, n bigint"))
    assert len(log.runs(0, 2)) == 1 and [tuple(r) for r in log.before(2).collect()] == [("a", 1)]


def test_a_batch_of_changes_writes_only_the_trips_it_changes(spark, tmp_path):
    schema = "change_id bigint, op string, flightid string, customerid string, flightdate date, changed_at timestamp"
    rows = lambda first, n: spark.range(first, first + n).selectExpr(
        "id AS change_id", "'insert' AS op", "'F1' AS flightid", "concat('c', id) AS customerid", "date'2015-01-01' AS flightdate", "timestamp'2015-07-01' AS changed_at"
    )
    customers = spark.range(600).selectExpr("concat('c', id) AS customerid", "'n' AS name", "date'2000-01-01' AS birthdate", "'AA' AS frequentflieron")
    flewon = spark.createDataFrame([("F1", "c0", None)], "flightid string, customerid string, flightdate date")
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    for first, n in ((0, 500), (500, 3)):
        rows(first, n).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schema).parquet(feed)
        flights_taken.run(spark, stream, customers, flewon, state, str(tmp_path / "progress")).awaitTermination()
    log = flights_taken.trip_log(spark, state)
    assert [log._read([log._run(batch, 1)]).count() for batch in (0, 1)] == [500, 3]
    assert flights_taken.current_counts(spark, state, customers).count() == 503
