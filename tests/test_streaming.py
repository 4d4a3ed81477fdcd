"""Streams end in the same state as their batch forms, across a stop and restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from quarry.plans import feeds
from quarry.sources.tables import SCHEMAS, Tables
from quarry.streaming import flights_taken
from quarry.streaming.sources import read_stream


def _split(src: str, folder: str, parts: int, order: str) -> list[str]:
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def test_stream_counts_equal_batch_across_restart(spark, sf001, tmp_path):
    feed_src = tmp_path / "src"
    feed_src.mkdir()
    parts = _split(os.path.join(sf001, "flewon_changes.parquet"), str(feed_src), 4, "change_id")
    live = tmp_path / "live"
    live.mkdir()
    t = Tables(spark, sf001)
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")

    def run():
        stream = read_stream(spark, str(live), SCHEMAS["flewon_changes"], max_files_per_trigger=1)
        flights_taken.run(spark, stream, t.customers, t.flewon, state, ck).awaitTermination()

    for p in parts[:2]:
        os.link(p, live / os.path.basename(p))
    run()
    # Later files, including a re-delivery of an already processed file, arrive after the stop.
    for p in parts[2:]:
        os.link(p, live / os.path.basename(p))
    pq.write_table(pq.read_table(parts[0]), str(live / "part-900-redelivered.parquet"))
    run()
    got = flights_taken.current_counts(spark, state, t.customers)
    expected = feeds.maintain_flights_taken(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_registered_stream_jobs_run_on_the_table_files(spark, sf001):
    counts = feeds.stream_flights_taken(spark, sf001)
    assert counts.where(F.col("numflights") <= 0).count() == 0
    assert feeds.stream_ingest_messages(spark, sf001).count() == Tables(spark, sf001).messages.count()
