"""Jobs that were stopped part way go on at the next call."""

import pytest

from quarry.operators import graph
from quarry.plans import feeds, weblogs
from quarry.sources.keyed_log import KeyedLog
from quarry.sources.store import TableStore
from tests.oracle import assert_same, duckdb_connection, normalize


def _stop_at_write(monkeypatch, name, nth):
    """Make the ``nth`` write of table ``name`` fail, leaving half of its files behind."""
    real, seen = TableStore.write_version, []

    def write(self, df, table, *args, **kwargs):
        seen.extend([table] if table == name else [])
        if table == name and len(seen) == nth:
            df.write.parquet(f"{self.root}/{name}/v{kwargs['key']:020d}-half/part")
            raise RuntimeError("stopped")
        return real(self, df, table, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write_version", write)


def test_matching_resumes_after_a_half_written_round(spark, sf001, monkeypatch):
    whole = normalize(weblogs.greedy_matching(spark, sf001).collect())
    with monkeypatch.context() as m:
        _stop_at_write(m, "rounds", 2)
        with pytest.raises(RuntimeError):
            weblogs.greedy_matching(spark, sf001)
    rounds, real = [], graph.matching_round
    monkeypatch.setattr(graph, "matching_round", lambda *a: rounds.append(1) or real(*a))
    assert normalize(weblogs.greedy_matching(spark, sf001).collect()) == whole
    resumed = len(rounds)
    assert normalize(weblogs.greedy_matching(spark, sf001).collect()) == whole
    assert len(rounds) - resumed == resumed + 1


def _stop_at_run(monkeypatch, name):
    """Make the first run added to the log ``name`` fail, leaving half of its files behind."""

    def write(self, rows, first, length):
        if self.root.endswith(name):
            rows.write.parquet(f"{self.root}/from-{first}-length-{length}/half/part")
            raise RuntimeError("stopped")
        return real(self, rows, first, length)

    real = KeyedLog._write
    monkeypatch.setattr(KeyedLog, "_write", write)


@pytest.mark.parametrize("job,table", [("stream_flights_taken", "/customers"), ("stream_ingest_messages", "added_trips")])
def test_streams_resume_after_a_half_written_batch(spark, sf001, monkeypatch, job, table):
    with monkeypatch.context() as m:
        _stop_at_run(m, table) if table == "/customers" else _stop_at_write(m, table, 1)
        with pytest.raises(Exception, match="stopped"):
            getattr(feeds, job)(spark, sf001)
    got = getattr(feeds, job)(spark, sf001)
    if job == "stream_flights_taken":
        assert_same(got, duckdb_connection(sf001), feeds.STREAM_FLIGHTS_TAKEN_SQL)
    else:
        assert normalize(got.collect()) == normalize(feeds.ingest_messages(spark, sf001).collect())
        for name in ("customers", "flewon"):
            streamed, batch = (spark.table(f"quarry_store.{name}_{how}") for how in ("streamed", "ingested"))
            assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
