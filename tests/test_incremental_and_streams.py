"""Extract-by-extract and streaming jobs: arrival order, replays and restarts do not
change the final tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tensiolake import jobs
from tensiolake.sources.store import TableStore
from tensiolake.sources.tables import raw_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class _Subset:
    """Raw tables restricted to a few cut-offs (every row of those extracts)."""

    def __init__(self, spark, folder, cutoffs):
        self.spark, self.folder, self.cutoffs = spark, folder, cutoffs

    def table(self, name):
        df = raw_table(self.spark, self.folder, name)
        if "cutoff_date" in df.columns:
            df = df.where(F.col("cutoff_date").isin(self.cutoffs))
        return df

    def __getattr__(self, name):
        return self.table(name)


def _write_arrivals(spark, enc, folder, groups):
    """Write the rows as several files, newest extracts first (late and out of order)."""
    paths = []
    for i, cutoffs in enumerate(groups):
        path = os.path.join(folder, f"part{i}")
        enc.where(F.col("cutoff_date").isin(cutoffs)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stop_once(store, monkeypatch, table):
    """Let the next refresh of ``table`` fail, as if the job had been stopped before it."""
    replace = store.replace_keys

    def stopped(rows, name, *args, **kwargs):
        if name == table:
            monkeypatch.setattr(store, "replace_keys", replace)
            raise RuntimeError("stopped")
        return replace(rows, name, *args, **kwargs)

    monkeypatch.setattr(store, "replace_keys", stopped)


def test_history_merge_stopped_before_its_switch_keeps_the_stored_rows(spark, sf001, monkeypatch):
    store = TableStore(spark)
    stored = _rows(jobs.patient_day_history(spark, sf001, store))
    sql = spark.sql

    def stopped(statement, *args, **kwargs):
        if "SET LOCATION" in statement:
            raise RuntimeError("stopped")
        return sql(statement, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", stopped)
        with pytest.raises(RuntimeError):
            jobs.patient_day_history(spark, sf001, store)
    assert _rows(store.read_without_buckets("hd_universal_hta")) == stored
    assert _rows(jobs.patient_day_history(spark, sf001, store)) == stored


def test_buckets_follow_the_size_of_a_table(spark, monkeypatch):
    from tensiolake.sources import store as tables
    monkeypatch.setattr(tables, "BUCKET_ROWS", 100)
    store = TableStore(spark)
    numbers = lambda first, last: spark.range(first, last).selectExpr("id as k", "id % 7 as v")
    files = lambda: set(store.read("t").inputFiles())
    store.upsert(numbers(0, 150), "t", ["k"], buckets=2)
    assert "_bucket_of_2" in store.read("t").columns
    store.upsert(numbers(100, 5000), "t", ["k"], buckets=2)
    assert "_bucket_of_64" in store.read("t").columns
    before = files()
    result = store.upsert(numbers(4999, 5003), "t", ["k"], buckets=2)
    assert _rows(result) == [(k, k % 7) for k in sorted(range(5003), key=lambda k: repr((k, k % 7)))]
    assert len(before - files()) <= 4 * 8 and len(before & files()) >= len(before) * 0.8

    own = spark.sql
    with monkeypatch.context() as patch:  # stopped between dropping the old table and renaming the new one
        patch.setattr(spark, "sql", lambda text: (_ for _ in ()).throw(RuntimeError()) if "RENAME" in text else own(text))
        with pytest.raises(RuntimeError):
            store.upsert(numbers(5000, 20_000), "t", ["k"], buckets=2)
    assert store.exists("t") and store.read("t").count() == 20_000


@pytest.mark.parametrize("job", [jobs.encounter_stream_upsert, jobs.latest_visit_stream, jobs.monthly_visits_stream])
def test_streams_before_any_extract_arrives_give_an_empty_table(spark, job):
    assert job(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")).count() == 0
