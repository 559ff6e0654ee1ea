"""Whole-job properties: partition-count independence, idempotent reruns and the
medallion run's artifact counts."""

import os

import pytest

from tensiolake import jobs
from tensiolake.schemas import CATALOG_TABLES, FACT_TABLES
from tensiolake.sources.store import TableStore
from tensiolake.sources.tables import raw_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", ["visit_features", "drug_combinations", "care_episodes",
                                 "patient_summary"])
def test_results_do_not_depend_on_partition_count(spark, small, job):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(_rows(getattr(jobs, job)(spark, small)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_history_table_rerun_changes_nothing(spark, small):
    store = TableStore(spark)
    first = _rows(jobs.patient_day_history(spark, small, store))
    second = _rows(jobs.patient_day_history(spark, small, store))
    assert first == second and len(first) > 0


def test_medallion_run_counts_and_rerun(spark, small):
    store = TableStore(spark)
    report = {r["artifact"]: r["rows"] for r in jobs.medallion_run(spark, small, store).collect()}
    raw = {t: raw_table(spark, small, t).count() for t in FACT_TABLES + CATALOG_TABLES}
    assert report["bronze_hta"] == raw["encounters"]
    assert report["bronze_medicamentos"] == raw["medications"]
    assert report["dim_diagnostico"] == raw["diagnosis_catalog"]
    assert report["dim_insumos"] == raw["supply_catalog"]
    silver = jobs.Layers(spark, small)
    assert report["silver_hta"] == silver.encounters.count()
    assert report["silver_diag"] == raw["diagnoses"]
    assert report["gold_hta_consolidado"] == report["silver_hta"] == report["gold_prestaciones_ml"]
    assert report["export_history_csv"] == report["gold_prestaciones_ml"]
    assert report["export_latest_csv"] == report["ua_hta_gold_ml"] == silver.features.select(
        "patient_code").distinct().count()
    assert len(report) == 19
    again = {r["artifact"]: r["rows"] for r in jobs.medallion_run(spark, small, store).collect()}
    assert again == report
    assert _rows(store.read("ua_hta_gold_ml")) == _rows(jobs.gold_latest(spark, small))
    for exported in ("gold_prestaciones_ml", "ua_hta_gold_ml"):  # one task reads each whole, so they are packed tightly
        assert all(file.endswith(".zstd.parquet") for file in store.read(exported).inputFiles())


def test_bronze_round_trip(spark, small):
    from tensiolake.plans.bronze import from_bronze
    from tensiolake.schemas import BRONZE_TABLES
    store = TableStore(spark)
    report = {r["bronze_table"]: (r["rows"], r["columns"])
              for r in jobs.bronze_fact_ingest(spark, small, store).collect()}
    for raw_name in FACT_TABLES:
        raw = raw_table(spark, small, raw_name)
        stored = store.read(BRONZE_TABLES[raw_name])
        assert report[BRONZE_TABLES[raw_name]] == (raw.count(), len(raw.columns))
        assert stored.columns == [c.upper() for c in raw.columns]
        assert all(t == "string" for _, t in stored.dtypes)
        assert _rows(from_bronze(stored, raw_name)) == _rows(raw)
    again = {r["bronze_table"]: (r["rows"], r["columns"])
             for r in jobs.bronze_fact_ingest(spark, small, store).collect()}
    assert again == report
