"""Physical plans: filters reach the Parquet scan, only needed columns are read, catalogs
are broadcast, and quarantine plus accepted rows cover the input."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tensiolake import jobs
from tensiolake.plans import audits
from tensiolake.sources.tables import raw_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_region_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(jobs.Layers(spark, sf001).encounters)
    assert "EqualTo(region,LIMA)" in plan
    assert "ReadSchema: struct<encounter_id:bigint,cutoff_date:string>" in plan


def test_catalog_lookup_is_broadcast(spark, sf001):
    plan = _plan(jobs.medication_summary(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<drug_code:string,drug_name:string>" in plan


def test_quarantine_and_accepted_cover_distinct_rows(spark, odd):
    enc = raw_table(spark, odd, "encounters")
    quarantined, accepted = audits.validate_encounters(enc)
    assert quarantined.count() + accepted.count() == enc.distinct().count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_orphan_lines_send_no_table_whole(spark, sf001):
    assert "Broadcast" not in _plan(jobs.orphan_lines(spark, sf001))


def test_orphan_lines_of_tables_without_keys_or_rows(spark):
    keys = lambda *ids: spark.createDataFrame([(i,) for i in ids], "encounter_id long")
    found = audits.orphan_lines(keys(1, 1, 2), {"medications": keys(1, 1, 3, 3, None, None), "supplies": keys()})
    assert sorted(tuple(r) for r in found.collect()) == [("medications", 6, 2, 2), ("supplies", 0, 0, 0)]


@pytest.mark.parametrize("job", [jobs.report_cube, jobs.drug_combinations, jobs.diagnosis_pairs, jobs.polypharmacy, jobs.treatment_cost, jobs.visit_features, jobs.patient_summary, jobs.monthly_cost_by_service, jobs.diagnosis_search])
def test_silver_encounters_are_made_once(spark, sf001, job):
    assert "EqualTo(region,LIMA)" not in _plan(job(spark, sf001))


@pytest.mark.parametrize("job", [jobs.visit_features, jobs.treatment_cost, jobs.patient_summary, jobs.monthly_cost_by_service, jobs.diagnosis_search])
def test_lines_are_summarised_before_the_summaries_meet(spark, sf001, job):
    assert not any("medications.parquet" in file for file in job(spark, sf001).inputFiles())


def test_report_cube_shuffles_the_expanded_rows_only_as_sums(spark, sf001):
    consolidated = jobs.consolidated_encounters(spark, sf001)
    assert _plan(jobs.dashboards.report_cube(consolidated)).count("\nArguments: hashpartitioning") == 2
