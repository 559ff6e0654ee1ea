"""Every job with a reference SQL statement returns the same rows as DuckDB running that
statement over the same raw files (the sf0.01 sample and the odd sample with NULLs,
repeated rows and repeated keys)."""

import pytest

from tensiolake import jobs
from tensiolake.plans import audits, codes, dashboards, gold, history_table, lines, patients, prescribing, profiles, reports, sharing, silver, treatment, versions
from tests.oracle import assert_matches_sql, duck

CASES = {
    "silver_encounters": (jobs.silver_encounters, silver.SILVER_ENCOUNTERS_SQL),
    "silver_encounters_wide": (jobs.silver_encounters_wide, silver.SILVER_ENCOUNTERS_WIDE_SQL),
    "silver_diagnoses": (jobs.silver_diagnoses, silver.SILVER_DIAGNOSES_SQL),
    "silver_procedures": (jobs.silver_procedures, silver.SILVER_PROCEDURES_SQL),
    "silver_medications": (jobs.silver_medications, silver.SILVER_MEDICATIONS_SQL),
    "silver_supplies": (jobs.silver_supplies, silver.SILVER_SUPPLIES_SQL),
    "silver_catalogs": (jobs.silver_catalogs, silver.SILVER_DRUG_CATALOG_SQL),
    "principal_diagnosis": (jobs.principal_diagnosis, lines.PRINCIPAL_DIAGNOSIS_SQL),
    "medication_summary": (jobs.medication_summary, lines.MEDICATION_SUMMARY_SQL),
    "procedure_summary": (jobs.procedure_summary, lines.PROCEDURE_SUMMARY_SQL),
    "supply_summary": (jobs.supply_summary, lines.SUPPLY_SUMMARY_SQL),
    "consolidated_encounters": (jobs.consolidated_encounters, gold.CONSOLIDATED_ENCOUNTERS_SQL),
    "visit_features": (jobs.visit_features, gold.VISIT_FEATURES_SQL),
    "gold_history": (jobs.gold_history, gold.GOLD_HISTORY_SQL),
    "gold_latest": (jobs.gold_latest, gold.GOLD_LATEST_SQL),
    "patient_day_history": (jobs.patient_day_history, history_table.PATIENT_DAY_HISTORY_SQL),
    "encounter_views": (jobs.encounter_views, silver.SILVER_ENCOUNTERS_SQL),
    "encounter_stream_upsert": (jobs.encounter_stream_upsert, silver.SILVER_ENCOUNTERS_SQL),
    "visit_recency_rank": (jobs.visit_recency_rank, patients.VISIT_RECENCY_RANK_SQL),
    "diagnosis_search": (jobs.diagnosis_search, reports.DIAGNOSIS_SEARCH_SQL),
    "pressure_by_age_band": (jobs.pressure_by_age_band, reports.PRESSURE_BY_AGE_BAND_SQL),
    "age_sex_distribution": (jobs.age_sex_distribution, reports.AGE_SEX_DISTRIBUTION_SQL),
    "pressure_levels": (jobs.pressure_levels, reports.PRESSURE_LEVELS_SQL),
    "monthly_trend": (jobs.monthly_trend, reports.MONTHLY_TREND_SQL),
    "destination_distribution": (jobs.destination_distribution, reports.DESTINATION_DISTRIBUTION_SQL),
    "hospital_stay": (jobs.hospital_stay, reports.HOSPITAL_STAY_SQL),
    "pressure_range_check": (jobs.pressure_range_check, reports.PRESSURE_RANGE_CHECK_SQL),
    "capitation_share_by_month": (jobs.capitation_share_by_month, reports.CAPITATION_SHARE_BY_MONTH_SQL),
    "staff_workload": (jobs.staff_workload, reports.STAFF_WORKLOAD_SQL),
    "treatment_cost": (jobs.treatment_cost, reports.TREATMENT_COST_SQL),
    "monthly_cost_by_service": (jobs.monthly_cost_by_service, reports.MONTHLY_COST_BY_SERVICE_SQL),
    "visit_gap_distribution": (jobs.visit_gap_distribution, reports.VISIT_GAP_DISTRIBUTION_SQL),
    "top_medications": (jobs.top_medications, lines.TOP_MEDICATIONS_SQL),
    "drug_combinations": (jobs.drug_combinations, lines.DRUG_COMBINATIONS_SQL),
    "diagnosis_pairs": (jobs.diagnosis_pairs, lines.DIAGNOSIS_PAIRS_SQL),
    "associated_procedures": (jobs.associated_procedures, lines.ASSOCIATED_PROCEDURES_SQL),
    "procedure_frequency_by_service": (jobs.procedure_frequency_by_service,
                                       lines.PROCEDURE_FREQUENCY_BY_SERVICE_SQL),
    "supply_cost_by_code": (jobs.supply_cost_by_code, lines.SUPPLY_COST_BY_CODE_SQL),
    "comorbidities": (jobs.comorbidities, lines.COMORBIDITIES_SQL),
    "diagnosis_type_mix": (jobs.diagnosis_type_mix, lines.DIAGNOSIS_TYPE_MIX_SQL),
    "polypharmacy": (jobs.polypharmacy, lines.POLYPHARMACY_SQL),
    "patient_summary": (jobs.patient_summary, patients.PATIENT_SUMMARY_SQL),
    "patient_pressure_change": (jobs.patient_pressure_change, patients.PATIENT_PRESSURE_CHANGE_SQL),
    "revisit_within_30_days": (jobs.revisit_within_30_days, patients.REVISIT_WITHIN_30_DAYS_SQL),
    "same_day_visits": (jobs.same_day_visits, patients.SAME_DAY_VISITS_SQL),
    "care_episodes": (jobs.care_episodes, patients.CARE_EPISODES_SQL),
    "drug_switches": (jobs.drug_switches, patients.DRUG_SWITCHES_SQL),
    "new_patients_by_month": (jobs.new_patients_by_month, patients.NEW_PATIENTS_BY_MONTH_SQL),
    "patient_retention_cohort": (jobs.patient_retention_cohort, patients.PATIENT_RETENTION_COHORT_SQL),
    "top_patients_by_drug_cost": (jobs.top_patients_by_drug_cost, patients.TOP_PATIENTS_BY_DRUG_COST_SQL),
    "encounter_latest_version": (jobs.encounter_latest_version, audits.ENCOUNTER_LATEST_VERSION_SQL),
    "encounter_quarantine": (jobs.encounter_quarantine, audits.ENCOUNTER_QUARANTINE_SQL),
    "orphan_lines": (jobs.orphan_lines, audits.ORPHAN_LINES_SQL),
    "catalog_duplicate_keys": (jobs.catalog_duplicate_keys, audits.CATALOG_DUPLICATE_KEYS_SQL),
    "catalog_misses": (jobs.catalog_misses, audits.CATALOG_MISSES_SQL),
    "extract_reporting_lag": (jobs.extract_reporting_lag, audits.EXTRACT_REPORTING_LAG_SQL),
    "correction_changes": (jobs.correction_changes, audits.CORRECTION_CHANGES_SQL),
    "encounter_version_history": (jobs.encounter_version_history, versions.ENCOUNTER_VERSIONS_SQL),
    "medication_adherence": (jobs.medication_adherence, treatment.MEDICATION_ADHERENCE_SQL),
    "pressure_control_by_drug": (jobs.pressure_control_by_drug, treatment.PRESSURE_CONTROL_BY_DRUG_SQL),
    "line_code_standards": (jobs.line_code_standards, codes.LINE_CODE_STANDARDS_SQL),
    "extract_profile": (jobs.extract_profile, profiles.EXTRACT_PROFILE_SQL),
    "report_cube": (jobs.report_cube, dashboards.REPORT_CUBE_SQL),
    "time_to_pressure_control": (jobs.time_to_pressure_control, dashboards.TIME_TO_PRESSURE_CONTROL_SQL),
    "shareable_dataset": (jobs.shareable_dataset, sharing.SHAREABLE_SQL),
    "prescribing_rules": (jobs.prescribing_rules, prescribing.PRESCRIBING_RULES_SQL),
    "district_coverage": (jobs.district_coverage, audits.DISTRICT_COVERAGE_SQL),
}

# Results whose row order is part of the answer.
ORDERED = {"pressure_by_age_band"}


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, connections, name, sample):
    folder, con = connections[sample]
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder), con, sql, ordered=name in ORDERED)


def test_diagnosis_search_is_newest_first(spark, sf001):
    dates = [r[0] for r in jobs.diagnosis_search(spark, sf001).select("visit_date").collect()]
    known = [d for d in dates if d is not None]
    assert known == sorted(known, reverse=True)
    assert dates[len(known):] == [None] * (len(dates) - len(known))
