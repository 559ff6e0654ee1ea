"""Gold layer: one wide row per encounter, previous-visit features and the two ML
datasets (every visit, and each patient's latest visit).

All per-encounter rollups are keyed by ``encounter_id`` and joined onto the Silver
encounters with the same hash partitioning; the only patient-keyed step is the
previous-visit window, which splits the group without a patient (see ``operators.history``).
The latest-visit dataset is an aggregate over the features (``max_by``), not a second
sorted window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.operators.history import last_per_group, previous_values
from tensiolake.operators.lookups import least_name_per_code
from tensiolake.operators.rollups import (
    attach_summaries, fill_summary_defaults, medication_summary, principal_diagnosis,
    procedure_summary, supply_summary,
)
from tensiolake.plans.silver import SILVER_ENCOUNTERS_SQL
from tensiolake.schemas import CONSOLIDATED_COLUMNS, GOLD_COLUMNS, VISIT_FEATURE_COLUMNS

# Missing previous-visit features are marked with this value.
NO_PREVIOUS = -1


def diagnosis_names(diagnosis_catalog: DataFrame) -> DataFrame:
    """One ``(diag_code, diagnosis_name)`` row per code, keeping the least name."""
    return least_name_per_code(diagnosis_catalog, "diag_code", "diag_name",
                               name_alias="diagnosis_name")


def drug_names(drug_catalog: DataFrame) -> DataFrame:
    """One ``(drug_code, drug_name)`` row per code, keeping the least name."""
    return least_name_per_code(drug_catalog, "drug_code", "drug_name")


def consolidated_encounters(encounters: DataFrame, diagnoses: DataFrame,
                            medications: DataFrame, procedures: DataFrame,
                            supplies: DataFrame, diagnosis_catalog: DataFrame,
                            drug_catalog: DataFrame,
                            keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """One row per Silver encounter with its principal diagnosis and medication,
    procedure and supply summaries, defaults filled for encounters without lines.

    Inputs are Silver tables and raw catalogs. ``keep`` may store each summary before they are
    joined: all have the same key, so one task would otherwise hold the sorts and groups of all.
    """
    # only lines of these encounters matter, and they are few of all regions' lines
    ids = encounters.select("encounter_id")
    diagnoses, medications, procedures, supplies = (
        lines.join(ids, "encounter_id", "left_semi")
        for lines in (diagnoses, medications, procedures, supplies))
    principal = principal_diagnosis(diagnoses, diagnosis_names(diagnosis_catalog)).drop("diag_code")
    summaries = [principal, medication_summary(medications, drug_names(drug_catalog)),
                 procedure_summary(procedures), supply_summary(supplies)]
    joined = attach_summaries(encounters, *map(keep, summaries))
    return fill_summary_defaults(joined).select(*CONSOLIDATED_COLUMNS)


def visit_order():
    """A patient's visits in order: visit date with NULLs first, then encounter id."""
    return F.struct(F.col("visit_date"), F.col("encounter_id"))


def visit_range():
    """Contiguous ranges of :func:`visit_order`: a visit date and a million encounter ids."""
    return F.struct(F.col("visit_date"), F.floor(F.col("encounter_id") / 1_000_000))


def visit_features(consolidated: DataFrame, encounters: DataFrame | None = None) -> DataFrame:
    """Add the previous visit's systolic and diastolic pressure and the days since it.

    Visits of a patient (NULL patient codes form one group) are ordered by date with
    NULLs first, then encounter id. Without a previous visit all three are -1; the day
    gap is also -1 when either date is missing.

    ``encounters`` (the Silver encounters the consolidated rows were built from, one row
    per encounter) lets the ordering run on that table instead of the joins. Either way only
    five columns are ordered, and the wide rows are joined by encounter.
    """
    visits = (consolidated if encounters is None else encounters).select(
        "encounter_id", "patient_code", "visit_date", "systolic", "diastolic")
    previous = previous_values(
        visits, "patient_code", visit_order(),
        {"prev_systolic": F.col("systolic"), "prev_diastolic": F.col("diastolic"),
         "_prev_date": F.col("visit_date"), "_has_prev": F.lit(True)}, split=visit_range())
    with_prev = consolidated.join(previous.select(
        "encounter_id", "prev_systolic", "prev_diastolic", "_prev_date", "_has_prev"), "encounter_id")
    return with_prev.select(
        *CONSOLIDATED_COLUMNS,
        F.when(F.col("_has_prev"), F.col("prev_systolic")).otherwise(NO_PREVIOUS)
        .cast("int").alias("prev_systolic"),
        F.when(F.col("_has_prev"), F.col("prev_diastolic")).otherwise(NO_PREVIOUS)
        .cast("int").alias("prev_diastolic"),
        F.coalesce(F.datediff("visit_date", "_prev_date"), F.lit(NO_PREVIOUS))
        .cast("int").alias("days_since_prev"),
    ).select(*VISIT_FEATURE_COLUMNS)


def gold_shape(features: DataFrame) -> DataFrame:
    """ML layout: destination becomes the label; id, dates and service code are dropped."""
    return features.withColumnRenamed("destination", "target_destination").select(*GOLD_COLUMNS)


def gold_history(features: DataFrame) -> DataFrame:
    """Every visit in the ML layout."""
    return gold_shape(features)


def latest_visits(features: DataFrame) -> DataFrame:
    """Each patient's last visit row of ``features`` (NULL patients form one group)."""
    return last_per_group(features, "patient_code", visit_order())


def gold_latest(features: DataFrame) -> DataFrame:
    """Each patient's last visit in the ML layout, with the features computed over all
    of the patient's visits."""
    return gold_shape(latest_visits(features))


# Reference SQL (DuckDB) for the consolidated encounters over the raw tables.
CONSOLIDATED_ENCOUNTERS_SQL = f"""
WITH se AS ({SILVER_ENCOUNTERS_SQL}),
dx AS (SELECT diag_code, min(diag_name) AS diagnosis_name FROM diagnosis_catalog GROUP BY diag_code),
dl AS (SELECT encounter_id, diag_code,
         CASE WHEN contains(diag_type, 'DEFINITIVO') THEN 'D'
              WHEN contains(diag_type, 'PRESUNTIVO') THEN 'P' ELSE 'R' END AS diag_type
       FROM diagnoses WHERE encounter_id IS NOT NULL),
pd AS (SELECT encounter_id, diag_code, diag_type FROM dl
       QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY
         CASE diag_type WHEN 'D' THEN 1 WHEN 'P' THEN 2 ELSE 3 END, diag_code ASC NULLS LAST) = 1),
pdn AS (SELECT pd.encounter_id, dx.diagnosis_name AS principal_diagnosis, pd.diag_type AS diagnosis_type
        FROM pd LEFT JOIN dx ON pd.diag_code = dx.diag_code),
dn AS (SELECT drug_code, min(drug_name) AS drug_name FROM drug_catalog GROUP BY drug_code),
ml AS (SELECT m.encounter_id, m.drug_code,
         CASE WHEN regexp_full_match(trim(qty_delivered), '[+-]?[0-9]+') THEN TRY_CAST(trim(qty_delivered) AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(trim(net_value), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(net_value) AS DOUBLE) END AS net_value,
         dn.drug_name
       FROM medications m LEFT JOIN dn ON m.drug_code = dn.drug_code WHERE m.encounter_id IS NOT NULL),
ms AS (SELECT encounter_id, count(drug_code) AS medication_lines,
         CAST(sum(quantity) AS BIGINT) AS medication_units, sum(net_value) AS medication_cost,
         coalesce(array_to_string(list_sort(list_distinct(list(drug_name))), ' | '), '') AS medication_names
       FROM ml GROUP BY encounter_id),
ps AS (SELECT encounter_id, count(proc_code) AS procedure_lines FROM procedures
       WHERE encounter_id IS NOT NULL GROUP BY encounter_id),
ss AS (SELECT encounter_id, count(supply_code) AS supply_lines,
         sum(CASE WHEN regexp_full_match(trim(net_value), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(net_value) AS DOUBLE) END) AS supply_cost
       FROM supplies WHERE encounter_id IS NOT NULL GROUP BY encounter_id)
SELECT se.*, coalesce(pdn.principal_diagnosis, 'SIN DIAGNOSTICO') AS principal_diagnosis,
  pdn.diagnosis_type,
  coalesce(ms.medication_lines, 0) AS medication_lines,
  coalesce(ms.medication_units, 0) AS medication_units,
  coalesce(ms.medication_cost, 0.0) AS medication_cost,
  coalesce(ms.medication_names, 'SIN MEDICACION') AS medication_names,
  coalesce(ps.procedure_lines, 0) AS procedure_lines,
  coalesce(ss.supply_lines, 0) AS supply_lines,
  coalesce(ss.supply_cost, 0.0) AS supply_cost
FROM se LEFT JOIN pdn USING (encounter_id) LEFT JOIN ms USING (encounter_id)
  LEFT JOIN ps USING (encounter_id) LEFT JOIN ss USING (encounter_id)
"""

# Reference SQL (DuckDB) for the previous-visit features.
VISIT_FEATURES_SQL = f"""
WITH c AS ({CONSOLIDATED_ENCOUNTERS_SQL}),
w AS (SELECT c.*,
  lag(systolic) OVER p AS ps, lag(diastolic) OVER p AS pdi, lag(visit_date) OVER p AS pdate,
  lag(1) OVER p AS has_prev
  FROM c WINDOW p AS (PARTITION BY patient_code ORDER BY visit_date ASC NULLS FIRST, encounter_id))
SELECT {", ".join(CONSOLIDATED_COLUMNS)},
  CAST(CASE WHEN has_prev IS NULL THEN -1 ELSE ps END AS INTEGER) AS prev_systolic,
  CAST(CASE WHEN has_prev IS NULL THEN -1 ELSE pdi END AS INTEGER) AS prev_diastolic,
  CAST(coalesce(date_diff('day', pdate, visit_date), -1) AS INTEGER) AS days_since_prev
FROM w
"""

_GOLD_SELECT = ", ".join("destination AS target_destination" if c == "target_destination" else c
                         for c in GOLD_COLUMNS)

# Reference SQL (DuckDB) for the two ML datasets.
GOLD_HISTORY_SQL = f"WITH f AS ({VISIT_FEATURES_SQL}) SELECT {_GOLD_SELECT} FROM f"
GOLD_LATEST_SQL = f"""
WITH f AS ({VISIT_FEATURES_SQL})
SELECT {_GOLD_SELECT} FROM f
QUALIFY row_number() OVER (PARTITION BY patient_code
                           ORDER BY visit_date DESC NULLS LAST, encounter_id DESC) = 1
"""
