"""Reports over the line tables (medications, diagnoses, procedures, supplies).

Lines are restricted to study-district encounters with a left-semi join on the encounter
key. Counts of distinct encounters per code are computed in two steps, first per
``(encounter, code)`` (no extra shuffle after the semi join, which already partitions by
encounter) and then per code with partial aggregation, so a dominant code does not pile
up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.functions.parsing import money_sum, month_start
from tensiolake.operators.lookups import least_name_per_code, lookup
from tensiolake.operators.pairs import pair_counts
from tensiolake.operators.rollups import (
    medication_summary as _medication_summary, principal_diagnosis as _principal_diagnosis,
)
from tensiolake.plans.gold import CONSOLIDATED_ENCOUNTERS_SQL, diagnosis_names, drug_names
from tensiolake.plans.reports import HYPERTENSION_MARK
from tensiolake.plans.silver import (
    SILVER_DIAGNOSES_SQL, SILVER_ENCOUNTERS_SQL, SILVER_MEDICATIONS_SQL, SILVER_PROCEDURES_SQL,
    SILVER_SUPPLIES_SQL,
)


def cohort_lines(lines: DataFrame, encounters: DataFrame, code: str) -> DataFrame:
    """Lines with a non-NULL code that belong to one of ``encounters``."""
    return (lines.where(F.col(code).isNotNull())
            .join(encounters.select("encounter_id"), "encounter_id", "left_semi"))


def _per_code(lines: DataFrame, keys: list[str]) -> DataFrame:
    per_encounter = lines.groupBy("encounter_id", *keys).agg(F.count("*").alias("_n"))
    return per_encounter.groupBy(*keys).agg(F.count("*").alias("encounters"),
                                            F.sum("_n").alias("lines"))


def principal_diagnosis(diagnoses: DataFrame, diagnosis_catalog: DataFrame) -> DataFrame:
    """Principal diagnosis of every encounter with diagnosis lines."""
    return _principal_diagnosis(diagnoses, diagnosis_names(diagnosis_catalog))


def medication_summary(medications: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Medication line count, units, cost and sorted drug names per encounter."""
    return _medication_summary(medications, drug_names(drug_catalog))


def top_medications(encounters: DataFrame, medications: DataFrame, drug_catalog: DataFrame,
                    n: int = 10) -> DataFrame:
    """The ``n`` drug codes dispensed in the most study-district encounters (ties by
    code), with their least catalog name, encounter and line counts."""
    per_code = _per_code(cohort_lines(medications, encounters, "drug_code"), ["drug_code"])
    top = per_code.orderBy(F.col("encounters").desc(), F.col("drug_code").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("encounters").desc(), F.col("drug_code").asc())))
    named = lookup(ranked, drug_names(drug_catalog), "drug_code")
    return named.select("rank", "drug_code", "drug_name", "encounters", "lines")


def drug_combinations(encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """Study-district encounters per unordered pair of different drug codes."""
    return pair_counts(cohort_lines(medications, encounters, "drug_code"), "encounter_id",
                       "drug_code", "drug_a", "drug_b", "encounters")


def diagnosis_pairs(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Study-district encounters per unordered pair of different diagnosis codes."""
    return pair_counts(cohort_lines(diagnoses, encounters, "diag_code"), "encounter_id",
                       "diag_code", "code_a", "code_b", "encounters")


def associated_procedures(consolidated: DataFrame, procedures: DataFrame,
                          procedure_catalog: DataFrame) -> DataFrame:
    """Procedure lines and encounters per principal diagnosis and procedure code."""
    lines = (procedures.where(F.col("proc_code").isNotNull())
             .join(consolidated.select("encounter_id", "principal_diagnosis"), "encounter_id"))
    per_code = _per_code(lines, ["principal_diagnosis", "proc_code"])
    names = least_name_per_code(procedure_catalog, "proc_code", "proc_name")
    return lookup(per_code, names, "proc_code").select(
        "principal_diagnosis", "proc_code", "proc_name", "lines", "encounters")


def procedure_frequency_by_service(encounters: DataFrame, procedures: DataFrame,
                                   procedure_catalog: DataFrame) -> DataFrame:
    """Procedure lines and encounters per service and procedure code."""
    lines = (procedures.where(F.col("proc_code").isNotNull())
             .join(encounters.select("encounter_id", "service"), "encounter_id"))
    per_code = _per_code(lines, ["service", "proc_code"])
    names = least_name_per_code(procedure_catalog, "proc_code", "proc_name")
    return lookup(per_code, names, "proc_code").select(
        "service", "proc_code", "proc_name", "lines", "encounters")


def supply_cost_by_code(encounters: DataFrame, supplies: DataFrame,
                        supply_catalog: DataFrame) -> DataFrame:
    """Lines, units and cost per supply code over study-district encounters."""
    per_code = (cohort_lines(supplies, encounters, "supply_code").groupBy("supply_code")
                .agg(F.count("*").alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                     money_sum("net_value").alias("cost")))
    names = least_name_per_code(supply_catalog, "supply_code", "supply_name")
    return lookup(per_code, names, "supply_code").select(
        "supply_code", "supply_name", "lines", "units", "cost")


def comorbidities(encounters: DataFrame, diagnoses: DataFrame, diagnosis_catalog: DataFrame,
                  mark: str = HYPERTENSION_MARK) -> DataFrame:
    """Among patients with a diagnosis whose catalog name contains ``mark``, distinct
    patients per other diagnosis code (catalog misses included)."""
    names = diagnosis_names(diagnosis_catalog)
    index_codes = names.where(F.col("diagnosis_name").contains(mark)).select("diag_code")
    patient_codes = (diagnoses.where(F.col("diag_code").isNotNull())
                     .join(encounters.where(F.col("patient_code").isNotNull())
                           .select("encounter_id", "patient_code"), "encounter_id")
                     .select("patient_code", "diag_code").distinct())
    index_patients = (patient_codes.join(index_codes, "diag_code", "left_semi")
                      .select("patient_code").distinct())
    others = (patient_codes.join(index_codes, "diag_code", "left_anti")
              .join(index_patients, "patient_code", "left_semi"))
    counts = others.groupBy("diag_code").agg(F.count("*").alias("patients"))
    return lookup(counts, names, "diag_code").select("diag_code", "diagnosis_name", "patients")


def diagnosis_type_mix(diagnoses: DataFrame) -> DataFrame:
    """Definitive, presumptive and other line counts per diagnosis code."""
    t = F.col("diag_type")
    return (diagnoses.where(F.col("diag_code").isNotNull()).groupBy("diag_code")
            .agg(F.count_if(t == "D").alias("definitive"), F.count_if(t == "P").alias("presumptive"),
                 F.count_if(t == "R").alias("other"))
            .withColumn("lines", F.col("definitive") + F.col("presumptive") + F.col("other")))


def polypharmacy(encounters: DataFrame, medications: DataFrame, min_drugs: int = 5) -> DataFrame:
    """Per visit month: encounters, encounters dispensing at least ``min_drugs`` distinct
    drug codes, and their share."""
    dated = encounters.where(F.col("visit_date").isNotNull()).select("encounter_id", "visit_date")
    drugs = (cohort_lines(medications, dated, "drug_code").select("encounter_id", "drug_code")
             .distinct().groupBy("encounter_id").agg(F.count("*").alias("_drugs")))
    per_visit = dated.join(drugs, "encounter_id", "left")
    return (per_visit.groupBy(month_start("visit_date").alias("month"))
            .agg(F.count("*").alias("encounters"),
                 F.count_if(F.col("_drugs") >= min_drugs).alias("polypharmacy"))
            .withColumn("share", (F.col("polypharmacy") / F.col("encounters")).cast("double")))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above, over the raw tables.

_SE = f"se AS ({SILVER_ENCOUNTERS_SQL})"
_DXN = "dxn AS (SELECT diag_code, min(diag_name) AS diagnosis_name FROM diagnosis_catalog GROUP BY 1)"

PRINCIPAL_DIAGNOSIS_SQL = f"""WITH dl AS ({SILVER_DIAGNOSES_SQL}), {_DXN},
pd AS (SELECT encounter_id, diag_code, diag_type FROM dl WHERE encounter_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY
         CASE diag_type WHEN 'D' THEN 1 WHEN 'P' THEN 2 ELSE 3 END, diag_code ASC NULLS LAST) = 1)
SELECT pd.encounter_id, pd.diag_code, dxn.diagnosis_name AS principal_diagnosis,
  pd.diag_type AS diagnosis_type
FROM pd LEFT JOIN dxn ON pd.diag_code = dxn.diag_code
"""
MEDICATION_SUMMARY_SQL = f"""WITH ml AS ({SILVER_MEDICATIONS_SQL}),
dn AS (SELECT drug_code, min(drug_name) AS drug_name FROM drug_catalog GROUP BY 1)
SELECT ml.encounter_id, count(ml.drug_code) AS medication_lines,
  CAST(sum(quantity) AS BIGINT) AS medication_units, sum(net_value) AS medication_cost,
  coalesce(array_to_string(list_sort(list_distinct(list(dn.drug_name))), ' | '), '') AS medication_names
FROM ml LEFT JOIN dn ON ml.drug_code = dn.drug_code
WHERE ml.encounter_id IS NOT NULL GROUP BY 1
"""
TOP_MEDICATIONS_SQL = f"""WITH {_SE},
m AS (SELECT * FROM medications WHERE drug_code IS NOT NULL
      AND encounter_id IN (SELECT encounter_id FROM se)),
pc AS (SELECT drug_code, count(DISTINCT encounter_id) AS encounters, count(*) AS lines FROM m GROUP BY 1),
dn AS (SELECT drug_code, min(drug_name) AS drug_name FROM drug_catalog GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY encounters DESC, pc.drug_code) AS INTEGER) AS rank,
  pc.drug_code, dn.drug_name, encounters, lines
FROM pc LEFT JOIN dn ON pc.drug_code = dn.drug_code
ORDER BY encounters DESC, pc.drug_code LIMIT 10
"""
DRUG_COMBINATIONS_SQL = f"""WITH {_SE},
d AS (SELECT DISTINCT encounter_id, drug_code FROM medications WHERE drug_code IS NOT NULL
      AND encounter_id IN (SELECT encounter_id FROM se))
SELECT a.drug_code AS drug_a, b.drug_code AS drug_b, count(*) AS encounters
FROM d a JOIN d b ON a.encounter_id = b.encounter_id AND a.drug_code < b.drug_code
GROUP BY 1, 2
"""
DIAGNOSIS_PAIRS_SQL = f"""WITH {_SE},
d AS (SELECT DISTINCT encounter_id, diag_code FROM diagnoses WHERE diag_code IS NOT NULL
      AND encounter_id IN (SELECT encounter_id FROM se))
SELECT a.diag_code AS code_a, b.diag_code AS code_b, count(*) AS encounters
FROM d a JOIN d b ON a.encounter_id = b.encounter_id AND a.diag_code < b.diag_code
GROUP BY 1, 2
"""
ASSOCIATED_PROCEDURES_SQL = f"""WITH ce AS ({CONSOLIDATED_ENCOUNTERS_SQL}),
pn AS (SELECT proc_code, min(proc_name) AS proc_name FROM procedure_catalog GROUP BY 1),
l AS (SELECT ce.principal_diagnosis, p.proc_code, p.encounter_id FROM procedures p
      JOIN ce ON p.encounter_id = ce.encounter_id WHERE p.proc_code IS NOT NULL)
SELECT l.principal_diagnosis, l.proc_code, pn.proc_name, count(*) AS lines,
  count(DISTINCT l.encounter_id) AS encounters
FROM l LEFT JOIN pn ON l.proc_code = pn.proc_code GROUP BY 1, 2, 3
"""
PROCEDURE_FREQUENCY_BY_SERVICE_SQL = f"""WITH {_SE},
pn AS (SELECT proc_code, min(proc_name) AS proc_name FROM procedure_catalog GROUP BY 1),
l AS (SELECT se.service, p.proc_code, p.encounter_id FROM procedures p
      JOIN se ON p.encounter_id = se.encounter_id WHERE p.proc_code IS NOT NULL)
SELECT l.service, l.proc_code, pn.proc_name, count(*) AS lines,
  count(DISTINCT l.encounter_id) AS encounters
FROM l LEFT JOIN pn ON l.proc_code = pn.proc_code GROUP BY 1, 2, 3
"""
SUPPLY_COST_BY_CODE_SQL = f"""WITH {_SE}, s AS ({SILVER_SUPPLIES_SQL}),
sn AS (SELECT supply_code, min(supply_name) AS supply_name FROM supply_catalog GROUP BY 1)
SELECT s.supply_code, sn.supply_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
  sum(net_value) AS cost
FROM s LEFT JOIN sn ON s.supply_code = sn.supply_code
WHERE s.supply_code IS NOT NULL AND s.encounter_id IN (SELECT encounter_id FROM se)
GROUP BY 1, 2
"""
COMORBIDITIES_SQL = f"""WITH {_SE}, {_DXN},
idx AS (SELECT diag_code FROM dxn WHERE contains(diagnosis_name, 'HIPERTENS')),
pc AS (SELECT DISTINCT se.patient_code, d.diag_code FROM diagnoses d
       JOIN se ON d.encounter_id = se.encounter_id
       WHERE d.diag_code IS NOT NULL AND se.patient_code IS NOT NULL),
ip AS (SELECT DISTINCT patient_code FROM pc WHERE diag_code IN (SELECT diag_code FROM idx))
SELECT pc.diag_code, dxn.diagnosis_name, count(DISTINCT pc.patient_code) AS patients
FROM pc LEFT JOIN dxn ON pc.diag_code = dxn.diag_code
WHERE pc.patient_code IN (SELECT patient_code FROM ip)
  AND pc.diag_code NOT IN (SELECT diag_code FROM idx)
GROUP BY 1, 2
"""
DIAGNOSIS_TYPE_MIX_SQL = f"""WITH d AS ({SILVER_DIAGNOSES_SQL})
SELECT diag_code, count(*) FILTER (WHERE diag_type = 'D') AS definitive,
  count(*) FILTER (WHERE diag_type = 'P') AS presumptive,
  count(*) FILTER (WHERE diag_type = 'R') AS other, count(*) AS lines
FROM d WHERE diag_code IS NOT NULL GROUP BY 1
"""
POLYPHARMACY_SQL = f"""WITH {_SE},
dc AS (SELECT encounter_id, count(DISTINCT drug_code) AS n FROM medications
       WHERE drug_code IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS encounters,
  count(*) FILTER (WHERE coalesce(dc.n, 0) >= 5) AS polypharmacy,
  count(*) FILTER (WHERE coalesce(dc.n, 0) >= 5) / count(*) AS share
FROM se LEFT JOIN dc ON se.encounter_id = dc.encounter_id
WHERE visit_date IS NOT NULL GROUP BY 1
"""
PROCEDURE_SUMMARY_SQL = f"""WITH p AS ({SILVER_PROCEDURES_SQL})
SELECT encounter_id, count(proc_code) AS procedure_lines FROM p
WHERE encounter_id IS NOT NULL GROUP BY 1
"""
SUPPLY_SUMMARY_SQL = f"""WITH s AS ({SILVER_SUPPLIES_SQL})
SELECT encounter_id, count(supply_code) AS supply_lines, sum(net_value) AS supply_cost FROM s
WHERE encounter_id IS NOT NULL GROUP BY 1
"""
