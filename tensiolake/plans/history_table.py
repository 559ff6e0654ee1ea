"""Patient-day history: diagnosed visits, one row per patient and day, with the previous
day's visit date, pressures and destination, kept in a stored table that later
runs upsert by ``(patient_code, visit_date)``.

A visit is paired with each of its diagnosis lines whose code is in the catalog. Within
a patient the pairs are ordered by date, encounter, code and type; the day's first pair
is kept and its previous values come from the last pair of the patient's previous day.
Both picks are aggregates per patient-day, and the only window runs over one row per
patient-day, so its groups are bounded by calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.operators.lookups import least_name_per_code
from tensiolake.plans.silver import SILVER_DIAGNOSES_SQL, SILVER_ENCOUNTERS_WIDE_SQL

HISTORY_TABLE = "hd_universal_hta"
HISTORY_KEYS = ["patient_code", "visit_date"]
WIDE_COLUMNS = ["encounter_id", "patient_code", "sex", "age", "facility_level", "service_code",
                "service", "stay_days", "systolic", "diastolic", "staff_type", "destination",
                "visit_date", "post_fed_flag", "is_capitated", "visit_period"]
HISTORY_COLUMNS = ["patient_code", "visit_date", "hta_encounter_id", "sex", "age",
                   "facility_level", "service_code", "service", "stay_days", "systolic",
                   "diastolic", "staff_type", "destination", "post_fed_flag", "is_capitated",
                   "visit_period", "diag_type", "diagnosis_name", "prev_visit_date",
                   "prev_systolic", "prev_diastolic", "prev_destination"]


def patient_day_history(wide: DataFrame, diagnoses: DataFrame,
                        diagnosis_catalog: DataFrame) -> DataFrame:
    """History rows from the older-layout Silver encounters and Silver diagnoses."""
    names = least_name_per_code(diagnosis_catalog, "diag_code", "diag_name",
                                name_alias="diagnosis_name")
    coded = diagnoses.where(F.col("diag_code").isNotNull()).join(
        names, "diag_code", "inner")
    pairs = (wide.where(F.col("patient_code").isNotNull() & F.col("visit_date").isNotNull())
             .join(coded.select("encounter_id", "diag_code", "diag_type", "diagnosis_name"),
                   "encounter_id"))
    order = F.struct("visit_date", "encounter_id", "diag_code", "diag_type")
    row = F.struct(*WIDE_COLUMNS, "diag_type", "diagnosis_name")
    tail = F.struct(F.col("visit_date").alias("d"), F.col("systolic").alias("s"),
                    F.col("diastolic").alias("di"), F.col("destination").alias("dest"))
    days = (pairs.groupBy("patient_code", "visit_date")
            .agg(F.min_by(row, order).alias("_first"), F.max_by(tail, order).alias("_last")))
    prev = F.lag("_last").over(Window.partitionBy("patient_code").orderBy("visit_date"))
    days = days.withColumn("_prev", prev)
    first = {c: F.col("_first").getField(c) for c in WIDE_COLUMNS + ["diag_type", "diagnosis_name"]}
    return days.select(
        "patient_code", "visit_date", first["encounter_id"].alias("hta_encounter_id"),
        *[first[c].alias(c) for c in WIDE_COLUMNS[2:12]],
        *[first[c].alias(c) for c in ["post_fed_flag", "is_capitated", "visit_period",
                                      "diag_type", "diagnosis_name"]],
        F.col("_prev.d").alias("prev_visit_date"), F.col("_prev.s").alias("prev_systolic"),
        F.col("_prev.di").alias("prev_diastolic"), F.col("_prev.dest").alias("prev_destination"))


# Reference SQL (DuckDB) for the patient-day history, over the raw tables.
PATIENT_DAY_HISTORY_SQL = f"""
WITH w AS ({SILVER_ENCOUNTERS_WIDE_SQL}), dl AS ({SILVER_DIAGNOSES_SQL}),
dxn AS (SELECT diag_code, min(diag_name) AS diagnosis_name FROM diagnosis_catalog GROUP BY 1),
p AS (SELECT DISTINCT w.*, dl.diag_code, dl.diag_type, dxn.diagnosis_name FROM w
      JOIN dl ON w.encounter_id = dl.encounter_id JOIN dxn ON dl.diag_code = dxn.diag_code
      WHERE w.patient_code IS NOT NULL AND w.visit_date IS NOT NULL),
o AS (SELECT *, lag(visit_date) OVER k AS prev_visit_date, lag(systolic) OVER k AS prev_systolic,
        lag(diastolic) OVER k AS prev_diastolic, lag(destination) OVER k AS prev_destination,
        row_number() OVER (PARTITION BY patient_code, visit_date
          ORDER BY encounter_id, diag_code, diag_type) AS day_rank
      FROM p WINDOW k AS (PARTITION BY patient_code ORDER BY visit_date, encounter_id, diag_code, diag_type))
SELECT patient_code, visit_date, encounter_id AS hta_encounter_id, sex, age, facility_level,
  service_code, service, stay_days, systolic, diastolic, staff_type, destination, post_fed_flag,
  is_capitated, visit_period, diag_type, diagnosis_name, prev_visit_date, prev_systolic,
  prev_diastolic, prev_destination
FROM o WHERE day_rank = 1
"""
