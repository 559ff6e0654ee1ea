"""Medication over time: days covered by dispensed drugs, and blood pressure after a combination of drugs.

Lines are first reduced to one row per patient and day. Windows then run over a patient's days, whose number has a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.operators.rollups import NAME_SEPARATOR
from tensiolake.plans.silver import SILVER_ENCOUNTERS_SQL, SILVER_MEDICATIONS_SQL


def _dated(encounters: DataFrame) -> DataFrame:
    return encounters.where(F.col("patient_code").isNotNull() & F.col("visit_date").isNotNull())


def is_measured() -> F.Column:
    """Whether both pressures were taken; the Silver tables hold 0 for a missing one."""
    return (F.col("systolic") > 0) & (F.col("diastolic") > 0)


def is_controlled() -> F.Column:
    """Blood pressure under 140/90."""
    return (F.col("systolic") < 140) & (F.col("diastolic") < 90)


def medication_adherence(encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """Per patient with visits on two dates or more: days from first to last visit, and how many of them dispensed drugs cover.

    A unit lasts one day, from the visit's date. A day counts once however many lines cover it: along a patient's supplies in
    order of their start, each adds only what reaches beyond the latest end so far.
    """
    visits = _dated(encounters).select("encounter_id", "patient_code", F.unix_date("visit_date").cast("long").alias("day"))
    spans = visits.groupBy("patient_code").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first < last")
    supplies = (visits.join(medications.where("quantity > 0").select("encounter_id", "quantity"), "encounter_id")
                .groupBy("patient_code", "day").agg(F.max("quantity").alias("quantity")))
    earlier = Window.partitionBy("patient_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = Window.partitionBy("patient_code")
    end = F.least(F.col("day") + F.col("quantity"), F.col("last"))
    covered = (supplies.join(spans, "patient_code").withColumn("end", end)
               .withColumn("reached", F.greatest("day", F.max("end").over(earlier)))
               .groupBy("patient_code").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("reached"))).alias("covered")))
    observed = (F.col("last") - F.col("first")).cast("int")
    days = F.coalesce("covered", F.lit(0)).cast("int")
    return spans.join(covered, "patient_code", "left").select(
        "patient_code", F.date_from_unix_date(F.col("first").cast("int")).alias("first_visit"), F.date_from_unix_date(F.col("last").cast("int")).alias("last_visit"),
        observed.alias("observed_days"), days.alias("covered_days"), (days / observed).alias("adherence"))


def pressure_control_by_drug(encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """Share of follow-up visits under 140/90, per combination of drugs dispensed on the patient's latest earlier medicated day.

    Medicated days and measured visits are laid in one sequence per patient, visits before the drugs of their own day. The last
    combination seen is then the one before the visit's date, and no visit meets all of the patient's earlier days.
    """
    visits = _dated(encounters).select("encounter_id", "patient_code", "visit_date", "systolic", "diastolic")
    coded = medications.where("drug_code is not null").select("encounter_id", "drug_code")
    days = (visits.join(coded, "encounter_id").groupBy("patient_code", "visit_date")
            .agg(F.array_join(F.array_sort(F.collect_set("drug_code")), NAME_SEPARATOR).alias("drug_codes")))
    measured = visits.where(is_measured()).select("patient_code", "visit_date", is_controlled().alias("controlled"))
    sequence = Window.partitionBy("patient_code").orderBy("visit_date", F.col("drug_codes").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = (measured.unionByName(days, allowMissingColumns=True)
              .select("controlled", F.last("drug_codes", ignorenulls=True).over(sequence).alias("drug_codes")))
    return (placed.where("controlled is not null and drug_codes is not null").groupBy("drug_codes")
            .agg(F.count("*").alias("follow_ups"), F.count_if("controlled").alias("controlled"))
            .withColumn("control_share", F.col("controlled") / F.col("follow_ups")))


# Reference SQL (DuckDB): one row per covered day.
MEDICATION_ADHERENCE_SQL = f"""
WITH v AS (SELECT encounter_id, patient_code, visit_date FROM ({SILVER_ENCOUNTERS_SQL}) WHERE patient_code IS NOT NULL AND visit_date IS NOT NULL),
s AS (SELECT patient_code, min(visit_date) AS first_visit, max(visit_date) AS last_visit FROM v GROUP BY 1 HAVING min(visit_date) < max(visit_date)),
d AS (SELECT DISTINCT patient_code, visit_date + i::INT AS day FROM v JOIN ({SILVER_MEDICATIONS_SQL}) m USING (encounter_id), range(0, least(coalesce(quantity, 0), 4000)) r(i)),
c AS (SELECT patient_code, count(*) AS covered FROM d JOIN s USING (patient_code) WHERE day < last_visit GROUP BY 1)
SELECT patient_code, first_visit, last_visit, last_visit - first_visit AS observed_days, coalesce(covered, 0) AS covered_days,
  coalesce(covered, 0) / (last_visit - first_visit) AS adherence FROM s LEFT JOIN c USING (patient_code)
"""

# Reference SQL (DuckDB): each follow-up looks up its latest earlier medicated day.
PRESSURE_CONTROL_BY_DRUG_SQL = f"""
WITH v AS (SELECT * FROM ({SILVER_ENCOUNTERS_SQL}) WHERE patient_code IS NOT NULL AND visit_date IS NOT NULL),
d AS (SELECT patient_code, visit_date AS day, array_to_string(list_sort(list(DISTINCT drug_code)), ' | ') AS drug_codes
      FROM v JOIN medications USING (encounter_id) WHERE drug_code IS NOT NULL GROUP BY 1, 2),
f AS (SELECT v.encounter_id, systolic, diastolic, arg_max(drug_codes, day) AS drug_codes FROM v JOIN d ON v.patient_code = d.patient_code AND day < visit_date
      WHERE systolic > 0 AND diastolic > 0 GROUP BY 1, 2, 3)
SELECT drug_codes, count(*) AS follow_ups, count(*) FILTER (systolic < 140 AND diastolic < 90) AS controlled,
  count(*) FILTER (systolic < 140 AND diastolic < 90) / count(*) AS control_share FROM f GROUP BY 1
"""
