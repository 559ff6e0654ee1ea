"""Patient-level analyses over the Silver and consolidated encounters.

Per-patient picks (first and last visit, first measured reading) are aggregates
(``min_by``/``max_by``), partially computed before the shuffle. Sequences that need the
previous element either run on one row per patient-day (bounded by calendar days per
patient) or use the segmented window of ``operators.history``, which splits the
patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.functions.parsing import money_sum, month_index, month_start
from tensiolake.operators.history import previous_values, recency_rank
from tensiolake.plans.gold import CONSOLIDATED_ENCOUNTERS_SQL, visit_range
from tensiolake.plans.silver import SILVER_ENCOUNTERS_SQL


def _order():
    return F.struct(F.col("visit_date"), F.col("encounter_id"))


def _known(encounters: DataFrame) -> DataFrame:
    return encounters.where(F.col("patient_code").isNotNull() & F.col("visit_date").isNotNull())


def visit_recency_rank(encounters: DataFrame) -> DataFrame:
    """Each visit's rank among its patient's visits, newest first (NULL dates last)."""
    ranked = recency_rank(encounters.select("encounter_id", "patient_code", "visit_date"),
                          "patient_code", _order(), split=visit_range())
    return ranked.select("encounter_id", "patient_code", "visit_date", "recency_rank")


def patient_summary(consolidated: DataFrame) -> DataFrame:
    """Per patient: visits, first and last visit, measured visits and their mean
    pressures, medication and supply cost and distinct principal diagnoses."""
    measured = (F.col("systolic") > 0) & (F.col("diastolic") > 0)
    return (consolidated.where(F.col("patient_code").isNotNull()).groupBy("patient_code")
            .agg(F.count("*").alias("visits"), F.min("visit_date").alias("first_visit"),
                 F.max("visit_date").alias("last_visit"),
                 F.count_if(measured).alias("measured_visits"),
                 F.avg(F.when(measured, F.col("systolic"))).alias("mean_systolic"),
                 F.avg(F.when(measured, F.col("diastolic"))).alias("mean_diastolic"),
                 money_sum("medication_cost").alias("medication_cost"),
                 money_sum("supply_cost").alias("supply_cost"),
                 F.countDistinct("principal_diagnosis").alias("diagnoses")))


def patient_pressure_change(encounters: DataFrame) -> DataFrame:
    """Change in pressure between each patient's first and last measured visits."""
    measured = _known(encounters).where((F.col("systolic") > 0) & (F.col("diastolic") > 0))
    reading = F.struct(F.col("visit_date").alias("d"), F.col("systolic").alias("s"),
                       F.col("diastolic").alias("di"))
    per = (measured.groupBy("patient_code")
           .agg(F.count("*").alias("measured_visits"), F.min_by(reading, _order()).alias("f"),
                F.max_by(reading, _order()).alias("l"))
           .where(F.col("measured_visits") >= 2))
    return per.select(
        "patient_code", "measured_visits", F.col("f.d").alias("first_date"),
        F.col("f.s").alias("first_systolic"), F.col("f.di").alias("first_diastolic"),
        F.col("l.d").alias("last_date"), F.col("l.s").alias("last_systolic"),
        F.col("l.di").alias("last_diastolic"),
        (F.col("l.s") - F.col("f.s")).alias("systolic_change"),
        (F.col("l.di") - F.col("f.di")).alias("diastolic_change"))


def _patient_days(encounters: DataFrame) -> DataFrame:
    """One row per (patient, visit day) with its visit count."""
    return _known(encounters).groupBy("patient_code", "visit_date").agg(F.count("*").alias("visits"))


def revisit_within_30_days(encounters: DataFrame, window_days: int = 30) -> DataFrame:
    """For each admission (stay > 0): the patient's next visit on a later day, the days
    to it and whether it came within ``window_days``."""
    days = _patient_days(encounters).withColumn(
        "next_visit_date",
        F.lead("visit_date").over(Window.partitionBy("patient_code").orderBy("visit_date")))
    admissions = _known(encounters).where(F.col("stay_days") > 0).select(
        "encounter_id", "patient_code", "visit_date")
    out = admissions.join(days.select("patient_code", "visit_date", "next_visit_date"),
                          ["patient_code", "visit_date"], "left")
    gap = F.datediff("next_visit_date", "visit_date")
    return out.select("encounter_id", "patient_code", "visit_date", "next_visit_date",
                      gap.alias("days_to_next"),
                      F.coalesce(gap <= window_days, F.lit(False)).alias("revisit"))


def same_day_visits(encounters: DataFrame) -> DataFrame:
    """Patient-days with two or more visits, with their encounter ids ascending."""
    return (_known(encounters).groupBy("patient_code", "visit_date")
            .agg(F.count("*").alias("visits"),
                 F.array_sort(F.collect_list("encounter_id")).alias("encounter_ids"))
            .where(F.col("visits") >= 2))


def care_episodes(encounters: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each patient's visits grouped into episodes split by gaps over ``gap_days`` days."""
    w = Window.partitionBy("patient_code").orderBy("visit_date")
    days = _patient_days(encounters)
    starts = days.withColumn(
        "_new", F.when(F.lag("visit_date").over(w).isNull()
                       | (F.datediff("visit_date", F.lag("visit_date").over(w)) > gap_days), 1)
        .otherwise(0))
    numbered = starts.withColumn(
        "episode_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (numbered.groupBy("patient_code", "episode_no")
            .agg(F.min("visit_date").alias("episode_start"), F.max("visit_date").alias("episode_end"),
                 F.sum("visits").cast("bigint").alias("visits")))


def drug_switches(encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """Per patient with medicated visits: how many, and how often the set of dispensed
    drug codes differs from the previous medicated visit's set."""
    sets = (medications.where(F.col("drug_code").isNotNull() & F.col("encounter_id").isNotNull())
            .select("encounter_id", "drug_code").distinct()
            .groupBy("encounter_id").agg(F.array_sort(F.collect_list("drug_code")).alias("drugs")))
    visits = (encounters.where(F.col("patient_code").isNotNull())
              .select("encounter_id", "patient_code", "visit_date")
              .join(sets, "encounter_id"))
    with_prev = previous_values(visits, "patient_code", _order(), {"prev_drugs": F.col("drugs")})
    switched = F.col("prev_drugs").isNotNull() & (F.col("prev_drugs") != F.col("drugs"))
    return with_prev.groupBy("patient_code").agg(F.count("*").alias("medicated_visits"),
                                                 F.count_if(switched).alias("switches"))


def new_patients_by_month(encounters: DataFrame) -> DataFrame:
    """Patients per month of their first visit."""
    first = _known(encounters).groupBy("patient_code").agg(F.min("visit_date").alias("_first"))
    return first.groupBy(month_start("_first").alias("month")).agg(F.count("*").alias("new_patients"))


def patient_retention_cohort(encounters: DataFrame) -> DataFrame:
    """Cohorts by month of first visit: distinct patients active each later month."""
    months = _known(encounters).select("patient_code", month_start("visit_date").alias("_m")).distinct()
    cohort = months.groupBy("patient_code").agg(F.min("_m").alias("cohort_month"))
    joined = months.join(cohort, "patient_code")
    return (joined.withColumn("months_since",
                              (month_index("_m") - month_index("cohort_month")).cast("int"))
            .groupBy("cohort_month", "months_since").agg(F.count("*").alias("active_patients")))


def top_patients_by_drug_cost(consolidated: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients with the highest medication cost (ties by patient code)."""
    per = (consolidated.where(F.col("patient_code").isNotNull()).groupBy("patient_code")
           .agg(money_sum("medication_cost").alias("medication_cost"), F.count("*").alias("visits")))
    order = [F.col("medication_cost").desc(), F.col("patient_code").asc()]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "patient_code", "medication_cost", "visits")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the analyses above, over the raw tables.

_SE = f"WITH se AS ({SILVER_ENCOUNTERS_SQL})"
_KNOWN = "SELECT * FROM se WHERE patient_code IS NOT NULL AND visit_date IS NOT NULL"

VISIT_RECENCY_RANK_SQL = f"""{_SE}
SELECT encounter_id, patient_code, visit_date,
  CAST(row_number() OVER (PARTITION BY patient_code
    ORDER BY visit_date DESC NULLS LAST, encounter_id DESC) AS INTEGER) AS recency_rank
FROM se
"""
PATIENT_SUMMARY_SQL = f"""WITH ce AS ({CONSOLIDATED_ENCOUNTERS_SQL})
SELECT patient_code, count(*) AS visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit,
  count(*) FILTER (WHERE systolic > 0 AND diastolic > 0) AS measured_visits,
  avg(systolic) FILTER (WHERE systolic > 0 AND diastolic > 0) AS mean_systolic,
  avg(diastolic) FILTER (WHERE systolic > 0 AND diastolic > 0) AS mean_diastolic,
  sum(medication_cost) AS medication_cost, sum(supply_cost) AS supply_cost,
  count(DISTINCT principal_diagnosis) AS diagnoses
FROM ce WHERE patient_code IS NOT NULL GROUP BY 1
"""
PATIENT_PRESSURE_CHANGE_SQL = f"""{_SE},
m AS ({_KNOWN} AND systolic > 0 AND diastolic > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_code ORDER BY visit_date, encounter_id) AS a,
        row_number() OVER (PARTITION BY patient_code ORDER BY visit_date DESC, encounter_id DESC) AS z,
        count(*) OVER (PARTITION BY patient_code) AS n FROM m)
SELECT f.patient_code, f.n AS measured_visits, f.visit_date AS first_date,
  f.systolic AS first_systolic, f.diastolic AS first_diastolic, l.visit_date AS last_date,
  l.systolic AS last_systolic, l.diastolic AS last_diastolic,
  l.systolic - f.systolic AS systolic_change, l.diastolic - f.diastolic AS diastolic_change
FROM r f JOIN r l ON f.patient_code = l.patient_code AND f.a = 1 AND l.z = 1
WHERE f.n >= 2
"""
REVISIT_WITHIN_30_DAYS_SQL = f"""{_SE}, k AS ({_KNOWN}),
n AS (SELECT a.encounter_id, a.patient_code, a.visit_date,
  (SELECT min(b.visit_date) FROM k b WHERE b.patient_code = a.patient_code
     AND b.visit_date > a.visit_date) AS next_visit_date
  FROM k a WHERE a.stay_days > 0)
SELECT encounter_id, patient_code, visit_date, next_visit_date,
  CAST(date_diff('day', visit_date, next_visit_date) AS INTEGER) AS days_to_next,
  coalesce(date_diff('day', visit_date, next_visit_date) <= 30, false) AS revisit
FROM n
"""
SAME_DAY_VISITS_SQL = f"""{_SE}
SELECT patient_code, visit_date, count(*) AS visits, list_sort(list(encounter_id)) AS encounter_ids
FROM ({_KNOWN}) GROUP BY 1, 2 HAVING count(*) >= 2
"""
CARE_EPISODES_SQL = f"""{_SE},
d AS (SELECT patient_code, visit_date, count(*) AS visits FROM ({_KNOWN}) GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN lag(visit_date) OVER w IS NULL
           OR date_diff('day', lag(visit_date) OVER w, visit_date) > 30 THEN 1 ELSE 0 END AS new_ep
      FROM d WINDOW w AS (PARTITION BY patient_code ORDER BY visit_date)),
e AS (SELECT *, sum(new_ep) OVER (PARTITION BY patient_code ORDER BY visit_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM s)
SELECT patient_code, CAST(episode_no AS INTEGER) AS episode_no, min(visit_date) AS episode_start,
  max(visit_date) AS episode_end, CAST(sum(visits) AS BIGINT) AS visits
FROM e GROUP BY 1, 2
"""
DRUG_SWITCHES_SQL = f"""{_SE},
ds AS (SELECT encounter_id, list_sort(list(DISTINCT drug_code)) AS drugs FROM medications
       WHERE drug_code IS NOT NULL AND encounter_id IS NOT NULL GROUP BY 1),
v AS (SELECT se.patient_code, se.visit_date, se.encounter_id, ds.drugs FROM se
      JOIN ds ON se.encounter_id = ds.encounter_id WHERE se.patient_code IS NOT NULL),
p AS (SELECT *, lag(drugs) OVER (PARTITION BY patient_code
        ORDER BY visit_date ASC NULLS FIRST, encounter_id) AS prev FROM v)
SELECT patient_code, count(*) AS medicated_visits,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> drugs) AS switches
FROM p GROUP BY 1
"""
NEW_PATIENTS_BY_MONTH_SQL = f"""{_SE}
SELECT CAST(date_trunc('month', f) AS DATE) AS month, count(*) AS new_patients
FROM (SELECT patient_code, min(visit_date) AS f FROM ({_KNOWN}) GROUP BY 1) GROUP BY 1
"""
PATIENT_RETENTION_COHORT_SQL = f"""{_SE},
k AS ({_KNOWN}),
c AS (SELECT patient_code, CAST(date_trunc('month', min(visit_date)) AS DATE) AS cohort_month
      FROM k GROUP BY 1)
SELECT c.cohort_month,
  CAST((year(k.visit_date) * 12 + month(k.visit_date)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
  count(DISTINCT k.patient_code) AS active_patients
FROM k JOIN c ON k.patient_code = c.patient_code GROUP BY 1, 2
"""
TOP_PATIENTS_BY_DRUG_COST_SQL = f"""WITH ce AS ({CONSOLIDATED_ENCOUNTERS_SQL}),
p AS (SELECT patient_code, sum(medication_cost) AS medication_cost, count(*) AS visits
      FROM ce WHERE patient_code IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY round(medication_cost, 4) DESC, patient_code) AS INTEGER) AS rank,
  patient_code, medication_cost, visits
FROM p ORDER BY rank LIMIT 100
"""
