"""Visit-level reports over the Silver encounters and the consolidated encounters.

Each report is one or two hash aggregations with map-side partial aggregation; shares
divide by a total computed as a scalar subquery (one small aggregate, no cross join).
Pressures of 0 mean "not measured" wherever a report averages or classifies pressure,
except in the long-standing pressure-by-age report, which counts them as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.functions.parsing import money_sum, month_start
from tensiolake.functions.recode import age_band
from tensiolake.plans.gold import CONSOLIDATED_ENCOUNTERS_SQL, VISIT_FEATURES_SQL
from tensiolake.plans.silver import SILVER_ENCOUNTERS_SQL

# Text a principal diagnosis name must contain to count as hypertension (case matters).
HYPERTENSION_MARK = "HIPERTENS"

# Blood-pressure level cut-offs in mmHg (systolic, diastolic), checked in this order.
PRESSURE_LEVELS = [("stage_2", 140, 90), ("stage_1", 130, 80), ("elevated", 120, None)]


def _share(df: DataFrame, count_col: str) -> F.Column:
    total = df.agg(F.sum(count_col)).scalar()
    return (F.col(count_col) / total).cast("double")


def pressure_by_age_band(encounters: DataFrame) -> DataFrame:
    """Mean systolic and diastolic pressure (unmeasured counted as 0) and visits per age
    band; NULL ages fall in ``'> 70'``. Sorted by band label as text."""
    return (encounters.groupBy(age_band("age", null_label=None).alias("age_band"))
            .agg(F.avg("systolic").alias("mean_systolic"), F.avg("diastolic").alias("mean_diastolic"),
                 F.count("*").alias("visits"))
            .orderBy("age_band"))


def age_sex_distribution(encounters: DataFrame) -> DataFrame:
    """Visits and distinct patients per age band (``'unknown'`` for NULL age) and sex."""
    return (encounters.groupBy(age_band("age").alias("age_band"), "sex")
            .agg(F.count("*").alias("visits"), F.countDistinct("patient_code").alias("patients")))


def pressure_level(systolic: str = "systolic", diastolic: str = "diastolic",
                   levels=PRESSURE_LEVELS) -> F.Column:
    """Blood-pressure level; ``'unmeasured'`` when either value is 0 or below."""
    s, d = F.col(systolic), F.col(diastolic)
    expr = F.when((s <= 0) | (d <= 0), F.lit("unmeasured"))
    for name, s_cut, d_cut in levels:
        cond = s >= s_cut
        if d_cut is not None:
            cond = cond | (d >= d_cut)
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("normal"))


def pressure_levels(encounters: DataFrame, levels=PRESSURE_LEVELS) -> DataFrame:
    """Visits and share of visits per blood-pressure level."""
    counts = encounters.groupBy(pressure_level(levels=levels).alias("pressure_level")).agg(
        F.count("*").alias("visits"))
    return counts.withColumn("share", _share(counts, "visits"))


def monthly_trend(encounters: DataFrame) -> DataFrame:
    """Per visit month: visits, distinct patients and mean measured pressures."""
    return (encounters.where(F.col("visit_date").isNotNull())
            .groupBy(month_start("visit_date").alias("month"))
            .agg(F.count("*").alias("visits"), F.countDistinct("patient_code").alias("patients"),
                 F.avg(F.when(F.col("systolic") > 0, F.col("systolic"))).alias("mean_systolic"),
                 F.avg(F.when(F.col("diastolic") > 0, F.col("diastolic"))).alias("mean_diastolic")))


def destination_distribution(encounters: DataFrame) -> DataFrame:
    """Visits and share per post-visit destination (NULL is its own group)."""
    counts = encounters.groupBy("destination").agg(F.count("*").alias("visits"))
    return counts.withColumn("share", _share(counts, "visits"))


def hospital_stay(encounters: DataFrame) -> DataFrame:
    """Per service: visits, admissions (stay > 0), total and mean days of admission."""
    admitted = F.col("stay_days") > 0
    return (encounters.groupBy("service")
            .agg(F.count("*").alias("visits"), F.count_if(admitted).alias("admissions"),
                 F.coalesce(F.sum(F.when(admitted, F.col("stay_days"))), F.lit(0))
                 .cast("bigint").alias("total_days"))
            .withColumn("mean_days", F.when(F.col("admissions") > 0,
                                            F.col("total_days") / F.col("admissions"))))


def pressure_range_check(encounters: DataFrame, systolic_range=(60, 260),
                         diastolic_range=(30, 160)) -> DataFrame:
    """One row of quality counts: visits, missing readings, out-of-range and inverted
    readings among the measured ones."""
    s, d = F.col("systolic"), F.col("diastolic")
    missing = (s <= 0) | (d <= 0)
    out_of_range = ~s.between(*systolic_range) | ~d.between(*diastolic_range)
    return encounters.agg(
        F.count("*").alias("visits"), F.count_if(missing).alias("missing"),
        F.count_if(~missing & out_of_range).alias("out_of_range"),
        F.count_if(~missing & (s <= d)).alias("inverted"))


def capitation_share_by_month(encounters: DataFrame) -> DataFrame:
    """Per visit month: visits, capitated visits and their share."""
    return (encounters.where(F.col("visit_date").isNotNull())
            .groupBy(month_start("visit_date").alias("month"))
            .agg(F.count("*").alias("visits"),
                 F.count_if(F.col("is_capitated") == 1).alias("capitated"))
            .withColumn("share", (F.col("capitated") / F.col("visits")).cast("double")))


def staff_workload(encounters: DataFrame) -> DataFrame:
    """Visits and distinct patients per visit year and kind of health worker."""
    return (encounters.where(F.col("visit_date").isNotNull())
            .groupBy(F.year("visit_date").alias("year"), "staff_type")
            .agg(F.count("*").alias("visits"), F.countDistinct("patient_code").alias("patients")))


def diagnosis_search(consolidated: DataFrame, mark: str = HYPERTENSION_MARK) -> DataFrame:
    """Visits whose principal diagnosis contains ``mark`` (case matters), newest first."""
    return (consolidated.where(F.col("principal_diagnosis").contains(mark))
            .select("visit_date", "age", "sex", "systolic", "diastolic", "principal_diagnosis",
                    "medication_names", "medication_cost")
            .orderBy(F.col("visit_date").desc_nulls_last()))


def treatment_cost(consolidated: DataFrame) -> DataFrame:
    """Per principal diagnosis: visits, medication, supply and total cost, mean cost."""
    return (consolidated.groupBy("principal_diagnosis")
            .agg(F.count("*").alias("visits"), money_sum("medication_cost").alias("medication_cost"),
                 money_sum("supply_cost").alias("supply_cost"))
            .withColumn("total_cost", F.col("medication_cost") + F.col("supply_cost"))
            .withColumn("mean_cost", F.col("total_cost") / F.col("visits")))


def monthly_cost_by_service(consolidated: DataFrame) -> DataFrame:
    """Per visit month and service: visits, medication cost and supply cost."""
    return (consolidated.where(F.col("visit_date").isNotNull())
            .groupBy(month_start("visit_date").alias("month"), "service")
            .agg(F.count("*").alias("visits"), money_sum("medication_cost").alias("medication_cost"),
                 money_sum("supply_cost").alias("supply_cost")))


# Day-gap buckets of consecutive visits: (label, lowest, highest), inclusive.
GAP_BUCKETS = [("0", 0, 0), ("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90),
               ("91-365", 91, 365)]


def gap_bucket(days: str = "days_since_prev") -> F.Column:
    d = F.col(days)
    expr = F.when(d == -1, F.lit("none"))
    for label, low, high in GAP_BUCKETS:
        expr = expr.when(d.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(">365"))


def visit_gap_distribution(features: DataFrame) -> DataFrame:
    """Visits and share per bucket of days since the patient's previous visit."""
    counts = features.groupBy(gap_bucket().alias("gap_bucket")).agg(F.count("*").alias("visits"))
    return counts.withColumn("share", _share(counts, "visits"))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df`` (a partially aggregated count)."""
    return df.agg(F.count("*").alias("rows"))


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order, so a preview is the same on every run (a
    top-n per task, merged; the table is never sorted as a whole)."""
    return df.orderBy(*order).limit(n)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above, over the raw tables.

_SE = f"WITH se AS ({SILVER_ENCOUNTERS_SQL})"
_BAND = ("CASE WHEN age IS NULL THEN 'unknown' WHEN age < 30 THEN '< 30' "
         "WHEN age BETWEEN 30 AND 50 THEN '30-50' WHEN age BETWEEN 51 AND 70 THEN '51-70' "
         "ELSE '> 70' END")

PRESSURE_BY_AGE_BAND_SQL = f"""{_SE}
SELECT CASE WHEN age < 30 THEN '< 30' WHEN age BETWEEN 30 AND 50 THEN '30-50'
            WHEN age BETWEEN 51 AND 70 THEN '51-70' ELSE '> 70' END AS age_band,
  avg(systolic) AS mean_systolic, avg(diastolic) AS mean_diastolic, count(*) AS visits
FROM se GROUP BY 1 ORDER BY 1
"""
AGE_SEX_DISTRIBUTION_SQL = f"""{_SE}
SELECT {_BAND} AS age_band, sex, count(*) AS visits, count(DISTINCT patient_code) AS patients
FROM se GROUP BY 1, 2
"""
PRESSURE_LEVELS_SQL = f"""{_SE}
SELECT CASE WHEN systolic <= 0 OR diastolic <= 0 THEN 'unmeasured'
            WHEN systolic >= 140 OR diastolic >= 90 THEN 'stage_2'
            WHEN systolic >= 130 OR diastolic >= 80 THEN 'stage_1'
            WHEN systolic >= 120 THEN 'elevated' ELSE 'normal' END AS pressure_level,
  count(*) AS visits, count(*) / sum(count(*)) OVER () AS share
FROM se GROUP BY 1
"""
MONTHLY_TREND_SQL = f"""{_SE}
SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS visits,
  count(DISTINCT patient_code) AS patients,
  avg(CASE WHEN systolic > 0 THEN systolic END) AS mean_systolic,
  avg(CASE WHEN diastolic > 0 THEN diastolic END) AS mean_diastolic
FROM se WHERE visit_date IS NOT NULL GROUP BY 1
"""
DESTINATION_DISTRIBUTION_SQL = f"""{_SE}
SELECT destination, count(*) AS visits, count(*) / sum(count(*)) OVER () AS share
FROM se GROUP BY 1
"""
HOSPITAL_STAY_SQL = f"""{_SE}
SELECT service, count(*) AS visits, count(*) FILTER (WHERE stay_days > 0) AS admissions,
  CAST(coalesce(sum(stay_days) FILTER (WHERE stay_days > 0), 0) AS BIGINT) AS total_days,
  CASE WHEN count(*) FILTER (WHERE stay_days > 0) > 0 THEN
    sum(stay_days) FILTER (WHERE stay_days > 0) / count(*) FILTER (WHERE stay_days > 0) END AS mean_days
FROM se GROUP BY 1
"""
PRESSURE_RANGE_CHECK_SQL = f"""{_SE}
SELECT count(*) AS visits,
  count(*) FILTER (WHERE systolic <= 0 OR diastolic <= 0) AS missing,
  count(*) FILTER (WHERE NOT (systolic <= 0 OR diastolic <= 0) AND
    (systolic NOT BETWEEN 60 AND 260 OR diastolic NOT BETWEEN 30 AND 160)) AS out_of_range,
  count(*) FILTER (WHERE NOT (systolic <= 0 OR diastolic <= 0) AND systolic <= diastolic) AS inverted
FROM se
"""
CAPITATION_SHARE_BY_MONTH_SQL = f"""{_SE}
SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS visits,
  count(*) FILTER (WHERE is_capitated = 1) AS capitated,
  count(*) FILTER (WHERE is_capitated = 1) / count(*) AS share
FROM se WHERE visit_date IS NOT NULL GROUP BY 1
"""
STAFF_WORKLOAD_SQL = f"""{_SE}
SELECT CAST(year(visit_date) AS INTEGER) AS year, staff_type, count(*) AS visits,
  count(DISTINCT patient_code) AS patients
FROM se WHERE visit_date IS NOT NULL GROUP BY 1, 2
"""
_CE = f"WITH ce AS ({CONSOLIDATED_ENCOUNTERS_SQL})"
DIAGNOSIS_SEARCH_SQL = f"""{_CE}
SELECT visit_date, age, sex, systolic, diastolic, principal_diagnosis, medication_names,
  medication_cost
FROM ce WHERE contains(principal_diagnosis, 'HIPERTENS')
ORDER BY visit_date DESC NULLS LAST
"""
TREATMENT_COST_SQL = f"""{_CE}
SELECT principal_diagnosis, count(*) AS visits, sum(medication_cost) AS medication_cost,
  sum(supply_cost) AS supply_cost, sum(medication_cost) + sum(supply_cost) AS total_cost,
  (sum(medication_cost) + sum(supply_cost)) / count(*) AS mean_cost
FROM ce GROUP BY 1
"""
MONTHLY_COST_BY_SERVICE_SQL = f"""{_CE}
SELECT CAST(date_trunc('month', visit_date) AS DATE) AS month, service, count(*) AS visits,
  sum(medication_cost) AS medication_cost, sum(supply_cost) AS supply_cost
FROM ce WHERE visit_date IS NOT NULL GROUP BY 1, 2
"""
VISIT_GAP_DISTRIBUTION_SQL = f"""WITH f AS ({VISIT_FEATURES_SQL})
SELECT CASE WHEN days_since_prev = -1 THEN 'none' WHEN days_since_prev = 0 THEN '0'
            WHEN days_since_prev BETWEEN 1 AND 7 THEN '1-7'
            WHEN days_since_prev BETWEEN 8 AND 30 THEN '8-30'
            WHEN days_since_prev BETWEEN 31 AND 90 THEN '31-90'
            WHEN days_since_prev BETWEEN 91 AND 365 THEN '91-365' ELSE '>365' END AS gap_bucket,
  count(*) AS visits, count(*) / sum(count(*)) OVER () AS share
FROM f GROUP BY 1
"""
