"""A table of all subtotals for dashboards, and the time until blood pressure is under control."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.functions.parsing import money_parts, money_total
from tensiolake.functions.recode import age_band
from tensiolake.plans.gold import CONSOLIDATED_ENCOUNTERS_SQL
from tensiolake.plans.silver import SILVER_ENCOUNTERS_SQL
from tensiolake.plans.treatment import is_controlled, is_measured

DIMENSIONS = ["visit_year", "age_band", "sex", "service", "destination"]


def report_cube(consolidated: DataFrame) -> DataFrame:
    """Visits, patients, mean measured pressures and cost for every combination of the dimensions, with all subtotals.

    ``grouped_by`` names the dimensions that a row is for; the others are NULL in it, while NULL in a named one is a value. Rows
    are dealt by patient once; each patient's 32-fold expansion is summed where it is made, and only sums are shuffled again.
    """
    taken = lambda c: F.when(F.col(c) > 0, F.col(c))
    sums = {f"{kind}_{c}": f for c in ("systolic", "diastolic") for kind, f in (("sum", F.sum(taken(c))), ("n", F.count(taken(c))))}
    # visits without a patient are dealt by encounter, so that they don't meet in one task
    dealt = F.coalesce("patient_code", F.pmod("encounter_id", F.lit(1000)).cast("string"))
    # costs are summed as in money_sum, so that totals don't depend on the order of rows
    sums |= {n: F.sum(part) for n, part in zip(("cost", "cost_rest"), money_parts(F.col("medication_cost") + F.col("supply_cost")), strict=True)}
    per_patient = (consolidated.withColumns({"visit_year": F.year("visit_date"), "age_band": age_band("age"), "_dealt": dealt}).repartition("_dealt")
                   .groupBy(*DIMENSIONS, "patient_code", "_dealt")
                   .agg(F.count("*").alias("visits"), *[f.alias(n) for n, f in sums.items()]))
    named = lambda i: F.col("hidden").bitwiseAND(1 << (len(DIMENSIONS) - 1 - i)) == 0
    added = [F.sum(c).alias(c) for c in ("visits", *sums)]
    expanded = (per_patient.withColumn("hidden", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))))
                .withColumns({c: F.when(named(i), F.col(c)) for i, c in enumerate(DIMENSIONS)})
                .groupBy("hidden", *DIMENSIONS, "patient_code", "_dealt").agg(*added))
    cube = expanded.groupBy("hidden", *DIMENSIONS).agg(
        F.sum("visits").alias("visits"), F.count("patient_code").alias("patients"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(f"mean_{c}") for c in ("systolic", "diastolic")], money_total(F.sum("cost"), F.sum("cost_rest")).alias("total_cost"))
    shown = [F.when(named(i), F.lit(c)) for i, c in enumerate(DIMENSIONS)]
    return cube.select(F.concat_ws(",", *shown).alias("grouped_by"), *DIMENSIONS, "visits", "patients", "mean_systolic", "mean_diastolic", "total_cost")


def time_to_pressure_control(encounters: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per sex, of the share of patients still above 140/90 after so many days.

    A patient starts on the date of the first uncontrolled visit and ends on the first later date with a controlled one, or is lost from
    view on the last measured visit. One row per number of days at which a patient reaches control.
    """
    rows = encounters.where(F.col("patient_code").isNotNull() & F.col("visit_date").isNotNull() & is_measured()).select(
        "patient_code", "visit_date", "encounter_id", "sex", is_controlled().alias("controlled"))
    starts = rows.where("not controlled").groupBy("patient_code").agg(
        F.min("visit_date").alias("start"), F.min_by("sex", F.struct("visit_date", "encounter_id")).alias("sex"))
    patients = (rows.drop("sex").join(starts, "patient_code").groupBy("patient_code", "start", "sex")
                .agg(F.min(F.when(F.col("controlled") & (F.col("visit_date") > F.col("start")), F.col("visit_date"))).alias("control"), F.max("visit_date").alias("last")))
    days = patients.groupBy("sex", F.datediff(F.coalesce("control", "last"), "start").alias("days")).agg(
        F.count("*").alias("ended"), F.count("control").alias("reached"))
    longer = Window.partitionBy("sex").orderBy(F.desc("days"))  # one row per number of days
    steps = days.withColumn("at_risk", F.sum("ended").over(longer)).where("reached > 0")
    share = F.product(1 - F.col("reached") / F.col("at_risk")).over(Window.partitionBy("sex").orderBy("days"))
    return steps.select("sex", "days", "at_risk", "reached", share.alias("uncontrolled_share"))


def _cube_sql() -> str:
    """One plain grouping for each subset of the dimensions."""
    parts = []
    for size in range(len(DIMENSIONS) + 1):
        for shown in combinations(DIMENSIONS, size):
            columns = ", ".join(c if c in shown else f"NULL::{'INT' if c == 'visit_year' else 'VARCHAR'} AS {c}" for c in DIMENSIONS)
            parts.append(f"""SELECT '{",".join(shown)}' AS grouped_by, {columns}, count(*) AS visits, count(DISTINCT patient_code) AS patients,
  avg(systolic) FILTER (systolic > 0) AS mean_systolic, avg(diastolic) FILTER (diastolic > 0) AS mean_diastolic, sum(medication_cost + supply_cost) AS total_cost
FROM c{" GROUP BY " + ", ".join(shown) if shown else " HAVING count(*) > 0"}""")
    return " UNION ALL ".join(parts)


# Reference SQL (DuckDB) for the dashboard table.
REPORT_CUBE_SQL = f"""
WITH c AS (SELECT *, year(visit_date)::INT AS visit_year, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 30 THEN '< 30' WHEN age <= 50 THEN '30-50'
  WHEN age <= 70 THEN '51-70' ELSE '> 70' END AS age_band FROM ({CONSOLIDATED_ENCOUNTERS_SQL})) {_cube_sql()}
"""

# Reference SQL (DuckDB): counts the patients at risk for each number of days and multiplies by logarithms.
TIME_TO_PRESSURE_CONTROL_SQL = f"""
WITH r AS (SELECT *, systolic < 140 AND diastolic < 90 AS controlled FROM ({SILVER_ENCOUNTERS_SQL})
  WHERE patient_code IS NOT NULL AND visit_date IS NOT NULL AND systolic > 0 AND diastolic > 0),
s AS (SELECT patient_code, visit_date AS start, sex FROM r WHERE NOT controlled QUALIFY row_number() OVER (PARTITION BY patient_code ORDER BY visit_date, encounter_id) = 1),
p AS (SELECT s.patient_code, s.sex, min(visit_date) FILTER (controlled AND visit_date > start) AS control, max(visit_date) AS last, start
  FROM s JOIN r ON r.patient_code = s.patient_code GROUP BY ALL),
d AS (SELECT sex, coalesce(control, last) - start AS days, control IS NOT NULL AS reached FROM p),
k AS (SELECT sex, days, (SELECT count(*) FROM d o WHERE o.sex = d.sex AND o.days >= d.days) AS at_risk, count(*) AS reached FROM d WHERE reached GROUP BY sex, days)
SELECT sex, days, at_risk, reached, CASE WHEN min(at_risk - reached) OVER w = 0 THEN 0 ELSE
  exp(sum(ln(CASE WHEN at_risk > reached THEN 1 - reached / at_risk ELSE 1 END)) OVER w) END AS uncontrolled_share FROM k WINDOW w AS (PARTITION BY sex ORDER BY days)
"""
