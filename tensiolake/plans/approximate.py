"""Approximate reports: distinct patients per month, pressure quantiles per age band and
frequent drug codes. Each is a single partially aggregated pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.functions.parsing import month_start
from tensiolake.functions.recode import age_band
from tensiolake.operators.sketches import approx_distinct, approx_quantiles
from tensiolake.plans.lines import cohort_lines


def approx_patients_by_month(encounters: DataFrame) -> DataFrame:
    """Per visit month: exact visits and an estimate of distinct patients (within 5%)."""
    return (encounters.where(F.col("visit_date").isNotNull())
            .groupBy(month_start("visit_date").alias("month"))
            .agg(F.count("*").alias("visits"),
                 approx_distinct("patient_code").cast("double").alias("patients_estimate")))


def approx_pressure_quantiles(encounters: DataFrame) -> DataFrame:
    """Per age band: measured visits and approximate median and 90th percentile of
    measured systolic pressure."""
    q = (encounters.where(F.col("systolic") > 0)
         .groupBy(age_band("age").alias("age_band"))
         .agg(F.count("*").alias("measured_visits"),
              approx_quantiles("systolic", [0.5, 0.9]).alias("_q")))
    return q.select("age_band", "measured_visits", F.col("_q")[0].cast("int").alias("median_systolic"),
                    F.col("_q")[1].cast("int").alias("p90_systolic"))


def approx_top_drugs(encounters: DataFrame, medications: DataFrame,
                     min_share: float = 0.01) -> DataFrame:
    """Drug codes holding at least ``min_share`` of study-district dispensing lines, with
    their line counts.

    The per-code counts come from one partially aggregated pass (map-side combining
    turns each task's lines into one row per code, so a dominant code costs nothing
    extra); they are exact, which is within any error bound. The threshold divides by
    the total taken as a scalar subquery over the same per-code counts.
    """
    counts = (cohort_lines(medications, encounters, "drug_code").groupBy("drug_code")
              .agg(F.count("*").cast("double").alias("lines_estimate")))
    total = counts.agg(F.sum("lines_estimate")).scalar()
    return counts.where(F.col("lines_estimate") >= total * F.lit(min_share))
