"""Approximate queries checked against exact brute-force answers and their error bounds."""

import math

from pyspark.sql import functions as F

from tensiolake import jobs
from tensiolake.functions.recode import age_band
from tensiolake.plans.lines import cohort_lines


def test_pressure_quantiles_within_rank_bounds(spark, odd):
    se = jobs.Layers(spark, odd).encounters.where(F.col("systolic") > 0)
    values = {}
    for r in se.select(age_band("age").alias("b"), "systolic").collect():
        values.setdefault(r["b"], []).append(r["systolic"])
    got = {r["age_band"]: r for r in jobs.approx_pressure_quantiles(spark, odd).collect()}
    assert set(got) == set(values)
    for band, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[band]["measured_visits"] == n
        for q, col in ((0.5, "median_systolic"), (0.9, "p90_systolic")):
            v = got[band][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{col} of {band} is not a value of the band"
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_top_drugs_bounds(spark, odd):
    layers = jobs.Layers(spark, odd)
    lines = cohort_lines(layers.medications, layers.encounters, "drug_code")
    exact = {r["drug_code"]: r["count"] for r in lines.groupBy("drug_code").count().collect()}
    total = sum(exact.values())
    got = {r["drug_code"]: r["lines_estimate"] for r in jobs.approx_top_drugs(spark, odd).collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.009 * total:
            assert code not in got
    for code, est in got.items():
        assert math.isclose(est, exact[code], abs_tol=0.001 * total)


def test_distinct_patients_within_five_percent(spark, odd):
    se = jobs.Layers(spark, odd).encounters.where(F.col("visit_date").isNotNull())
    exact = {r["m"]: (r["v"], r["p"]) for r in se.groupBy(F.trunc("visit_date", "month").alias("m"))
             .agg(F.count("*").alias("v"), F.countDistinct("patient_code").alias("p")).collect()}
    got = jobs.approx_patients_by_month(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        visits, patients = exact[r["month"]]
        assert r["visits"] == visits
        assert abs(r["patients_estimate"] - patients) <= 0.05 * patients
