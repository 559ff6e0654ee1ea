"""Hand-made rows for encounter versions, medication over time and code matching."""

import datetime

from pyspark.sql import functions as F

from tensiolake.plans.codes import match_codes
from tensiolake.plans.treatment import medication_adherence, pressure_control_by_drug
from tensiolake.plans.versions import VERSIONED, encounter_versions, encounters_as_of


def test_versions_are_runs_of_equal_rows(spark):
    rows = [(1, "20230131", "A", None), (1, "20230228", "A", None), (1, "20230228", "A", None), (1, "20230331", "B", None), (1, "20230430", "A", None),
            (1, "20230531", "A", ""), (2, "20230331", None, "S"), (2, "20230430", None, "S")]
    rows = spark.createDataFrame(rows, "encounter_id long, cutoff_date string, destination string, is_capitated string")
    raw = rows.select("*", *[F.lit(None).cast("string").alias(c) for c in VERSIONED if c not in rows.columns])
    versions = encounter_versions(raw)
    found = sorted((r.encounter_id, r.version_no, r.destination, r.is_capitated, r.valid_from, r.valid_to, r.is_current) for r in versions.collect())
    assert found == [(1, 1, "A", None, "20230131", "20230331", False), (1, 2, "B", None, "20230331", "20230430", False),
                     (1, 3, "A", None, "20230430", "20230531", False), (1, 4, "A", "", "20230531", None, True), (2, 1, None, "S", "20230331", None, True)]
    for cutoff in ("20221231", "20230131", "20230228", "20230331", "20230430", "20230531"):
        known = raw.where(F.col("cutoff_date") <= cutoff).groupBy("encounter_id").agg(F.max_by(F.struct("destination", "is_capitated"), "cutoff_date").alias("row"))
        assert sorted(map(str, encounters_as_of(versions, cutoff).select("encounter_id", F.struct("destination", "is_capitated").alias("row")).collect())) == sorted(map(str, known.collect()))


def visits(spark, rows):
    return spark.createDataFrame(rows, "encounter_id long, patient_code string, visit_date string, systolic int, diastolic int").withColumn(
        "visit_date", F.col("visit_date").cast("date"))


def test_each_day_is_covered_once(spark):
    days = visits(spark, [(1, "P", "2023-01-01", 0, 0), (2, "P", "2023-01-05", 0, 0), (3, "P", "2023-01-20", 0, 0), (4, "P", "2023-01-31", 0, 0),
                          (5, "one day", "2023-01-01", 0, 0), (6, "no drugs", "2023-01-01", 0, 0), (7, "no drugs", "2023-01-03", 0, 0), (8, None, "2023-01-01", 0, 0),
                          (9, "endless", "2023-01-01", 0, 0), (10, "endless", "2023-01-11", 0, 0)])
    lines = [(1, 10), (1, 3), (1, 3), (2, 2), (2, -9), (3, 5), (3, None), (4, 30), (5, 9), (8, 9), (9, 2 ** 31 - 1), (None, 5), (99, 5)]
    found = medication_adherence(days, spark.createDataFrame(lines, "encounter_id long, quantity int"))
    day = lambda d: datetime.date(2023, 1, d)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("P", day(1), day(31), 30, 15, 0.5), ("endless", day(1), day(11), 10, 10, 1.0), ("no drugs", day(1), day(3), 2, 0, 0.0)]


def test_follow_ups_count_for_the_last_earlier_combination(spark):
    days = visits(spark, [(1, "P", "2023-01-01", 150, 80), (2, "P", "2023-02-01", 139, 89), (3, "P", "2023-02-01", 140, 80), (4, "P", "2023-03-01", 120, 90),
                          (5, "P", "2023-04-01", 0, 80), (6, "Q", "2023-04-01", 120, 80), (7, "P", None, 120, 80)])
    lines = [(1, "b"), (1, "a"), (1, "a"), (2, "c"), (3, "B"), (4, None), (6, "a"), (7, "z")]
    found = pressure_control_by_drug(days, spark.createDataFrame(lines, "encounter_id long, drug_code string"))
    assert sorted(tuple(r) for r in found.collect()) == [("B | c", 1, 0, 0.0), ("a | b", 2, 1, 0.5)]


def test_codes_match_in_steps(spark):
    catalog = spark.createDataFrame([(c,) for c in ["00123", "I10", "i10", "K47 ", "0", "77", "077", "77", None, "é1"]], "code string")
    codes = spark.createDataFrame([(c,) for c in ["00123", "123", " i10", "I10", "k47", "000", "0077", "77", "x", "É1", ""]], "code string")
    found = {r.code: (r.catalog_code, r.match) for r in match_codes(codes, catalog).collect()}
    assert found == {"00123": ("00123", "exact"), "123": ("00123", "zeros"), " i10": (None, "ambiguous"), "I10": ("I10", "exact"), "k47": ("K47 ", "cleaned"),
                     "000": ("0", "zeros"), "0077": (None, "ambiguous"), "77": ("77", "exact"), "x": (None, "none"), "É1": (None, "none"), "": ("0", "zeros")}
