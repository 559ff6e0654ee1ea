"""Visits as first reported, and catalog names as released."""

import os

import duckdb
from pyspark.sql import functions as F

from tensiolake import jobs
from tensiolake.plans import catalogs, point_in_time
from tensiolake.plans.gold import VISIT_FEATURES_SQL
from tensiolake.schemas import FACT_TABLES, VISIT_FEATURE_COLUMNS
from tests.oracle import assert_same_rows, normalize, spark_rows
from tests.test_catalogs import SCHEMA, book


def test_equals_features_over_what_was_known(spark, odd):
    """Computes all features anew for every cut-off, over the rows delivered up to it."""
    con = duckdb.connect()
    for name in (*FACT_TABLES, "diagnosis_catalog", "drug_catalog"):
        con.sql(f"CREATE TABLE all_{name} AS FROM read_parquet('{os.path.join(odd, name)}.parquet')")
        con.sql(f"CREATE VIEW {name} AS FROM all_{name}" + (" WHERE cutoff_date <= getvariable('known')" if name in FACT_TABLES else ""))
    first = "SELECT encounter_id, min(cutoff_date) AS known_at FROM all_encounters GROUP BY 1"
    last = "SELECT encounter_id, destination AS target_destination FROM all_encounters QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY cutoff_date DESC NULLS LAST) = 1"
    want = []
    previous = ", ".join(f"CASE WHEN patient_code IS NULL THEN -1 ELSE {c} END AS {c}" for c in ("prev_systolic", "prev_diastolic", "days_since_prev"))
    columns = ", ".join("target_destination" if c == "destination" else c for c in VISIT_FEATURE_COLUMNS[1:-3])
    for (known,) in con.sql("SELECT DISTINCT cutoff_date FROM all_encounters WHERE cutoff_date IS NOT NULL").fetchall():
        con.sql(f"SET VARIABLE known = '{known}'")
        want += con.sql(f"SELECT encounter_id, known_at, {columns}, {previous} FROM ({VISIT_FEATURES_SQL}) JOIN ({first}) USING (encounter_id) "
                        f"JOIN ({last}) USING (encounter_id) WHERE known_at = '{known}'").fetchall()
    found = jobs.point_in_time_dataset(spark, odd)
    assert len(want) > 50 and any(r[-1] > 0 for r in want)
    assert_same_rows(spark_rows(found), normalize(want))


ENCOUNTERS = [(1, "2023-01-01"), (2, "2023-02-01"), (3, "2023-02-02"), (4, "2023-04-01"), (5, None), (6, "2023-04-01"), (7, "2022-01-01")]
BOOKS = [
    (1, "a", "20230101", book(Diagnóstico=[["diag code", "diag name"], ["I10", "first"]], Medicamentos=[["drug code", "drug name"], ["7", "beta"], ["8", "alpha"]])),
    (2, "b", "20230201", book(diagnóstico_=[["diag code", "diag name"], ["I10", "early in the day"]])),
    (3, "c", "20230201", book(Diagnóstico=[["diag code", "diag name"], ["I10", "second"]], Medicamentos=[["drug code", "presentation"], ["7", "box"]])),
    (4, "d", "20230301", book(Diagnóstico=[["diag code", "diag name"], ["I10", None]])),
    (5, "cut", "20230101", b"PK"),
]


def test_names_follow_releases(spark):
    """Made-up visits on, between and before the release days of made-up workbooks."""
    visits = spark.createDataFrame(ENCOUNTERS, "encounter_id long, day string").select("encounter_id", F.to_date("day").alias("visit_date"))
    diagnoses = spark.createDataFrame([(n, "I10", "D") for n in (1, 2, 3, 4, 5, 7)] + [(3, "I10", "D"), (3, "A00", "R")], "encounter_id long, diag_code string, diag_type string")
    drugs = spark.createDataFrame([(n, c) for n in (1, 2, 7) for c in ("7", "8", "7", None)] + [(3, "7")], "encounter_id long, drug_code string")
    def names(books):
        decoded = catalogs.decode_workbooks(spark.createDataFrame(books, SCHEMA))
        return {r.encounter_id: tuple(r)[2:] for r in point_in_time.names_as_released(visits, diagnoses, drugs, decoded).collect()}
    want = {1: ("first", "D", "alpha | beta"), 2: ("second", "D", "alpha"), 3: ("second", "D", ""), 4: ("SIN DIAGNOSTICO", "D", "SIN MEDICACION"),
            6: ("SIN DIAGNOSTICO", None, "SIN MEDICACION"), 7: ("SIN DIAGNOSTICO", "D", "")}
    assert names(BOOKS + BOOKS[1:2]) == want
    early = names(BOOKS[:3])
    assert {n: early[n] for n in (1, 2, 3, 7)} == {n: want[n] for n in (1, 2, 3, 7)}  # a later workbook changes no earlier visit


def test_names_equal_a_plain_lookup(spark, odd):
    """Looks up every code of every visit among all releases up to its day."""
    layers = jobs.Layers(spark, odd)
    releases = {}
    for r in catalogs.decode_workbooks(spark.read.parquet(os.path.join(odd, "workbook.parquet"))).where("code is not null").collect():
        name = next((f.value for f in r.fields if f.column_name in ("DIAG_NAME", "DRUG_NAME")), None)
        releases.setdefault((r.dim_table, r.code), []).append((r.release_date, r.workbook_id, r.sheet_no, r.row_no, name))
    def name(table, code, day):
        return max((r for r in releases.get((table, code), []) if r[0] <= day), key=lambda r: r[:4], default=[None])[-1]
    diagnoses, drugs = {}, {}
    for r in layers.diagnoses.collect():
        diagnoses.setdefault(r.encounter_id, []).append(("DPR".index(r.diag_type), r.diag_code is None, r.diag_code or "", r.diag_type))
    for r in layers.medications.collect():
        drugs.setdefault(r.encounter_id, []).append(r.drug_code)
    want = set()
    for r in layers.encounters.where("visit_date is not null").collect():
        day, main = r.visit_date.strftime("%Y%m%d"), min(diagnoses.get(r.encounter_id, [(9, True, "", None)]))
        listed = {name("dim_medicamentos", c, day) for c in drugs.get(r.encounter_id, [])} - {None}
        want.add((r.encounter_id, r.visit_date, name("dim_diagnostico", main[2], day) or "SIN DIAGNOSTICO", main[3],
                  " | ".join(sorted(listed)) if r.encounter_id in drugs else "SIN MEDICACION"))
    found = jobs.names_as_released(spark, odd).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want and len({r.principal_diagnosis for r in found}) > 2
