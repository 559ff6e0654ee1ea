"""A five-visit example worked out by hand: recoding, catalog lookups, defaults,
previous-visit features and the latest-visit pick."""

import datetime

import pytest

from tensiolake.plans import gold, reports, silver
from tensiolake.schemas import RAW_SCHEMAS

SJM = "SAN JUAN DE MIRAFLORES"


def _encounter(eid, patient, date, region, district, sex, age, pressure):
    systolic, diastolic = pressure if pressure else (None, None)
    return (eid, patient, sex, age, "1", "056", "CONSULTA EXTERNA", None, systolic, diastolic,
            "MEDICO", "ALTA", date, "NO", "S", region, "LIMA", district, "150133", "202302",
            "20230228")


@pytest.fixture(scope="module")
def example(spark):
    # Made-up visits, lines and catalog names for the test.
    enc = spark.createDataFrame([
        _encounter(1, "A", "20230110", "LIMA", SJM, "FEMENINO", "64", ("150", "95")),
        _encounter(2, "A", "20230209", "LIMA", "San Juan de Miraflores", "FEMENINO", "64", None),
        _encounter(3, "A", "20230209", "LIMA", SJM, "FEMENINO", "64", ("130", "85")),
        _encounter(4, "B", "20230301", "LIMA", SJM + " SUR", None, None, ("120", "80")),
        _encounter(5, "C", "20230301", "Lima", SJM, "MASCULINO", "30", ("110", "70")),
    ], RAW_SCHEMAS["encounters"])
    diag = spark.createDataFrame([
        (1, "E11", "PRESUNTIVO", "x", "x"), (1, "I10", "DEFINITIVO", "x", "x"),
        (2, "Z99", None, "x", "x"), (3, "I10", "DEFINITIVO", "x", "x"),
        (3, "E11", "DEFINITIVO", "x", "x")], RAW_SCHEMAS["diagnoses"])
    meds = spark.createDataFrame([
        (1, "M1", "30", "3.0", "x", "x"), (1, "M1", "10", "1.0", "x", "x"),
        (1, "M2", "5", "2.5", "x", "x"), (2, "M9", "1", None, "x", "x")], RAW_SCHEMAS["medications"])
    procs = spark.createDataFrame([(1, "P1", "1", None, "x", "x"), (1, None, "1", None, "x", "x")],
                                  RAW_SCHEMAS["procedures"])
    sups = spark.createDataFrame([(3, "S1", "2", "0.5", "x", "x")], RAW_SCHEMAS["supplies"])
    dx = spark.createDataFrame([("I10", "HIPERTENSION ESENCIAL"), ("E11", "DIABETES")],
                               RAW_SCHEMAS["diagnosis_catalog"])
    drugs = spark.createDataFrame([("M1", "LOSARTAN", None, None), ("M2", "ENALAPRIL", "TAB", None)],
                                  RAW_SCHEMAS["drug_catalog"])
    se = silver.silver_encounters(enc)
    consolidated = gold.consolidated_encounters(
        se, silver.silver_diagnoses(diag), silver.silver_medications(meds),
        silver.silver_procedures(procs), silver.silver_supplies(sups), dx, drugs)
    features = gold.visit_features(consolidated)
    return {"raw": enc, "silver": se, "consolidated": consolidated, "features": features}


def test_region_filters(example):
    assert sorted(r[0] for r in example["silver"].select("encounter_id").collect()) == [1, 2, 3, 4]
    wide = silver.silver_encounters_wide(example["raw"])
    assert sorted(r[0] for r in wide.select("encounter_id").collect()) == [1, 2, 3]


def test_visit_features(example):
    cols = ["encounter_id", "sex", "systolic", "diastolic", "principal_diagnosis", "diagnosis_type",
            "medication_lines", "medication_units", "medication_cost", "medication_names",
            "procedure_lines", "supply_lines", "supply_cost", "prev_systolic", "prev_diastolic",
            "days_since_prev"]
    rows = {r[0]: tuple(r) for r in example["features"].select(*cols).collect()}
    assert rows[1] == (1, "F", 150, 95, "HIPERTENSION ESENCIAL", "D", 3, 45, 6.5,
                       "ENALAPRIL | LOSARTAN", 1, 0, 0.0, -1, -1, -1)
    assert rows[2] == (2, "F", 0, 0, "SIN DIAGNOSTICO", "R", 1, 1, 0.0, "", 0, 0, 0.0, 150, 95, 30)
    assert rows[3] == (3, "F", 130, 85, "DIABETES", "D", 0, 0, 0.0, "SIN MEDICACION", 0, 1, 0.5,
                       0, 0, 0)
    assert rows[4] == (4, "M", 120, 80, "SIN DIAGNOSTICO", None, 0, 0, 0.0, "SIN MEDICACION", 0, 0,
                       0.0, -1, -1, -1)


def test_latest_visits_and_reports(example):
    latest = gold.latest_visits(example["features"])
    assert sorted(r[0] for r in latest.select("encounter_id").collect()) == [3, 4]
    found = reports.diagnosis_search(example["consolidated"]).collect()
    assert [r["visit_date"] for r in found] == [datetime.date(2023, 1, 10)]
    bands = [tuple(r) for r in reports.pressure_by_age_band(example["silver"]).collect()]
    assert bands[0][0] == "51-70" and bands[0][3] == 3
    assert bands[0][1] == pytest.approx(280 / 3) and bands[0][2] == pytest.approx(60.0)
    assert bands[1] == ("> 70", 120.0, 80.0, 1)
