"""Release of repaired encounter rows, and the forecast of blood pressure control."""

import pytest
from pyspark.sql import functions as F

from tensiolake import jobs
from tensiolake.plans import audits, classifier
from tensiolake.schemas import ENCOUNTER_COLUMNS
from tensiolake.sources.store import TableStore

#: Made-up rows: patient, visit date, age, systolic, diastolic; then the repaired values and the rules still failed.
ROWS = [
    (("P", "2023-01-05", " 64.0 ", "130.00", "80"), ("20230105", "64", "130", "80"), []),
    (("P", "20230105", "64", "", "   "), ("20230105", "64", None, None), []),
    (("P", "2023-02-30", "-5.0", "87.5", "80"), ("2023-02-30", "-5", "87.5", "80"), ["bad_pressure", "bad_visit_date"]),
    ((None, "  ", "64.", "II", "1350.0"), (None, "64.", "II", "1350"), ["bad_age", "bad_pressure", "missing_patient", "missing_visit_date"]),
    (("P", "2023-1-5", "64", "130", "80"), ("2023-1-5", "64", "130", "80"), ["bad_visit_date"]),
]
GOOD = ("P", "20230105", " 64 ", None, "80")


@pytest.fixture
def store(spark):
    store, names = TableStore(spark), ["patient_code", "visit_date", "age", "systolic", "diastolic"]
    data = [(n, "20230131", *row) for n, row in enumerate([*(r for r, *_ in ROWS), GOOD])]
    rows = spark.createDataFrame(data, f"encounter_id long, cutoff_date string, {', '.join(f'{c} string' for c in names)}")
    rows = rows.select(*[c if c in rows.columns else F.lit("kept").alias(c) for c in ENCOUNTER_COLUMNS])
    quarantined, accepted = audits.validate_encounters(rows.unionByName(rows))
    store.overwrite(quarantined, audits.QUARANTINE_TABLE)
    store.overwrite(accepted, audits.ACCEPTED_TABLE)
    return store


def ids(store, table):
    return sorted(r.encounter_id for r in store.read(table).collect())


def test_release(store):
    found = {r.encounter_id: r for r in audits.release_quarantined(store).collect()}
    assert {n: (tuple(r)[2:6], r.reasons, r.released) for n, r in found.items()} == {n: (want, why, not why) for n, (_, want, why) in enumerate(ROWS)}
    assert ids(store, audits.ACCEPTED_TABLE) == [0, 1, 5] and ids(store, audits.QUARANTINE_TABLE) == [2, 3, 4]
    assert {r.encounter_id: (r.visit_date, r.age, r.region) for r in store.read(audits.ACCEPTED_TABLE).collect()}[0] == ("20230105", "64", "kept")
    assert {r.encounter_id: r.diastolic for r in store.read(audits.QUARANTINE_TABLE).collect()}[3] == "1350.0"  # as it came
    assert audits.release_quarantined(store).where("released").count() == 0
    assert ids(store, audits.ACCEPTED_TABLE) == [0, 1, 5]


def test_stopped_release_can_be_repeated(store, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "upsert", lambda *a, own=TableStore.upsert: (own(*a), patch.setattr(TableStore, "switch", None)))
        with pytest.raises(TypeError):
            audits.release_quarantined(store)
    assert ids(store, audits.ACCEPTED_TABLE) == [0, 1, 5] and len(ids(store, audits.QUARANTINE_TABLE)) == 5
    audits.release_quarantined(store)
    assert ids(store, audits.ACCEPTED_TABLE) == [0, 1, 5] and ids(store, audits.QUARANTINE_TABLE) == [2, 3, 4]


def test_forecast_beats_the_majority_by_a_margin(spark, sf001):
    history = classifier.pressure_history(jobs.Layers(spark, sf001).features)
    known = history.where("next_controlled is not null")
    usual = known.where(~classifier.held_out_patients()).agg(F.avg(F.col("next_controlled").cast("int"))).first()[0] >= 0.5
    found = jobs.pressure_control_forecast(spark, sf001)
    right, majority = known.join(found, "encounter_id").agg(F.avg((F.col("next_controlled") == F.col("predicted_controlled")).cast("int")),
                                                            F.avg((F.col("next_controlled") == usual).cast("int"))).first()
    assert right >= majority + 0.05
    assert found.count() == found.where("probability between 0 and 1").count() == history.where(classifier.held_out_patients()).count()


def test_later_visits_change_nothing_that_a_forecast_sees(spark, sf001):
    features = jobs.Layers(spark, sf001).features.where("patient_code >= 'F'")
    seen = ["encounter_id", *classifier.PAST]
    until = lambda df: sorted(map(tuple, df.where("visit_date < '2022-01-01'").select(*seen).collect()))
    assert until(classifier.pressure_history(features)) == until(classifier.pressure_history(features.where("visit_date < '2022-01-01'"))) != []
