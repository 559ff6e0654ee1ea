"""What was known at a time: visits without hindsight, and catalog names as released.

A model trained on corrected history looks better than it will be in use, because corrections and late
lines were not there when it had to decide. The dataset built here shows each visit as the extracts
told it when they first reported it; only the label looks ahead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.functions.parsing import date_from_yyyymmdd, int_from_text
from tensiolake.operators.rollups import NAME_SEPARATOR, NO_DIAGNOSIS, NO_MEDICATION, chosen_diagnosis
from tensiolake.plans.catalogs import PLACE
from tensiolake.plans.gold import NO_PREVIOUS, consolidated_encounters
from tensiolake.plans.silver import shape_encounters, silver_diagnoses, silver_medications, silver_procedures, silver_supplies, study_district
from tensiolake.plans.versions import encounter_versions
from tensiolake.schemas import VISIT_FEATURE_COLUMNS


def cohort_versions(encounters: DataFrame) -> DataFrame:
    """All versions (see ``encounter_versions``) of the encounters that were ever in the study district."""
    cohort = encounters.where(study_district()).select("encounter_id").distinct()
    return encounter_versions(encounters.where("cutoff_date is not null").join(cohort, "encounter_id", "left_semi"))


def previous_as_known(versions: DataFrame) -> DataFrame:
    """(encounter_id, previous) for the first version of each encounter with a patient.

    ``previous`` is the patient's visit just before it (by date with NULLs first, then encounter) among the versions that
    held at its cut-off; NULL if there was none. Versions are gathered per patient, who has a person's number of visits.
    """
    visit = F.struct(date_from_yyyymmdd("visit_date").alias("visit_date"), "encounter_id",
                     *(F.coalesce(int_from_text(c), F.lit(0)).alias(c) for c in ("systolic", "diastolic")), "valid_from", "valid_to", "version_no")
    patients = (versions.where(study_district() & F.col("patient_code").isNotNull())
                .groupBy("patient_code").agg(F.collect_list(visit).alias("visits")))
    found = """transform(filter(visits, v -> v.version_no = 1), v -> struct(v.encounter_id as encounter_id, array_max(filter(visits, o ->
        o.valid_from <= v.valid_from and (o.valid_to is null or o.valid_to > v.valid_from)
        and struct(o.visit_date, o.encounter_id) < struct(v.visit_date, v.encounter_id))) as previous))"""
    return patients.select(F.explode(F.expr(found)).alias("v")).select("v.*")


def point_in_time_dataset(versions: DataFrame, lines: dict[str, DataFrame], diagnosis_catalog: DataFrame, drug_catalog: DataFrame,
                          keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Each visit's features as they stood at ``known_at``, the cut-off that first reported it, and its final destination.

    ``versions`` comes from ``cohort_versions`` (stored, as it is read three times), ``lines`` holds the raw line tables. A visit
    outside the study district at ``known_at`` has no row. Extracts that come later add rows and change
    ``target_destination``, but no other value. A visit without a patient has no previous visit. ``keep`` may store the
    parts before they are joined, so that no task holds the sorts of all of them.
    """
    first = versions.where((F.col("version_no") == 1) & study_district())
    known = first.select("encounter_id", F.col("valid_from").alias("known_at"))
    in_time = {name: rows.join(known, "encounter_id").where("cutoff_date <= known_at") for name, rows in lines.items()}
    wide = consolidated_encounters(
        shape_encounters(first), silver_diagnoses(in_time["diagnoses"]), silver_medications(in_time["medications"]),
        silver_procedures(in_time["procedures"]), silver_supplies(in_time["supplies"]), diagnosis_catalog, drug_catalog, keep)
    label = versions.where("is_current").select("encounter_id", F.col("destination").alias("target_destination"))
    rows = keep(wide).join(known, "encounter_id").join(label, "encounter_id").join(keep(previous_as_known(versions)), "encounter_id", "left")
    before = {f"prev_{c}": F.when(F.col("previous").isNull(), NO_PREVIOUS).otherwise(F.col(f"previous.{c}")) for c in ("systolic", "diastolic")}
    rows = rows.withColumns(before | {"days_since_prev": F.coalesce(F.datediff("visit_date", "previous.visit_date"), F.lit(NO_PREVIOUS))})
    return rows.select("encounter_id", "known_at", *("target_destination" if c == "destination" else c for c in VISIT_FEATURE_COLUMNS[1:]))


def released_names(sheet_rows: DataFrame, table: str, column: str) -> DataFrame:
    """(code, day, name): the names that catalog ``table`` gave its codes from each release day on.

    ``sheet_rows`` are decoded workbooks. A day's last row for a code counts; its name is NULL if the row has none in ``column``.
    """
    name = F.get(F.filter("fields", lambda f: f["column_name"] == column), F.lit(0))["value"]
    return (sheet_rows.where((F.col("dim_table") == table) & F.col("code").isNotNull() & F.col("release_date").isNotNull())
            .groupBy("code", F.col("release_date").alias("day")).agg(F.max_by(name, F.struct(*PLACE)).alias("name")))


def name_on_day(wanted: DataFrame, names: DataFrame) -> DataFrame:
    """(code, day, name) for each distinct ``code`` and ``day`` of ``wanted`` that had a name then.

    Releases and wanted days are laid in one sequence per code, releases first within a day, and the last release seen
    counts. A code has at most one row a day of each kind, however many lines ask for it.
    """
    asked = wanted.where("code is not null").select("code", "day").distinct()
    both = asked.withColumn("release", F.lit(None).cast("struct<name: string>")).unionByName(names.select("code", "day", F.struct("name").alias("release")))
    sequence = Window.partitionBy("code").orderBy("day", F.col("release").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("latest", F.last("release", ignorenulls=True).over(sequence))
            .where("release is null and latest.name is not null").select("code", "day", "latest.name"))


def names_as_released(encounters: DataFrame, diagnoses: DataFrame, medications: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Principal diagnosis and drug names of each dated visit, as the catalogs released up to its day gave them.

    Takes Silver tables and decoded workbooks. A code that was not yet released, or had no name, counts as not in the
    catalog. A workbook never changes the rows of visits before its release.
    """
    visits = encounters.where("visit_date is not null").select("encounter_id", "visit_date", F.date_format("visit_date", "yyyyMMdd").alias("day"))
    main = chosen_diagnosis(diagnoses.join(visits, "encounter_id", "left_semi")).join(visits, "encounter_id").withColumnRenamed("diag_code", "code")
    main = main.join(name_on_day(main, released_names(sheet_rows, "dim_diagnostico", "DIAG_NAME")), ["code", "day"], "left")
    drugs = medications.join(visits, "encounter_id").select("encounter_id", "day", F.col("drug_code").alias("code")).distinct()
    drugs = drugs.join(name_on_day(drugs, released_names(sheet_rows, "dim_medicamentos", "DRUG_NAME")), ["code", "day"], "left")
    listed = drugs.groupBy("encounter_id").agg(F.array_join(F.array_sort(F.collect_set("name")), NAME_SEPARATOR).alias("medication_names"))
    return (visits.join(main.select("encounter_id", F.col("name").alias("principal_diagnosis"), "diagnosis_type"), "encounter_id", "left")
            .join(listed, "encounter_id", "left")
            .select("encounter_id", "visit_date", F.coalesce("principal_diagnosis", F.lit(NO_DIAGNOSIS)).alias("principal_diagnosis"),
                    "diagnosis_type", F.coalesce("medication_names", F.lit(NO_MEDICATION)).alias("medication_names")))
