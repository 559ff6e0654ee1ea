"""Silver layer: typed, recoded tables from the text-only raw extracts.

Encounters are reduced to their latest version (greatest cut-off) and to the study
district before any parsing, so the region filter sits next to the scan and only the
surviving rows are typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensiolake.functions.parsing import date_from_yyyymmdd, decimal_from_text, int_from_text
from tensiolake.functions.recode import contains_recode, diagnosis_type_code, equals_flag
from tensiolake.operators.history import latest_versions

# The study population: residents of San Juan de Miraflores, in the LIMA region.
STUDY_REGION = "LIMA"
STUDY_DISTRICT = "san juan de miraflores"


def study_district(region: str = STUDY_REGION, district: str = STUDY_DISTRICT,
                   exact: bool = False) -> Column:
    """Region equal to ``region`` (case matters) and lower-cased district containing
    ``district`` (or equal to it with ``exact``). NULL region or district fails."""
    d = F.lower(F.col("district"))
    return (F.col("region") == F.lit(region)) & (
        d == F.lit(district) if exact else d.contains(district))


def shape_encounters(latest: DataFrame) -> DataFrame:
    """The fifteen typed Silver encounter columns from raw encounter rows."""
    return latest.select(
        "encounter_id", "patient_code",
        contains_recode("sex", "FEMENINO", "F", "M").alias("sex"),
        int_from_text("age").alias("age"),
        int_from_text("facility_level").alias("facility_level"),
        "service_code", "service",
        F.coalesce(int_from_text("stay_days"), F.lit(0)).alias("stay_days"),
        F.coalesce(int_from_text("systolic"), F.lit(0)).alias("systolic"),
        F.coalesce(int_from_text("diastolic"), F.lit(0)).alias("diastolic"),
        "staff_type", "destination",
        date_from_yyyymmdd("visit_date").alias("visit_date"),
        equals_flag("post_fed_flag", "SI").alias("post_fed_flag"),
        equals_flag("is_capitated", "S").alias("is_capitated"),
    )


def silver_encounters(encounters: DataFrame, region: str = STUDY_REGION,
                      district: str = STUDY_DISTRICT) -> DataFrame:
    """Latest version of each study-district encounter, typed and recoded.

    Numbers follow the integer rule (NULL when not an integer); missing stay and
    pressures become 0; sex is ``F`` when the text contains ``FEMENINO`` else ``M``; the
    visit date must be eight digits forming a real day; the two flags are 1 only for
    ``SI`` and ``S``.
    """
    return shape_encounters(latest_versions(encounters, study_district(region, district)))


def shape_encounters_wide(latest: DataFrame) -> DataFrame:
    """Older Silver layout: text numbers kept, missing stay and pressures as ``'0'``,
    flags and dates recoded and the raw visit date kept as ``visit_period``."""
    return latest.select(
        "encounter_id", "patient_code",
        contains_recode("sex", "FEMENINO", "F", "M").alias("sex"),
        "age", "facility_level", "service_code", "service",
        F.coalesce(F.col("stay_days"), F.lit("0")).alias("stay_days"),
        F.coalesce(F.col("systolic"), F.lit("0")).alias("systolic"),
        F.coalesce(F.col("diastolic"), F.lit("0")).alias("diastolic"),
        "staff_type", "destination",
        date_from_yyyymmdd("visit_date").alias("visit_date"),
        equals_flag("post_fed_flag", "SI").alias("post_fed_flag"),
        equals_flag("is_capitated", "S").alias("is_capitated"),
        F.col("visit_date").alias("visit_period"),
    )


def silver_encounters_wide(encounters: DataFrame, region: str = STUDY_REGION,
                           district: str = STUDY_DISTRICT) -> DataFrame:
    """Older Silver variant: exact district match on the latest version, text numbers."""
    keep = study_district(region, district, exact=True)
    return shape_encounters_wide(latest_versions(encounters, keep))


def silver_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Every diagnosis line with its type recoded to ``D``, ``P`` or ``R``."""
    return diagnoses.select("encounter_id", "diag_code",
                            diagnosis_type_code("diag_type").alias("diag_type"))


def silver_procedures(procedures: DataFrame) -> DataFrame:
    """Every procedure line: key, code and integer quantity (cost left out)."""
    return procedures.select("encounter_id", "proc_code",
                             int_from_text("qty_delivered").alias("quantity"))


def silver_medications(medications: DataFrame) -> DataFrame:
    """Every medication line: key, drug code as text, integer quantity and net value."""
    return medications.select("encounter_id", "drug_code",
                              int_from_text("qty_delivered").alias("quantity"),
                              decimal_from_text("net_value").alias("net_value"))


def silver_supplies(supplies: DataFrame) -> DataFrame:
    """Every supply line: key, supply code, integer quantity and net value."""
    return supplies.select("encounter_id", "supply_code",
                           int_from_text("qty_delivered").alias("quantity"),
                           decimal_from_text("net_value").alias("net_value"))


def silver_tables(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five Silver tables of the raw fact extracts, by extract name."""
    build = {"encounters": silver_encounters, "diagnoses": silver_diagnoses, "procedures": silver_procedures,
             "medications": silver_medications, "supplies": silver_supplies}
    return {name: shape(facts[name]) for name, shape in build.items()}


def silver_drug_catalog(drug_catalog: DataFrame) -> DataFrame:
    """Drug catalog with a missing presentation shown as ``'N/A'`` (duplicates kept)."""
    return drug_catalog.select("drug_code", "drug_name",
                               F.coalesce(F.col("presentation"), F.lit("N/A")).alias("presentation"),
                               "concentration")


def silver_diagnosis_names(diagnosis_catalog: DataFrame) -> DataFrame:
    """Diagnosis catalog with its name column called ``diagnosis_name``."""
    return diagnosis_catalog.select("diag_code", F.col("diag_name").alias("diagnosis_name"))


# Reference SQL (DuckDB) for the study-district Silver encounters, over the raw tables.
SILVER_ENCOUNTERS_SQL = """
SELECT encounter_id, patient_code,
  CASE WHEN contains(sex, 'FEMENINO') THEN 'F' ELSE 'M' END AS sex,
  CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
  CASE WHEN regexp_full_match(trim(facility_level), '[+-]?[0-9]+') THEN TRY_CAST(trim(facility_level) AS INTEGER) END AS facility_level,
  service_code, service,
  coalesce(CASE WHEN regexp_full_match(trim(stay_days), '[+-]?[0-9]+') THEN TRY_CAST(trim(stay_days) AS INTEGER) END, 0) AS stay_days,
  coalesce(CASE WHEN regexp_full_match(trim(systolic), '[+-]?[0-9]+') THEN TRY_CAST(trim(systolic) AS INTEGER) END, 0) AS systolic,
  coalesce(CASE WHEN regexp_full_match(trim(diastolic), '[+-]?[0-9]+') THEN TRY_CAST(trim(diastolic) AS INTEGER) END, 0) AS diastolic,
  staff_type, destination,
  CASE WHEN regexp_full_match(visit_date, '[0-9]{8}') THEN CAST(TRY_STRPTIME(visit_date, '%Y%m%d') AS DATE) END AS visit_date,
  CASE WHEN post_fed_flag = 'SI' THEN 1 ELSE 0 END AS post_fed_flag,
  CASE WHEN is_capitated = 'S' THEN 1 ELSE 0 END AS is_capitated
FROM (SELECT DISTINCT * FROM encounters
      QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY encounter_id))
WHERE region = 'LIMA' AND contains(lower(district), 'san juan de miraflores')
"""

# Reference SQL (DuckDB) for the older exact-district Silver layout.
SILVER_ENCOUNTERS_WIDE_SQL = """
SELECT encounter_id, patient_code,
  CASE WHEN contains(sex, 'FEMENINO') THEN 'F' ELSE 'M' END AS sex,
  age, facility_level, service_code, service,
  coalesce(stay_days, '0') AS stay_days, coalesce(systolic, '0') AS systolic,
  coalesce(diastolic, '0') AS diastolic, staff_type, destination,
  CASE WHEN regexp_full_match(visit_date, '[0-9]{8}') THEN CAST(TRY_STRPTIME(visit_date, '%Y%m%d') AS DATE) END AS visit_date,
  CASE WHEN post_fed_flag = 'SI' THEN 1 ELSE 0 END AS post_fed_flag,
  CASE WHEN is_capitated = 'S' THEN 1 ELSE 0 END AS is_capitated,
  visit_date AS visit_period
FROM (SELECT DISTINCT * FROM encounters
      QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY encounter_id))
WHERE region = 'LIMA' AND lower(district) = 'san juan de miraflores'
"""

_INT = "CASE WHEN regexp_full_match(trim(qty_delivered), '[+-]?[0-9]+') THEN TRY_CAST(trim(qty_delivered) AS INTEGER) END"
_DEC = "CASE WHEN regexp_full_match(trim(net_value), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(trim(net_value) AS DOUBLE) END"

# Reference SQL (DuckDB) for the typed line tables and catalogs.
SILVER_DIAGNOSES_SQL = """
SELECT encounter_id, diag_code,
  CASE WHEN contains(diag_type, 'DEFINITIVO') THEN 'D'
       WHEN contains(diag_type, 'PRESUNTIVO') THEN 'P' ELSE 'R' END AS diag_type
FROM diagnoses
"""
SILVER_PROCEDURES_SQL = f"SELECT encounter_id, proc_code, {_INT} AS quantity FROM procedures"
SILVER_MEDICATIONS_SQL = (f"SELECT encounter_id, drug_code, {_INT} AS quantity, {_DEC} AS net_value "
                          "FROM medications")
SILVER_SUPPLIES_SQL = (f"SELECT encounter_id, supply_code, {_INT} AS quantity, {_DEC} AS net_value "
                       "FROM supplies")
SILVER_DRUG_CATALOG_SQL = """
SELECT drug_code, drug_name, coalesce(presentation, 'N/A') AS presentation, concentration
FROM drug_catalog
"""
