"""Per-encounter rollups of the line tables and their attachment to encounters.

Every rollup is a single hash aggregation on ``encounter_id`` with map-side partial
aggregation, so hot codes or encounters do not concentrate rows in one task before the
shuffle. Lines with a NULL key are left out: they belong to no encounter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.functions.parsing import money_sum
from tensiolake.operators.lookups import lookup

# Priority of the recoded diagnosis types when choosing the principal diagnosis.
DIAGNOSIS_PRIORITY = {"D": 1, "P": 2}
OTHER_PRIORITY = 3

NO_DIAGNOSIS = "SIN DIAGNOSTICO"
NO_MEDICATION = "SIN MEDICACION"
NAME_SEPARATOR = " | "


def _priority(col: str) -> F.Column:
    expr = None
    for code, rank in DIAGNOSIS_PRIORITY.items():
        cond = F.col(col) == code
        expr = F.when(cond, rank) if expr is None else expr.when(cond, rank)
    return expr.otherwise(OTHER_PRIORITY)


def chosen_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """One row per encounter (``encounter_id, diag_code, diagnosis_type``): the line chosen by
    type priority D, P, other, ties broken by code ascending with NULL codes last.

    The choice is a ``min`` over an ordered struct: an aggregate, not a window, so it is
    partially computed before the shuffle.
    """
    return (diagnoses.where(F.col("encounter_id").isNotNull())
            .groupBy("encounter_id")
            .agg(F.min(F.struct(_priority("diag_type").alias("p"),
                                F.col("diag_code").isNull().alias("code_missing"),
                                F.col("diag_code").alias("code"),
                                F.col("diag_type").alias("type"))).alias("best"))
            .select("encounter_id", F.col("best.code").alias("diag_code"),
                    F.col("best.type").alias("diagnosis_type")))


def principal_diagnosis(diagnoses: DataFrame, diagnosis_names: DataFrame) -> DataFrame:
    """The chosen diagnosis of every encounter with its catalog name.

    ``diagnoses`` are Silver lines (``encounter_id, diag_code, diag_type``);
    ``diagnosis_names`` has one row per ``diag_code`` with ``diagnosis_name``.
    """
    named = lookup(chosen_diagnosis(diagnoses), diagnosis_names, "diag_code")
    return named.select("encounter_id", "diag_code",
                        F.col("diagnosis_name").alias("principal_diagnosis"), "diagnosis_type")


def medication_summary(medications: DataFrame, drug_names: DataFrame) -> DataFrame:
    """One row per encounter with medication lines: line count (lines with a code, not
    distinct drugs), units, cost and the sorted distinct catalog names joined by ``' | '``.

    ``drug_names`` has one row per ``drug_code`` with ``drug_name``. Names stay ``''``
    when no line matches the catalog.
    """
    lines = lookup(medications.where(F.col("encounter_id").isNotNull()), drug_names, "drug_code")
    return (lines.groupBy("encounter_id")
            .agg(F.count("drug_code").alias("medication_lines"),
                 F.sum("quantity").cast("bigint").alias("medication_units"),
                 money_sum("net_value").alias("medication_cost"),
                 F.array_join(F.array_sort(F.collect_set("drug_name")), NAME_SEPARATOR)
                 .alias("medication_names")))


def procedure_summary(procedures: DataFrame) -> DataFrame:
    """Procedure lines with a code per encounter; quantities are ignored."""
    return (procedures.where(F.col("encounter_id").isNotNull())
            .groupBy("encounter_id")
            .agg(F.count("proc_code").alias("procedure_lines")))


def supply_summary(supplies: DataFrame) -> DataFrame:
    """Supply lines with a code and total net value per encounter; quantities are ignored."""
    return (supplies.where(F.col("encounter_id").isNotNull())
            .groupBy("encounter_id")
            .agg(F.count("supply_code").alias("supply_lines"),
                 money_sum("net_value").alias("supply_cost")))


def attach_summaries(encounters: DataFrame, *summaries: DataFrame,
                     key: str = "encounter_id") -> DataFrame:
    """Left-join per-encounter summaries onto encounters, keeping every encounter.

    All inputs are keyed by ``key``; the joins share one hash partitioning on it.
    """
    out = encounters
    for summary in summaries:
        out = out.join(summary, key, "left")
    return out


def fill_summary_defaults(df: DataFrame) -> DataFrame:
    """Defaults for encounters with no lines of a kind.

    Counts become 0, costs 0.0, a missing or unknown principal diagnosis
    ``'SIN DIAGNOSTICO'`` and missing drug names ``'SIN MEDICACION'`` (an empty name
    list, from lines none of which is in the catalog, stays ``''``).
    """
    return (df.fillna(0, subset=["medication_lines", "medication_units", "procedure_lines",
                                 "supply_lines"])
            .fillna(0.0, subset=["medication_cost", "supply_cost"])
            .fillna({"principal_diagnosis": NO_DIAGNOSIS, "medication_names": NO_MEDICATION}))
