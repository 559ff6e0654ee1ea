"""The all-visits dataset prepared for sharing: no combination of age, sex and place of care singles out few patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.functions.recode import age_band
from tensiolake.plans.gold import GOLD_HISTORY_SQL
from tensiolake.schemas import GOLD_COLUMNS
from tensiolake.sources.store import TableStore, export_csv

#: Columns by which a patient could be recognised; from the end, one more is hidden in each further round.
RECOGNISABLE = ["age_band", "sex", "service", "facility_level", "staff_type"]
HIDDEN = "*"
LEAST_PATIENTS = 10
SHARED_COLUMNS = [*RECOGNISABLE, *(c for c in GOLD_COLUMNS if c not in {"patient_code", "age", *RECOGNISABLE})]
SHARED_TABLE = "gold_shareable"


def _shown(hidden: int) -> F.Column:
    """The recognisable columns of ``own`` with the last ``hidden`` ones hidden."""
    shown = len(RECOGNISABLE) - hidden
    return F.struct(*((F.col(f"own.{c}") if i < shown else F.lit(HIDDEN)).alias(c) for i, c in enumerate(RECOGNISABLE)))


def shareable_rows(store: TableStore, history: DataFrame, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """Rows of the all-visits dataset with as few hidden columns as each group of ``least_patients`` needs.

    First rows equal in all RECOGNISABLE columns form a group, and groups of enough patients are released. The others are
    grouped again with the last column hidden, and so on; what is left after four hidden columns is withheld.
    Rows that are equal at first share their fate, so the rounds run on distinct combinations and patients, and the wide
    rows are joined once. Rows without a patient are left out.
    """
    rows = (history.where("patient_code is not null")
            .withColumns({"age_band": age_band("age"), "facility_level": F.col("facility_level").cast("string")}))
    left, released = store.stage(rows.select(F.struct(*RECOGNISABLE).alias("own"), "patient_code").distinct()), None
    for hidden in range(len(RECOGNISABLE)):
        grouped = left.withColumn("shown", _shown(hidden))
        enough = (grouped.select("shown", "patient_code").distinct().groupBy("shown").count()
                  .where(F.col("count") >= least_patients).select("shown"))
        done = grouped.join(enough, "shown", "left_semi").select("own", "shown").distinct()
        released = done if released is None else released.unionByName(done)
        left = store.stage(grouped.join(enough, "shown", "left_anti").select("own", "patient_code"))
    kept = [c for c in SHARED_COLUMNS if c not in RECOGNISABLE]
    return (rows.select(F.struct(*RECOGNISABLE).alias("own"), *kept).join(store.stage(released), "own")
            .select("shown.*", *kept))


def share_history(store: TableStore, history: DataFrame, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """Store the shareable rows and export them as one CSV file."""
    shared = store.overwrite(shareable_rows(store, history, least_patients), SHARED_TABLE)
    export_csv(shared, store.path("exports/shareable_csv"))
    return shared


def _shareable_sql(least_patients: int) -> str:
    """One step per round: the groups of enough patients, and the rows outside them."""
    steps, parts = [], []
    bands = "CASE WHEN age IS NULL THEN 'unknown' WHEN age < 30 THEN '< 30' WHEN age <= 50 THEN '30-50' WHEN age <= 70 THEN '51-70' ELSE '> 70' END"
    left = f"SELECT * REPLACE (facility_level::VARCHAR AS facility_level), {bands} AS age_band FROM ({GOLD_HISTORY_SQL}) WHERE patient_code IS NOT NULL"
    for n, hide in enumerate([None, *reversed(RECOGNISABLE[1:])]):
        shown = f"* REPLACE ('*' AS {hide})" if hide else "*"
        key = f"ROW({', '.join(RECOGNISABLE)})::VARCHAR"
        steps += [f"r{n} AS MATERIALIZED (SELECT {shown} FROM ({left}))",
                  f"g{n} AS MATERIALIZED (SELECT {key} AS k FROM r{n} GROUP BY 1 HAVING count(DISTINCT patient_code) >= {least_patients})"]
        parts.append(f"SELECT {', '.join(SHARED_COLUMNS)} FROM r{n} WHERE {key} IN (FROM g{n})")
        left = f"SELECT * FROM r{n} WHERE {key} NOT IN (FROM g{n})"
    return f"WITH {', '.join(steps)} {' UNION ALL '.join(parts)}"


# Reference SQL (DuckDB) for the shareable rows.
SHAREABLE_SQL = _shareable_sql(LEAST_PATIENTS)
