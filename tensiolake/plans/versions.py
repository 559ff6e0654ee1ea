"""Every version of each encounter with the extracts between which it held.

Extracts repeat encounters, mostly unchanged. A version is a run of equal rows in the order of cut-offs, so the
history grows with corrections, not with extracts, and any earlier state can be rebuilt from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.schemas import ENCOUNTER_COLUMNS

VERSIONED = [c for c in ENCOUNTER_COLUMNS if c not in ("encounter_id", "cutoff_date", "last_consumption_month")]


def encounter_versions(encounters: DataFrame) -> DataFrame:
    """One row per version of each encounter: version_no, the raw columns, valid_from, valid_to and is_current.

    A later row starts a version only if a column other than the cut-off and the last month of consumption differs (NULL equals
    NULL). Copies of a row equal the row before them and so start none. ``valid_to`` is NULL for the last version.
    """
    order = Window.partitionBy("encounter_id").orderBy("cutoff_date")
    row = F.struct(*VERSIONED)
    starts = (encounters.select("encounter_id", "cutoff_date", *VERSIONED)
              .withColumn("_before", F.lag(row).over(order))
              .where(F.col("_before").isNull() | ~row.eqNullSafe(F.col("_before"))))
    return starts.select(
        "encounter_id", F.row_number().over(order).alias("version_no"), *VERSIONED, F.col("cutoff_date").alias("valid_from"),
        F.lead("cutoff_date").over(order).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def encounters_as_of(versions: DataFrame, cutoff: str) -> DataFrame:
    """The encounters as known after the extract of ``cutoff`` (yyyyMMdd), one row each."""
    return versions.where((F.col("valid_from") <= cutoff) & (F.col("valid_to").isNull() | (F.col("valid_to") > cutoff)))


# Reference SQL (DuckDB): numbers the runs of equal rows by counting changes.
ENCOUNTER_VERSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * EXCLUDE (last_consumption_month), ROW({", ".join(VERSIONED)})::VARCHAR AS body FROM encounters),
c AS (SELECT *, CASE WHEN body = lag(body) OVER w THEN 0 ELSE 1 END AS new FROM r WINDOW w AS (PARTITION BY encounter_id ORDER BY cutoff_date)),
n AS (SELECT *, sum(new) OVER (PARTITION BY encounter_id ORDER BY cutoff_date) AS version_no FROM c),
v AS (SELECT encounter_id, version_no, {", ".join(f"any_value({c}) AS {c}" for c in VERSIONED)}, min(cutoff_date) AS valid_from FROM n GROUP BY 1, 2)
SELECT encounter_id, version_no::INT AS version_no, {", ".join(VERSIONED)}, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current FROM v WINDOW w AS (PARTITION BY encounter_id ORDER BY version_no)
"""
