"""Data-quality audits of the raw extracts: versions and corrections, row validation,
orphan lines, catalog duplicates and misses, reporting lag and district spellings.

These read the raw, text-only tables of every region. Versions of an encounter are its
rows with distinct cut-off dates; rows equal in ``(encounter_id, cutoff_date)`` are
exact copies, so de-duplicating on those two keys is the same as on the whole row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.functions.parsing import (
    INTEGER_PATTERN, date_from_yyyymmdd, month_index,
)
from tensiolake.plans.silver import STUDY_DISTRICT, STUDY_REGION, study_district
from tensiolake.schemas import CATALOG_KEYS, ENCOUNTER_COLUMNS, LINE_CATALOG
from tensiolake.sources.store import TableStore

VERSION_KEYS = ["encounter_id", "cutoff_date"]
# Raw columns compared between an encounter's first and last version.
COMPARED_COLUMNS = sorted(c for c in ENCOUNTER_COLUMNS
                          if c not in ("encounter_id", "cutoff_date", "last_consumption_month"))


def encounter_latest_version(encounters: DataFrame) -> DataFrame:
    """The raw row of each encounter's latest cut-off, with its number of versions and
    of input rows (exact repeats included)."""
    per = (encounters.groupBy("encounter_id")
           .agg(F.max_by(F.struct(*ENCOUNTER_COLUMNS), "cutoff_date").alias("_row"),
                F.size(F.collect_set("cutoff_date")).cast("bigint").alias("versions"),
                F.count("*").alias("copies")))
    return per.select(*[F.col("_row").getField(c).alias(c) for c in ENCOUNTER_COLUMNS],
                      "versions", "copies")


def _failed_rules() -> F.Column:
    def int_bad(c):
        return F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(INTEGER_PATTERN)
    date = F.col("visit_date")
    rules = [
        ("missing_patient", F.col("patient_code").isNull()),
        ("missing_visit_date", date.isNull()),
        ("bad_visit_date", date.isNotNull() & date_from_yyyymmdd(date).isNull()),
        ("bad_age", int_bad("age")),
        ("bad_pressure", int_bad("systolic") | int_bad("diastolic")),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def validate_encounters(encounters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct raw encounter rows into (quarantined, accepted).

    Quarantined rows are the failing rows, unchanged, with a ``reasons`` array of the rules
    they fail; accepted rows fail no rule. Together they are the distinct input rows.
    """
    checked = encounters.dropDuplicates(VERSION_KEYS).withColumn("reasons", _failed_rules())
    quarantined = checked.where(F.size("reasons") > 0)
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    return quarantined, accepted


def quarantine_reasons(quarantined: DataFrame) -> DataFrame:
    """One ``(encounter_id, cutoff_date, reason)`` row per failed rule."""
    return quarantined.select("encounter_id", "cutoff_date", F.explode("reasons").alias("reason"))


REPAIRED_COLUMNS = ["visit_date", "age", "systolic", "diastolic"]
ACCEPTED_TABLE, QUARANTINE_TABLE = "encounters_accepted", "encounters_quarantine"


def repair(rows: DataFrame) -> DataFrame:
    """``rows`` with values rewritten whose meaning is clear: blank text becomes NULL, an ISO date yyyyMMdd and a number such
    as ``64.0`` a whole number. Everything else stays as it is."""
    date = F.col("visit_date")
    iso = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    repaired = {"visit_date": F.when(iso, F.replace(date, F.lit("-"), F.lit(""))).otherwise(date)}
    for c in REPAIRED_COLUMNS[1:]:
        text = F.trim(c)
        repaired[c] = F.when(text.rlike(r"^[+-]?[0-9]+\.0+\z"), F.substring_index(text, ".", 1)).otherwise(F.col(c))
    return rows.withColumns({c: F.when(F.trim(c) != "", value) for c, value in repaired.items()})


def release_quarantined(store: TableStore) -> DataFrame:
    """Repair the rows in quarantine, check them again and move those that now pass to the accepted table.

    Rows that still fail stay in quarantine as they came. Returns, for each row that was there, the repaired columns, the rules it still
    fails, ascending, and whether it was released. Accepted rows are merged by their key before they leave the quarantine, so a
    release that was stopped in between can be repeated and adds nothing twice.
    """
    quarantined = store.read(QUARANTINE_TABLE)
    checked = store.stage(repair(quarantined.drop("reasons")).withColumn("reasons", F.array_sort(_failed_rules()))
                          .withColumn("released", F.size("reasons") == 0))
    released = checked.where("released").drop("reasons", "released")
    store.upsert(released, ACCEPTED_TABLE, VERSION_KEYS)
    store.switch(quarantined.join(released.select(*VERSION_KEYS), VERSION_KEYS, "left_anti"), QUARANTINE_TABLE)
    return checked.select(*VERSION_KEYS, *REPAIRED_COLUMNS, "reasons", "released")


def orphan_lines(encounters: DataFrame, lines: dict[str, DataFrame]) -> DataFrame:
    """Per line table: lines, lines with a NULL key and lines whose key matches no
    encounter (any version, any region)."""
    # lines are counted per key before anything meets, so no table is sent whole and lines without a key are few rows
    counts = [df.groupBy("encounter_id").agg(F.count("*").alias("n")).select("encounter_id", F.lit(name).alias("table_name"), "n")
              for name, df in lines.items()]
    keys = encounters.select("encounter_id", F.lit(None).cast("string").alias("table_name"), F.lit(0).cast("bigint").alias("n"))
    of = {name: F.sum(F.when(F.col("table_name") == name, F.col("n")).otherwise(0)) for name in lines}
    per_key = reduce(DataFrame.unionByName, counts, keys).groupBy("encounter_id").agg(
        F.max(F.col("table_name").isNull()).alias("known"), *[n.alias(name) for name, n in of.items()])
    missing = F.col("encounter_id").isNull()
    total = lambda name, rows: F.coalesce(F.sum(F.when(rows, F.col(name))), F.lit(0))
    return per_key.agg(F.array(*[F.struct(
        F.lit(name).alias("table_name"), total(name, F.lit(True)).alias("lines"), total(name, missing).alias("null_key"),
        total(name, ~missing & ~F.col("known")).alias("unmatched")) for name in lines]).alias("_tables")).selectExpr("inline(_tables)")


def catalog_duplicate_keys(catalogs: dict[str, DataFrame]) -> DataFrame:
    """Catalog codes appearing more than once, with their row and distinct-name counts."""
    parts = []
    for name, df in catalogs.items():
        code, label = CATALOG_KEYS[name]
        parts.append(df.groupBy(F.col(code).alias("code"))
                     .agg(F.count("*").alias("rows"), F.countDistinct(label).alias("distinct_names"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(name).alias("catalog"), "code", "rows", "distinct_names"))
    return reduce(DataFrame.unionByName, parts)


def catalog_misses(lines: dict[str, DataFrame], catalogs: dict[str, DataFrame]) -> DataFrame:
    """Per line table and line code: lines whose code matches no code of the paired
    catalog (exact text)."""
    parts = []
    for table, df in lines.items():
        catalog = LINE_CATALOG[table]
        code, _ = CATALOG_KEYS[catalog]
        codes = catalogs[catalog].select(code).distinct()
        missing = (df.where(F.col(code).isNotNull())
                   .join(codes, code, "left_anti"))
        parts.append(missing.groupBy(F.col(code).alias("code")).agg(F.count("*").alias("lines"))
                     .select(F.lit(table).alias("table_name"), "code", "lines"))
    return reduce(DataFrame.unionByName, parts)


def extract_reporting_lag(encounters: DataFrame, late_after_months: int = 1) -> DataFrame:
    """Per extract cut-off: rows, rows with a valid visit date, rows reported more than
    ``late_after_months`` months after the visit month, and the largest lag."""
    rows = encounters.dropDuplicates(VERSION_KEYS).select(
        date_from_yyyymmdd("cutoff_date").alias("cutoff_date"),
        date_from_yyyymmdd("visit_date").alias("_visit"))
    lag = (month_index("cutoff_date") - month_index("_visit")).cast("int")
    return (rows.withColumn("_lag", lag).groupBy("cutoff_date")
            .agg(F.count("*").alias("rows"), F.count("_visit").alias("dated_rows"),
                 F.count_if(F.col("_lag") > late_after_months).alias("late_rows"),
                 F.max("_lag").alias("max_lag_months")))


def correction_changes(encounters: DataFrame) -> DataFrame:
    """Encounters sent in several extracts: version count, first and last cut-off and the
    sorted names of the raw columns whose text differs between first and last version."""
    row = F.struct(*COMPARED_COLUMNS)
    per = (encounters.dropDuplicates(VERSION_KEYS).groupBy("encounter_id")
           .agg(F.count("*").alias("versions"), F.min("cutoff_date").alias("first_cutoff"),
                F.max("cutoff_date").alias("last_cutoff"),
                F.min_by(row, "cutoff_date").alias("_first"), F.max_by(row, "cutoff_date").alias("_last"))
           .where(F.col("versions") >= 2))
    changed = F.array(*[F.when(~F.col("_first").getField(c).eqNullSafe(F.col("_last").getField(c)),
                               F.lit(c)) for c in COMPARED_COLUMNS])
    return per.select("encounter_id", "versions", "first_cutoff", "last_cutoff",
                      F.filter(changed, lambda x: x.isNotNull()).alias("changed_columns"))


def district_coverage(latest: DataFrame, region: str = STUDY_REGION,
                      district: str = STUDY_DISTRICT) -> DataFrame:
    """Encounters per (region, district) spelling and whether each passes the substring
    and the exact study-district filters."""
    return (latest.groupBy("region", "district").agg(F.count("*").alias("encounters"))
            .withColumn("in_study", F.coalesce(study_district(region, district), F.lit(False)))
            .withColumn("in_study_exact",
                        F.coalesce(study_district(region, district, exact=True), F.lit(False))))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the audits above, over the raw tables.

_ALL = ", ".join(ENCOUNTER_COLUMNS)
ENCOUNTER_LATEST_VERSION_SQL = f"""
WITH v AS (SELECT encounter_id, count(DISTINCT cutoff_date) AS versions, count(*) AS copies
           FROM encounters GROUP BY 1),
l AS (SELECT DISTINCT * FROM encounters
      QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY encounter_id))
SELECT {", ".join("l." + c for c in ENCOUNTER_COLUMNS)}, v.versions, v.copies
FROM l JOIN v ON l.encounter_id = v.encounter_id
"""
_INT_OK = "regexp_full_match(trim({c}), '[+-]?[0-9]+')"
_DATE_OK = ("(regexp_full_match(visit_date, '[0-9]{8}') AND "
            "TRY_STRPTIME(visit_date, '%Y%m%d') IS NOT NULL)")
ENCOUNTER_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM encounters)
SELECT encounter_id, cutoff_date, 'missing_patient' AS reason FROM d WHERE patient_code IS NULL
UNION ALL SELECT encounter_id, cutoff_date, 'missing_visit_date' FROM d WHERE visit_date IS NULL
UNION ALL SELECT encounter_id, cutoff_date, 'bad_visit_date' FROM d
  WHERE visit_date IS NOT NULL AND NOT {_DATE_OK}
UNION ALL SELECT encounter_id, cutoff_date, 'bad_age' FROM d
  WHERE age IS NOT NULL AND NOT {_INT_OK.format(c='age')}
UNION ALL SELECT encounter_id, cutoff_date, 'bad_pressure' FROM d
  WHERE (systolic IS NOT NULL AND NOT {_INT_OK.format(c='systolic')})
     OR (diastolic IS NOT NULL AND NOT {_INT_OK.format(c='diastolic')})
"""
ORPHAN_LINES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS lines,
  count(*) FILTER (WHERE encounter_id IS NULL) AS null_key,
  count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN
    (SELECT encounter_id FROM encounters)) AS unmatched FROM {t}"""
    for t in LINE_CATALOG)
CATALOG_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{cat}' AS catalog, {code} AS code, count(*) AS rows,
  count(DISTINCT {name}) AS distinct_names FROM {cat} GROUP BY 2 HAVING count(*) > 1"""
    for cat, (code, name) in CATALOG_KEYS.items())
CATALOG_MISSES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {CATALOG_KEYS[c][0]} AS code, count(*) AS lines FROM {t}
  WHERE {CATALOG_KEYS[c][0]} IS NOT NULL AND {CATALOG_KEYS[c][0]} NOT IN
    (SELECT {CATALOG_KEYS[c][0]} FROM {c}) GROUP BY 2"""
    for t, c in LINE_CATALOG.items())
_D = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(TRY_STRPTIME({c}, '%Y%m%d') AS DATE) END"
EXTRACT_REPORTING_LAG_SQL = f"""
WITH d AS (SELECT {_D.format(c='cutoff_date')} AS cutoff_date, {_D.format(c='visit_date')} AS v
           FROM (SELECT DISTINCT * FROM encounters)),
l AS (SELECT *, CAST((year(cutoff_date) * 12 + month(cutoff_date)) - (year(v) * 12 + month(v)) AS INTEGER) AS lag FROM d)
SELECT cutoff_date, count(*) AS rows, count(v) AS dated_rows,
  count(*) FILTER (WHERE lag > 1) AS late_rows, max(lag) AS max_lag_months
FROM l GROUP BY 1
"""
CORRECTION_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM encounters),
r AS (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY cutoff_date) AS a,
        row_number() OVER (PARTITION BY encounter_id ORDER BY cutoff_date DESC) AS z,
        count(*) OVER (PARTITION BY encounter_id) AS n FROM d)
SELECT f.encounter_id, f.n AS versions, f.cutoff_date AS first_cutoff, l.cutoff_date AS last_cutoff,
  list_filter([{", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in COMPARED_COLUMNS)}],
              lambda x: x IS NOT NULL) AS changed_columns
FROM r f JOIN r l ON f.encounter_id = l.encounter_id AND f.a = 1 AND l.z = 1
WHERE f.n >= 2
"""
DISTRICT_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM encounters
           QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY encounter_id))
SELECT region, district, count(*) AS encounters,
  coalesce(region = 'LIMA' AND contains(lower(district), 'san juan de miraflores'), false) AS in_study,
  coalesce(region = 'LIMA' AND lower(district) = 'san juan de miraflores', false) AS in_study_exact
FROM l GROUP BY 1, 2
"""
