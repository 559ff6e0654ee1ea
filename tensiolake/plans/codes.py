"""Line codes matched to the codes of their catalogs in steps, from exact text to text without leading zeros."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensiolake.schemas import CATALOG_KEYS, LINE_CATALOG

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _cleaned(code: Column) -> Column:
    return F.translate(F.trim(code), LOWER, UPPER)


# What must be equal at each step; the first step with an equal catalog code decides.
STEPS = {"exact": lambda code: code, "cleaned": _cleaned, "zeros": lambda code: F.regexp_replace(_cleaned(code), "^0+", "")}


def match_codes(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``codes`` (code and other columns) with catalog_code and match: a step's name, 'ambiguous' or 'none'.

    Each step looks codes up in a table with one row per key, so a code meets one row however many catalog codes share its key.
    """
    known = catalog.where("code is not null").select("code").distinct()
    found, match = codes, F.when(F.lit(False), F.lit(""))
    for step, key in STEPS.items():
        index = known.groupBy(key(F.col("code")).alias("_key")).agg(F.min("code").alias(f"_{step}"), (F.count("*") > 1).alias(f"_{step}_many"))
        found = found.withColumn("_key", key(F.col("code"))).join(index, "_key", "left").drop("_key")
        match = match.when(F.col(f"_{step}_many"), "ambiguous").when(F.col(f"_{step}").isNotNull(), step)
    match = match.otherwise("none")
    first = F.coalesce(*[F.col(f"_{step}") for step in STEPS])
    return found.select(*codes.columns, F.when(~match.isin("ambiguous", "none"), first).alias("catalog_code"), match.alias("match"))


def line_code_standards(lines: dict[str, DataFrame], catalogs: dict[str, DataFrame]) -> DataFrame:
    """Per line table and distinct code: the catalog code it stands for, how it matched, and its number of lines."""
    parts = []
    for table, df in lines.items():
        catalog = LINE_CATALOG[table]
        code, _ = CATALOG_KEYS[catalog]
        counted = df.where(F.col(code).isNotNull()).groupBy(F.col(code).alias("code")).agg(F.count("*").alias("lines"))
        matched = match_codes(counted, catalogs[catalog].select(F.col(code).alias("code")))
        parts.append(matched.select(F.lit(table).alias("table_name"), "code", "catalog_code", "match", "lines"))
    return reduce(DataFrame.unionByName, parts)


def _standards_sql(table: str, catalog: str) -> str:
    code, _ = CATALOG_KEYS[catalog]
    clean = f"translate(trim({{}}, ' '), '{LOWER}', '{UPPER}')"
    zeros = f"ltrim({clean}, '0')"
    tests = {"exact": ("{}", "{}"), "cleaned": (clean, clean), "zeros": (zeros, zeros)}
    steps = " UNION ALL ".join(f"SELECT l.code, {n} AS step, '{name}' AS match, c.code AS catalog_code FROM l JOIN c ON {a.format('l.code')} = {b.format('c.code')}"
                               for n, (name, (a, b)) in enumerate(tests.items()))
    return f"""SELECT '{table}' AS table_name, * FROM (
WITH l AS (SELECT {code} AS code, count(*) AS lines FROM {table} WHERE {code} IS NOT NULL GROUP BY 1), c AS (SELECT DISTINCT {code} AS code FROM {catalog}),
s AS ({steps}), b AS (SELECT * FROM s QUALIFY step = min(step) OVER (PARTITION BY code)),
g AS (SELECT code, count(*) AS n, min(catalog_code) AS catalog_code, min(match) AS match FROM b GROUP BY 1)
SELECT l.code, CASE WHEN n = 1 THEN catalog_code END AS catalog_code, CASE WHEN n IS NULL THEN 'none' WHEN n > 1 THEN 'ambiguous' ELSE match END AS match, lines
FROM l LEFT JOIN g USING (code))"""


# Reference SQL (DuckDB): every code with all catalog codes equal at each step.
LINE_CODE_STANDARDS_SQL = " UNION ALL ".join(_standards_sql(table, catalog) for table, catalog in LINE_CATALOG.items())
