"""Rules on which drugs go with which diagnoses and other drugs, from sets of codes that are frequent together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.operators.rollups import NAME_SEPARATOR
from tensiolake.plans.silver import SILVER_ENCOUNTERS_SQL

#: A set of codes is frequent if at least one in so many encounters holds all of it.
ONE_IN = 200
# A diagnosis and a drug with the same text are different codes, told apart by these marks.
DIAGNOSIS, DRUG = "D", "M"


def code_sets(encounters: DataFrame, diagnoses: DataFrame, medications: DataFrame) -> DataFrame:
    """(encounter_id, codes) for each encounter with codes: its distinct marked diagnosis and drug codes."""
    marked = [lines.where(F.col(code).isNotNull()).select("encounter_id", F.concat(F.lit(mark), code).alias("code"))
              for lines, code, mark in ((diagnoses, "diag_code", DIAGNOSIS), (medications, "drug_code", DRUG))]
    return (marked[0].unionByName(marked[1]).join(encounters.select("encounter_id"), "encounter_id", "left_semi")
            .groupBy("encounter_id").agg(F.collect_set("code").alias("codes")))


def prescribing_rules(sets: DataFrame, encounters: int, one_in: int = ONE_IN) -> DataFrame:
    """One row per frequent set of two or more codes and drug in it: what the drug was given with, how often and how surely.

    ``sets`` comes from ``code_sets`` (stored, as it is read twice); ``encounters`` counts all, also those without codes. Confidence is the
    share of encounters with all given codes that have the drug too; lift compares it with the drug's share of all encounters.
    """
    schema = "given_diagnoses string, given_drugs string, drug_code string, encounters long, confidence double, lift double"
    least = max(1, -(-encounters // one_in))
    with_codes = sets.count()
    if with_codes < least:
        return sets.sparkSession.createDataFrame([], schema)
    # half an encounter less, so that rounding can't raise the bound
    frequent = FPGrowth(itemsCol="codes", minSupport=(least - 0.5) / with_codes).fit(sets).freqItemsets
    frequent = frequent.select(F.array_sort("items").alias("codes"), "freq")
    rules = (frequent.where(F.size("codes") > 1).select("codes", "freq", F.explode("codes").alias("drug")).where(F.col("drug").startswith(DRUG))
             .withColumn("given", F.array_remove("codes", F.col("drug"))))
    rules = (rules.join(frequent.select(F.col("codes").alias("given"), F.col("freq").alias("given_freq")), "given")
             .join(frequent.where(F.size("codes") == 1).select(F.col("codes")[0].alias("drug"), F.col("freq").alias("drug_freq")), "drug"))
    of_kind = lambda mark: F.array_join(F.transform(F.filter("given", lambda c: c.startswith(mark)), lambda c: F.substring(c, 2, 2**31 - 1)), NAME_SEPARATOR)
    confidence = F.col("freq") / F.col("given_freq")
    return rules.select(of_kind(DIAGNOSIS).alias("given_diagnoses"), of_kind(DRUG).alias("given_drugs"), F.substring("drug", 2, 2**31 - 1).alias("drug_code"),
                        F.col("freq").alias("encounters"), confidence.alias("confidence"), (confidence / (F.col("drug_freq") / encounters)).alias("lift"))


# Reference SQL (DuckDB): every subset of every encounter's codes, counted.
PRESCRIBING_RULES_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (SELECT encounter_id FROM ({SILVER_ENCOUNTERS_SQL})),
i AS MATERIALIZED (SELECT encounter_id, 'D' || diag_code AS code FROM diagnoses SEMI JOIN e USING (encounter_id) WHERE diag_code IS NOT NULL
  UNION SELECT encounter_id, 'M' || drug_code FROM medications SEMI JOIN e USING (encounter_id) WHERE drug_code IS NOT NULL),
s AS (SELECT encounter_id, [code] AS codes, code AS last FROM i
  UNION ALL SELECT s.encounter_id, list_append(codes, code), code FROM s JOIN i ON s.encounter_id = i.encounter_id AND code > last),
f AS MATERIALIZED (SELECT codes, count(*) AS n FROM s GROUP BY 1 HAVING count(*) * {ONE_IN} >= (SELECT count(*) FROM e)),
r AS (SELECT codes, n, unnest(codes) AS drug FROM f WHERE len(codes) > 1),
g AS (SELECT *, list_filter(codes, lambda c: c <> drug) AS given FROM r WHERE drug[1] = 'M')
SELECT array_to_string(list_transform(list_filter(given, lambda c: c[1] = 'D'), lambda c: c[2:]), ' | ') AS given_diagnoses,
  array_to_string(list_transform(list_filter(given, lambda c: c[1] = 'M'), lambda c: c[2:]), ' | ') AS given_drugs,
  drug[2:] AS drug_code, g.n AS encounters, g.n / a.n AS confidence, g.n / a.n / (d.n / (SELECT count(*) FROM e)) AS lift
FROM g JOIN f a ON a.codes = given JOIN f d ON d.codes = [drug]
"""
