"""Profile of every monthly extract, column by column, against the earlier ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.schemas import FACT_TABLES, RAW_SCHEMAS

EXTRACT_COLUMNS = ("cutoff_date", "last_consumption_month")


def profiled_columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name not in EXTRACT_COLUMNS]


def extract_profile(facts: dict[str, DataFrame]) -> DataFrame:
    """Per table, extract and column: rows, NULLs, distinct values, values that no earlier extract has, and the share of NULLs, also of
    the extract before.

    Rows are first counted per value and extract, so common values shrink before the shuffle, and what is then compared
    along a value's extracts has at most one row for each.
    """
    parts = []
    for table, df in facts.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in profiled_columns(table)]))
        counted = df.select("cutoff_date", pairs.alias("pair")).groupBy("cutoff_date", "pair.column_name", "pair.value").agg(F.count("*").alias("n"))
        parts.append(counted.withColumn("table_name", F.lit(table)))
    known = F.col("value").isNotNull()
    first = F.min("cutoff_date").over(Window.partitionBy("table_name", "column_name", "value"))
    per = (reduce(DataFrame.unionByName, parts).withColumn("first", first).groupBy("table_name", "cutoff_date", "column_name")
           .agg(F.sum("n").alias("rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
                F.count_if(known & (F.col("first") == F.col("cutoff_date"))).alias("new_values"))
           .withColumn("null_share", F.col("nulls") / F.col("rows")))
    before = Window.partitionBy("table_name", "column_name").orderBy("cutoff_date")
    return per.withColumn("previous_null_share", F.lag("null_share").over(before))


def _profile_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, cutoff_date, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls,
  count(DISTINCT {column}) AS distinct_values, count(DISTINCT {column}) FILTER (cutoff_date = first) AS new_values
FROM (SELECT cutoff_date, {column}, min(cutoff_date) OVER (PARTITION BY {column}) AS first FROM {table}) GROUP BY cutoff_date"""


# Reference SQL (DuckDB): one query for each column.
EXTRACT_PROFILE_SQL = f"""
WITH p AS ({" UNION ALL ".join(_profile_sql(t, c) for t in FACT_TABLES for c in profiled_columns(t))})
SELECT *, nulls / rows AS null_share, lag(nulls / rows) OVER (PARTITION BY table_name, column_name ORDER BY cutoff_date) AS previous_null_share FROM p
"""
