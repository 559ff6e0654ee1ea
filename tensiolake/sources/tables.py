"""Readers for the raw extracts.

Every reader takes its location as an argument and declares the schema, so a scan
never infers types and only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tensiolake.schemas import RAW_SCHEMAS


def parquet_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet file or folder, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the header CSV file or folder at ``path`` with every column as text.

    Quoted values keep their commas, doubled quotes, backslashes and line breaks; outer spaces stay,
    and an empty field is NULL. Files may hold the columns in different orders. A row with
    too few or too many fields stops the read. A file is read by one task, because a quoted line
    break can't be told from a row's end in its middle: deliver large extracts as folders of files.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    files = [r[0] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: tuple(reader.csv(file).columns), files))  # reads first lines only
    if len({frozenset(header) for header in headers}) != 1:
        raise ValueError(f"{path} holds no CSV file, or files with different columns: {sorted(set(headers))}")
    parts = []
    for header in dict.fromkeys(headers):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        same = [file for file, own in zip(files, headers, strict=True) if own == header]
        parts.append(reader.option("mode", "FAILFAST").schema(schema).csv(same))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract (``encounters``, ``medications``, ``drug_catalog``...) from a folder
    holding ``<name>.parquet``, read with its declared schema."""
    return parquet_scan(spark, f"{source_dir.rstrip('/')}/{name}.parquet", RAW_SCHEMAS[name])


class RawSource:
    """Lazy access to the raw extracts of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return raw_table(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return raw_table(self.spark, self.source_dir, name)
