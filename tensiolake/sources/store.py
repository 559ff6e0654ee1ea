"""Stored tables: overwrite, keyed upsert and single-file CSV export.

Tables are Parquet folders under one root (a folder in the shared checkpoint location
by default) and are registered by name in the session catalog, so analysts can query
them with SQL. A merge writes its rows to a fresh folder and then points the table, or the
hash buckets it touches, to that folder. Until then readers see the old rows, and a merge
that was stopped can be repeated. One writer at a time; this is not a transaction.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensiolake.session import work_root

# Tables stored for bucketed upserts are partitioned by a hash of their keys; the column's name ends in the number of buckets.
BUCKET = "_bucket_of_"
# Rows of a bucket beyond which the table gets more buckets.
BUCKET_ROWS = 1_000_000
WIDER = "__wider"


class TableStore:
    """Named Parquet tables under ``root``, registered in ``database``."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str | None = None):
        self.spark = spark
        if root is None:
            run = uuid.uuid4().hex
            root = work_root(spark, run)
            database = database or f"encounter_lake_{run[:12]}"
        self.root = root.rstrip("/")
        self.database = database or "encounter_lake"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    # -- naming ---------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        there = lambda table: self.spark.catalog.tableExists(f"{self.database}.{table}")
        if not there(name) and there(name + WIDER):  # a change of buckets was stopped before its last step
            self.spark.sql(f"ALTER TABLE {self.qualified(name + WIDER)} RENAME TO {self.qualified(name)}")
        return there(name)

    # -- reads ----------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # -- writes ---------------------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str,
                  partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace the table's rows and schema and return the stored table.

        Its files are packed tightly (zstd), as one task reads them all for a single-file export."""
        writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd").option("path", self.path(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        return self.read(name)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back (cuts the lineage)."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def upsert(self, source: DataFrame, name: str, keys: Sequence[str],
               check_keys: bool = True, buckets: int | None = None) -> DataFrame:
        """Merge ``source`` into table ``name`` by ``keys``.

        Matched target rows take every source value, unmatched source rows are inserted
        and other target rows stay. The first call creates the table. Source keys must
        be non-NULL and unique (checked with one aggregate when ``check_keys``), which is
        what makes a repeated upsert a no-op.

        With ``buckets`` the table is stored partitioned by a hash bucket of the keys and
        only the buckets the source touches are read and replaced; without it the whole
        table is. A table starts with that many buckets and gets more as it grows, so a small batch
        leaves most of a large table alone.
        """
        keys = list(keys)
        if check_keys:
            check_unique_keys(source, keys)
        return self.replace_keys(source, name, keys, source.select(*keys), buckets)

    def replace_keys(self, rows: DataFrame, name: str, keys: Sequence[str],
                     remove: DataFrame, buckets: int | None = None) -> DataFrame:
        """Delete target rows whose ``keys`` appear in ``remove`` (NULL-safe), then add
        ``rows``. With ``buckets`` only the touched hash buckets are rewritten."""
        keys, bucket = list(keys), None
        if buckets:
            rows, bucket = self.in_buckets(rows, name, keys, buckets)
            remove, _ = self.in_buckets(remove, name, keys, buckets)
        if not self.exists(name):
            self.overwrite(rows, name, partition_by=[bucket] if bucket else None)
            return self.fit_buckets(name, keys)
        target, touched = self.read(name), None
        if buckets:
            touched = values_of(remove.select(bucket).unionByName(rows.select(bucket)))  # <= buckets numbers
            target = target.where(F.col(bucket).isin(touched))
        removed = remove.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
        cond = None
        for k in keys:
            c = target[k].eqNullSafe(removed[f"_r_{k}"])
            cond = c if cond is None else cond & c
        self.switch(target.join(removed, cond, "left_anti").unionByName(rows), name, touched)
        return self.fit_buckets(name, keys)

    def in_buckets(self, rows: DataFrame, name: str, keys: Sequence[str], buckets: int) -> tuple[DataFrame, str]:
        """``rows`` with the bucket column of table ``name``, or of a new table with ``buckets``, and that column's name."""
        column = (bucket_column(self.read(name)) if self.exists(name) else None) or f"{BUCKET}{buckets}"
        return rows.withColumn(column, bucket_of(keys, int(column.removeprefix(BUCKET)))), column

    def fit_buckets(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Store the table anew with more buckets once they hold over twice ``BUCKET_ROWS`` rows on average.

        Their number at least doubles each time, so over a table's life this costs no more than writing it a few times."""
        rows = self.read(name)
        column = bucket_column(rows)
        if column and (count := rows.count()) > 2 * BUCKET_ROWS * (buckets := int(column.removeprefix(BUCKET))):  # counted from file footers
            wider = buckets * 2 ** math.ceil(math.log2(count / BUCKET_ROWS / buckets))
            rows = rows.drop(column).withColumn(f"{BUCKET}{wider}", bucket_of(keys, wider))
            (rows.write.mode("overwrite").format("parquet").option("path", f"{self.path(name)}__{uuid.uuid4().hex}")
             .partitionBy(f"{BUCKET}{wider}").saveAsTable(self.qualified(name + WIDER)))
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")  # its files stay
            self.exists(name)
        return self.read_without_buckets(name)

    def switch(self, rows: DataFrame, name: str, buckets: list[int] | None = None) -> DataFrame:
        """Write ``rows`` to a fresh folder and let the table, or just its ``buckets``, read
        that folder from now on; a bucket without rows becomes empty."""
        table, path = self.qualified(name), f"{self.path(name)}__{uuid.uuid4().hex}"
        rows = rows.select(*self.read(name).columns)
        bucket_name = bucket_column(rows)
        if buckets is None:
            rows.write.parquet(path)
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            rows.write.partitionBy(bucket_name).parquet(path)
            filled = values_of(self.spark.read.schema(rows.schema).parquet(path).select(bucket_name)) if buckets else []
            stored = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
            for bucket in buckets:
                partition, place = f"PARTITION ({bucket_name} = {bucket})", f"'{path}/{bucket_name}={bucket}'"
                if bucket not in filled:
                    self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
                elif f"{bucket_name}={bucket}" in stored:
                    self.spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {place}")
                else:
                    self.spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION {place}")
        self.spark.catalog.refreshTable(table)
        return self.read_without_buckets(name)

    def remember(self, rows: DataFrame, step: str) -> DataFrame:
        """Add ``rows`` to what earlier attempts at ``step`` stored, and return all of it.

        A step that replaces rows and then refreshes what was derived from them must still
        know the replaced rows when it is repeated after a stop in between."""
        path = f"{self.root}/_steps/{step}"
        rows.write.mode("append").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read_without_buckets(self, name: str) -> DataFrame:
        df = self.read(name)
        return df.drop(column) if (column := bucket_column(df)) else df

    def create_or_replace_view(self, view: str, table: str) -> DataFrame:
        """Create or replace a persistent catalog view that reads the stored table."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS "
                       f"SELECT * FROM {self.qualified(table)}")
        return self.read(view)


def bucket_column(df: DataFrame) -> str | None:
    return next((c for c in df.columns if c.startswith(BUCKET)), None)


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    """Hash bucket of the key columns, in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def values_of(column: DataFrame) -> list:
    """The distinct values of a one-column DataFrame with few of them, ascending."""
    return sorted(r[0] for r in column.distinct().collect())


def check_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key column is NULL or a key value repeats (one aggregate job)."""
    null_any = F.lit(False)
    for k in keys:
        null_any = null_any | F.col(k).isNull()
    stats = (df.select(F.when(null_any, 1).otherwise(0).alias("_null"), *keys)
             .groupBy(*keys).agg(F.count("*").alias("_n"), F.max("_null").alias("_null"))
             .agg(F.max("_n").alias("max_copies"), F.max("_null").alias("null_keys"))
             .collect()[0])
    if stats["null_keys"]:
        raise ValueError(f"source has NULL values in key columns {list(keys)}")
    if stats["max_copies"] is not None and stats["max_copies"] > 1:
        raise ValueError(f"source has repeated keys {list(keys)}")


def export_csv(df: DataFrame, folder: str, single_file: bool = True) -> str:
    """Overwrite ``folder`` with a comma-separated export that has a header line.

    With ``single_file`` the rows are funnelled into one part file, written by one task
    that streams the rows (pass a stored table so the upstream plan is not recomputed
    in that task). Otherwise every partition writes its own part file in parallel.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("sep", ",")
     .option("quoteAll", False).option("escape", '"').csv(folder))
    return folder


def path_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite a path-addressed Parquet table and scan it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_path_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The path-addressed table at ``path``, or ``None`` when nothing is stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
