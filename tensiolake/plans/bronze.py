"""Bronze layer: raw extracts stored as text-only tables with cleaned column names, and
catalog workbooks published as one dimension table per sheet.

Every load overwrites its table (rows and schema), so a rerun replaces, never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensiolake.functions.names import (
    checked_names, clean_catalog_header, clean_fact_header, clean_sheet_name,
    fold_upper_accents_lower,
)
from tensiolake.schemas import BRONZE_TABLES, RAW_SCHEMAS, SOURCE_FILES, SOURCE_NAMES
from tensiolake.sources.store import TableStore
from tensiolake.sources.tables import csv_scan
from tensiolake.sources.workbooks import sheet_headers, sheet_table, workbook_rows

# Workbook sheet that holds each catalog, as the catalog workbook names them.
CATALOG_SHEETS = {
    "diagnosis_catalog": "Diagnóstico",
    "drug_catalog": "Medicamentos",
    "procedure_catalog": "Procedimientos",
    "supply_catalog": "Insumos",
}
DIM_PREFIX = "dim_"


def as_text(df: DataFrame, cleaner=clean_fact_header) -> DataFrame:
    """Every column as text (integers in plain decimal, NULL kept) under cleaned names;
    an empty or colliding cleaned name raises."""
    names = checked_names(df.columns, cleaner)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(df.columns, names)])


def from_bronze(bronze: DataFrame, raw_name: str) -> DataFrame:
    """A Bronze table back in the raw layout (raw column names and key type), so the
    Silver jobs read Bronze and raw extracts alike."""
    schema = RAW_SCHEMAS[raw_name]
    by_upper = {c.upper(): c for c in bronze.columns}
    return bronze.select(*[F.col(f"`{by_upper[clean_fact_header(f.name)]}`").cast(f.dataType)
                           .alias(f.name) for f in schema.fields])


def ingest_facts(store: TableStore, facts: dict[str, DataFrame]) -> DataFrame:
    """Overwrite one Bronze table per raw fact extract and report its rows and columns."""
    report = []
    for raw_name, df in facts.items():
        table = BRONZE_TABLES[raw_name]
        stored = store.overwrite(as_text(df), table)
        report.append((table, stored.count(), len(stored.columns)))
    return store.spark.createDataFrame(report, "bronze_table string, rows bigint, columns int")


def ingest_csv(store: TableStore, folder: str) -> DataFrame:
    """Overwrite one Bronze table per CSV extract of ``folder``, under the source's cleaned column names.

    All extracts are checked first, so a refused load changes no table: an expected column must be there, and
    an extract must have the columns of its last load, in any order.
    """
    extracts = {}
    for raw_name, file in SOURCE_FILES.items():
        extract, table = as_text(csv_scan(store.spark, f"{folder.rstrip('/')}/{file}")), BRONZE_TABLES[raw_name]
        columns = set(extract.columns)
        missing = {SOURCE_NAMES[f.name] for f in RAW_SCHEMAS[raw_name].fields} - columns
        if missing:
            raise ValueError(f"{file} lacks the columns {sorted(missing)}")
        if store.exists(table) and (changed := columns ^ set(store.read(table).columns)):
            raise ValueError(f"the columns of {file} differ from its last load in {sorted(changed)}")
        extracts[table] = extract
    report = [(table, (stored := store.overwrite(extract, table)).count(), len(stored.columns)) for table, extract in extracts.items()]
    return store.spark.createDataFrame(report, "bronze_table string, rows bigint, columns int")


def from_source_names(bronze: DataFrame, raw_name: str) -> DataFrame:
    """A Bronze table with the source's column names in the raw layout, which the Silver jobs read."""
    return bronze.select(*[F.col(SOURCE_NAMES[f.name]).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[raw_name].fields])


# Column-name styles for published sheets: upper-case cleaned names, or the older
# lower-case style.
HEADER_STYLES = {"cleaned": clean_catalog_header, "folded_lower": fold_upper_accents_lower}


def publish_sheets(store: TableStore, sheets: dict[str, DataFrame],
                   header_style: str = "cleaned") -> DataFrame:
    """Overwrite one ``dim_<sheet>`` table per sheet (text only, cleaned column names)."""
    cleaner = HEADER_STYLES[header_style]
    report = []
    # two sheets that clean to one table name would replace each other
    tables = checked_names(list(sheets), clean_sheet_name)
    for (_, df), table in zip(sheets.items(), (DIM_PREFIX + t for t in tables)):
        stored = store.overwrite(as_text(df, cleaner), table)
        report.append((table, stored.count(), len(stored.columns)))
    return store.spark.createDataFrame(report, "dim_table string, rows bigint, columns int")


def ingest_workbooks(store: TableStore, workbooks: DataFrame) -> DataFrame:
    """Read every sheet of every workbook (path and content) and publish one
    dimension table per sheet name; report each table's rows and columns.

    Damaged workbooks are listed in the table ``damaged_files`` and add nothing else."""
    rows = store.stage(workbook_rows(workbooks))
    store.overwrite(rows.where("sheet is null").select("path", F.get("cells", F.lit(0)).alias("damage")), "damaged_files")
    headers = sheet_headers(rows)
    sheets = {}
    for sheet, header in headers.items():
        names = checked_names(header, clean_catalog_header)
        sheets[sheet] = sheet_table(rows, sheet, header, names)
    return publish_sheets(store, sheets)


def copy_parquet(spark: SparkSession, store: TableStore, path: str, table: str) -> DataFrame:
    """Copy a Parquet dataset of unknown schema into a Bronze table unchanged."""
    return store.overwrite(spark.read.parquet(path), table)
