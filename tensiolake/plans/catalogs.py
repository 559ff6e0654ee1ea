"""Current catalogs from all workbooks released so far.

Workbooks bring whole catalogs or only new and changed codes. Each is decoded in one task, many
at a time. A code's newest row replaces its earlier ones as a whole; that is an aggregate, partly done
before the shuffle. What won is kept with its place, so a later run only needs the new workbooks, and a workbook that
is loaded again changes nothing.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.functions import names
from tensiolake.functions.names import clean_catalog_header, clean_sheet_name
from tensiolake.plans.bronze import DIM_PREFIX
from tensiolake.sources.store import TableStore
from tensiolake.sources.workbooks import decode_workbook

# Decoding runs on executors, which need not have the package.
for module in (names, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

ROWS_TABLE = "catalog_rows"
DAMAGED_TABLE = "damaged_workbooks"
PLACE = ["release_date", "workbook_id", "sheet_no", "row_no"]
DECODED = ("workbook_id long, file_name string, release_date string, damage string, dim_table string, sheet_no int, row_no int, "
           "code string, fields array<struct<column_name: string, value: string>>")


def _sheet_rows(content: bytes):
    """(table, sheet, row, code, fields) of every row of a workbook; fields name all columns but the code, in order.

    A sheet's header comes as row 0 with a NULL code. Columns without a name, or with one that an earlier column has, are left out.
    """
    sheets, counts, out = {}, {}, []
    for sheet, _, cells in decode_workbook(content):
        if sheet not in sheets:
            columns = [clean_catalog_header(c or "") for c in cells]
            sheets[sheet] = (len(sheets), [(i, c) for i, c in enumerate(columns) if i and c and c not in columns[:i]])
            cells, counts[sheet] = [], 0
        else:
            counts[sheet] += 1
        number, columns = sheets[sheet]
        fields = [{"column_name": c, "value": cells[i] if i < len(cells) else None} for i, c in columns]
        out.append((DIM_PREFIX + clean_sheet_name(sheet), number, counts[sheet], cells[0] if cells else None, fields))
    return out


def _decode(batches):
    columns = ["workbook_id", "file_name", "release_date", "damage", "dim_table", "sheet_no", "row_no", "code", "fields"]
    for batch in batches:
        for book in batch.itertuples(index=False):
            key = (book.workbook_id, book.file_name, book.release_date)
            try:
                rows = [(*key, None, *row) for row in _sheet_rows(bytes(book.content))]
            except Exception as error:  # whatever a damaged file raises: it is listed, and the others go on
                rows = [(*key, f"{type(error).__name__}: {error}", None, 0, 0, None, None)]
            yield pd.DataFrame(rows, columns=columns)


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """All sheet rows of ``workbooks`` (workbook_id, file_name, release_date, content), and one row per damaged workbook."""
    # spread by number, as a small file may take long to decode
    books = workbooks.select("workbook_id", "file_name", "release_date", "content").repartition("workbook_id")
    return books.mapInPandas(_decode, DECODED)


def newest_rows(rows: DataFrame) -> DataFrame:
    """The last row of each table and code, in the order of release date, workbook, sheet and row."""
    place = F.struct(*PLACE)
    return (rows.where(F.col("code").isNotNull()).groupBy("dim_table", "code")
            .agg(F.max_by("fields", place).alias("fields"), F.max(place).alias("place")).select("dim_table", "code", "fields", "place.*"))


def merge_workbooks(store: TableStore, workbooks: DataFrame) -> DataFrame:
    """Merge the rows of all sheets of ``workbooks`` into one dimension table per sheet name.

    Stores those tables (column CODE and one text column for each further column), the list of damaged workbooks and
    the current rows with their places. Returns one row per dim_table, code and further column of the code's
    current row: column_name and value.
    """
    decoded = store.stage(decode_workbooks(workbooks))
    damaged = decoded.where("damage is not null").select("workbook_id", "file_name", "release_date", "damage").distinct()
    rows = newest_rows(decoded)
    if store.exists(ROWS_TABLE):
        damaged = store.read(DAMAGED_TABLE).unionByName(damaged).distinct()
        store.switch(damaged, DAMAGED_TABLE)
        current = store.switch(newest_rows(store.read(ROWS_TABLE).unionByName(rows)), ROWS_TABLE)
    else:
        store.overwrite(damaged, DAMAGED_TABLE)
        current = store.overwrite(rows, ROWS_TABLE)

    fields = current.select("dim_table", "code", F.posexplode("fields").alias("place", "field")).select("dim_table", "code", "place", "field.*")
    headers = decoded.where("dim_table is not null and code is null").select("dim_table", F.posexplode_outer("fields").alias("place", "field"))
    layout = (fields.select("dim_table", "column_name", "place").unionByName(headers.select("dim_table", "field.column_name", "place"))
              .groupBy("dim_table", "column_name").agg(F.min("place").alias("place")).orderBy("dim_table", "place", "column_name").collect())  # names only
    tables: dict[str, list[str]] = {}
    for row in layout:
        tables.setdefault(row.dim_table, []).extend([row.column_name] if row.column_name else [])
    for table, columns in tables.items():
        value = lambda c: F.get(F.filter("fields", lambda f: f["column_name"] == c), F.lit(0))["value"].alias(c)
        store.overwrite(current.where(F.col("dim_table") == table).select(F.col("code").alias("CODE"), *[value(c) for c in columns if c != "CODE"]), table)
    return fields.drop("place")
