"""Catalog workbooks (``.xlsx``) read as a Spark job.

Spark has no spreadsheet source, so workbooks come as rows with their content (see ``workbook_files``)
and are decoded on the executors by a ``mapInPandas`` step: one workbook per input row, many
workbooks in parallel. An ``.xlsx`` file is a zip of XML parts; the decoder reads the
sheet list, the shared-string table and each sheet's cells (shared, inline and plain
values). Formulas and styles are not evaluated: a cell's stored value is used.

The result is one row per sheet row: the workbook path, sheet name, row number, whether
it is the header row, and the cell texts in column order. Blank or skipped cells are
NULL and whole numbers are written without a trailing ``.0``.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoder runs on executors: ship this module's code with the task so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

WORKBOOK_ROW_SCHEMA = ("path string, sheet string, row_no long, is_header boolean, "
                       "cells array<string>")

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(node) -> str:
    # Rich text runs keep their pieces in several <t> elements.
    return "".join(t.text or "" for t in node.iter(f"{NS_MAIN}t"))


def _number_text(raw: str) -> str:
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return raw


def decode_workbook(content: bytes) -> list[tuple[str, int, list[str | None]]]:
    """Decode one ``.xlsx`` file into ``(sheet, row_no, cells)`` tuples, in sheet order."""
    book = zipfile.ZipFile(io.BytesIO(content))
    names = set(book.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.iter(f"{NS_MAIN}si")]
    rels_root = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): rel.get("Target") for rel in rels_root.iter(f"{NS_PKG_REL}Relationship")}
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    out = []
    for sheet in workbook.iter(f"{NS_MAIN}sheet"):
        target = targets[sheet.get(f"{NS_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        root = ElementTree.fromstring(book.read(part))
        for row in root.iter(f"{NS_MAIN}row"):
            cells: dict[int, str | None] = {}
            next_col = 0
            for cell in row.iter(f"{NS_MAIN}c"):
                ref = cell.get("r")
                match = _CELL_REF.match(ref) if ref else None
                col = _column_index(match.group(1)) if match else next_col
                next_col = col + 1
                kind = cell.get("t")
                v = cell.find(f"{NS_MAIN}v")
                if kind == "inlineStr":
                    node = cell.find(f"{NS_MAIN}is")
                    value = _text_of(node) if node is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind in ("str", "e"):
                    value = v.text
                elif kind == "b":
                    value = "TRUE" if v.text == "1" else "FALSE"
                else:
                    value = _number_text(v.text)
                cells[col] = value if value != "" else None
            if not cells:
                continue
            width = max(cells) + 1
            row_no = int(row.get("r")) if row.get("r") else len(out) + 1
            out.append((sheet.get("name"), row_no, [cells.get(i) for i in range(width)]))
    return out


def _decode_batches(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                decoded = decode_workbook(bytes(content))
            except Exception as error:  # whatever a damaged file raises
                rows.append((path, None, 0, False, [f"{type(error).__name__}: {error}"]))
                continue
            first_row: dict[str, int] = {}
            for sheet, row_no, _ in decoded:
                first_row[sheet] = min(first_row.get(sheet, row_no), row_no)
            for sheet, row_no, cells in decoded:
                rows.append((path, sheet, row_no, row_no == first_row[sheet], cells))
        yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "is_header", "cells"])


def workbook_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """path and content of every ``.xlsx`` file matching ``path_glob``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .load(path_glob).select("path", "content"))


def workbook_rows(files: DataFrame) -> DataFrame:
    """Rows of every sheet of every workbook of ``files`` (path and content).

    A damaged workbook gives one row without a sheet, whose only cell says what is wrong.
    Each workbook is decoded inside one task, so a workbook's size bounds a task's
    memory; many workbooks spread over the cluster.
    """
    return files.select("path", "content").mapInPandas(_decode_batches, WORKBOOK_ROW_SCHEMA)


def sheet_headers(rows: DataFrame) -> dict[str, list[str]]:
    """Header cells per sheet name (one small row per sheet reaches the driver)."""
    headers = rows.where(F.col("is_header")).select("sheet", "cells").collect()
    result: dict[str, list[str]] = {}
    for r in headers:
        if r["sheet"] in result and result[r["sheet"]] != list(r["cells"]):
            raise ValueError(f"sheet {r['sheet']!r} has different headers in different workbooks")
        result[r["sheet"]] = [c if c is not None else "" for c in r["cells"]]
    return result


def sheet_table(rows: DataFrame, sheet: str, headers: list[str],
                names: list[str] | None = None) -> DataFrame:
    """The data rows of one sheet as a text table with the given column names."""
    names = names or headers
    data = rows.where((F.col("sheet") == sheet) & ~F.col("is_header"))
    return data.select(*[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)])
