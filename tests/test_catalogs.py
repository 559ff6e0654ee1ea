"""Catalog workbooks merged into current dimension tables."""

import io
import zipfile

from tensiolake.plans import catalogs
from tensiolake.sources.store import TableStore

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SCHEMA = "workbook_id long, file_name string, release_date string, content binary"


def book(**sheets) -> bytes:
    """A made-up workbook; numbers are number cells, None leaves a cell out, and '_' in a sheet's name is a space."""
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as out:
        names = [n.replace("_", " ") for n in sheets]
        out.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(names)) + "</sheets></workbook>")
        out.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(names))) + "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            cell = lambda r, c, v: "" if v is None else (f'<c r="{"ABCD"[c]}{r}"><v>{v}</v></c>' if isinstance(v, float) else
                                                         f'<c r="{"ABCD"[c]}{r}" t="inlineStr"><is><t>{v}</t></is></c>')
            out.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>" + "".join(
                f'<row r="{r}">' + "".join(cell(r, c, v) for c, v in enumerate(row)) + "</row>" for r, row in enumerate(rows, 1)) + "</sheetData></worksheet>")
    return file.getvalue()


FIRST = book(Insumos=[["code", "name", "unit"], ["a", "old", "box"], ["b", "kept ", "bag"], ["a", "newer in the sheet", "box"], [None, "no code", "x"], [1234.0, 7.5, None]],
             Procedimientos=[["proc code", "name"]])
SECOND = book(INSUMOS_=[[" Code", " Name"], ["a", None]], Diagnóstico=[["code", "name", "name", None], ["", "blank code", "", "x"], ["I10", "HTA", "again", "x"]])
WANT = [("dim_diagnostico", "I10", "NAME", "HTA"), ("dim_insumos", "1234", "NAME", "7.5"), ("dim_insumos", "1234", "UNIT", None),
        ("dim_insumos", "a", "NAME", None), ("dim_insumos", "b", "NAME", "kept "), ("dim_insumos", "b", "UNIT", "bag")]


def result(df):
    return sorted((tuple(r) for r in df.select("dim_table", "code", "column_name", "value").collect()), key=str)


def test_last_row_wins_as_a_whole(spark):
    store = TableStore(spark)
    books = spark.createDataFrame([(2, "two", "20230101", FIRST), (3, "cut", "20230102", FIRST[:900]), (1, "one", "20230201", SECOND), (1, "one", "20230201", SECOND),
                                   (4, "none", "20230301", b"")], SCHEMA)
    assert result(catalogs.merge_workbooks(store, books)) == sorted(WANT, key=str)
    assert sorted(r.workbook_id for r in store.read("damaged_workbooks").collect()) == [3, 4]
    assert sorted(map(tuple, store.read("dim_insumos").collect())) == [("1234", "7.5", None), ("a", None, None), ("b", "kept ", "bag")]
    assert store.read("dim_procedimientos").columns == ["CODE", "NAME"] and store.read("dim_procedimientos").count() == 0


def test_workbooks_one_at_a_time_and_again(spark):
    store = TableStore(spark)
    one, two = (spark.createDataFrame([row], SCHEMA) for row in [(1, "one", "20230201", SECOND), (2, "two", "20230101", FIRST)])
    for books in (one, two, one):  # the earlier release comes late, and one comes again
        found = result(catalogs.merge_workbooks(store, books))
    assert found == sorted(WANT, key=str)
    assert catalogs.merge_workbooks(TableStore(spark), one.limit(0)).count() == 0
