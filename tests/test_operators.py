"""Operators checked against brute-force versions and exact round trips."""

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tensiolake import jobs
from tensiolake.operators.history import previous_values, recency_rank
from tensiolake.operators.pairs import pair_counts
from tensiolake.plans import gold, patients
from tensiolake.sources.store import TableStore, export_csv
from tensiolake.sources.workbooks import decode_workbook, sheet_headers, sheet_table, workbook_files, workbook_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return jobs.Layers(spark, sf001)


def test_split_windows_equal_plain_windows(spark, layers):
    """Cutting the group without a patient into segments gives the plain window's answer."""
    visits = layers.encounters.select("encounter_id", "patient_code", "visit_date")
    order = F.struct("visit_date", "encounter_id")
    assert visits.where("patient_code is null").select("visit_date").distinct().count() > 1
    by_ids = F.struct(F.col("visit_date"), F.floor(F.col("encounter_id") / 10))
    for split in (F.col("visit_date"), by_ids, gold.visit_range()):
        assert _rows(recency_rank(visits, "patient_code", order)) == _rows(
            recency_rank(visits, "patient_code", order, split=split))
        previous = {"prev": F.col("encounter_id")}
        assert _rows(previous_values(visits, "patient_code", order, previous)) == _rows(
            previous_values(visits, "patient_code", order, previous, split=split))


def test_previous_values_with_null_groups(spark):
    # Made-up visits: a NULL patient group, NULL dates and same-day visits.
    df = spark.createDataFrame(
        [(None, None, 1, 10), (None, "2023-01-01", 2, 20), (None, "2023-01-01", 3, 30),
         ("a", "2023-01-05", 4, 40), ("a", None, 5, 50), ("b", "2023-02-01", 6, 60), (None, None, 0, 5)],
        "p string, d string, id long, v int").withColumn("d", F.to_date("d"))
    key = F.struct("d", "id")
    for split in (None, F.col("d"), F.struct("d", "id")):
        out = previous_values(df, "p", key, {"prev": F.col("v")}, split=split)
        got = {r["id"]: r["prev"] for r in out.collect()}
        assert got == {0: None, 1: 5, 2: 10, 3: 20, 5: None, 4: 50, 6: None}


def test_pair_counts_against_brute_force(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, "c"), (2, "a"), (2, "c"), (3, None), (3, "a"), (4, "B")]
    df = spark.createDataFrame(rows, "g long, code string")
    got = {(r[0], r[1]): r[2] for r in pair_counts(df, "g", "code", "x", "y", "n").collect()}
    groups = {}
    for g, c in rows:
        if c is not None:
            groups.setdefault(g, set()).add(c)
    expected = {}
    for codes in groups.values():
        for a in codes:
            for b in codes:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_upsert_creates_merges_and_repeats(spark):
    store = TableStore(spark)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    second = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    for buckets in (None, 4):
        name = f"t_{buckets}"
        store.upsert(first, name, ["k"], buckets=buckets)
        store.upsert(second, name, ["k"], buckets=buckets)
        once = _rows(store.read_without_buckets(name))
        store.upsert(second, name, ["k"], buckets=buckets)
        assert _rows(store.read_without_buckets(name)) == once == [(1, "a"), (2, "B"), (3, "c")]
    # The bucketed rewrite must keep untouched buckets whatever the session's default is.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        many = spark.range(200).selectExpr("id AS k", "CAST(id AS STRING) AS v")
        store.upsert(many, "t_static", ["k"], buckets=8)
        store.upsert(spark.createDataFrame([(5, "five")], "k long, v string"), "t_static", ["k"],
                     buckets=8)
        after = dict(tuple(r) for r in store.read_without_buckets("t_static").collect())
        assert len(after) == 200 and after[5] == "five" and after[6] == "6"
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    with pytest.raises(ValueError):
        store.upsert(spark.createDataFrame([(None, "x")], "k long, v string"), "t_bad", ["k"])
    with pytest.raises(ValueError):
        store.upsert(spark.createDataFrame([(1, "x"), (1, "y")], "k long, v string"), "t_bad", ["k"])


def test_removed_keys_leave_no_rows(spark):
    store = TableStore(spark)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    for buckets in (None, 64):
        name = f"t_emptied_{buckets}"
        store.upsert(rows, name, ["k"], buckets=buckets)
        left = store.replace_keys(rows.limit(0), name, ["k"], rows.where("k = 1").select("k"), buckets)
        assert _rows(left) == [(2, "b")]
        left = store.replace_keys(rows.limit(0), name, ["k"], rows.select("k"), buckets)
        assert _rows(left) == []
        assert _rows(store.upsert(rows, name, ["k"], buckets=buckets)) == [(1, "a"), (2, "b")]


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("a, b", 'say "hi"', "ÁÉÍ"), ("", None, "x")], "a string, b string, c string")
    out = export_csv(df, os.path.join(folder, "export"))
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.option("header", True).option("escape", '"').csv(out)
    assert back.columns == ["a", "b", "c"]
    got = {r["c"]: (r["a"], r["b"]) for r in back.collect()}
    assert got == {"ÁÉÍ": ("a, b", 'say "hi"'), "x": (None, None)}


def _tiny_workbook() -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Diagnóstico" sheetId="1" r:id="rId1"/>'
                   '<sheet name="Vacía" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>CODE</t></si>'
                   '<si><r><t>NA</t></r><r><t>ME</t></r></si><si><t>HIPERTENSIÓN</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2"><v>12</v></c><c r="B2" t="s"><v>2</v></c></row>'
                   '<row r="3"><c r="A3"><v>12.0</v></c></row>'
                   '<row r="4"><c r="A4" t="inlineStr"><is><t>007</t></is></c>'
                   '<c r="B4"><v>2.5</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
    return buf.getvalue()


def test_workbook_decoding():
    decoded = decode_workbook(_tiny_workbook())
    assert decoded == [("Diagnóstico", 1, ["CODE", "NAME"]), ("Diagnóstico", 2, ["12", "HIPERTENSIÓN"]),
                       ("Diagnóstico", 3, ["12"]), ("Diagnóstico", 4, ["007", "2.5"])]


def test_workbook_job(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "catalog.xlsx"), "wb") as f:
        f.write(_tiny_workbook())
    rows = workbook_rows(workbook_files(spark, folder))
    headers = sheet_headers(rows)
    assert headers == {"Diagnóstico": ["CODE", "NAME"]}
    table = sheet_table(rows, "Diagnóstico", headers["Diagnóstico"])
    got = sorted((tuple(r) for r in table.collect()), key=repr)
    assert got == sorted([("007", "2.5"), ("12", None), ("12", "HIPERTENSIÓN")], key=repr)
    with open(os.path.join(folder, "cut.xlsx"), "wb") as f:
        f.write(_tiny_workbook()[:300])
    store = TableStore(spark)
    report = jobs.bronze_catalog_ingest(workbook_files(spark, folder), store)
    assert [tuple(r) for r in report.collect()] == [("dim_diagnostico", 3, 2)]
    assert [r.path.rsplit("/")[-1] for r in store.read("damaged_files").collect()] == ["cut.xlsx"]


def test_sql_over_views_and_header_styles(spark, layers):
    from tensiolake.plans.bronze import publish_sheets
    from tensiolake.sources.views import sql_over_views
    counted = sql_over_views(spark, {"visits": layers.encounters},
                             "SELECT count(*) AS n FROM visits WHERE systolic > 0").first()["n"]
    assert counted == layers.encounters.where("systolic > 0").count()
    sheet = spark.createDataFrame([("I10", "HTA")], "`CÓDIGO Dx` string, `Nombre` string")
    store = TableStore(spark)
    publish_sheets(store, {"Diagnóstico": sheet}, header_style="folded_lower")
    assert store.read("dim_diagnostico").columns == ["codigo_dx", "nombre"]
    publish_sheets(store, {"Diagnóstico": sheet})
    assert store.read("dim_diagnostico").columns == ["CDIGO_DX", "NOMBRE"]


def test_row_count_and_preview(spark, layers):
    from tensiolake.plans.reports import preview, row_count
    features = layers.features
    assert row_count(features).first()["rows"] == features.count()
    first = preview(features, ["encounter_id"]).collect()
    smallest = sorted(r[0] for r in features.select("encounter_id").collect())[:5]
    assert [r["encounter_id"] for r in first] == smallest
    assert [tuple(r) for r in preview(features, ["encounter_id"]).collect()] == [tuple(r) for r in first]


def test_csv_scan_reads_text(spark):
    from tensiolake.sources.tables import csv_scan
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up extract rows for the test, with padding, decimals and empty values.
    with open(os.path.join(folder, "extract.csv"), "w", encoding="utf-8") as f:
        f.write("a,b,c,d,e\n1,A, 64 ,2.5,\n2,,64.0,7,x\n")
    df = csv_scan(spark, folder)
    assert df.columns == ["a", "b", "c", "d", "e"]
    assert all(t == "string" for _, t in df.dtypes)
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted([("1", "A", " 64 ", "2.5", None), ("2", None, "64.0", "7", "x")], key=repr)


def test_money_keeps_small_and_huge_amounts(spark):
    from tensiolake.functions.parsing import int_from_text, money_sum
    amounts = spark.createDataFrame([(1, 0.00004), (1, 0.00004), (2, 1e15), (2, 0.25), (3, 1e30), (4, None), (5, 1e-12)],
                                    "k int, v double")
    total = {r.k: r.v for r in amounts.groupBy("k").agg(money_sum("v").alias("v")).collect()}
    assert total == {1: 0.00008, 2: 1e15 + 0.25, 3: 1e30, 4: None, 5: 1e-12}
    texts = spark.createDataFrame([("64\n",), (" 64 ",)], "t string")
    assert [r[0] for r in texts.select(int_from_text("t")).collect()] == [None, 64]


def test_sheets_with_one_table_name_are_refused(spark):
    from tensiolake.plans.bronze import publish_sheets
    sheet = spark.createDataFrame([("1", "a")], "Code string, Name string")
    with pytest.raises(ValueError):
        publish_sheets(TableStore(spark), {"Insumos": sheet, "INSUMOS ": sheet})


def test_store_takes_a_root_without_database(spark):
    from tensiolake.session import work_root
    store = TableStore(spark, root=work_root(spark))
    assert store.overwrite(spark.range(3), "three_rows").count() == 3


def test_report_reads_only_its_columns(spark, layers, sf001):
    from tensiolake import jobs
    plan = jobs.pressure_by_age_band(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "staff_type" not in plan and "systolic" in plan
