"""The source's CSV extracts: values arrive unchanged, and changed columns are refused."""

import os

import pytest
from pyspark.sql import functions as F

from tensiolake import jobs
from tensiolake.plans import bronze
from tensiolake.schemas import BRONZE_TABLES, GOLD_HISTORY_TABLE, RAW_SCHEMAS, SOURCE_FILES, SOURCE_NAMES
from tensiolake.sources.store import TableStore
from tensiolake.sources.tables import csv_scan

#: Made-up values that a careless reader would change, split or drop.
HARD = ['a,b', '"', 'say ""hi""', '\\', 'ends in \\', '\\"', ' outer ', 'line\nbreak', 'return\rhere', 'both\r\n', 'Ñandú é', '007', '#note', "it's", '\t', 'NaN', 'null']


def quoted(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def write(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(",".join(line) + "\n" for line in [header, *([quoted(v) for v in row] for row in rows)]))


def write_all(folder, change=None, rows=1):
    """One file per extract with ``rows`` made-up rows; ``change`` alters the header of the procedures."""
    os.makedirs(folder)
    for table, file in SOURCE_FILES.items():
        header = [SOURCE_NAMES[f.name] for f in RAW_SCHEMAS[table].fields]
        if change and table == "procedures":
            header = change(header)
        write(f"{folder}/{file}", header, [[str(n + 1) if c == "ID_REGISTRO_REL" else None for c in header] for n in range(rows)])
    return str(folder)


def test_values_arrive_unchanged(spark, tmp_path):
    folder = tmp_path / "Año 1.csv"
    folder.mkdir()
    write(folder / "one.csv", ["id", "value"], [(str(n), v) for n, v in enumerate(HARD)])
    write(folder / "two.csv", ["value", "id"], [(v, str(n + 100)) for n, v in enumerate([*HARD, None, ""])])
    found = {r.id: r.value for r in csv_scan(spark, str(folder)).collect()}
    assert found == {str(n): v for n, v in enumerate(HARD)} | {str(n + 100): v for n, v in enumerate([*HARD, None, None])}


def test_rows_with_lost_fields_stop_the_read(spark, tmp_path):
    (tmp_path / "cut.csv").write_text("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        csv_scan(spark, str(tmp_path / "cut.csv")).collect()


def test_changed_columns_are_refused_before_any_write(spark, tmp_path):
    store = TableStore(spark)
    with pytest.raises(ValueError, match=r"HTA_Procedimientos.csv lacks the columns \['COD_PROCEDIMIIENTO'\]"):
        bronze.ingest_csv(store, write_all(tmp_path / "misses", lambda h: [c for c in h if c != "COD_PROCEDIMIIENTO"]))
    assert not store.exists(BRONZE_TABLES["encounters"])
    bronze.ingest_csv(store, write_all(tmp_path / "first"))
    bronze.ingest_csv(store, write_all(tmp_path / "again", lambda h: [f" {c.lower()} " for c in h[::-1]], rows=2))  # the order doesn't matter
    with pytest.raises(ValueError, match=r"differ from its last load in \['NUEVA'\]"):
        bronze.ingest_csv(store, write_all(tmp_path / "more", lambda h: [*h, "NUEVA"], rows=3))
    assert {store.read(t).count() for t in BRONZE_TABLES.values()} == {2}
    assert {kind for t in BRONZE_TABLES.values() for _, kind in store.read(t).dtypes} == {"string"}


def test_dataset_from_extracts(spark, tmp_path):
    """One made-up visit with an odd service name, and its lines."""
    folder = write_all(tmp_path / "extracts")
    row = {"ID_REGISTRO_REL": "7", "CODIGO_ANONIMIZADO": "00AF", "SEXO": "FEMENINO", "EDAD": "64", "SERVICIO_PRESTACIONAL": 'CONSULTA, "EXTERNA"\nA',
           "PRES_ART_SISTOLICA": "150", "FECHA_ATENCION": "20230105", "DEPARTAMENTO": "LIMA", "DISTRITO": "SAN JUAN DE MIRAFLORES", "FECHA_CORTE": "20230131"}
    write(f"{folder}/HTA_FUAS.csv", [SOURCE_NAMES[f.name] for f in RAW_SCHEMAS["encounters"].fields],
          [[row.get(SOURCE_NAMES[f.name]) for f in RAW_SCHEMAS["encounters"].fields]])
    write(f"{folder}/HTA_Medicamentos.csv", ["COD_MEDICAMENTO", "VALOR_NETO", "CANTIDAD_ENTREGADA", "ID_REGISTRO_REL", "FECHA_CORTE", "ULTIMO_MES_CONSUMOS"],
          [["00123", "1.50", "30", "7", "20230131", "202301"]])
    store = TableStore(spark)
    diagnoses = spark.createDataFrame([], RAW_SCHEMAS["diagnosis_catalog"])
    drugs = spark.createDataFrame([("00123", "LOSARTAN", None, None)], RAW_SCHEMAS["drug_catalog"])
    found = jobs.gold_history_from_csv(spark, folder, diagnoses, drugs, store).collect()
    assert [(r.patient_code, r.sex, r.age, r.service, r.systolic, r.medication_names, r.medication_cost) for r in found] == [
        ("00AF", "F", 64, 'CONSULTA, "EXTERNA"\nA', 150, "LOSARTAN", 1.5)]
    exported = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(store.path("exports/history_csv"))
    assert exported.select("service", F.col("age").cast("int")).collect() == [(found[0].service, 64)]
    assert all(file.endswith(".zstd.parquet") for file in store.read(GOLD_HISTORY_TABLE).inputFiles())  # what the exporting task reads is packed tightly
