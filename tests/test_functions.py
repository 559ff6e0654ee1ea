"""Parsing, recoding and name-cleaning rules on small hand-made values, odd ones included."""

import datetime

import pytest
from pyspark.sql import functions as F

from tensiolake.functions.names import (
    checked_names, clean_catalog_header, clean_fact_header, clean_sheet_name,
    fold_upper_accents_lower,
)
from tensiolake.functions.parsing import date_from_yyyymmdd, decimal_from_text, int_from_text
from tensiolake.functions.recode import age_band, contains_recode, diagnosis_type_code, equals_flag


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_rule(spark):
    values = ["64", " 64 ", "64.0", "", "II", None, "+7", "-3", "12.7", "99999999999", "0"]
    assert _apply(spark, values, int_from_text) == [64, 64, None, None, None, None, 7, -3, None,
                                                    None, 0]


def test_decimal_rule(spark):
    values = ["182.84", " -5.00 ", "0.00", "", "1e3", None, "12", ".5"]
    assert _apply(spark, values, decimal_from_text) == [182.84, -5.0, 0.0, None, None, None,
                                                        12.0, None]


def test_compact_date_rule(spark):
    values = ["20230131", "20230230", "2023011", "2023-01-31", " 20230131", None]
    assert _apply(spark, values, date_from_yyyymmdd) == [datetime.date(2023, 1, 31), None, None,
                                                         None, None, None]


def test_sex_and_flags(spark):
    sex = _apply(spark, ["FEMENINO", "femenino", " FEMENINO", "MASCULINO", None],
                 lambda c: contains_recode(c, "FEMENINO", "F", "M"))
    assert sex == ["F", "M", "F", "M", "M"]
    assert _apply(spark, ["SI", "si", "NO", None], lambda c: equals_flag(c, "SI")) == [1, 0, 0, 0]


def test_diagnosis_type(spark):
    values = ["DEFINITIVO", "PRESUNTIVO", "REPETIDO", None, "definitivo", "DX DEFINITIVO"]
    assert _apply(spark, values, diagnosis_type_code) == ["D", "P", "R", "R", "R", "D"]


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [None, 29, 30, 50, 51, 70, 71]], "a int")
    assert [r[0] for r in df.select(age_band("a")).collect()] == [
        "unknown", "< 30", "30-50", "30-50", "51-70", "51-70", "> 70"]
    assert [r[0] for r in df.select(age_band("a", null_label=None)).collect()][0] == "> 70"


def test_header_styles():
    assert clean_fact_header(" Código  Día ") == "CDIGO_DA"
    assert clean_catalog_header(" Código  Día ") == "CDIGO__DA"
    assert fold_upper_accents_lower("CÓDIGO") == "codigo"
    assert clean_sheet_name("Diagnóstico") == "diagnostico"
    assert clean_sheet_name(" Catálogo Niño ") == "catalogo_nino"


def test_header_collisions_and_empty_names_raise():
    with pytest.raises(ValueError):
        checked_names(["a b", "A_B"], clean_fact_header)
    with pytest.raises(ValueError):
        checked_names(["ñ"], clean_fact_header)
