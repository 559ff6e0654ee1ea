import os

from pyspark.sql import functions as F

from tensiolake.llm import languages

SCHEMA = "doc_id long, text string, lang string"
EN = "the house and the garden that they had seen with their own eyes were there "
DE = "das haus und der garten, die sie mit eigenen augen gesehen hatten, waren dort "


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = languages.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert right[1] > 250 and right[0] > 0.98


def test_mixed_text_holds_both_languages(spark):
    rows = [(i, (EN, DE)[i % 2] * 3, ("en", "de")[i % 2]) for i in range(20)]
    model = languages.learn_languages(spark.createDataFrame(rows, SCHEMA))
    one, both, none = languages.mixtures(model, [EN * 5, EN * 4 + DE * 9, "123 ... !"])
    assert one[0] == "en" and one[2] == ["en"]
    assert both[0] == "de" and both[2] == ["de", "en"] and 0.55 < both[1] < 0.85
    assert none == ("und", 0.0, [])


def test_odd_rows(spark):
    rows = [(i, (EN, DE)[i % 2] * 3, ("en", "de")[i % 2]) for i in range(20)]
    rows += [(100, None, "en"), (101, "", "en"), (102, "12 34", "en"), (103, DE * 9000, None), (None, EN, "en"), (5, DE, "de"), (5, DE, "de"),
             (104, "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("a")).withColumn("row", F.lit(1))
    found = languages.identify_languages(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "de", "en"]
    assert not by_id[None].held_out and all(0 <= r.score <= 1 for r in found)
    kept = languages.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert kept.where("doc_id = 103").first().lang == "de"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, EN, None)], SCHEMA)
    assert languages.identify_languages(docs).first().lang_pred == "und"
    assert languages.identify_languages(docs.limit(0)).count() == 0
    docs = spark.createDataFrame([(1, EN, None), (2, "12 !", None), (3, None, None), (4, "é", None)], SCHEMA)
    assert [tuple(r) for r in languages.keep_identified(docs).collect()] == [(1, EN, None), (4, "é", None)]


def test_each_text_is_read_once(spark):
    docs = spark.createDataFrame([(1, EN, None), (2, "12 !", None)], SCHEMA)
    plan = languages.keep_identified(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
