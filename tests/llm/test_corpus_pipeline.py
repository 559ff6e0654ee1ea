"""The stages from raw documents to token ids, one after another over made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of river house with light from stone every window", "es": "el la de casa con luz piedra cada ventana donde agua"}


def documents(spark):
    """Made-up prose in two languages, with near and exact copies, a repeated row, nulls and texts without letters."""
    rng, rows = random.Random(3), []
    for n in range(40):
        lang = "en" if n % 2 else "es"
        rows.append((n, " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "n"]) for _ in range(rng.choice([30, 90, 700]))), lang, "web", 1))
    rows += [(100, rows[3][1], "en", "web", 1), (101, rows[5][1] + " end", None, "web", 1), rows[7],
             (102, None, "en", "web", None), (103, "", None, None, 0), (104, "123 !?", "en", "web", 6), (None, "no id but a house with every light", None, "web", 1)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("an extra column")), rows


def words_of(texts):
    return Counter(w for t in texts for w in t.split())


def test_each_stage_works_on_what_the_last_one_kept(spark):
    docs, rows = documents(spark)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "").checkpoint()
        assert kept.columns == docs.columns, name
        texts = [r.text for r in kept.collect()]
        if name == "language":
            assert len(texts) == len(rows) - 3 and kept.where("lang is null").count() == 0
        if name == "near duplicates":
            assert sorted(texts) == sorted([*(r[1] for r in rows[:40]), rows[-1][1]])
    # a single source gives all its words once, in parts
    assert words_of(texts) == words_of([*(r[1] for r in rows[:40]), rows[-1][1]])
    assert all(r.n_chars == len(r.text) for r in kept.collect())


def test_run_encodes_every_text(spark, tmp_path):
    docs, _ = documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {*range(40), None}
    assert all(r.restored and len(r.ids) == r.n_pieces > 0 for r in found)
    assert all(len(r.other_ids) == len(r.other_scores) == 1 and r.other_ids[0] != r.ids and r.other_scores[0] <= r.score for r in found)


def test_empty_table(spark, tmp_path):
    documents(spark)[0].limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
