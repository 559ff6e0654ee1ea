import os
import re

from pyspark.sql import functions as F

from tensiolake.llm import licenses
from tensiolake.llm.license_rules import rules


def plain(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_base_places_equal_plain_search(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = licenses.scan_licenses(docs).collect()
    assert len(found) == len(texts) and any(r.n_base for r in found)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))


def test_rules_and_overlaps(spark):
    texts = ["Licensed under the GNU Lesser General Public License, version 2.1.", "CC BY-NC-SA 4.0", "SPDX-License-Identifier: MPL-2.0",
             "the MIT License and\nthe Mozilla Public Licence", "No licence at all", None, "", "Cc_bY " * 4 + "é MIT\tLICENSE", "mit license " * 3000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "MIT License")], "doc_id long, text string")
    docs = docs.withColumn("words", F.lit(1)).withColumn("mit", F.lit(1))
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[i].labels for i in range(8)] == ["lgpl", "cc-by,cc-by-nc-sa", "mpl", "mit,mpl", "", "", "", "cc-by,mit"]
    assert [found[i].score for i in (0, 2, 4, 5)] == [1.0, 1.0, 0.0, 0.0]
    assert (found[0].finds[0].start, found[0].finds[0].end) == (0, 10)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text)
    assert found[None].labels == "mit" and licenses.scan_licenses(docs.limit(0)).count() == 0


def shortest(pattern):
    """A shortest text that a rule's pattern matches."""
    text = re.sub(r"(?:\[[^]]*\]|\.|[^()|])(?:[?*]|\{[^}]*\})", "", pattern)
    text = re.sub(r"\[(.)[^]]*\]\+?", r"\1", text)
    while "(" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] else min(m[1].split("|"), key=len), text)
    assert re.fullmatch(pattern, text)
    return text


def test_every_rule_finds_its_shortest_match(spark):
    rule_list = rules()
    texts = [shortest(r.pattern) for r in rule_list]
    assert all(r.keyword.strip() and r.keyword in t for r, t in zip(rule_list, texts, strict=True))
    docs = spark.createDataFrame([*enumerate(texts), (-1, "released under the GPLv3 license"), (-2, "Mulan PSL v2")], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[-1].labels, found[-2].labels) == ("gpl", "mulan")
    for i, (rule, text) in enumerate(zip(rule_list, texts, strict=True)):
        # a surer rule may match the same words and stand for this one
        assert any((f.start, f.end) == (0, text.count(" ")) and (f.label == rule.label or f.priority > rule.priority) for f in found[i].finds), text


def test_every_rule_can_pass_the_quick_pattern():
    assert len(rules()) > 200
    for r in rules():
        assert re.search(licenses.POSSIBLE, shortest(r.pattern))


def test_short_names_and_ordinary_wording(spark):
    texts = {"Licensed under MIT": "mit", "License: MIT": "mit", "released under the GPLv3": "gpl", "License: Apache-2.0": "apache", "LGPLv2.1 license": "lgpl",
             "MPL-2.0 license": "mpl", "BSD-3-Clause licensed": "bsd", "distributed under the terms of the GNU GPL v2": "gpl",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
             "a fair license to all": "", "a python license plate": "", "The Fair License": "fair", "Apache License mit Ausnahmen": "apache", "under the bridge": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert {t: found[i] for i, t in enumerate(texts)} == texts
