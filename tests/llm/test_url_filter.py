import os
from urllib.parse import urlsplit

import numpy as np
from pyspark.sql import functions as F

from tensiolake.llm import url_filter

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def test_cascade_answers_exactly(spark):
    keys = spark.range(30_000).selectExpr("concat('k', id) as key", "id % 7 = 3 as listed")
    cascade = url_filter.build_cascade(keys.unionAll(keys.limit(10)))
    assert len(cascade.levels) > 2
    a, b = url_filter._hashes("key")
    rows = keys.selectExpr("listed", f"{a} as a", f"{b} as b").toPandas()
    assert (cascade.holds(rows.a.to_numpy(), rows.b.to_numpy()) == rows.listed.to_numpy()).all()
    assert not url_filter.build_cascade(keys.where("not listed")).holds(np.array([5]), np.array([7]))[0]


def plain(url):
    parts = urlsplit(url)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES
            if (parts.netloc == h or parts.netloc.endswith("." + h)) and parts.path.startswith(p)]
    words = {w for label in parts.netloc.split(".") for w in label.split("-")}
    return (max(fits)[1:] if fits else (None, "block" if words & {"casino", "ads"} else "allow"))


def test_verdicts_equal_plain_matching(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    found = url_filter.judge_urls(pages, RULES, ["casino", "ads"]).collect()
    assert len(found) == pages.count() and {r.verdict for r in found} == {"allow", "block"}
    assert all((r.rule, r.verdict) == plain(r.url) for r in found)


def test_odd_urls(spark):
    urls = [None, "", "no scheme.org/", "http://ORG", "http://ORG/?a", "x://É.example.org/en/17#://", "http://myorg/", "http:///p",
            "http://casino.com?x=/fr/", "http://a.com/fr/" + "x" * 100_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES, ["casino"]).collect()}
    assert found[0] == found[1] == found[2] == ("", "", None, "allow")
    assert found[3] == ("org", "", None, "allow") and found[4] == ("org", "/", "org/", "allow")
    assert found[5] == ("É.example.org", "/en/17", "example.org/en/1", "block")
    assert found[6] == ("myorg", "/", None, "allow") and found[7] == ("", "/p", None, "allow")
    assert found[8] == ("casino.com", "", None, "block") and found[9][2] == "com/fr/"
    assert url_filter.judge_urls(pages.limit(0), RULES, []).count() == 0
