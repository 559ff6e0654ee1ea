"""Text parsers agree with a plain-Python statement of each rule on generated strings."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tensiolake.functions.parsing import date_from_yyyymmdd, decimal_from_text, int_from_text

PIECES = st.sampled_from(["", " ", "  ", "+", "-", ".", "0", "7", "12", "64.0", "2147483647",
                          "2147483648", "-2147483648", "20230230", "20240229", "19991231",
                          "2023-01-31", "II", "e3", "\t", "00"])
TEXTS = st.lists(PIECES, min_size=0, max_size=4).map("".join) | st.text(max_size=10)


def _int_rule(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def _decimal_rule(s):
    t = s.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def _date_rule(s):
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return datetime.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", int_from_text("v").alias("i"), decimal_from_text("v").alias("d"),
                     date_from_yyyymmdd("v").alias("t")).collect()
    for r in rows:
        assert r["i"] == _int_rule(r["v"]), r["v"]
        assert r["d"] == _decimal_rule(r["v"]), r["v"]
        assert r["t"] == _date_rule(r["v"]), r["v"]
