"""Licences named in texts, by ordered signature rules. DataFrame functions only.

One quick pattern tells which texts can match at all. For those, rules whose keyword occurs are
tried on the text's words. Where finds overlap, one that lies within another of higher priority is
dropped, so the name inside "GNU Lesser General Public License" is not a find of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensiolake.llm.license_rules import Rule, ordinary, rules

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Every phrase and rule needs one of these.
POSSIBLE = r"(?i)licen|spdx|cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by|public[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+domain" \
           r"|gpl|under|redistribution|hereby|buy[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+me|interacting|invariant|hosted|mulan"


def _places(words: str, phrase: str) -> str:
    """SQL for the word numbers at which a phrase's words stand in a row."""
    same = " and ".join(f"get({words}, i + {k}) = '{w}'" for k, w in enumerate(phrase.split()))
    return f"filter(sequence(0, size({words}) - 1), i -> {same})"


def _finds(rule_list: list[Rule]) -> tuple[Column, Column]:
    """Every rule's matches in ``joined`` as (label, priority, certainty, start, end), and the rules to try,
    which the first expects in ``tried_rules``."""
    table = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in r._asdict().items())) for r in rule_list))
    tried = F.filter(table, lambda r: F.contains("joined", r["keyword"]))
    # the text is cut before each match; blanks before a cut number its word
    found = """transform(tried_rules, r -> aggregate(
        split(joined, concat('(?<= )(?=(?:', r.pattern, ') )')),
        named_struct('at', -1, 'first', true, 'found', cast(array() as array<struct<start: int, end: int>>)),
        (a, part) -> named_struct('at', a.at + char_length(regexp_replace(part, '[^ ]+', '')), 'first', false,
            'found', if(a.first, a.found, array_append(a.found, named_struct('start', a.at, 'end', a.at +
                char_length(regexp_replace(regexp_extract(part, concat('^(?:', r.pattern, ')(?= )'), 0), '[^ ]+', '')))))),
        a -> transform(a.found, f -> named_struct('label', r.label, 'priority', r.priority, 'certainty', r.certainty,
                                                  'start', f.start, 'end', f.end))))"""
    return F.flatten(F.expr(found)), tried


def scan_licenses(docs: DataFrame, rule_list: list[Rule] | None = None) -> DataFrame:
    """Find the licences each text names; one row per document.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, n_words, n_base (places of
    the PHRASES), first_word and last_word (smallest and largest of those places, in words from 0), base_labels,
    labels (with those of the rules; both distinct, sorted and joined by commas), score (certainty of the surest find) and
    finds (label, priority, certainty, start, end of every rule match kept). A null text counts as empty: no words, empty labels,
    score 0. Repeated rows give repeated result rows. An empty table gives an empty result.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"),
                       F.when(text.rlike(POSSIBLE), text).alias("possible"))
    rows = rows.withColumn("words", F.regexp_extract_all(F.translate("possible", upper, upper.lower()), F.lit(WORD), F.lit(0)))
    rows = rows.withColumn("words", F.when(F.size("words") > 0, F.col("words"))).drop("possible")
    rows = rows.withColumn("joined", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    rows = rows.withColumns({label: F.expr(_places("words", phrase)) for phrase, label in PHRASES.items()})
    finds, tried = _finds((rules() if rule_list is None else rule_list) + ordinary())
    rows = rows.withColumn("tried_rules", tried).withColumn("all_finds", finds)
    inside = "exists(all_finds, o -> o.priority > f.priority and o.start <= f.start and o.end >= f.end)"
    rows = rows.withColumn("finds", F.expr(f"coalesce(filter(all_finds, f -> f.label != '' and not {inside}), filter(array(all_finds[0]), f -> false))"))
    places = F.flatten(F.array(*(F.coalesce(f"`{label}`", F.array().cast("array<int>")) for label in PHRASES.values())))
    base = F.array_compact(F.array(*(F.when(F.size(f"`{label}`") > 0, label) for label in PHRASES.values())))
    rows = rows.withColumn("places", places).withColumn("base", base)
    sure = F.coalesce(F.array_max(F.transform("finds", lambda f: f["certainty"])), F.lit(0.0))
    return rows.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.transform("finds", lambda f: f["label"]))), ",").alias("labels"),
        F.greatest(sure, F.when(F.size("base") > 0, 0.8).otherwise(0.0)).alias("score"), "finds")
