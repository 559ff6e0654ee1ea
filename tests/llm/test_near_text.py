import random
import re

import numpy as np
from pyspark.sql import functions as F

from tensiolake.llm import near_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return [rng.choice("abcdefghijkl") + rng.choice("aeiou") + rng.choice("mnrst") + rng.choice("aeiou")
            for _ in range(n)]


def changed(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = "zz" + str(rng.randrange(10**6))
    return words


def shingles(text):
    words = re.findall(r"[0-9a-z]+", text.lower())
    out, seen = [], {}
    for k in range(max(1, len(words) - 4)):
        key = tuple(words[k:k + 5])
        seen[key] = seen.get(key, 0) + 1
        out.append((key, seen[key]))
    return out


def brute_classes(rows):
    """Classes by comparing every pair (texts of these tests keep the order of what they share)."""
    sets = {i: set(shingles(t)) for i, t in rows}
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(parent)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            shared = len(sets[a] & sets[b])
            if shared >= 0.8 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def corpus():
    """Made-up texts: a group of copies with one to many edits each, pairs, and texts of their own."""
    rng = random.Random(5)
    base, rows = prose(rng, 160), []
    for _ in range(60):
        rows.append(" ".join(changed(rng, base, rng.choice([0, 1, 1, 2, 3, 9]))))
    for _ in range(30):
        one = prose(rng, rng.choice([6, 40, 300]))
        rows += [" ".join(one), " ".join(changed(rng, one, len(one) // 60)).upper()]
    passage = prose(rng, 60)
    rows += [" ".join(prose(rng, 70) + passage + prose(rng, 70)) for _ in range(20)]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i, rows[k]) for i, k in enumerate(order)]


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_text.near_duplicate_classes(docs).collect()}
    assert found == brute_classes(rows)
    monkeypatch.setattr(near_text, "CHUNK", 9)  # large groups are dealt into pairs of chunks
    again = {r.doc_id: r.class_id for r in near_text.near_duplicate_classes(docs).collect()}
    assert again == found


def test_reordered_text_is_no_copy():
    rng = random.Random(1)
    words = prose(rng, 200)
    texts = [" ".join(words), " ".join(words[100:] + words[:100]), " ".join(words[:199])]
    assert near_text.near_pairs_first(texts).tolist() == [0, 1, 0]


def test_repeated_words_count():
    texts = ["no no no no no no no no no no", "no " * 300, "no " * 310]
    assert near_text.near_pairs_first(texts).tolist() == [0, 1, 1]


def test_words_hash_alike_wherever_they_stand():
    one, at = near_text.word_hashes(["abc def", "x, DEF abc", ""])
    assert at.tolist() == [0, 2, 5, 5]
    assert one[0] == one[4] and one[1] == one[3] and len(np.unique(one)) == 3


def test_drop_keeps_one_of_each_class_and_rows_without_words(spark):
    long = " ".join(prose(random.Random(2), 100))
    rows = [(1, long, "en", "a", 1), (2, long + " end", None, "b", 2), (1, long, "en", "a", 1), (3, None, "en", "a", 0),
            (4, "", "en", "a", 0), (5, "", "en", "a", 0), (None, "some other words here", "en", None, 1),
            (6, "short one", "en", "a", 1), (7, "Short, one!", "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("x")).withColumn("class_id", F.lit(0))
    kept = near_text.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 3, 4, 5, 6]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_text.near_duplicate_classes(docs).count() == 0
    assert near_text.drop_near_duplicates(docs).count() == 0


def test_texts_are_fingerprinted_once_for_a_join(spark):
    docs = spark.createDataFrame([(1, "one two three", "en", "a", 1), (2, None, "en", "a", 0)], SCHEMA)
    plan = near_text.drop_near_duplicates(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython [words_fingerprint") == 2  # texts with words, and those without
