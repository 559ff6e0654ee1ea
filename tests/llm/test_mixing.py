import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tensiolake.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes):
    """Shares by weight, with the excess over three times a source's size shared again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def made_up(spark, sizes):
    rows = [(n, " ".join(f"w{n}x{k}" for k in range(size)) + "\n", source)
            for n, (source, size) in enumerate(sizes)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_reach_their_targets(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = mixing.words_taken(docs).toPandas()
    assert len(found) == docs.count()
    sizes = found.groupby("source")["size"].sum().to_dict()
    wanted = plain_targets(sizes)
    by_source = found.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    for source, row in by_source.iterrows():
        assert row.source_size == sizes[source]
        assert row.target == pytest.approx(wanted[source])
        assert abs(row.taken - row.target) <= 1
    assert (found["taken"] <= 3 * found["size"]).all()
    again = mixing.words_taken(docs.repartition(7)).toPandas()
    assert Counter(map(tuple, again.values.tolist())) == Counter(map(tuple, found.values.tolist()))


def test_caps_and_odd_rows(spark):
    rows = [("a", 10), ("a", 0), ("b", 2000), ("b", 700), (None, 40), ("c", 3), ("d", 900), ("e", 300), ("é", 1)]
    docs = made_up(spark, rows).unionAll(spark.createDataFrame([(None, None, "a"), (50, "", None), (1, "\n", "a"), (1, "\n", "a")], SCHEMA))
    docs = docs.withColumn("slot", F.lit("x")).withColumn("key", F.lit(1))
    found = mixing.words_taken(docs).toPandas()
    assert len(found) == len(rows) + 4
    sizes = found.groupby("source", dropna=False)["size"].sum()
    sizes = {None if s != s else s: n for s, n in sizes.items()}
    wanted = plain_targets(sizes)
    for source, part in found.groupby("source", dropna=False):
        source = None if source != source else source
        assert part["target"].iloc[0] == pytest.approx(wanted[source])
        assert abs(part["taken"].sum() - wanted[source]) <= 1
    assert (found["taken"] <= 3 * found["size"]).all()


def test_parts_hold_the_words_taken(spark):
    docs = made_up(spark, [("a", 900), ("a", 100), ("b", 1500), ("c", 300)])
    parts = mixing.mix_sources(docs).where("n_words > 0").collect()
    words = {r.doc_id: r.text.split() for r in docs.collect()}
    for r in parts:
        own = r.part.split()[:r.n_words]
        start = words[r.row.doc_id].index(own[0])
        assert own == words[r.row.doc_id][start:start + len(own)]
    taken = {r.doc_id: r.taken for r in mixing.words_taken(docs).collect()}
    assert Counter({i: n for i, n in taken.items() if n}) == sum((Counter({r.row.doc_id: r.n_words}) for r in parts), Counter())


def test_empty_table(spark):
    assert mixing.words_taken(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sizes_match_a_plain_count(spark, sf001):
    path = os.path.join(sf001, "documents.parquet")
    plain = duckdb.sql(f"select doc_id, len(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+')) from '{path}'").fetchall()
    found = mixing.words_taken(spark.read.parquet(path)).select("doc_id", "size").collect()
    assert {tuple(r) for r in found} == set(plain)


def test_passes_visit_blocks_in_orders_of_their_own(spark):
    """Also for counts of blocks at which fixed steps would visit neighbours in turn."""
    for count in (1, 2, 331, 693, 4096):
        rows = spark.range(count).selectExpr(*(mixing.shuffled("id", f"{count}L", f"'{source}'", f"{turn}L") + f" as {source}{turn}" for source in "ab" for turn in (0, 1)))
        orders = rows.toPandas()
        assert all(sorted(orders[c]) == list(range(count)) for c in orders)
        if count > 300:
            for c in orders:
                assert (orders[c].diff().abs() <= 2).sum() < 20 and abs(orders[c][:count // 4].mean() / count - 0.5) < 0.15
            assert all((orders[a] == orders[b]).sum() < 12 for a in orders for b in orders if a < b)
