import numpy as np
import pytest
from pyspark.sql import functions as F

from tensiolake.llm import near_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(9001, None, 1), (9002, [0.0] * 32, 1), (9003, [float("nan")] * 32, 1), (9004, [1.0] + [None] * 31, 1), (9005, [float("inf")] * 32, 1),
       (9006, [1.0] * 3, 1), (None, [1.0] * 32, 1), (9007, [1.0] * 32, None), (9008, [], 1)]


def unit(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def made_up():
    """Random vectors, copies of one, a crowd of near copies that chain, and pairs about the threshold."""
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(500, 32))
    crowd = rng.normal(size=32) + rng.normal(size=(150, 32)) * 0.27
    pairs = rows[:150] + rng.normal(size=(150, 32)) * 0.36
    rows = np.concatenate([rows, crowd, pairs, np.repeat(rows[:1], 40, 0), rows[1:3] * 2]).astype(np.float32)
    return rows, np.concatenate([np.zeros(700, int) + np.arange(700) % 2 * 0, np.arange(len(rows) - 700) % 2 * 0])


def brute(rows, labels):
    close = unit(rows.astype(float)) @ unit(rows.astype(float)).T >= 0.93
    close &= labels[:, None] == labels
    np.fill_diagonal(close, False)
    component = np.arange(len(rows))
    while True:
        low = np.minimum(component, np.where(close, component, len(rows)).min(1))
        if (low == component).all():
            return close.sum(1), component
        component = low


@pytest.mark.parametrize("list_rows, chunk", [(2000, 4000), (60, 4000), (60, 25)])
def test_links_equal_those_of_all_pairs(spark, made_up, monkeypatch, list_rows, chunk):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", list_rows)
    monkeypatch.setattr(near_vectors, "CHUNK", chunk)
    rows, labels = made_up
    data = [(i, r.tolist(), int(n)) for i, (r, n) in enumerate(zip(rows, labels, strict=True))]
    table = spark.createDataFrame(data + ODD, SCHEMA).withColumn("id", F.lit("clash"))
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    links, component = brute(rows, labels)
    assert len(found) == len(data) + len(ODD) and links.max() > 100
    wrong = [i for i in range(len(rows)) if (found[i].n_links, found[i].component_id) != (links[i], component[i])]
    assert not wrong
    assert all(found[i].kept == (found[i].component_id == i) for i in range(len(rows)))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in ODD)


def test_near_pairs_across_a_border_of_lists(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 100)
    rng = np.random.default_rng(5)
    side = np.where(np.arange(200) % 2, 0.18, -0.18)  # all differ along one line, which the lists cut
    rows = np.concatenate([np.ones((200, 1)), side[:, None], rng.normal(size=(200, 62)) * 0.001], axis=1)
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], SCHEMA)
    found = near_vectors.near_duplicate_vectors(table).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(199, 0)}


def test_labels_keep_vectors_apart(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 2), (3, [2.0, 0.0], 1), (3, [2.0, 0.0], 1)], SCHEMA)
    found = sorted(tuple(r) for r in near_vectors.near_duplicate_vectors(table).collect())
    assert found == [(1, 2, 1, True), (2, 0, 2, True), (3, 2, 1, False), (3, 2, 1, False)]
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("fitted", [near_vectors.FITTED, 1])
def test_vectors_of_other_lengths_do_no_harm(spark, monkeypatch, fitted):
    monkeypatch.setattr(near_vectors, "FITTED", fitted)
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.0, 1.0], 1), (3, [1.0, 0.0, 0.0], 1), (50, [1.0, 0.1, 0.0], 1),
                                   (5, [1.0] * 9, 1)], SCHEMA)
    found = sorted(tuple(r) for r in near_vectors.near_duplicate_vectors(table).collect())
    assert found == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 1, 3, True), (5, 0, 5, True), (50, 1, 3, False)]
    found = sorted((r.query_id, r["rank"], r.vec_id) for r in nearest.nearest_vectors(table).collect())
    assert found == [(0, 1, 1), (0, 2, 2), (50, 1, 3)]


def test_nearest_equal_those_of_all(spark, made_up, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 100)
    rows = made_up[0]
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)] + ODD + [(0, rows[0].tolist(), 3)], SCHEMA)
    found = nearest.nearest_vectors(table.withColumn("rank", F.lit(1))).collect()
    close = unit(rows.astype(float)) @ unit(rows.astype(float)).T
    np.fill_diagonal(close, -2)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    queries = [*range(0, len(rows), 50)]
    assert len(got) == len(found) == 5 * (len(queries))
    right = 0
    for q in queries:
        best = np.lexsort((np.arange(len(rows)), -np.round(close[q], 12)))[:5]
        right += sum(np.isclose(got[q, n + 1][1], close[q, b]) for n, b in enumerate(best))
    assert right >= 0.98 * len(got)
    assert nearest.nearest_vectors(table.limit(0)).count() == 0
    assert len(nearest.nearest_vectors(table.where("vec_id in (0, 1, 2)")).collect()) == 2


def test_nearest_in_many_groups_without_sending_a_table_whole(spark, made_up, monkeypatch, capsys):
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(made_up[0])], SCHEMA)
    whole = nearest.nearest_vectors(table).collect()
    monkeypatch.setattr(nearest, "BLOCK", 50)
    monkeypatch.setattr(nearest, "GROUP_BYTES", 1000)
    parted = nearest.nearest_vectors(table)
    parted.explain()
    assert "Broadcast" not in capsys.readouterr().out
    same = sum(a[:3] == b[:3] for a, b in zip(sorted(whole), sorted(parted.collect()), strict=True))
    assert same >= 0.98 * len(whole)
