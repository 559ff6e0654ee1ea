"""Connected components of an edge table, and small helpers for grouped work in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, most: int = 100_000) -> DataFrame:
    """``df``, stored and counted, to be broadcast in a join if it has at most ``most`` (narrow) rows.

    The other side then need not be shuffled; with more rows, Spark joins by shuffle.
    """
    df = stored(df)
    return F.broadcast(df) if df.count() <= most else df


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest neighbour, then link each node and its smaller neighbours to the smallest one.
    The number of edges never grows, and rounds grow with the logarithm of the longest path.
    Edges with a null end are ignored; an empty table gives an empty result.
    """
    def measure(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(edges.where("a is not null and b is not null and a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = measure(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        smallest = smallest.select("a", F.least("a", "low").alias("low"))
        edges = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(smallest, "a")
        edges = stored(joined.select("a", F.col("low").alias("b"))
                       .unionAll(joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct())
        after = measure(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())


def runs(batches: Iterable[pd.DataFrame], keys: int = 1) -> Iterator[tuple]:
    """(key, rows) for each run of rows with equal first ``keys`` columns, over batch borders."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for key, members in groupby(rows, itemgetter(*range(keys))):
        yield key, list(members)


def first_linked(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For items 0..n-1, the smallest item that chains of ``near`` links reach.

    ``near(item, others)`` gives a mask over ``others``. Items leave the search once reached,
    so a dense group costs about one pass per item over what is left.
    """
    first, left = np.arange(n), np.arange(n)
    while left.size:
        seed, left = left[0], left[1:]
        queue = [seed]
        while queue and left.size:
            hit = near(queue.pop(), left)
            if hit.any():
                first[left[hit]] = seed
                queue.extend(left[hit].tolist())
                left = left[~hit]
    return first


def in_cells(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``rows`` with a ``cell`` column such that any two rows of a key meet in some cell.

    A key with up to ``size`` rows is one cell. A larger one is dealt into chunks, and each
    pair of chunks is a cell, so no task ever holds more than about two chunks. Two rows of one
    ``chunk`` meet in several cells; ``home`` is true in one of them. Keys with a single row are left out.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / size).cast("int")
    mine = F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), parts).cast("int")
    dealt = rows.join(counts, key).withColumn("parts", parts).withColumn("mine", mine)
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0)))
                      .when(F.col("parts") == 2, F.array(F.lit(1)))
                      .otherwise(F.expr("filter(sequence(0, parts - 1), o -> o != mine)"))).alias("other")
    cell = F.xxhash64(key, F.least("mine", "other"), F.greatest("mine", "other"))
    home = (F.least("mine", "other") == 0) & (F.greatest("mine", "other") == F.greatest("mine", F.lit(1)))
    return (dealt.select("*", other)
            .withColumn("home", (F.col("parts") <= 2) | home)
            .withColumn("chunk", F.when(F.col("parts") <= 2, 0).otherwise(F.col("mine")))
            .withColumn("cell", F.when(F.col("parts") <= 2, F.xxhash64(key)).otherwise(cell))
            .drop("parts", "mine", "other", "n"))
