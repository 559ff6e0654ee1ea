"""Nearest neighbours of many vectors by randomly rotated one-bit codes.

Every vector is turned by one random rotation and stored as the signs of its components, with the
cosine between itself and its signs as correction. From a query and those bits follows an estimate
of their cosine with a known error. In each pair of a block of queries and a block of vectors,
only vectors whose estimate could still reach the query's k nearest are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.llm.components import stored
from tensiolake.llm.vectors import by_size, unit_rows, usable

#: Errors of estimates are normal with a known width; so many widths are allowed for.
WIDTHS = 3.0
BLOCK = 4096
#: Vectors, and queries, that meet in one group hold about so many bytes at most.
GROUP_BYTES = 1 << 26


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of turned vectors, and the cosine of each with its signs."""
    turned = unit @ turn.T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(unit.shape[1])


def estimate(queries: np.ndarray, bits: np.ndarray, fit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of queries (rows) with coded vectors (columns), and each column's error width."""
    size = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    close = (queries @ turn.T).astype(np.float32) @ signs.T
    return close / (np.sqrt(size) * fit), np.sqrt(np.maximum(1 - fit ** 2, 0)) / (fit * np.sqrt(max(1, size - 1)))


def nearest_in_block(query_ids, queries, ids, rows, bits, fit, turn, k):
    """(query, id, cosine) of each query's k nearest in a block of vectors, itself left out."""
    guess, width = estimate(queries, bits, fit, turn)
    guess[query_ids[:, None] == ids] = -np.inf
    low, most = guess - WIDTHS * width, min(k, len(ids))
    least = np.partition(low, -most, axis=1)[:, -most]
    out = []
    for q, possible in enumerate(guess + WIDTHS * width >= least[:, None]):
        at = np.flatnonzero(possible & (ids != query_ids[q]))
        exact = (rows[at] * queries[q]).sum(1)  # sums alike however many rows there are, so equal vectors tie
        best = np.lexsort((ids[at], -exact))[:k]
        out += zip([int(query_ids[q])] * len(best), ids[at][best].tolist(), exact[best].tolist(), strict=True)
    return out


def _pack(batches):
    for batch in (same for mixed in batches for same in by_size(mixed)):
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at:at + BLOCK]
            rows = unit_rows(part["embedding"])
            bits, fit = encode(rows, rotation(rows.shape[1]))
            yield pd.DataFrame([(rows.shape[1], len(part), *(x.tobytes() for x in (part["vec_id"].to_numpy(np.int64), rows, bits, fit)))],
                               columns=["size", "n", "ids", "vectors", "bits", "fit"])


def _search(k: int):
    def search(blocks: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        near = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        for q in queries.itertuples(index=False):
            q_ids, q_rows, best = np.frombuffer(q.ids, np.int64), np.frombuffer(q.vectors).reshape(q.n, -1), near[0]
            turn = rotation(q_rows.shape[1])
            for row in blocks.itertuples(index=False):
                found = nearest_in_block(q_ids, q_rows, np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors).reshape(row.n, -1),
                                         np.frombuffer(row.bits, np.uint8).reshape(row.n, -1), np.frombuffer(row.fit), turn, k)
                if found:
                    found = pd.DataFrame(found, columns=best.columns)
                    best = pd.concat([best, found]) if len(best) else found
                    best = (best.sort_values(["score", "vec_id"], ascending=[False, True]).drop_duplicates(["query_id", "vec_id"])
                            .groupby("query_id").head(k))
            if len(best):
                near.append(best)
        return pd.concat(near[1:]) if near[1:] else near[0]

    return search


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k nearest vectors, by cosine, of each vector whose vec_id is divisible by ``every``.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Returns query_id, rank
    (from 1), vec_id and score (exact cosine), ties by smaller vec_id. Only vectors with equally many components are
    compared. Vectors without direction (see ``usable``) or without vec_id take no part; rows that repeat an id count once, with their best
    score. An empty table gives an empty result.
    """
    packed = "size int, n int, ids binary, vectors binary, bits binary, fit binary"
    rows = usable(vectors.select("vec_id", "embedding").where("vec_id is not null")).distinct()
    blocks = stored(rows.mapInPandas(_pack, packed))
    queries = rows.where(F.col("vec_id") % every == 0).mapInPandas(_pack, packed)
    # Vectors are dealt to stripes and queries to parts, and every stripe meets every part in one group of bounded size.
    count, held = blocks.agg(F.count("*"), F.coalesce(F.sum(F.length("vectors")), F.lit(0))).first()
    stripes, parts = max(1, min(count, max(every, held // GROUP_BYTES + 1))), held // every // GROUP_BYTES + 1
    dealt = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "stripe", "part"]
    found = (blocks.withColumn("stripe", dealt(stripes)).withColumn("part", each(parts)).groupBy(*keys)
             .cogroup(queries.withColumn("part", dealt(parts)).withColumn("stripe", each(stripes)).groupBy(*keys))
             .applyInPandas(_search(k), "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
