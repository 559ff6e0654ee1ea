"""Near-duplicate vectors by product quantisation.

Vectors are compared within their label and number of components, each number having its own index. Coarse centroids cut each label into inverted lists, and each
vector's difference from its centroid is stored as one code per subspace. A vector looks into
every list that could hold a partner: adding its table of subspace distances up over a list's
codes gives a distance to each coded vector, which can be off by no more than that vector's coding error.
What is near enough within that error is compared by exact cosine.

Equal vectors are folded first. Links are counted and chained inside the tasks, so a group of
near copies costs comparisons but no rows for its pairs; large lists are dealt into pairs of chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.llm.components import connected_components, in_cells, runs, stored
from tensiolake.llm.vectors import by_size, unit_rows, usable

COSINE = 0.93
#: The index is fitted on at most so many vectors; all are indexed.
FITTED = 20_000
LIST_ROWS = 2000
CHUNK = 4000
SUBSPACES = 8
CODES = 64
SLICE = 256


def _centres(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means with a few passes; empty clusters keep their centre."""
    centres = rows[rng.permutation(len(rows))[:k]].copy()
    for _ in range(8):
        near = (rows @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass(frozen=True)
class ProductQuantiser:
    """Centroids of the lists and, per subspace, the vectors its codes stand for."""

    centroids: np.ndarray
    books: list[np.ndarray]
    columns: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int, seed: int = 1) -> ProductQuantiser:
        rng = np.random.default_rng(seed)
        centroids = _centres(rows, min(lists, len(rows)), rng)
        rest = rows - centroids[(rows @ centroids.T - (centroids ** 2).sum(1) / 2).argmax(1)]
        columns = np.array_split(np.arange(rows.shape[1]), min(SUBSPACES, rows.shape[1]))
        return cls(centroids, [_centres(rest[:, c], min(CODES, len(rows)), rng) for c in columns], columns)

    @classmethod
    def plain(cls, size: int) -> ProductQuantiser:
        """One list and one code, for vectors too rare to fit an index on: all are compared exactly."""
        columns = np.array_split(np.arange(size), min(SUBSPACES, size))
        return cls(np.zeros((1, size)), [np.zeros((1, len(c))) for c in columns], columns)

    def lists(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each row's list, and all lists that could hold a vector within ``reach`` of it.

        Of two near vectors in different lists one is at least half as close to the border
        as their difference reaches across it, so one of them looks into the other's list.
        """
        fit = rows @ self.centroids.T - (self.centroids ** 2).sum(1) / 2
        own = fit.argmax(1)
        apart = np.linalg.norm(self.centroids[own][:, None] - self.centroids[None], axis=2)
        probed = fit.max(1)[:, None] - fit <= apart * reach / 2 + 1e-9
        return own, [np.flatnonzero(p) for p in probed]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of differences from the centroid, and how far each is from what its codes stand for."""
        codes = np.array([(rest[:, c] @ b.T - (b ** 2).sum(1) / 2).argmax(1) for b, c in zip(self.books, self.columns, strict=True)])
        left = sum(((rest[:, c] - b[k]) ** 2).sum(1) for b, c, k in zip(self.books, self.columns, codes, strict=True))
        return codes, np.sqrt(left)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of exact rows to coded ones, by table look-up."""
        out = np.zeros((len(rest), codes.shape[1]), np.float32)
        for book, columns, code in zip(self.books, self.columns, codes, strict=True):
            own = rest[:, columns]
            table = (own ** 2).sum(1)[:, None] - 2 * own @ book.T + (book ** 2).sum(1)
            out += table.astype(np.float32)[:, code]
        return out


def _linked(indexes: dict[int, ProductQuantiser], cosine: float):
    """Search one cell: for each vector the weight of its links there and the first id it is chained to."""
    reach = np.sqrt(2 - 2 * cosine)

    def search(batches):
        for _, found in runs(batches):
            _, ids, copies, own, probes, lists, chunk, home, vectors = zip(*found, strict=True)
            here, rows = lists[0], unit_rows(vectors)
            index = indexes.get(rows.shape[1]) or ProductQuantiser.plain(rows.shape[1])
            ids, copies, own, chunk, home = map(np.array, (ids, copies, own, chunk, home))
            member = np.flatnonzero(own == here)
            if not len(member):
                continue
            rest = rows - index.centroids[here]
            codes, off = index.encode(rest[member])
            backs = np.zeros((len(member), len(index.centroids)), bool)
            for k, m in enumerate(member):
                backs[k, probes[m]] = True
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for at in range(0, len(ids), SLICE):
                part = np.arange(at, min(at + SLICE, len(ids)))
                near = np.sqrt(np.maximum(index.distances(rest[part], codes), 0)) <= reach + off + 1e-4
                # each pair counts once: a visitor's pair here only if its partner doesn't visit its list
                # too, or by the smaller id; members' pairs by the smaller id; a chunk's own pairs at home
                smaller = ids[part][:, None] < ids[member]
                near &= smaller | ((own[part] != here)[:, None] & ~backs[:, own[part]].T)
                near &= (chunk[part][:, None] != chunk[member]) | home[part][:, None]
                a, b = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
                if not len(a):
                    continue
                hit = near[np.ix_(a, b)] & (rows[part[a]] @ rows[member[b]].T >= cosine)
                links[part[a]] += hit @ copies[member[b]]
                links[member[b]] += hit.T @ copies[part[a]]
                i, j = np.nonzero(hit)
                pairs = np.unique(np.stack([root[part[a[i]]], root[member[b[j]]]]), axis=1)
                for x, y in pairs.T.tolist():
                    x, y = root[x], root[y]
                    if x != y:
                        root[root == max(x, y)] = min(x, y)
            some = np.flatnonzero(links)
            if len(some):
                yield pd.DataFrame({"a": ids[some], "links": links[some], "b": ids[root[some]]})

    return search


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``; one row per input row.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored. Returns vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id reachable by links) and
    kept (whether that is the vector itself). Vectors with different numbers of components are never linked. Rows with a null label or a vector without direction
    (see ``usable``) link with nothing, as do rows without vec_id, whose component is null and which are kept. Repeated
    rows are equal vectors and link with each other. An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "embedding", "label").where("vec_id is not null and label is not null")
    exact = F.transform("embedding", lambda v: v.cast("double") + 0.0)
    folded = stored(usable(rows).groupBy("label", exact.alias("embedding")).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    sizes = folded.groupBy("label", F.size("embedding").alias("size")).count().groupBy("size").agg(F.max("count"))
    largest = dict(tuple(r) for r in sizes.collect())
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not largest:
        return alone
    sample = folded.orderBy(F.xxhash64("id", "label")).limit(FITTED).select("embedding").toPandas()
    indexes = {}
    for part in by_size(sample):
        fitted = unit_rows(part["embedding"])
        indexes[fitted.shape[1]] = ProductQuantiser.fit(fitted, -(-largest[fitted.shape[1]] // LIST_ROWS))
    reach = float(np.sqrt(2 - 2 * cosine))

    def place(batches):
        for batch in (same for mixed in batches for same in by_size(mixed)):
            rows = unit_rows(batch["embedding"])
            index = indexes.get(rows.shape[1]) or ProductQuantiser.plain(rows.shape[1])
            own, probes = index.lists(rows, reach)
            yield batch.assign(own=own, probes=[p.tolist() for p in probes])

    placed = folded.mapInPandas(place, "label " + folded.schema["label"].dataType.simpleString() +
                                ", embedding array<double>, id long, copies long, own int, probes array<int>")
    # a vector stands in every list it looks into, its own included; ids are unique within a label's rows
    seen = placed.withColumn("list", F.explode("probes")).withColumn("key", F.xxhash64("label", F.size("embedding"), "list"))
    cells = in_cells(seen, "key", CHUNK).select("cell", "id", "copies", "own", "probes", "list", "chunk", "home", "embedding")
    found = stored(cells.repartition("cell").sortWithinPartitions("cell")
                   .mapInPandas(_linked(indexes, cosine), "a long, links long, b long"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    folded = (folded.join(links, "id", "left").join(groups, "id", "left")
              .select(F.col("label").alias("own_label"), F.col("embedding").alias("own_vector"), F.coalesce("component", "id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    rows = vectors.select("vec_id", "label", exact.alias("vector"))
    found = rows.join(folded, (F.col("label") == F.col("own_label")) & (F.col("vector") == F.col("own_vector")) & F.col("vec_id").isNotNull(), "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
                        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))
