"""Near-duplicate documents by order-sensitive minimum hashing.

A text is read as words; its windows of five words are labelled with their occurrence number,
so a window that stands twice counts twice. Each of several hash functions picks the two
windows with the smallest values and keeps them in text order: two texts agree on such a pair
with a probability that falls with the edits between them, and reordered text does not agree.
Texts that agree on enough pairs are aligned: windows both texts hold are chained in the order
of both, within a band of diagonals. Texts are near duplicates if the chained windows make up at
least the given share (0.8) of all their windows.

Exact copies (equal words) are folded into one text first. What reaches a task in one group is
bounded: groups of more than ``CHUNK`` texts are dealt into pairs of chunks.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tensiolake.llm.components import connected_components, first_linked, in_cells, runs, stored

WORDS = 5
SIMILARITY = 0.8
HASHES = 16
#: Of HASHES pairs, how many two texts must share to be aligned. Texts at similarity 0.8 share
#: about ten; fewer than four has a probability of 3 in 10,000.
AGREE = 4
CHUNK = 4000
BLOCK_BYTES = 1 << 20

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_ADDENDS = np.random.default_rng(8).integers(0, 2**63, HASHES, dtype=np.uint64)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and where each text's words start (one more at the end)."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    change = np.diff(np.concatenate([[False], _WORD[data]]).astype(np.int8))
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    borders = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return hashes, np.searchsorted(starts, borders)


def windows(hashes: np.ndarray, borders: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled windows of each text in text order, and where each text's start.

    A text with fewer words than a window has one window, all its words; without words, none.
    """
    counts = np.diff(borders)
    sizes = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    at = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    first = np.arange(at[-1]) - at[text] + borders[text]
    end, out = borders[text + 1], np.zeros(at[-1], np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        out = _mix(out + np.where(first + k < end, padded[first + k], np.uint64(k)))
    key = out ^ _mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = np.concatenate([[False], key[order][1:] == key[order][:-1]])
    if same.any():
        place = np.arange(len(order))
        number = place - np.maximum.accumulate(np.where(same, 0, place))
        out[order] = np.where(number > 0, _mix(out[order] + number.astype(np.uint64)), out[order])
    return out, at


def ordered_minima(labelled: np.ndarray, at: np.ndarray) -> np.ndarray:
    """(texts, HASHES) keys: for each hash function the two smallest windows, hashed in text order."""
    sizes = np.diff(at)
    held = np.flatnonzero(sizes)
    out = np.zeros((len(sizes), HASHES), np.int64)
    if not len(held):
        return out
    starts, sizes = at[:-1][held], sizes[held]
    rank = np.repeat(np.arange(len(held)), sizes)
    top = np.uint64(2**64 - 1)

    def smallest(values):
        low = np.minimum.reduceat(values, starts)
        found = np.flatnonzero(values == low[rank])
        _, one = np.unique(rank[found], return_index=True)
        return found[one]

    for m in range(HASHES):
        values = labelled * _MULTIPLIERS[m] + _ADDENDS[m]
        values ^= values >> np.uint64(31)
        a = smallest(values)
        values[a] = top
        b = np.where(sizes > 1, smallest(values), a)
        first, second = labelled[np.minimum(a, b)], labelled[np.maximum(a, b)]
        out[held, m] = _mix(_mix(first + np.uint64(m)) + second).view(np.int64)
    return out


def blocks(texts: pd.Series):
    """Consecutive slices of ``texts`` of about BLOCK_BYTES characters; nulls become empty."""
    texts = texts.fillna("").tolist()
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            yield texts[start:i + 1]
            start, size = i + 1, 0


def _fingerprints(hashes, borders) -> list[bytes | None]:
    counts = np.diff(borders)
    place = np.arange(len(hashes)) - np.repeat(borders[:-1], counts)
    out = np.zeros((len(counts), 2), np.uint64)
    held = np.flatnonzero(counts)
    if len(held):
        for k, base in enumerate((_BASE, _MIX)):
            powers = _powers(base, int(counts.max()))
            out[held, k] = np.add.reduceat(_mix(hashes + np.uint64(k)) * powers[place], borders[:-1][held])
    out = _mix(out + counts[:, None].astype(np.uint64))
    return [x.tobytes() if n else None for x, n in zip(out, counts, strict=True)]


@pandas_udf(BinaryType())
def words_fingerprint(texts: pd.Series) -> pd.Series:
    """128 bits that stand for a text's words in order; null for a text without words."""
    return pd.Series([f for part in blocks(texts) for f in _fingerprints(*word_hashes(part))], dtype=object)


# Declared so, Spark makes it once for a row and not again, in a second Python worker, for each condition on it.
words_fingerprint = words_fingerprint.asNondeterministic()


@pandas_udf(StructType().add("node", BinaryType()).add("keys", ArrayType(LongType())))
def _sketch(texts: pd.Series) -> pd.DataFrame:
    nodes, keys = [], []
    for part in blocks(texts):
        hashes, borders = word_hashes(part)
        nodes += _fingerprints(hashes, borders)
        keys += list(ordered_minima(*windows(hashes, borders)))
    return pd.DataFrame({"node": pd.Series(nodes, dtype=object), "keys": pd.Series(keys, dtype=object)})


def _agreeing(batches):
    """Star edges between texts of a cell that agree on enough keys."""
    for _, rows in runs(batches):
        nodes, keys = [r[1] for r in rows], np.array([r[2] for r in rows])
        first = first_linked(len(nodes), lambda i, left, k=keys: (k[left] == k[i]).sum(1) >= AGREE)
        linked = np.flatnonzero(first != np.arange(len(nodes)))
        if len(linked):
            yield pd.DataFrame({"a": [nodes[i] for i in linked], "b": [nodes[first[i]] for i in linked]})


def aligned_share(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Windows chained in the order of both texts, as a share of all windows of the two.

    ``a`` and ``b`` hold labelled windows, each once. The chain keeps to a band of diagonals that
    a pair at ``similarity`` cannot leave, so for such pairs the share is exact.
    """
    order = np.argsort(a)
    place = np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)
    match = a[order[place]] == b
    i, j = order[place][match], np.flatnonzero(match)
    band = (len(a) + len(b)) * (1 - similarity) / (1 + similarity) + 1
    i = i[np.abs(i - j) <= band]
    if len(i) and (np.diff(i) <= 0).any():
        tails: list[int] = []
        for x in i.tolist():
            k = bisect_left(tails, x)
            tails[k:k + 1] = [x]
        chained = len(tails)
    else:
        chained = len(i)
    return chained / (len(a) + len(b) - chained)


def near_pairs_first(texts: list[str], similarity: float = SIMILARITY) -> np.ndarray:
    """For each text, the smallest index that chains of near duplicates reach."""
    found = []
    for part in blocks(pd.Series(texts, dtype=object)):
        labelled, at = windows(*word_hashes(part))
        found += np.split(labelled, at[1:-1])
    ids, flat = np.unique(np.concatenate(found), return_inverse=True)
    sizes = np.array([len(x) for x in found])
    at = np.concatenate([[0], np.cumsum(sizes)])
    docs = [flat[s:e] for s, e in zip(at[:-1], at[1:], strict=True)]
    held = np.zeros(len(ids), bool)

    def near(i, left):
        held[docs[i]] = True
        if len(left) * 2 < len(docs):
            shared = np.array([np.count_nonzero(held[docs[k]]) for k in left])
        else:
            shared = np.concatenate([[0], np.cumsum(held[flat])])
            shared = (shared[at[1:]] - shared[at[:-1]])[left]
        held[docs[i]] = False
        hit = shared >= similarity * (sizes[left] + sizes[i] - shared)
        for k in np.flatnonzero(hit):
            hit[k] = aligned_share(docs[i], docs[left[k]], similarity) >= similarity
        return hit

    return first_linked(len(docs), near)


def _aligned(batches):
    """Star edges between texts of a cell that are near duplicates."""
    for _, rows in runs(batches):
        texts = {}
        for _, node, text in rows:
            texts[bytes(node)] = text
        nodes = list(texts)
        if len(nodes) > 1:
            first = near_pairs_first(list(texts.values()))
            linked = np.flatnonzero(first != np.arange(len(nodes)))
            if len(linked):
                yield pd.DataFrame({"a": [nodes[i] for i in linked], "b": [nodes[first[i]] for i in linked]})


def _by_cell(df: DataFrame, work, *columns: str) -> DataFrame:
    dealt = df.select("cell", *columns).repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInPandas(work, "a binary, b binary")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Group near-duplicate texts: one row per document with its class.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, node (fingerprint of
    the text's words), class_id (smallest doc_id of the class), class_size (documents in it) and
    class_node (node of the text that names the class).
    Documents whose text is null or has no words are each a class of their own. A document
    without doc_id joins the class of its exact copies but never names it (class_id is null if
    no row of the class has an id). Repeated rows give repeated result rows. An empty table
    gives an empty result.
    """
    sketched = docs.select("doc_id", _sketch("text").alias("s")).select("doc_id", "s.node", "s.keys")
    sketched = stored(sketched)
    texts = (sketched.where("node is not null").groupBy("node")
             .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("keys").alias("keys")))
    buckets = texts.select("node", F.posexplode("keys").alias("m", "key"))
    buckets = in_cells(buckets.select(F.xxhash64("m", "key").alias("bucket"), "node"), "bucket", CHUNK)
    buckets = buckets.select("cell", "node").distinct().join(texts.select("node", "keys"), "node")
    edges = _by_cell(buckets, _agreeing, "node", "keys")
    groups = connected_components(edges)

    members = groups.join(texts.select("node", "first_id"), "node").where("first_id is not null")
    members = in_cells(members.select("component", "node", "first_id"), "component", CHUNK)
    whole = docs.where("text is not null").select(F.col("doc_id").alias("first_id"), "text")
    whole = whole.join(members, "first_id").where(words_fingerprint("text") == F.col("node"))
    classes = connected_components(_by_cell(whole, _aligned, "node", "text"))

    named = (texts.select("node", "first_id", "copies").join(classes, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    by_id = F.coalesce("first_id", F.lit(2**63 - 1))
    sizes = named.groupBy("component").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"),
                                           F.min_by("node", by_id).alias("class_node"))
    named = named.join(sizes, "component").select("node", "class_id", "class_size", "class_node")
    columns = ["doc_id", "node", "class_id", "class_size", "class_node"]
    alone = sketched.where("node is null").select(
        "doc_id", "node", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"),
        F.col("node").alias("class_node"))
    return (sketched.where("node is not null").select("doc_id", "node").join(named, "node")
            .select(*columns).unionAll(alone))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest doc_id.

    Keeps every column. Rows whose text is null or has no words all stay. Of repeated rows of a
    kept document one stays; a class without any doc_id keeps one row.
    """
    classes = near_duplicate_classes(docs).where("node = class_node and doc_id <=> class_id")
    kept = stored(classes.groupBy("class_node", "class_id").agg(F.count("*").alias("rows")))
    marked = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "doc_id",
                         words_fingerprint("text").alias("node"))

    def found(which: str) -> DataFrame:
        chosen = kept.where(which)
        return marked.join(chosen, (F.col("node") == F.col("class_node")) & F.col("doc_id").eqNullSafe(F.col("class_id")))

    out = found("rows = 1").select("row").unionAll(marked.where("node is null").select("row"))
    if not kept.where("rows > 1").isEmpty():  # most tables have none, and need not be shuffled again for them
        out = out.unionAll(found("rows > 1").groupBy("node", "doc_id").agg(F.first("row").alias("row")).select("row"))
    return out.select("row.*")
