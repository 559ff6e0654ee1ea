"""Trie of conversations that begin alike, for sharing work on common prefixes.

A node is a distinct sequence of first turns. The trie is peeled from its deepest nodes: at each depth,
conversations that end there join the nodes left from below, nodes with equal turns merge, and
each then loses its last turn and moves up as a child of what remains. A node's figures are complete
when it loses its turn, so one pass both finds the nodes and sums over their subtrees.

Every task peels one range of the sorted sequences, whatever their depth. Only prefixes of a range's
first or last sequence can go on in another range. They are left open with what was summed so far
and peeled again, together with those of all ranges, until one range holds all. A prefix that most
conversations share is thus never gathered in one task.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensiolake.session import work_root

#: A turn in a path: 16 bytes of its SHA-256 and its text's length in 8 bytes.
TURN = 24
#: So many open sequences are peeled as one last range.
LAST = 2000
#: Conversations whose ids share a block are listed as one text.
IDS = 1000
NOBODY = hashlib.sha256().hexdigest()
FIGURES = ["members", "low", "children", "leaves", "saved"]
NODES = "path binary, depth int, " + ", ".join(f"{c} long" for c in FIGURES) + ", ends string, parent long, parent_key binary, key binary"
ARROW = pa.schema([("path", pa.binary()), ("depth", pa.int32()), *((c, pa.int64()) for c in FIGURES), ("ends", pa.string()),
                   ("parent", pa.int64()), ("parent_key", pa.binary()), ("key", pa.binary())])


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))) // TURN


def _key(path: bytes) -> bytes:
    return hashlib.sha256(path).digest()[:16]


def peel(paths: list[bytes], figures: dict[str, np.ndarray], ends: pa.Array, whole: bool):
    """Record batches of the nodes of sorted ``paths``, deepest first, and of those left open.

    ``figures`` holds, for each path, what is known of its node. An open node has its path; a complete one
    has none. With ``whole`` there are no other ranges, and nothing is left open.
    """
    n, depths = len(paths), np.array([len(p) // TURN for p in paths])
    shared = np.array([0, *map(shared_turns, paths, paths[1:])])
    by_depth = np.argsort(depths, kind="stable")
    cuts = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))
    nothing = {c: np.zeros(0, np.int64) for c in ["start", "end", "ended", *FIGURES]}
    below, done = nothing, np.zeros(0, bool)  # nodes one turn deeper, and which of them are complete

    def batch(depth, rows, chosen, **more):
        columns = {"depth": np.full(len(chosen), depth, np.int32), "ends": ends.take(pa.array(rows["ended"][chosen], mask=rows["ended"][chosen] < 0)),
                   **{c: rows[c][chosen] for c in FIGURES}, **more}
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(chosen), f.type) for f in ARROW], schema=ARROW)

    for depth in range(depths.max(), -1, -1):
        new = by_depth[cuts[depth]:cuts[depth + 1]]
        came = {"start": new, "end": new, "ended": np.where(ends.is_valid().to_numpy(zero_copy_only=False)[new], new, -1), **{c: figures[c][new] for c in FIGURES}}
        up = below | {"children": np.ones(len(done), np.int64), "ended": np.full(len(done), -1)}
        for c in FIGURES:  # an open node hands on its figures only once it is complete
            up[c] = np.where(done, up[c], np.iinfo(np.int64).max if c == "low" else 0)
        order = np.argsort(np.concatenate([up["start"], came["start"]]), kind="stable")
        both = {c: np.concatenate([up[c], came[c]])[order] for c in came}
        joins = (both["start"][1:] == both["end"][:-1] + 1) & (shared[both["start"][1:]] >= depth)
        first = np.flatnonzero(np.concatenate([[True], ~joins]))
        rows = {c: np.add.reduceat(both[c], first) for c in ("members", "children", "leaves", "saved")}
        rows |= {"low": np.minimum.reduceat(both["low"], first), "ended": np.maximum.reduceat(both["ended"], first), "start": both["start"][first],
                 "end": np.maximum.reduceat(both["end"], first)}
        awaited = np.add.reduceat(np.concatenate([np.zeros(len(done), np.int64), came["children"]])[order], first) > 0
        complete = np.full(len(first), True) if whole else (rows["start"] > 0) & (rows["end"] < n - 1)

        if done.any():
            group = np.empty(len(order), np.int64)
            group[order] = np.repeat(np.arange(len(first)), np.diff([*first, len(order)]))
            child = np.flatnonzero(done)
            above = group[child]
            keys = {g: _key(paths[rows["start"][g]][:depth * TURN]) for g in set(above[~complete[above]].tolist())}
            yield batch(depth + 1, below, child, key=[below["key"][i] for i in child.tolist()], parent_key=[keys.get(g) for g in above.tolist()],
                        parent=pa.array(rows["low"][above], mask=~complete[above]))
        left = np.flatnonzero(~complete & (rows["members"] > 0))
        if left.size:
            yield batch(depth, rows, left, path=[paths[i][:depth * TURN] for i in rows["start"][left].tolist()])

        last_text = [int.from_bytes(paths[i][depth * TURN - 8:depth * TURN]) if depth else 0 for i in rows["start"].tolist()]
        rows["saved"] = rows["saved"] + (rows["members"] - 1) * np.array(last_text, np.int64)
        rows["leaves"] = np.where(rows["children"] == 0, 1, rows["leaves"])
        rows["key"] = [_key(paths[i][:depth * TURN]) if a else None for i, a in zip(rows["start"].tolist(), awaited & complete, strict=True)]
        below, done = rows, complete
    if whole:
        yield batch(0, below, np.array([0]), key=below["key"])


def _peeler(whole: bool):
    def run(batches):
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        figures = {c: table.column(c).to_numpy() for c in FIGURES}
        small = []
        for found in peel(table.column("path").to_pylist(), figures, table.column("ends").combine_chunks(), whole):
            small.append(found)
            if sum(b.num_rows for b in small) >= 10_000 or len(small) >= 10_000:
                yield from pa.Table.from_batches(small).combine_chunks().to_batches()
                small = []
        if small:
            yield from pa.Table.from_batches(small).combine_chunks().to_batches()

    return run


def _sequences(batches):
    """One row per path from its sorted parts: members, smallest id and the hash of all ids."""
    path, members, low, digest = None, 0, None, None
    out = []

    def row():
        return {"path": path, "members": members, "low": low, "children": 0, "leaves": 0, "saved": 0, "ends": digest.hexdigest()}

    schema = pa.schema([("path", pa.binary()), *((c, pa.int64()) for c in FIGURES), ("ends", pa.string())])
    for batch in batches:
        for part in batch.to_pylist():
            if part["path"] != path:
                if digest:
                    out.append(row())
                path, members, low, digest = part["path"], 0, part["low"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part["ids"].encode())
            members += part["n"]
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if digest:
        yield pa.RecordBatch.from_pylist([row()], schema)


def conversation_paths(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """conv_id and path (``TURN`` bytes for each turn, in order) of each conversation of ``turns`` or ``also``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    unit = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), unit.alias("unit")).alias("turn"))
    if also is not None:
        rows = rows.unionByName(also.select("conv_id"), allowMissingColumns=True)
    units = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["unit"])  # null turn first
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(units, "")).alias("path"))


def conversation_trie(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations: one row per distinct sequence of first turns, the empty one included.

    ``turns`` needs conv_id (a whole number), turn, role and text; other columns are ignored. ``also`` may name further
    conversations in its conv_id, so that those without turns count. Turns are equal if role and text
    are; null counts as empty. They are ordered by turn, null first, ties by role and then by content digest.

    Returns conv_id (smallest of the conversations that begin so), depth, parent_conv_id (conv_id of the node one turn
    shorter), n_convs, n_children, n_leaves (childless nodes in its subtree, itself included), saved_bytes (sum over
    the subtree of (n_convs - 1) times the UTF-8 bytes of the last text: what sharing spares) and ends_sha256 (SHA-256 of
    the ids of conversations that end here, ascending, joined by commas). Repeated turns are turns of their own; rows
    without conv_id are left out. An empty table gives no node.
    """
    spark, folder = turns.sparkSession, work_root(turns.sparkSession)
    parts = conversation_paths(turns, also).groupBy("path", F.floor(F.col("conv_id") / IDS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("low"))
    parts = parts.repartition("path").sortWithinPartitions("path", "block")
    figures = ", ".join(f"{c} long" for c in FIGURES)
    parts.mapInArrow(_sequences, f"path binary, {figures}, ends string").write.parquet(f"{folder}/sequences")
    left, nodes, ranges, number = spark.read.parquet(f"{folder}/sequences"), None, math.inf, 0
    while ranges > 1:
        count = left.count()
        ranges = 1 if count <= LAST else min(math.ceil(math.sqrt(count) / 8), ranges // 2)  # fewer in each round
        dealt = left.coalesce(1) if ranges <= 1 else left.repartitionByRange(int(ranges), "path")
        dealt.sortWithinPartitions("path").mapInArrow(_peeler(ranges <= 1), NODES).write.parquet(f"{folder}/{number}")
        found = spark.read.parquet(f"{folder}/{number}")
        left = found.where("path is not null").select("path", *FIGURES, "ends")
        nodes = found.where("path is null") if nodes is None else nodes.unionByName(found.where("path is null"))
        number += 1
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("low").alias("found_parent"))
    nodes = (nodes.where("parent_key is null").withColumn("found_parent", F.lit(None).cast("long"))
             .unionByName(nodes.where("parent_key is not null").join(parents, "parent_key", "left")))
    return nodes.select(
        F.col("low").alias("conv_id"), "depth", F.coalesce("parent", "found_parent").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"),
        F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256"))
