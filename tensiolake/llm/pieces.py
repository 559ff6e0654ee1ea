"""Encoding text to SentencePiece ids with the N best segmentations, and decoding ids to text.

A model's pieces never run from a word into the blanks or marks behind it, so a text falls into
units (blanks, marks, letters), and the best segmentation of a text joins those of its units. New units are solved together:
a forward Viterbi pass over all units of one length gives each one's best segmentation and how much
worse its second best is. The N best segmentations of a text can differ from the best one only in
the N - 1 places where that costs least; those units are searched backward by A*, for which the
forward scores are exact estimates, and the cheapest combinations are taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Units a task remembers; beyond it, it starts anew.
REMEMBERED = 200_000
BLOCK_CHARS = 1 << 21
#: What a character without a piece costs more than the worst piece; it is written as bytes.
UNKNOWN_COST = 10.0
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Pieces with blanks written as blanks, log-probability scores, and the ids of single bytes."""

    ids: dict[str, int]
    scores: np.ndarray
    bytes_: list[int]
    prefix: str
    control: frozenset[int]

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @cached_property
    def unknown(self) -> float:
        return float(min(self.scores[i] for i in self.ids.values())) - UNKNOWN_COST

    @cached_property
    def unit(self) -> re.Pattern:
        """Matches a text's units: blanks, then marks, then anything else.

        Marks are the characters that no piece has behind anything but blanks and marks.
        """
        marks = {chr(c) for c in range(128) if not chr(c).isalnum()} - {" "}
        while late := {b for piece in self.ids for a, b in zip(piece, piece[1:]) if b in marks and a != " " and a not in marks}:
            marks -= late
        if not marks:
            return re.compile(r" *[^ ]+| +")
        own = "".join(map(re.escape, sorted(marks)))
        return re.compile(f" *[{own}]*[^ {own}]+| *[{own}]+| +")

    @cached_property
    def written(self) -> list[bytes]:
        out = [b""] * len(self.scores)
        for piece, i in self.ids.items():
            out[i] = piece.encode()
        for byte, i in enumerate(self.bytes_):
            out[i] = bytes([byte])
        return out

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all pieces in order, their ids, and which leading 20 bits occur in them."""
        hashes = np.zeros(len(self.ids), np.uint64)
        for k, piece in enumerate(self.ids):
            h = 0
            for c in piece:
                h = (h * int(_BASE) + ord(c) + 1) % 2**64
            hashes[k] = h
        order = np.argsort(hashes)
        some = np.zeros(1 << 20, bool)
        some[hashes >> np.uint64(44)] = True
        return hashes[order], np.fromiter(self.ids.values(), np.int32)[order], some

    def decode(self, ids) -> str:
        """The text that ``ids`` stand for."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(self.prefix)

    @lru_cache(maxsize=10_000)
    def best(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations of a unit as (score, ids), best first.

        Scores are summed as whole numbers of 2**-20: equal totals are then exactly equal, and of
        those the search follows the one nearest its end.
        """
        ends: list[list] = [[] for _ in range(len(unit) + 1)]
        forward = [0]
        for end in range(1, len(unit) + 1):
            for start in range(max(0, end - self.longest), end):
                i = self.ids.get(unit[start:end])
                if i is not None:
                    ends[end].append((start, round(self.scores[i] * 2**20), (i,)))
                elif start == end - 1:
                    own = tuple(self.bytes_[b] for b in unit[start].encode("utf-8", "replace"))
                    ends[end].append((start, round(self.unknown * 2**20), own))
            forward.append(max(forward[s] + cost for s, cost, _ in ends[end]))
        # (estimate, place, number, sum behind, ids from here on as nested pairs)
        agenda, found, number = [(-forward[-1], len(unit), 0, 0, None)], [], count(1)
        while agenda and len(found) < n:
            total, at, _, behind, path = heappop(agenda)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-total / 2**20, tuple(ids)))
            for start, cost, own in ends[at]:
                heappush(agenda, (-(forward[start] + cost + behind), start, next(number), cost + behind, (own, path)))
        return found


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file on the driver.

    Scores of unigram models are log-probabilities. Those of BPE models are merge ranks; a piece then
    gets the probability that Zipf's law gives its rank. Raises ValueError for
    models that change text before encoding or whose pieces span words.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError("the model changes text before encoding; decoding could not restore it")
    ids = {p.piece.replace("▁", " "): i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    if any(" " in piece.lstrip(" ") for piece in ids):
        raise ValueError("the model has pieces that span words")
    bytes_ = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
    if len(bytes_) != 256:
        raise ValueError("the model has no pieces for single bytes")
    scores = np.array([p.score for p in proto.pieces], float)
    if proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE:
        ranks = np.maximum(-scores, 0) + 1
        scores = -np.log(ranks) - np.log((1 / ranks[list(ids.values())]).sum())
    control = frozenset(i for i, p in enumerate(proto.pieces) if p.type in (kinds.CONTROL, kinds.UNKNOWN))
    return PieceModel(ids, scores, bytes_, " " if rules.add_dummy_prefix else "", control)


def _viterbi(model: PieceModel, units: list[str], second: bool) -> Iterator[tuple]:
    """(places, ids in a row, how many each has, scores, gaps) for groups of units of one length.

    A gap is how much worse the second-best segmentation is; infinite if there is none.
    """
    hashes, found, some = model.table
    single = np.array(model.bytes_, np.int32)
    lengths = np.array([len(u) for u in units])
    for length in np.unique(lengths).tolist():
        same, widest = np.flatnonzero(lengths == length), min(model.longest, length)
        step = max(1, 2_000_000 // (length * widest))
        for places in (same[k:k + step] for k in range(0, len(same), step)):
            text = "".join([units[k] for k in places.tolist()])
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).T
            n, all_ = len(places), np.arange(len(places))
            rolling = np.zeros((length + 1, n), np.uint64)
            for e in range(length):
                rolling[e + 1] = rolling[e] * _BASE + codes[e] + np.uint64(1)
            piece = np.full((widest + 1, length + 1, n), -1, np.int32)
            cost = np.full((widest + 1, length + 1, n), -np.inf, np.float32)
            cost[1, 1:] = model.unknown
            for w in range(1, widest + 1):
                own = (rolling[w:] - rolling[:length + 1 - w] * np.uint64(pow(int(_BASE), w, 2**64))).ravel()
                held = np.flatnonzero(some[own >> np.uint64(44)])
                at = np.minimum(np.searchsorted(hashes, own[held]), len(hashes) - 1)
                hit = hashes[at] == own[held]
                held, at = held[hit] + w * n, at[hit]
                piece[w].ravel()[held], cost[w].ravel()[held] = found[at], model.scores[found[at]]
            forward, back = np.full((length + 1, n), -np.inf, np.float32), np.zeros((length + 1, n), np.int32)
            forward[0] = 0
            for e in range(1, length + 1):
                for w in range(min(widest, e), 0, -1):
                    reached = forward[e - w] + cost[w, e]
                    np.copyto(back[e], w, where=reached > forward[e])
                    np.maximum(forward[e], reached, out=forward[e])
            end, path, used = np.full(n, length), [], []
            while (end > 0).any():
                w = back[end, all_]
                own = piece[w, end, all_]
                code = codes[end - 1, all_].astype(np.int32)
                own = np.where(own >= 0, own, np.where(code < 128, single[np.minimum(code, 127)], -3 - code))
                path.append(np.where(end > 0, own, -2))
                used.append((w, end))
                end = end - w
            gaps = np.full(n, np.inf)
            if second:
                for w, at in used:
                    cost[w, at, all_] = -np.inf
                behind, other = np.full((length + 1, n), -np.inf, np.float32), np.full((length + 1, n), -np.inf, np.float32)
                behind[length] = 0
                step_of = np.zeros((length + 1, n), np.int32)  # the best path's edge that ends here
                for w, at in used:
                    step_of[at, all_] = w
                for e in range(length, 0, -1):
                    for w in range(1, min(widest, e) + 1):
                        reached = cost[w, e] + behind[e]
                        other[0] = np.maximum(other[0], forward[e - w] + reached)
                        np.maximum(behind[e - w], reached, out=behind[e - w])
                    own = np.flatnonzero(step_of[e])
                    start = e - step_of[e, own]
                    behind[start, own] = np.maximum(behind[start, own], forward[e, own] - forward[start, own] + behind[e, own])
                gaps = np.maximum(forward[length].astype(float) - other[0], 0)
            rows = np.array(path[::-1], np.int32).T
            counts, ids = (rows != -2).sum(1), rows[rows != -2]
            if (ids < 0).any():  # characters of several bytes
                wide = [list(chr(-3 - i).encode("utf-8", "replace")) if i < 0 else [] for i in ids.tolist()]
                owner, sizes = np.repeat(all_, counts), np.array([len(x) or 1 for x in wide])
                ids = np.array([i for x, own in zip(wide, ids.tolist(), strict=True) for i in (single[x] if x else (own,))], np.int32)
                counts = np.bincount(owner, sizes, minlength=n).astype(np.int64)
            yield places, ids, counts, forward[length], gaps


class Encoder(dict):
    """Encodes texts, remembering units already solved: unit -> number."""

    def __init__(self, model: PieceModel, n_best: int):
        super().__init__()
        self.model, self.n_best = model, n_best
        self._forget()

    def _forget(self):
        self.clear()
        self.units: list[str] = []
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.sizes, self.scores, self.gaps = np.zeros(0, np.int64), np.zeros(0), np.zeros(0)

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self.units)
        self.units.append(unit)
        return number

    def _solve(self):
        known = len(self.at)
        new = self.units[known:]
        if not new:
            return
        at, sizes, scores, gaps = (np.zeros(len(new), t) for t in (np.int64, np.int64, float, float))
        ids, end = [self.ids], len(self.ids)
        for places, own, counts, score, gap in _viterbi(self.model, new, self.n_best > 1):
            at[places] = end + np.cumsum(counts) - counts
            sizes[places], scores[places], gaps[places] = counts, score, gap
            ids.append(own)
            end += len(own)
        self.ids, self.at = np.concatenate(ids), np.append(self.at, at)
        self.sizes, self.scores, self.gaps = np.append(self.sizes, sizes), np.append(self.scores, scores), np.append(self.gaps, gaps)

    def encode(self, texts: list[str]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The best segmentations of each text as (score, ids), best first."""
        if len(self) > REMEMBERED:
            self._forget()
        find, prefix = self.model.unit.findall, self.model.prefix
        numbers = [np.fromiter(map(self.__getitem__, find(prefix + t)), np.int64) if t else np.zeros(0, np.int64) for t in texts]
        self._solve()
        for own in numbers:
            yield self._combine(own)

    def _combine(self, numbers: np.ndarray) -> list[tuple[float, np.ndarray]]:
        if not len(numbers):
            return [(0.0, np.zeros(0, np.int32))]
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        best = self.ids[np.repeat(self.at[numbers] - ends + sizes, sizes) + np.arange(ends[-1])]
        total = float(self.scores[numbers].sum())
        found = [(total, best)]
        if self.n_best == 1:
            return found
        gaps, most = self.gaps[numbers], self.n_best - 1
        near = np.argpartition(gaps, most - 1)[:most] if len(gaps) > most else np.arange(len(gaps))
        ways = [(0.0, ())]  # cheapest combinations so far: cost, replaced stretches with their ids
        for k in near[np.isfinite(gaps[near])].tolist():
            start, end = int(ends[k] - sizes[k]), int(ends[k])
            own, score = tuple(best[start:end].tolist()), self.scores[numbers[k]]
            others = [(max(0.0, float(score - s)), ((start, end, ids),))
                      for s, ids in self.model.best(self.units[numbers[k]], self.n_best) if ids != own]
            ways = nsmallest(self.n_best, ((a + b, x + y) for a, x in ways for b, y in [(0.0, ()), *others]))
        for cost, places in ways[1:]:
            parts, at = [], 0
            for start, end, ids in sorted(places):
                parts += [best[at:start], np.array(ids, np.int32)]
                at = end
            found.append((total - cost, np.concatenate([*parts, best[at:]])))
        return found


def _blocks(column: pd.Series) -> Iterator[list[str]]:
    part, size = [], 0
    for text in column:
        part.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_texts(docs: DataFrame, model: PieceModel, n_best: int = 2) -> DataFrame:
    """Encode every document's whole text and decode it again.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, ids (best
    segmentation), n_pieces, score (its log-probability), other_ids and other_scores (the next best
    segmentations, up to n_best in all) and restored (decoding ids gives the text back). A null text
    has null in all but doc_id; an empty one has no ids, score 0 and is restored.
    """
    def encode(batches):
        encoder = Encoder(model, n_best)
        for batch in batches:
            ids = iter(batch["doc_id"].tolist())
            for texts in _blocks(batch["text"]):
                rows = []
                for text, found in zip(texts, encoder.encode([t or "" for t in texts]), strict=True):
                    if text is None:
                        rows.append((next(ids), None, None, None, None, None, None))
                        continue
                    (score, best), *others = found
                    rows.append((next(ids), best, len(best), score, [x for _, x in others], [s for s, _ in others],
                                 model.decode(best.tolist()) == text))
                out = pd.DataFrame(rows, columns=columns)
                yield out.astype({"n_pieces": "Int64", "restored": "boolean"})

    # doc_id passes as text: with nulls, pandas would make it a rounded float
    schema = ("doc_id string, ids array<int>, n_pieces long, score double, other_ids array<array<int>>, "
              "other_scores array<double>, restored boolean")
    columns = [x.split()[0] for x in schema.split(", ")]
    return docs.selectExpr("cast(doc_id as string) as doc_id", "text").mapInPandas(encode, schema).withColumn(
        "doc_id", F.col("doc_id").cast("long"))
