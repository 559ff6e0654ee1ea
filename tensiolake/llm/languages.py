"""Languages of documents as mixtures, from counts of three-letter sequences.

Training counts letter sequences per labelled language over all given documents. A document's
text is then read as a mixture: expectation-maximisation estimates the share of each language
that best explains its sequences. The languages it is said to hold are the smallest set that a
penalised likelihood prefers: a further language must explain the text better by more than
``PENALTY`` times the logarithm of the text's length. The predicted language has the largest share.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

UNKNOWN = "und"
BITS = 16
ROUNDS = 12
PENALTY = 3.0
SMOOTHING = 0.2
BLOCK_CHARS = 1 << 20

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point whether it is a letter; made once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _blocks(texts: pd.Series):
    """Slices of about BLOCK_CHARS characters, as lists of whole texts; nulls become empty."""
    part, size = [], 0
    for text in texts.fillna(""):
        part.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all three-letter sequences in text order, how many each text has, which have a letter.

    Runs of anything but letters count as one blank; sequences around blanks tell word ends.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *map(len, lowered)])
    letter = _is_letter()[codes]
    some = np.logical_or.reduceat(letter, starts[:-1])
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[starts[:-1]] = True
    sizes = np.add.reduceat(keep, starts[:-1], dtype=np.int64)
    codes = np.where(letter, codes, np.uint32(32))[keep]
    key = codes * np.uint32(0x9E3779B1)
    key[:-2] += codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    key ^= key >> np.uint32(15)
    key *= np.uint32(0x27D4EB2F)
    key >>= np.uint32(32 - BITS)
    # none starts at a text's last two places, and none counts in a text without letters
    ends = np.cumsum(sizes)
    inside = np.ones(len(key), bool)
    inside[ends - 1] = inside[np.maximum(ends - 2, 0)] = False
    counts = np.where(some, sizes - 2, 0)
    if not some.all():
        inside &= np.repeat(some, sizes)
    return key[inside], counts, some


@dataclass(frozen=True)
class LanguageModel:
    """Probability of each hashed letter sequence (columns) in each language (rows)."""

    languages: list[str]
    likelihood: np.ndarray


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count letter sequences over all rows of ``docs`` with a text and a language.

    The model holds 65,536 numbers per language, which is what reaches the driver.
    """
    def count(batches):
        found = defaultdict(lambda: np.zeros(1 << BITS, np.int64))
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for part in _blocks(texts):
                    found[name] += np.bincount(_sequences(part)[0], minlength=1 << BITS)
        for name, counts in found.items():
            held = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "sequence": held, "n": counts[held]})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = (rows.mapInPandas(count, "lang string, sequence int, n long")
              .groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << BITS), SMOOTHING)
    table[np.searchsorted(languages, counts["lang"]), counts["sequence"]] += counts["n"]
    return LanguageModel(languages, (table / table.sum(1, keepdims=True)).astype(np.float32))


def _shares(likelihood, counts, sizes, starts, shares):
    """Expectation-maximisation from ``shares`` (languages, texts); also the log-likelihood reached."""
    total = np.add.reduceat(counts, starts)
    for _ in range(ROUNDS):
        parts = [p * np.repeat(s, sizes) for p, s in zip(likelihood, shares, strict=True)]
        weight = counts / sum(parts)
        shares = np.array([np.add.reduceat(p * weight, starts) for p in parts]) / total
    explained = sum(p * np.repeat(s, sizes) for p, s in zip(likelihood, shares, strict=True))
    return shares, np.add.reduceat(counts * np.log(explained), starts)


def mixtures(model: LanguageModel, texts: list[str]) -> list[tuple[str, float, list[str]]]:
    """(language, its share, languages held, largest share first) of each text."""
    out = [(UNKNOWN, 0.0, [])] * len(texts)
    sequence, found, _ = _sequences(texts)
    if not len(sequence) or not model.languages:
        return out
    keys = np.sort(np.repeat(np.arange(len(texts)) << BITS, found) | sequence)
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, counts = keys[at], np.diff(at, append=len(keys)).astype(np.float32)
    held, starts, sizes = np.unique(keys >> BITS, return_index=True, return_counts=True)
    likelihood = model.likelihood[:, keys & ((1 << BITS) - 1)]
    n = len(model.languages)
    full, most = _shares(likelihood, counts, sizes, starts, np.full((n, len(held)), 1 / n, np.float32))
    order = np.argsort(-full, axis=0, kind="stable")
    place = np.argsort(order, axis=0)
    single = np.array([np.add.reduceat(counts * np.log(p), starts) for p in likelihood])
    best = np.take_along_axis(single, order[:1], 0)[0]
    size, chosen = np.ones(len(held), int), full.copy()
    # neighbouring sequences overlap, so a third of them counts as independent
    cost = 3 * PENALTY * np.log(np.add.reduceat(counts, starts) + 1)
    for k in range(2, n + 1):
        # all languages together bound what k of them can explain
        open_ = np.flatnonzero((size == k - 1) & (most - best > cost))
        if not len(open_):
            break
        rows = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in open_])
        begin = np.cumsum([0, *sizes[open_[:-1]]])
        allowed = (place[:, open_] < k) / np.float32(k)
        shares, fit = _shares(likelihood[:, rows], counts[rows], sizes[open_], begin, allowed)
        better = fit - best[open_] > cost[open_]
        size[open_[better]], best[open_[better]] = k, fit[better]
        chosen[:, open_[better]] = shares[:, better]
    for i, doc in enumerate(held):
        names = sorted(order[:size[i], i], key=lambda j: (-chosen[j, i], model.languages[j]))
        out[doc] = (model.languages[names[0]], min(1.0, float(full[names[0], i])), [model.languages[j] for j in names])
    return out


def language_of(model: LanguageModel, text: str | Column) -> Column:
    """Struct (lang, score, langs) of a text column: ``und`` with score 0 for null or no letter."""
    kind = (StructType().add("lang", StringType()).add("score", DoubleType()).add("langs", ArrayType(StringType())))

    @pandas_udf(kind)
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [x for part in _blocks(texts) for x in mixtures(model, part)]
        return pd.DataFrame(found, columns=["lang", "score", "langs"])

    # Declared so, Spark reads each text once and not again, in a second Python worker, for a condition on the language.
    return find.asNondeterministic()(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language; learn from two thirds of the labelled ones.

    ``docs`` needs doc_id, text and lang. A document is held out from learning if the crc32 of its
    doc_id's digits leaves 1 when divided by 3. Returns doc_id, held_out, lang_pred, score (share of
    the text in that language) and langs (all languages held). A text that is null or has no letter
    gets ``und`` and score 0; so does every text if nothing can be learned. Documents without
    doc_id are neither held out nor learned from. Repeated rows give repeated result rows.
    """
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = learn_languages(docs.where(third != 1))
    found = docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), language_of(model, "text").alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), "f.score", "f.langs")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that are null or have no letter; a missing lang is filled in.

    Learns from all labelled documents; if there are none, a missing lang stays null. Returns the same columns.
    """
    found = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), language_of(learn_languages(docs), "text").alias("f"))
    lang = F.coalesce("row.lang", F.nullif("f.lang", F.lit(UNKNOWN)))
    return (found.where((F.col("f.lang") != UNKNOWN) | F.col("row.text").rlike(r"\p{L}"))
            .select(F.col("row").withField("lang", lang).alias("row")).select("row.*"))
