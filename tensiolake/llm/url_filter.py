"""Allow and block lists for URLs, held in a cascade of Bloom filters.

The first filter holds all listed keys; the second holds the keys of the corpus that wrongly pass
the first; the third the listed keys that wrongly pass the second, and so on until none is wrong. As
the cascade is built from every key the corpus has, it answers exactly for all of them, and URLs are
judged in one pass without a join. It takes about ten bits for each listed key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType

from tensiolake.llm.components import stored

BITS_PER_KEY = 10
PROBES = 5


@dataclass(frozen=True)
class BloomCascade:
    """Filters as arrays of 64-bit words; odd ones hold listed keys, even ones others."""

    levels: list[np.ndarray]

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether keys are listed, given the two hashes of each."""
        out, open_ = np.full(len(a), len(self.levels) % 2 == 1), np.arange(len(a))
        for level, words in enumerate(self.levels):
            inside = _inside(words, level, a[open_], b[open_])
            out[open_[~inside]] = level % 2 == 1
            open_ = open_[inside]
        return out


def _inside(words: np.ndarray, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which keys pass one filter. Shifts give each level bits of its own: else two keys could pass
    for each other at every level."""
    inside = np.ones(len(a), bool)
    for k in range(PROBES):
        at = ((a >> level) + k * (b >> level)) % (len(words) * 64)
        inside &= (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
    return inside


def _hashes(key: str) -> list[str]:
    """SQL for two non-negative hashes of a key, small enough to add up PROBES of them."""
    return [f"xxhash64({key}) & {2**59 - 1}L", f"xxhash64({key}, 'again') & {2**59 - 1}L"]


def _passes(words: np.ndarray, level: int):
    @pandas_udf(BooleanType())
    def passes(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_inside(words, level, a.to_numpy(), b.to_numpy()))
    return passes


def build_cascade(keys: DataFrame) -> BloomCascade:
    """Build the cascade from all keys of a corpus: ``keys`` has key and listed (boolean).

    Repeated keys are folded, null ones ignored. Filter bits are set and merged by Spark; only
    the finished filters come to the driver.
    """
    a, b = _hashes("key")
    keys = stored(keys.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed"))
                  .selectExpr("listed", f"{a} as a", f"{b} as b"))
    own, other = keys.where("listed"), keys.where("not listed")
    levels: list[np.ndarray] = []
    while (n := own.count()) or not levels:
        words = max(1, -(-n * BITS_PER_KEY // 64))
        bits = own.selectExpr(f"explode(transform(sequence(0, {PROBES - 1}), k -> (shiftright(a, {len(levels)}) + k * shiftright(b, {len(levels)})) % {words * 64})) as at")
        bits = bits.groupBy((F.col("at") / 64).cast("long").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits"))
        filled = np.zeros(words, np.uint64)
        for word, value in bits.toPandas().itertuples(index=False):
            filled[word] = np.int64(value).view(np.uint64)
        levels.append(filled)
        own, other = stored(other.where(_passes(filled, len(levels) - 1)("a", "b"))), own
    return BloomCascade(levels)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], unwanted: list[str]) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` holds (host, path, verdict): a rule fits its host and all subdomains if the path starts
    with the rule's, and the longest that fits wins. Where none fits, a page is blocked if its host, or
    a domain above it, has a label with one of the ``unwanted`` words (between hyphens), else allowed.
    Returns page_id, url, host, path, rule (host and path; null if none fits) and verdict. A null URL, or one without ``://``, has an
    empty host and path and is allowed. Repeated rows give repeated result rows.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    found = pages.select("page_id", "url", F.coalesce(rest, F.lit("")).alias("rest"))
    found = found.select("page_id", "url", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), letters, letters.lower()).alias("host"),
                         F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))
    lengths = sorted({len(path) for _, path, _ in rules})
    labels = "split(host, '[.]')"
    domains = f"transform(sequence(1, size({labels})), i -> array_join(slice({labels}, i, size({labels})), '.'))"
    starts = f"filter(array({', '.join(map(str, lengths))}), n -> n <= char_length(path))" if rules else "cast(array() as array<int>)"
    # domains alone are keys of the unwanted list, those with a start of the path keys of the rules
    found = found.withColumn("domains", F.expr(domains)).withColumn("keys", F.expr(
        f"concat(domains, flatten(transform(domains, d -> transform({starts}, n -> concat(d, substr(path, 1, n))))))"))
    verdicts = {host + path: verdict for host, path, verdict in rules}
    keys = found.select(F.explode("keys").alias("key")).distinct()
    bad = F.arrays_overlap(F.split(F.regexp_extract("key", "^[^./]*", 0), "-"), F.array(*map(F.lit, unwanted)).cast("array<string>"))
    cascade = build_cascade(keys.withColumn("listed", F.when(F.contains("key", F.lit("/")), F.col("key").isin(list(verdicts))).otherwise(bad)))

    @pandas_udf(ArrayType(BooleanType()))
    def listed(a: pd.Series, b: pd.Series) -> pd.Series:
        sizes = a.map(len).to_numpy()
        if not sizes.sum():
            return a
        held = cascade.holds(np.concatenate(a.to_numpy()), np.concatenate(b.to_numpy()))
        return pd.Series(np.split(held, np.cumsum(sizes)[:-1]))

    a, b = _hashes("k")
    found = found.withColumn("held", listed(F.expr(f"transform(keys, k -> {a})"), F.expr(f"transform(keys, k -> {b})")))
    found = found.withColumn("hits", F.expr("filter(keys, (k, i) -> held[i])"))
    longest = F.expr("array_max(transform(filter(hits, k -> contains(k, '/')), k -> struct(char_length(k) as n, k as key))).key")
    known = F.create_map(*[F.lit(x) for pair in verdicts.items() for x in pair]) if verdicts else F.create_map(F.lit(""), F.lit(""))
    default = F.when(F.exists("hits", lambda k: ~F.contains(k, F.lit("/"))), "block").otherwise("allow")
    return (found.withColumn("rule", longest)
            .select("page_id", "url", "host", "path", "rule", F.coalesce(F.try_element_at(known, "rule"), default).alias("verdict")))
