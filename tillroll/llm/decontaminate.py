"""Find documents that contain the texts of a benchmark, whole or in reordered parts.

Documents and benchmark items are compared as words (lower case, without
punctuation).  Runs of five words that both share are the seeds.  Where a
document holds seeds of an item, greedy string tiling marks the longest
matches first, each word once, searching by running Karp-Rabin hashes, and
the share of the item's words under tiles decides.  Tiles may stand in any
order, so a shuffled passage counts as much as a straight copy.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import Shared, one_by_one

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000

HITS = "array<struct<item_id: bigint, coverage: double>>"


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` ids."""
    n = len(ids) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _BASE + ids[k : k + n]
    return total


def tiles(item: list[int], text: list[int], shortest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(start in item, start in text, length)`` of the tiles, longest first.

    Ids of zero or less never match.  The search length halves from the
    item's length down to ``shortest`` and jumps up when a longer match turns up.
    There it stays until nothing new is marked, since a tile may leave free a
    part of a match that it overlaps.
    """
    item_free, text_free = [x > 0 for x in item], [x > 0 for x in text]
    found: list[tuple[int, int, int]] = []
    size = max(shortest, len(item) // 2)
    modulus, base = (1 << 61) - 1, 1_000_003

    def starts(ids: list[int], free: list[bool], size: int):
        """``(hash, start)`` of every free run of ``size`` ids, the hash rolled from one to the next."""
        lead, total, run = pow(base, size - 1, modulus), 0, 0
        for k, x in enumerate(ids):
            if not free[k]:
                total, run = 0, 0
                continue
            if run >= size:
                total -= ids[k - size] * lead
            total, run = (total * base + x) % modulus, run + 1
            if run >= size:
                yield total, k - size + 1

    while True:
        table = defaultdict(list)
        for total, start in starts(text, text_free, size):
            table[total].append(start)
        matches, longest = [], 0
        for total, p in starts(item, item_free, size):
            for t in table.get(total, ()):
                n = 0
                while (p + n < len(item) and t + n < len(text) and item[p + n] == text[t + n]
                       and item_free[p + n] and text_free[t + n]):
                    n += 1
                if n >= size:
                    matches.append((n, p, t))
                    longest = max(longest, n)
        if longest > 2 * size:
            size = longest
            continue
        before = len(found)
        for n, p, t in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if all(item_free[p : p + n]) and all(text_free[t : t + n]):
                item_free[p : p + n] = text_free[t : t + n] = [False] * n
                found.append((p, t, n))
        if size == shortest and len(found) == before:
            return found
        size = max(shortest, size // 2)


def _finder(block: tuple[list, int, float]):
    """A function from a text to the items it covers, for ``(rows, shortest, coverage)`` of one block of the benchmark."""
    rows, shortest, coverage = block
    vocabulary: dict[str, int] = {}
    items, seeds = {}, defaultdict(set)
    for item_id, text in rows:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)]
        if ids:
            items[len(items)] = (item_id, ids)
    for key, (_, ids) in items.items():
        for seed in _rolling(np.array(ids, np.uint64), min(shortest, len(ids))).tolist():
            seeds[min(shortest, len(ids)), seed].add(key)
    by_length = {n: np.array(sorted(s for m, s in seeds if m == n), np.uint64) for n in {m for m, _ in seeds}}

    def find(text: str | None) -> list[dict]:
        ids = np.fromiter((vocabulary.get(w, 0) for w in words(text)), np.uint64)
        candidates: set[int] = set()
        shared = np.zeros(len(ids), bool)
        for length, known in by_length.items():
            full = np.convolve(ids > 0, np.ones(length, int), "valid") == length if len(ids) >= length else np.zeros(0, bool)
            at = np.flatnonzero(full)
            if not len(at):
                continue
            hashes = _rolling(ids, length)[at]
            hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            for seed in set(hashes[hit].tolist()):
                candidates |= seeds[length, seed]
            for k in range(length):
                shared[at[hit] + k] = True
        if not candidates:
            return []
        # Words outside every seed can't be in a tile: one barrier stands for a run of them.
        kept = np.where(shared, ids.astype(np.int64), 0)
        kept = kept[(kept > 0) | np.r_[True, kept[:-1] > 0]].tolist()
        out = []
        for key in candidates:
            item_id, item = items[key]
            share = sum(n for _, _, n in tiles(item, kept, min(shortest, len(item)))) / len(item)
            if share >= coverage:
                out.append({"item_id": item_id, "coverage": share})
        return sorted(out, key=lambda x: (x["item_id"] is None, x["item_id"]))

    return find


def _search(finder: Shared):
    """A column function from texts to their hits in one block of the benchmark."""

    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
        return pa.array([finder.get()(x) for x in one_by_one(texts)], kind)

    return F.arrow_udf(find, HITS)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, out: str, shortest: int = 5, coverage: float = 0.5,
                        text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``out`` to ``docs``: the benchmark items whose words the text covers to at least ``coverage``.

    Tiles have at least ``shortest`` words; an item with fewer words must
    appear whole.  Items without words and null or empty texts match nothing;
    repeated items are each reported.  The benchmark is searched in blocks of
    bounded size, one pass over the documents each, so it may outgrow memory.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    hits = None
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block)
        rows = [tuple(r) for r in part.select(F.col(item_col).cast("long"), item_text).collect()]
        found = _search(Shared(spark, (rows, shortest, coverage), _finder))(F.col(text_col))
        hits = found if hits is None else F.concat(hits, found)
    return docs.withColumn(out, hits)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``doc_id, item_id, coverage``: one row per document and benchmark item that it contains."""
    found = with_benchmark_hits(docs.select(F.col(id_col).cast("long").alias("doc_id"), "text"), benchmark, "hits", **options)
    return found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.item_id", "hit.coverage")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with their columns."""
    mark = "_benchmark_hits"
    found = with_benchmark_hits(docs, benchmark, mark, **options)
    return found.filter(F.size(mark) == 0).drop(mark)
