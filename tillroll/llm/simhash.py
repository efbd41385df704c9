"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint within ``d`` bits of another agrees with it on at least two of
``d + 2`` blocks of bits.  So the upper nodes of the index are the bit
patterns of all pairs of blocks: fingerprints that share a masked pattern meet
in one group.  Below, a group lies in Gray order, where neighbours differ in
few bits; nodes over runs of neighbours keep the bits that all members share.
Two nodes are compared by the differences in their shared bits: groups already
too far apart are dropped whole, and groups that can't be too far apart are
linked whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import one_by_one, pin
from tillroll.llm.components import connected_components

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of word shingles; a text without words has 0.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text
    shorter than a shingle counts as one.  A bit is set if it is set in over half of the hashes.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts, ends = (ends - sizes)[:n], ends[-n:]
    del words, sizes
    counts = np.zeros(64, np.int64)
    for k in range(0, n, _AT_ONCE):
        parts = map(joined.__getitem__, map(slice, starts[k : k + _AT_ONCE].tolist(), ends[k : k + _AT_ONCE].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64, min(_AT_ONCE, n - k))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n).view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x, shingle) for x in one_by_one(texts)], pa.int64())

    return F.arrow_udf(compute, "long")(text)


def _gray_rank(code: Column) -> Column:
    """Position of a code in the Gray sequence, as a signed number in the same order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def _masks(distance: int) -> list[int]:
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


_FANOUT = 4
_PAIRS = 1 << 16


class _Groups:
    """Index over groups of codes in Gray order, and the links found so far."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes, self.label = codes, np.arange(len(codes))
        # Levels from single codes up to one node per group: first member, bits set in all, bits set in any, first child.
        starts, ones, some, group = np.arange(len(codes)), codes, codes, groups
        self.levels = [(starts, ones, some, None)]
        while len(starts) > len(np.unique(group)):
            first = np.r_[True, group[1:] != group[:-1]]
            place = np.arange(len(group)) - np.maximum.accumulate(np.where(first, np.arange(len(group)), 0))
            cut = np.flatnonzero(place % _FANOUT == 0)
            starts, group = starts[cut], group[cut]
            ones, some = np.bitwise_and.reduceat(ones, cut), np.bitwise_or.reduceat(some, cut)
            self.levels.append((starts, ones, some, np.r_[cut, len(place)]))

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give both ends of the links the smaller label until they agree."""
        while True:
            x, y = self.label[a], self.label[b]
            differ = x != y
            if not differ.any():
                return
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(jumped := self.label[self.label], self.label):
                self.label = jumped

    def link(self, distance: int) -> np.ndarray:
        """Label every code with the first code it is linked to, directly or through others of its group."""
        top = len(self.levels) - 1
        every = np.arange(len(self.levels[top][0]))
        stack = [(top, every[k : k + _PAIRS], every[k : k + _PAIRS]) for k in range(0, len(every), _PAIRS)]
        while stack:
            level, a, b = stack.pop()
            starts, ones, some, children = self.levels[level]
            shared = ~((ones[a] ^ some[a]) | (ones[b] ^ some[b]))
            apart = np.bitwise_count((ones[a] ^ ones[b]) & shared)
            near = apart <= distance
            a, b, free = a[near], b[near], np.bitwise_count(~shared[near])
            whole = apart[near] + free <= distance
            if level == 0:
                self._join(a, b)
                continue
            ends = np.r_[starts[1:], len(self.codes)]
            for x, y in ((a[whole], b[whole]), (b[whole], a[whole])):
                size = ends[x] - starts[x]
                members = np.arange(size.sum()) + np.repeat(starts[x] - np.cumsum(size) + size, size)
                self._join(members, np.repeat(starts[y], size))
            a, b = a[~whole], b[~whole]
            for i in range(_FANOUT):
                for j in range(_FANOUT):
                    x, y = children[a] + i, children[b] + j
                    ok = (x < children[a + 1]) & (y < children[b + 1]) & ((a != b) | (x <= y))
                    x, y = x[ok], y[ok]
                    for k in range(0, len(x), _PAIRS):
                        stack.append((level - 1, x[k : k + _PAIRS], y[k : k + _PAIRS]))
        return self.label


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """``a, b`` links that connect all distinct ``code`` values within ``distance`` bits of each other.

    Of a group whose members are linked among themselves, each member gets one link only.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in _masks(distance)])
    upper = codes.select("code", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("code").bitwiseAND(F.col("bits")).alias("pattern"), "code")
    ordered = upper.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", _gray_rank(F.col("code")))

    def links(mask: np.ndarray, pattern: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        groups = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
        crowd = np.bincount(groups)[groups] > 1
        code, groups = code[crowd], groups[crowd]
        label = _Groups(code.view(np.uint64), groups).link(distance) if len(code) else np.zeros(0, int)
        other = label != np.arange(len(code))
        return pa.RecordBatch.from_pydict({"a": code[other], "b": code[label[other]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        waiting, size = [], 0
        for batch in batches:
            waiting.append([c.to_numpy() for c in batch.columns])
            size += len(batch)
            if size < max(100_000, len(held[0])):
                continue
            held = [np.concatenate(x) for x in zip(held, *waiting)]
            waiting, size = [], 0
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield links(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        held = [np.concatenate(x) for x in zip(held, *waiting)]
        if len(held[0]):
            yield links(*held)

    return ordered.mapInArrow(run, "a long, b long")


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """``print, root, component_id`` for every distinct fingerprint of ``doc_id, print`` rows; ``root`` names the component."""
    codes = pin(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(codes.select(F.col("print").alias("code")), distance))
    rooted = codes.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root").select("print", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints at most ``distance`` bits apart are linked; ``component_id``
    is the smallest ``doc_id`` reachable over links.  Null and empty texts have fingerprint
    zero and are linked like any other; a null ``doc_id`` never becomes a component's id unless it is alone.
    """
    prints = pin(docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("print")))
    return prints.join(_components(prints, distance), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each component of near-duplicates: the one with the smallest ``doc_id``.

    Null ids come last.  Different texts under one id, or without an id, are
    different documents; of rows with equal id and text one stays.
    """
    key = F.xxhash64("doc_id", "text")
    prints = pin(docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"), fingerprint(F.col("text"), shingle).alias("print")))
    kept = prints.join(_components(prints, distance), "print").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("k")).select(F.col("k.key").alias("_kept"))
    chosen = docs.withColumn("_key", key).join(kept, F.col("_key") == F.col("_kept"))
    # By the key of the join, so that the texts are shuffled once.
    one = F.row_number().over(Window.partitionBy("_key").orderBy("_kept"))
    return chosen.withColumn("_copy", one).filter("_copy = 1").select(*docs.columns)
