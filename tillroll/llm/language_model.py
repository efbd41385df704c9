"""Log probability of texts by prediction by partial matching over bytes.

Training counts which byte follows each context of ``ORDER`` bytes; shorter
contexts are sums of these.  A byte is predicted in the longest known context.
If it never followed there, the model pays for an escape (half a count for
each distinct byte of the context) and asks the next shorter context, leaving
out the bytes that the longer one had seen.  The code
length of a document is the sum over its bytes and its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import Lookup, Shared, pin, slices

ORDER = 5

#: Counted contexts with their byte that one pass over the documents holds in memory.
BLOCK_EVENTS = 8_000_000

#: Words whose counts are sent to the executors; all others are joined.
FREQUENT_WORDS = 1_000_000

_BYTES_AT_ONCE = 1_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE_EVENT, _WORD_EVENT = 0, 1
_END = xxhash.xxh64_intdigest(b"")


def _events(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` bytes and the next, packed, for every byte and the end of every text; and where each text starts."""
    data = np.frombuffer(b"".join(b"\0" * ORDER + t + b"\0" for t in texts), np.uint8).astype(np.uint64)
    packed = data.copy()
    for k in range(1, ORDER + 1):
        packed[k:] |= data[:-k] << np.uint64(8 * k)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    return packed[np.arange(sizes.sum()) + np.repeat((np.arange(len(texts)) + 1) * ORDER, sizes)], starts


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def count_events(docs: DataFrame) -> DataFrame:
    """``kind, key, n``: how often each byte event and each word occurs in ``docs(text)``.

    Each task adds up its own texts first, so what is shuffled is one row per distinct event and task.
    """
    most = 2_000_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {_BYTE_EVENT: ([], []), _WORD_EVENT: ([], [])}

        def drained(least: int) -> Iterator[pa.RecordBatch]:
            for kind, (keys, counts) in held.items():
                if keys and sum(map(len, keys)) > least:
                    key, n = _merged(keys, counts)
                    keys[:], counts[:] = [key], [n]
                    if len(key) > least // 2:
                        for k in range(0, len(key), 500_000):
                            part = slice(k, k + 500_000)
                            yield pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(key[part]), kind, np.int32)),
                                                              "key": key[part].view(np.int64), "n": n[part]})
                        keys.clear()
                        counts.clear()

        for batch in batches:
            texts = [(x or "").encode().translate(_LOWER) for x in batch.column(0).to_pylist()]
            for part in slices(texts, _BYTES_AT_ONCE):
                words = np.concatenate([*map(_word_hashes, texts[part]), np.full(part.stop - part.start, _END, np.uint64)])
                for kind, found in ((_BYTE_EVENT, _events(texts[part])[0]), (_WORD_EVENT, words)):
                    key, n = np.unique(found, return_counts=True)
                    held[kind][0].append(key)
                    held[kind][1].append(n)
            yield from drained(2 * most)
        yield from drained(0)

    counted = docs.select("text").mapInArrow(run, "kind int, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


class ByteModel:
    """Contexts of a block, by length, with what prediction in each of them costs.

    ``events`` and ``n`` count the longest contexts with their byte;
    ``short`` counts one-byte contexts with their byte over all blocks.
    """

    def __init__(self, counts: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]):
        events, n, short, short_n = counts
        self.levels = [None] * (ORDER + 1)
        for order in range(ORDER, -1, -1):
            if order == 1:
                events, n = short, short_n
            elif order < ORDER:
                events, n = _merged([events & np.uint64((1 << 8 * (order + 1)) - 1)], [n])
            if not len(events):
                continue
            by_context = np.argsort(events, kind="stable")
            events, n = events[by_context], n[by_context]
            context = events >> np.uint64(8)
            first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
            self.levels[order] = {"events": Lookup(events), "n": n, "contexts": Lookup(context[first]), "total": np.add.reduceat(n, first),
                                  "distinct": np.diff(np.r_[first, len(events)]).astype(np.int32), "keys": events, "first": first}
        for order in range(ORDER, 0, -1):
            level, below = self.levels[order], self.levels[order - 1]
            if level:  # how often the bytes seen in a context follow the next shorter one
                index = below["events"].find(level["keys"] & np.uint64((1 << 8 * order) - 1))
                level["left_out"] = np.add.reduceat(below["n"][index], level["first"])
        if top := self.levels[ORDER]:
            size = np.diff(np.r_[top["first"], len(top["keys"])])
            top["cost"] = np.log10((2 * top["n"] - 1) / np.repeat(2 * top["total"], size)).astype(np.float32)
        for level in filter(None, self.levels):
            del level["keys"], level["first"]

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each event after the bytes before it."""
        cost = np.zeros(len(packed))
        todo = np.arange(len(packed))
        if top := self.levels[ORDER]:
            index = top["events"].find(packed)
            cost = np.where(index >= 0, top["cost"][index], 0.0)
            todo = np.flatnonzero(index < 0)
        left_n, left_kinds = np.zeros(len(todo)), np.zeros(len(todo))
        for order in range(ORDER, -1, -1):
            level = self.levels[order]
            if not level or not len(todo):
                continue
            event = packed[todo] & np.uint64((1 << 8 * (order + 1)) - 1)
            context, index = level["contexts"].find(event >> np.uint64(8)), level["events"].find(event)
            known = context >= 0
            kinds = level["distinct"][context] - left_kinds
            room = 2 * (level["total"][context] - left_n)
            seen = index >= 0
            cost[todo[seen]] += np.log10((2 * level["n"][index[seen]] - 1) / room[seen])
            escape = known & ~seen & (kinds > 0)
            cost[todo[escape]] += np.log10(kinds[escape] / room[escape])
            left_n = np.where(known, level["left_out"][context] if order else 0, 0)[~seen]
            left_kinds = np.where(known, level["distinct"][context], 0)[~seen]
            todo = todo[~seen]
        cost[todo] -= np.log10(np.maximum(256 - left_kinds, 1))
        return cost


class _Words:
    """Counts of frequent words."""

    def __init__(self, counts: tuple[np.ndarray, np.ndarray]):
        self.keys, self.n = Lookup(counts[0]), counts[1]


def language_model_scores(docs: DataFrame, folds: int = 5, held_out_fold: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows whose ``crc32(doc_id)`` doesn't leave
    ``held_out_fold`` on division by ``folds``; a null id is held out.  ``score`` is the
    log10 probability of the lower-cased text by the byte model, ``base_score``
    that by smoothed word counts.  Null texts count as empty: one token, the end.
    """
    spark = docs.sparkSession
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(fold == held_out_fold, F.lit(True)).alias("held_out"))
    counts = pin(count_events(texts.filter(~F.col("held_out"))))
    words = counts.filter(F.col("kind") == _WORD_EVENT).select("key", "n")
    n_train, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    known = Shared(spark, (frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()), _Words)
    events = counts.filter(F.col("kind") == _BYTE_EVENT).select("key", "n")
    short = events.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    blocks = max(1, -(-events.count() // BLOCK_EVENTS))
    place = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF)) % blocks
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    if blocks > 1:  # every pass must see the same numbers
        numbered = pin(numbered)
    earlier = []
    for block in range(blocks):
        part = events.filter(place == block).toArrow()
        arrays = [part["key"].to_numpy().view(np.uint64), part["n"].to_numpy(), short["key"].to_numpy().view(np.uint64), short["n"].to_numpy()]
        model = _Block(Shared(spark, arrays, ByteModel), block, blocks)
        if block + 1 < blocks:  # one pass each: the next block needs the memory of this one
            earlier.append(pin(numbered.select("row", F.arrow_udf(model.column, "double")(F.col("text")).alias("score"))))
    parts = _parts(numbered, model, known)
    for scores in earlier:
        parts = parts.unionByName(scores.select("row", "score", F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base"), F.col("row").alias("key"), F.lit(0).cast("long").alias("n")), allowMissingColumns=True)
    rest = parts.join(words.withColumnRenamed("n", "c"), "key", "left")
    log = F.log10(F.coalesce("c", F.lit(0)) + 0.5)
    base = F.sum(F.col("base") + F.col("n") * log) - F.max("n_tokens") * F.lit(float(np.log10(n_train + 0.5 * (distinct + 1))))
    return rest.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"), F.sum("score").alias("score")).drop("row")


@dataclass(frozen=True)
class _Block:
    """The model of the contexts of one block; a context belongs to one by its last two bytes."""

    model: Shared
    block: int
    blocks: int

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """Log probability of every text's bytes whose context lies in the block."""
        packed, starts = _events(texts)
        cost = np.zeros(len(packed))
        mine = (packed >> np.uint64(8) & np.uint64(0xFFFF)) % np.uint64(self.blocks) == self.block
        for k in range(0, len(packed), _BYTES_AT_ONCE):
            part = np.flatnonzero(mine[k : k + _BYTES_AT_ONCE]) + k
            cost[part] = self.model.get().log10(packed[part])
        return np.add.reduceat(cost, starts)

    def column(self, texts: pa.Array) -> pa.Array:
        values = [x.encode().translate(_LOWER) for x in texts.to_pylist()]
        return pa.array(np.concatenate([np.zeros(0), *(self.log10(values[part]) for part in slices(values, _BYTES_AT_ONCE))]))


def _parts(numbered: DataFrame, model: _Block, known: Shared) -> DataFrame:
    """One row per text with its score and the sums over its frequent words, and one per other word, to be joined with the counts."""
    schema = "row long, doc_id long, held_out boolean, score double, n_tokens long, n_known long, base double, key long, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, doc_id, held_out = (batch.column(k) for k in range(3))
            texts = [x.encode().translate(_LOWER) for x in batch.column(3).to_pylist()]
            for part in slices(texts, _BYTES_AT_ONCE):
                size = part.stop - part.start
                hashes = [np.append(_word_hashes(x), np.uint64(_END)) for x in texts[part]]
                tokens = np.array([len(x) for x in hashes])
                owner = np.repeat(np.arange(size), tokens)
                hashes = np.concatenate(hashes)
                words = known.get()
                index = words.keys.find(hashes) if len(words.n) else np.full(len(hashes), -1)
                found = index >= 0
                base = np.bincount(owner[found], np.log10(words.n[index[found]] + 0.5), size)
                yield pa.RecordBatch.from_pydict({
                    "row": row[part.start : part.stop], "doc_id": doc_id[part.start : part.stop], "held_out": held_out[part.start : part.stop],
                    "score": model.log10(texts[part]), "n_tokens": tokens, "n_known": np.bincount(owner[found], minlength=size),
                    "base": base, "key": row[part.start : part.stop], "n": np.zeros(size, np.int64)})
                rest = ~found
                count = int(rest.sum())
                empty = {k: pa.nulls(count, t) for k, t in (("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("n_tokens", pa.int64()))}
                yield pa.RecordBatch.from_pydict({
                    "row": row[part.start : part.stop].to_numpy()[owner[rest]], **empty, "n_known": np.zeros(count, np.int64), "base": np.zeros(count),
                    "key": hashes[rest].view(np.int64), "n": np.ones(count, np.int64)})

    return numbered.select("row", "doc_id", "held_out", "text").mapInArrow(run, schema)
