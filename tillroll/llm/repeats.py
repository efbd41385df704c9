"""Remove every passage that occurred before, anywhere in a collection.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier.  Such strings are equal prefixes of suffixes, which are sorted bucket
by bucket, without ever holding or shuffling all suffixes:

1. Each text gets a sparse cover: positions chosen by their content, so that
   equal strings are covered at equal offsets.  One position covers a run of
   neighbouring suffixes and is named by the bytes from it on.
2. A bucket holds the suffixes covered under one name.  Runs of suffixes with
   equal text share a rank, and all but the first run of a rank are repeats.
   This settles long ties without comparing them.
3. Only where a bucket has several ranks are the suffixes of each rank's first
   run compared, one offset after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import pin, slices

#: Bytes whose hash names a cover position.
_NAME = 32

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _names(data: np.ndarray) -> np.ndarray:
    """A 64-bit name for the ``_NAME`` bytes from every position."""
    word = data.astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] | (word[step:] << np.uint64(8 * step))
    n = len(data) - _NAME + 1
    name = np.zeros(n, np.uint64)
    for k in range(0, _NAME, 8):
        name = (name ^ word[k : k + n]) * _M1
        name ^= name >> np.uint64(29)
    return name * _M2


def cover(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cover positions of a text: ``name, position, first, last`` suffix start that each covers.

    Every string of ``length`` bytes is covered by the smallest name within
    it, so equal strings are covered at equal offsets, wherever they stand.
    """
    name = _names(np.frombuffer(text, np.uint8))
    width = length - _NAME + 1
    # The hash's upper bits decide, then the position: the leftmost of equal names.
    packed = (name & ~np.uint64(0xFFFFFFF)) | np.arange(len(name), dtype=np.uint64)
    least, span = packed, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    at = (least & np.uint64(0xFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return name[at[first]], at[first], first, np.r_[first[1:], len(at)] - 1


def _later(name: np.ndarray, rank: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Whether an entry isn't the first of its name and rank in the given order."""
    by = np.lexsort((*reversed(order), rank, name))
    later = np.zeros(len(name), bool)
    later[by[1:]] = (name[by[1:]] == name[by[:-1]]) & (rank[by[1:]] == rank[by[:-1]])
    return later


def _ranked(texts: DataFrame, length: int) -> DataFrame:
    """``name, rank, doc_id, row, first, span, sure``: the cover of all texts; equal runs of suffixes have equal ranks.

    ``span`` holds how far ``at`` and ``last`` lie behind ``first``, in 16 bits each: both are shuffled for every cover position.
    ``sure`` marks runs that repeat an earlier one of the same slice of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, doc_ids, texts = batch.column(0).to_numpy(), batch.column(1), [x.encode() for x in batch.column(2).to_pylist()]
            for part in slices(texts):
                owners, found = [], []
                for k in range(part.start, part.stop):
                    text = texts[k]
                    if len(text) >= length:
                        name, at, first, last = cover(text, length)
                        rank = np.fromiter((xxhash.xxh3_64_intdigest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist())),
                                           np.uint64, len(first))
                        owners.append(np.full(len(first), k))
                        found.append((name, rank, at, first, last))
                if found:
                    name, rank, at, first, last = map(np.concatenate, zip(*found))
                    owner = np.concatenate(owners)
                    sure = _later(name, rank, doc_ids.fill_null(-(2**63)).to_numpy()[owner], rows[owner], first)
                    # What is settled here needs no bucket: it is spread out, so that a common passage crowds none.
                    name[sure] = rank[sure] = _M1 * rows[owner[sure]].astype(np.uint64) + first[sure].astype(np.uint64)
                    yield pa.RecordBatch.from_pydict({
                        "name": name.view(np.int64), "rank": rank.view(np.int64), "doc_id": doc_ids.take(pa.array(owner)), "row": rows[owner],
                        "first": first.astype(np.int32), "span": ((at - first) << 16 | last - first).astype(np.int32), "sure": sure})

    return texts.select("row", "doc_id", "text").mapInArrow(
        run, "name long, rank long, doc_id long, row long, first int, span int, sure boolean")


def _contexts(texts: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The text of the runs that a bucket still has to compare."""
    per_text = open_runs.groupBy("row").agg(F.collect_list(F.struct("name", "at", "first", "last")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(3)
            flat = runs.flatten()
            owner = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
            first, last = flat.field("first").to_numpy(), flat.field("last").to_numpy()
            texts = [x.encode() for x in batch.column(2).to_pylist()]
            parts = [texts[k][a : b + length] for k, a, b in zip(owner.tolist(), first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_pydict({
                "name": flat.field("name"), "doc_id": batch.column(1).take(pa.array(owner)), "row": batch.column(0).take(pa.array(owner)),
                "first": pa.array(first), "offset": flat.field("at").to_numpy() - first, "part": pa.array(parts, pa.binary())})

    joined = texts.join(per_text, "row").select("row", "doc_id", "text", "runs")
    return joined.mapInArrow(run, "name long, doc_id long, row long, first int, offset int, part binary")


def _compared(contexts: DataFrame, length: int) -> DataFrame:
    """``row, first, last`` runs of suffixes that repeat an earlier one of their bucket."""
    keys = ("name", "doc_id", "row", "first")
    ordered = contexts.repartition("name").sortWithinPartitions(*keys)

    def repeated(bucket: list[tuple]) -> Iterator[tuple[int, int]]:
        """Row and start of the repeated suffixes, offset by offset, so that few strings are remembered at once."""
        for offset in range(max(o for _, _, o, _ in bucket) + 1, -length, -1):
            seen = set()
            for row, first, place, part in bucket:
                start = place - offset
                if 0 <= start <= len(part) - length:
                    suffix = xxhash.xxh3_128_digest(part[start : start + length])
                    if suffix in seen:
                        yield row, first + start
                    seen.add(suffix)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, bucket = None, []

        def out() -> pa.RecordBatch:
            found = np.array(list(repeated(bucket)) if len(bucket) > 1 else [], np.int64).reshape(-1, 2)
            row, start = found[np.lexsort((found[:, 1], found[:, 0]))].T
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][: len(row)])
            last = start[np.r_[new[1:], len(row)] - 1] if len(row) else start
            return pa.RecordBatch.from_pydict({"row": row[new], "first": start[new].astype(np.int32), "last": last.astype(np.int32)})

        for batch in batches:
            for key, *entry in zip(*(batch.column(k).to_pylist() for k in ("name", "row", "first", "offset", "part"))):
                if key != name and bucket:
                    yield out()
                    bucket = []
                name = key
                bucket.append(tuple(entry))
        if bucket:
            yield out()

    return ordered.mapInArrow(run, "row long, first int, last int")


def _kept(length: int):
    def compute(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), runs):
            data = text.encode()
            change = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                first, last = found.values.field("first").to_numpy(), found.values.field("last").to_numpy()
                np.add.at(change, first, 1)
                np.add.at(change, last + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            out.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int((gone & ~np.r_[False, gone[:-1]]).sum() if len(data) else 0),
                        "kept": np.frombuffer(data, np.uint8)[~gone].tobytes()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return F.arrow_udf(compute, "n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every text without the bytes that occurred before.

    Texts are UTF-8 bytes; ``kept`` may cut a character.  Earlier means a
    smaller ``doc_id`` (null first), or an earlier start in the same text; of rows with the same
    id the one read first counts as earlier.  Null texts count as empty.
    ``length`` must be over 32 and under 32,768 bytes.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = F.row_number().over(Window.partitionBy("name", "rank").orderBy("doc_id", "row", "first"))
    bucket = Window.partitionBy("name")
    runs = _ranked(texts, length).repartition("name").withColumn("nth", order).withColumn(
        "several", F.min("rank").over(bucket) != F.max("rank").over(bucket))
    runs = runs.withColumn("repeats", F.col("sure") | (F.col("nth") > 1))
    at, last = F.col("first") + F.shiftright("span", 16), F.col("first") + F.col("span").bitwiseAND(0xFFFF)
    runs = pin(runs.filter(F.col("repeats") | F.col("several")).select("name", "row", at.alias("at"), "first", last.alias("last"), "repeats"))
    compared = _compared(_contexts(texts, runs.filter("not repeats"), length), length)
    gone = runs.filter("repeats").select("row", "first", "last").union(compared)
    gone = gone.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("gone"))
    kept = texts.join(gone, "row", "left").withColumn("k", _kept(length)(F.col("text"), F.col("gone")))
    return kept.select("doc_id", "k.n_bytes", "k.n_removed", "k.n_spans", "k.kept")
