"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sinks import checkpoint_root

#: Text handled at once inside a task, so that temporary arrays stay small whatever the batch size.
SLICE_BYTES = 4_000_000

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the cluster's shared checkpoint folder, and cut its lineage there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of ``rows``, unless the session has its own setting.

    Each task holds a batch several times, in the JVM and in its worker; Spark's 10,000 long texts take hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_ROWS, None) is None:
        spark.conf.set(_BATCH_ROWS, str(rows))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text`` of every row; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def one_by_one(values: pa.Array) -> Iterator:
    """The values as Python objects, each made when its turn comes, so that a batch is never held twice."""
    return (x.as_py() for x in values)


def slices(texts: list, most: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of texts of about ``most`` characters together; a longer text stands alone."""
    return split([len(x) for x in texts], most)


def split(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Runs of neighbours whose sizes add up to ``most``; a larger one stands alone."""
    start, total = 0, 0
    for k, size in enumerate(sizes):
        if k > start and total + size > most:
            yield slice(start, k)
            start, total = k, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def map_texts(docs: DataFrame, work: Callable[[list, list], dict], schema: str) -> DataFrame:
    """Run ``work(ids, texts)``, which returns the columns of ``schema``, over slices of an ``id, text`` frame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in slices(texts):
                out = work(ids[part.start : part.stop].to_pylist(), texts[part])
                yield pa.RecordBatch.from_pydict(out)

    return docs.mapInArrow(run, schema)


class Shared:
    """A value of bounded size sent to every executor, from which each Python worker builds what it needs once."""

    _built: dict = {}

    def __init__(self, spark: SparkSession, value, build: Callable):
        self.key, self.sent, self.build = uuid.uuid4().hex, spark.sparkContext.broadcast(value), build

    def get(self):
        """What ``build`` makes of the value; the worker keeps the latest two, as many as one task uses."""
        if self.key not in Shared._built:
            while len(Shared._built) > 1:
                del Shared._built[next(iter(Shared._built))]
            Shared._built[self.key] = self.build(self.sent.value)
        return Shared._built[self.key]


class Lookup:
    """Positions of 64-bit keys, found for many keys at once."""

    def __init__(self, keys: np.ndarray):
        mixed = self._mix(keys)
        self.order = np.argsort(mixed).astype(np.int32)
        self.mixed = mixed[self.order]
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.edges = np.searchsorted(self.mixed >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    @staticmethod
    def _mix(keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of every key in the array given at first, -1 if it is not there."""
        found = np.full(len(keys), -1, np.int32)
        mixed = self._mix(keys)
        bucket = (mixed >> self.shift).astype(np.int64)
        at, end = self.edges[bucket], self.edges[bucket + 1]
        open_ = np.flatnonzero(at < end)
        while len(open_):
            here = at[open_]
            hit = self.mixed[here] == mixed[open_]
            found[open_[hit]] = self.order[here[hit]]
            open_ = open_[~hit & (here + 1 < end[open_])]
            at[open_] += 1
        return found
