"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and this
graph is cut into partitions of equal size along few links.  A small softmax
classifier learns the partition from the vector.  It assigns every vector to
its most probable partition and sends a query to several of them, as many as
the sample's own neighbours need; there exact distances rank the candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import Shared, pin

#: Vectors that the partitions and the classifier are fitted on.
SAMPLE = 8192

#: Aimed-at vectors per partition.  There are at least ``_FEWEST`` partitions, and as many at most as give each ``_LEAST`` vectors of a full sample.
PARTITION = 4096
_FEWEST, _LEAST = 8, 128

#: Vectors of a partition, and queries, that one task compares.
BLOCK = 8192


@dataclass(frozen=True)
class Router:
    """Softmax classifier from vectors to partitions, and how many partitions a query visits."""

    weights: np.ndarray
    visits: int

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = np.c_[vectors, np.ones(len(vectors))] @ self.weights
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of every row."""
    squares, out = np.square(vectors).sum(axis=1), []
    for start in range(0, len(vectors), 1024):
        part = vectors[start : start + 1024]
        distance = squares - 2 * part @ vectors.T
        distance[np.arange(len(part)), start + np.arange(len(part))] = np.inf
        out.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_partitions(links: np.ndarray, levels: int, seed: int = 0) -> np.ndarray:
    """Cut a graph into ``2**levels`` parts of equal size: halve each part at the median of its smoothest non-constant vector."""
    part = np.zeros(len(links), int)
    random = np.random.default_rng(seed)
    for _ in range(levels):
        inside = part[links] == part[:, None]
        degree = inside.sum(axis=1) + 1
        value = random.normal(size=len(links))
        for _ in range(60):
            spread = np.bincount(links[inside], np.repeat(value / degree, inside.sum(axis=1)), len(links))
            value = (value + (value[links] * inside).sum(axis=1) / degree + spread) / 2
            size = np.bincount(part)
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2) / size + 1e-300)[part]
        order = np.lexsort((value, part))
        place = np.empty(len(order), int)
        starts = np.r_[0, np.cumsum(np.bincount(part))]
        place[order] = np.arange(len(order)) - starts[part[order]]
        part = 2 * part + (place >= np.diff(starts)[part] / 2)
    return part


def fit_router(vectors: np.ndarray, partitions: int, k: int = 10, covered: float = 0.96) -> Router:
    """Partition the neighbour graph of ``vectors`` and learn the partitions."""
    levels = max(0, int(np.log2(max(1, partitions))))
    if levels == 0 or len(vectors) <= k:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    links = neighbour_graph(vectors, k)
    part = balanced_partitions(links, levels)
    inputs, target = np.c_[vectors, np.ones(len(vectors))], np.eye(2**levels)[part]
    router = Router(np.zeros((inputs.shape[1], 2**levels)), 1)
    scale, first, second = 0.1, 0.0, 0.0
    for step in range(1, 301):  # Adam on the whole sample
        slope = inputs.T @ (router.probabilities(vectors) - target) / len(vectors)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = scale * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        router = Router(router.weights - move, 1)
    # Where vectors are stored is the classifier's choice, so the visits are counted against that.
    chance = router.probabilities(vectors)
    stored = chance.argmax(axis=1)
    rank = np.argsort(np.argsort(-chance, axis=1), axis=1)
    needed = np.sort(np.take_along_axis(rank, stored[links], axis=1).ravel())
    return Router(router.weights, int(needed[int(np.ceil(covered * len(needed))) - 1]) + 1)


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, some component not zero, none null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stored(router: Shared):
    def compute(vectors: pa.Array) -> pa.Array:
        flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        return pa.array(router.get().probabilities(flat).argmax(axis=1).astype(np.int32)) if len(vectors) else pa.array([], pa.int32())

    return F.arrow_udf(compute, "int")


def _visited(router: Shared, sizes: list[int], k: int):
    """Partitions a query visits: the most probable ones, and on until they hold more than ``k`` vectors."""
    sizes = np.array(sizes)

    def compute(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        order = np.argsort(-router.get().probabilities(flat), axis=1, kind="stable")
        enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
        return pa.array([o[: max(n, router.get().visits)].astype(np.int32) for o, n in zip(order, enough)], pa.list_(pa.int32()))

    return F.arrow_udf(compute, "array<int>")


def _identity(router: Router) -> Router:
    return router


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of every query among those with another id, by exact distance, then by id."""
    out = []
    squares = np.square(vectors).sum(axis=1)
    for start in range(0, len(queries), 256):
        q, own = queries[start : start + 256], query_ids[start : start + 256]
        rough = np.square(q).sum(axis=1)[:, None] + squares - 2 * q @ vectors.T
        rough[own[:, None] == ids] = np.inf
        least = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1 : min(k, len(ids))]
        slack = 1e-9 * (1 + np.square(q).sum(axis=1)[:, None] + squares.max())
        a, b = np.nonzero((rough <= least + slack) & (rough < np.inf))
        for cut in np.array_split(np.arange(len(a)), len(a) // 500_000 + 1):
            exact = np.sqrt(np.square(q[a[cut]] - vectors[b[cut]]).sum(axis=1))
            found = pd.DataFrame({"query_id": own[a[cut]], "vec_id": ids[b[cut]], "score": exact})
            out.append(found.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k))
    return pd.concat(out)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       partition: int = PARTITION) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of the rows for which ``is_query`` holds.

    Distances are Euclidean, in double precision; ties go to the smaller id.
    Rows without an id or with a vector that is null, zero, not finite or of
    another length than most take no part.  A repeated id with equal vectors counts once.
    Queries visit only the partitions likely to hold their neighbours, ``partition``
    vectors each; a table of fewer than eight times as many has eight smaller ones.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    usual = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n = usual["n"]
    rows = rows.filter(F.size("vector") == usual["width"])
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE).collect()])
    router = Shared(spark, fit_router(sample, min(max(n // partition, _FEWEST), SAMPLE // _LEAST), k), _identity)
    stored = pin(rows.withColumn("part", _stored(router)(F.col("vector"))).dropDuplicates(["vec_id", "vector"]))
    parts = router.sent.value.weights.shape[1]

    def by_part(rows: DataFrame) -> list[int]:
        counts = dict(rows.groupBy("part").count().collect())
        return [counts.get(part, 0) for part in range(parts)]

    def blocks(sizes: list[int]) -> Column:
        """How many blocks the row's partition is cut into: they keep a task's share of many vectors and many queries in bounds."""
        return F.get(F.array(*[F.lit(-(-size // BLOCK)) for size in sizes]), "part")

    sizes = by_part(stored)
    asked = stored.filter("asks").select("vec_id", "vector", F.explode(_visited(router, sizes, k)(F.col("vector"))).alias("part"))
    held_blocks, asked_blocks = blocks(sizes), blocks(by_part(asked))
    held = stored.filter(asked_blocks > 0).select(
        "part", F.pmod(F.xxhash64("vec_id"), held_blocks).alias("block"), F.explode(F.sequence(F.lit(0), asked_blocks - 1)).alias("batch"), "vec_id", "vector")
    asked = asked.filter(held_blocks > 0).select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), held_blocks.cast("long") - 1)).alias("block"), F.pmod(F.xxhash64("vec_id"), asked_blocks).cast("int").alias("batch"), "vec_id", "vector")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return nearest(left["vec_id"].to_numpy(), np.stack(left["vector"]), right["vec_id"].to_numpy(), np.stack(right["vector"]), k)

    keys = ("part", "block", "batch")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
