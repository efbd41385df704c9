"""Hard negatives: rows of another label that score just below a positive.

A positive with score p accepts negatives from ``low * p`` up to ``high * p``.
The windows of one anchor overlap, so searching each by itself would scan the rows
once per positive.  Instead:

1. The upper limits of an anchor's positives cut the scores into disjoint slots.
2. Each task compares a block of anchors with a block of rows and keeps the best
   ``k`` rows of every slot; merging such lists is all that is left to shuffle.
3. What lies below an upper limit is its slot and all lower ones.  The best ``k``
   of these slots together are therefore the best of the window, up to its lower limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import pin

#: Rows and anchors that one task compares at most, on average.
ROWS, ANCHORS = 32_768, 16_384

_CELLS = 4_000_000
_LEAST, _MOST = -(2**63), 2**63 - 1


def complete(vector: Column) -> Column:
    """Whether a vector is there, and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond 64 bits become the nearest 64-bit number."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    exact = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in rows] for x in anchors]
    return np.array([[min(max(s, _LEAST + 1), _MOST) for s in line] for line in exact], np.int64).reshape(len(anchors), len(rows))


def best(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``k`` highest wanted scores of every line; ties go to the smaller column."""
    masked = np.where(wanted, scores, _LEAST)
    if k < masked.shape[1]:
        least = np.partition(masked, masked.shape[1] - k, axis=1)[:, -k, None]
        above, equal = masked > least, masked == least
        open_ = k - above.sum(axis=1, keepdims=True)
        wanted = wanted & (above | equal & (np.cumsum(equal, axis=1) <= open_))
    return np.nonzero(wanted)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _searched(anchors: DataFrame, rows: DataFrame, count: int, limits: int = 0) -> DataFrame:
    """``anchor_id, slot, vec_id, score``: per block of rows, the best ``count`` of every slot of every anchor.

    Without limits there is one slot, for rows of the anchor's own label; otherwise the slots lie between the
    anchor's ``limits``, given from high to low, and hold rows of other labels.
    """
    schema = "anchor_id long, slot int, vec_id long, score long"

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        ids, labels, vectors = right["vec_id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"])
        own_ids, own_labels, own = left["anchor_id"].to_numpy(), left["own_label"].to_numpy(), _matrix(left["own_vector"])
        uppers = left["limits"].to_pylist() if limits else []
        edges = np.array([x + [_LEAST] * (limits + 1 - len(x)) for x in uppers], np.int64)
        found = [(np.zeros(0, np.int64),) * 4]
        step = max(1, _CELLS // max(1, len(ids)))
        for start in range(0, len(own_ids) if len(ids) else 0, step):
            part = slice(start, start + step)
            scores, same = products(own[part], vectors), own_labels[part, None] == labels
            if limits:
                wanted = (~same & (scores <= edges[part, k, None]) & (scores > edges[part, k + 1, None]) for k in range(limits))
            else:
                wanted = [same & (own_ids[part, None] != ids)]
            for slot, cells in enumerate(wanted):
                line, column = best(scores, cells, count)
                found.append((own_ids[start + line], np.full(len(line), slot), ids[column], scores[line, column]))
        anchor_id, slot, vec_id, score = map(np.concatenate, zip(*found))
        return pa.table({"anchor_id": anchor_id, "slot": slot.astype(np.int32), "vec_id": vec_id, "score": score})

    return anchors.groupBy("part", "batch").cogroup(rows.groupBy("part", "batch")).applyInArrow(compare, schema)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` rows per key, numbered from 1 in ``rank``; higher scores first, then smaller ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``is_anchor`` holds.

    A row's score is the inner product of its vector and the anchor's, each component ``x`` taken as
    ``floor(scale * x)``.  An anchor's positives are the best ``positives`` other rows of its label.  A
    positive's negatives are the best ``negatives`` rows of other labels with
    ``low * positive_score <= 100 * negative_score <= high * positive_score``; ``high`` is 100 at most.

    Ties go to the smaller id.  Rows without id or label, with a vector that is null or not finite, or with
    another length than most vectors take no part.  Of rows with the same id one counts, the one with the
    smallest label and vector.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.filter(complete(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), scaled.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    usual = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(
        F.desc("n"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    parts, batches = -(-usual["n"] // ROWS), -(-usual["asking"] // ANCHORS) or 1
    parts = max(parts, min(spark.sparkContext.defaultParallelism, -(-usual["n"] // 1024)))
    rows = rows.filter(F.size("vector") == usual["width"]).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("vec_id", "r.*")
    rows = pin(rows)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), every(batches).alias("batch"))
    anchors = rows.filter("asks").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("own_vector"), F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int").alias("batch"))
    chosen = pin(_first(_searched(anchors.select("*", every(parts).alias("part")), held, positives), ["anchor_id"], positives))
    limits = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(_limit(high)), asc=False).alias("limits"))
    asking = anchors.join(limits, "anchor_id").select("*", every(parts).alias("part"))
    slots = _first(_searched(asking, held, negatives, positives), ["anchor_id", "slot"], negatives).drop("rank")
    windows = chosen.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("upper"))
    merged = slots.join(windows, "anchor_id").filter("slot >= upper")
    fits = F.col("positive_score").cast("decimal(38)") * low <= F.col("score").cast("decimal(38)") * 100
    return _first(merged, ["anchor_id", "positive_id"], negatives).filter(fits).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _limit(high: int) -> Column:
    """The highest score of a negative, as a whole number."""
    return F.floor(F.col("score").cast("decimal(38)") * high / 100).cast("long")
