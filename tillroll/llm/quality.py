"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics (lengths,
shares of character classes, repetition).  Per class, the mean and the
covariance come from sums over all labelled documents; the covariance is
shrunk towards the pooled one and towards a multiple of the identity.  A
score is the posterior of the good class, from the difference of the two
Gaussian log densities, with the inverse Cholesky factors computed once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import one_by_one, pin

FEATURES = ("log words", "log word length", "distinct words", "upper case", "digits", "sentence marks", "other symbols",
            "distinct lines", "words per line", "words ending in symbols")

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:?'\"()-")),
    np.isin(_BYTES, list(b"#$%&*!|<>{}[]=+/\\^_`~@")),
], axis=1).astype(np.int64)
_SYMBOLS = b"#$%&*!|<>{}[]=+/\\^_`~@"


def statistics(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one text; a null or empty text has all zeros."""
    data = (text or "").encode()
    tokens = data.split()
    if not tokens:
        return [0.0] * len(FEATURES)
    upper, letters, digits, marks, symbols = (np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES).tolist()
    lines = data.split(b"\n")
    visible = sum(map(len, tokens))
    n = len(tokens)
    ends = sum(x[-1] in _SYMBOLS for x in tokens)
    return [math.log1p(n), math.log(visible / n), math.log(len(set(tokens)) / n), math.sqrt(upper / (letters + 1)),
            math.sqrt(digits / visible), math.sqrt(marks / visible), math.sqrt(symbols / visible),
            len(set(lines)) / len(lines), math.log1p(n / len(lines)), math.sqrt(ends / n)]


def with_statistics(docs: DataFrame, out: str, text_col: str = "text") -> DataFrame:
    """Add ``out``, the array of document statistics."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(x) for x in one_by_one(texts)], pa.list_(pa.float64()))

    return docs.withColumn(out, F.arrow_udf(compute, "array<double>")(F.col(text_col)))


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes: log prior plus normaliser, mean, and inverse Cholesky factor of each."""

    offsets: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of the good class for each row of ``x``."""
        if not self.factors:
            return np.full(len(x), self.offsets[1])
        log = [o - 0.5 * np.square((x - m) @ f.T).sum(axis=1) for o, m, f in zip(self.offsets, self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def fit(labelled: DataFrame, vector: str, label: str, towards_pooled: float = 0.1, towards_identity: float = 0.01) -> Discriminant:
    """Fit from every row of ``labelled`` whose label is 0 or 1.

    The driver receives two rows of sums.  With fewer than two rows of either
    class the score is the share of good rows (one half without any rows).
    """
    d = len(FEATURES)
    x = [F.col(vector)[k] for k in range(d)]
    sums = [F.sum(v).alias(f"s{k}") for k, v in enumerate(x)]
    products = [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = {r["label"]: r for r in labelled.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label"))
            .agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect()}
    n = [rows[c]["n"] if c in rows else 0 for c in (0, 1)]
    if min(n) < 2:
        return Discriminant((0.0, n[1] / sum(n) if sum(n) else 0.5), (), ())
    means, covariances = [], []
    for c in (0, 1):
        mean = np.array([rows[c][f"s{k}"] for k in range(d)]) / n[c]
        second = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                second[i, j] = second[j, i] = rows[c][f"p{i}_{j}"] / n[c]
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    pooled = (n[0] * covariances[0] + n[1] * covariances[1]) / sum(n)
    offsets, factors = [], []
    for c in (0, 1):
        s = (1 - towards_pooled) * covariances[c] + towards_pooled * pooled
        s = (1 - towards_identity) * s + towards_identity * max(np.trace(s) / d, 1e-6) * np.eye(d)
        lower = np.linalg.cholesky(s)
        offsets.append(math.log(n[c] / sum(n)) - float(np.log(np.diag(lower)).sum()))
        factors.append(np.linalg.inv(lower))
    return Discriminant(tuple(offsets), tuple(means), tuple(factors))


def score(model: Discriminant, vector: Column) -> Column:
    def compute(vectors: pa.Array) -> pa.Array:
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        return pa.array(model.score(flat.reshape(-1, len(FEATURES))))

    return F.arrow_udf(compute, "double")(vector)


def _distinct_labels(labels: DataFrame, quality_col: str) -> DataFrame:
    return labels.select(F.col("doc_id").alias("_labelled"), F.col(quality_col).cast("int").alias("_label")).filter(
        F.col("_label").isin(0, 1)).distinct()


def _learnt(docs: DataFrame, id_col: str, labels: DataFrame, vector: str, quality_col: str) -> Discriminant:
    known = docs.select(id_col, vector).join(_distinct_labels(labels, quality_col), F.col(id_col) == F.col("_labelled"))
    return fit(known, vector, "_label")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0, threshold: float = 0.3,
                   quality_col: str = "quality") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Documents whose ``crc32(doc_id)`` leaves ``held_out_fold`` on division by
    ``folds`` are held out of the fit; so are null ids.  A document with several equal
    labels counts once, one with both labels once for each.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    vectors = pin(with_statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "x")
                  .select("doc_id", "x", F.coalesce(fold == held_out_fold, F.lit(True)).alias("held_out")))
    model = _learnt(vectors.filter(~F.col("held_out")), "doc_id", labels, "x", quality_col)
    scored = vectors.select("doc_id", "held_out", score(model, F.col("x")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, quality_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` with a score of at least ``threshold``, learnt from all labels, with their columns."""
    known = with_statistics(docs.select("doc_id", "text"), "x").select("doc_id", "x")
    model = _learnt(known, "doc_id", labels, "x", quality_col)

    def good(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([statistics(x) for x in one_by_one(texts)]).reshape(-1, len(FEATURES))) >= threshold)

    return docs.filter(F.arrow_udf(good, "boolean")(F.col("text")))
