"""From raw documents to encoded training text, in five stages.

Each stage takes what the one before it kept, written as Parquet and read
again, so a stopped run has lost one stage at most.  ``run`` applies all of
them to the ``documents`` of a folder, which also holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import small_batches
from tillroll.llm.decontaminate import without_benchmark
from tillroll.llm.pieces import with_piece_ids
from tillroll.llm.quality import good_documents
from tillroll.llm.queries import table, tokenizer_path
from tillroll.llm.secrets import frequent_words, without_secrets
from tillroll.llm.simhash import without_near_duplicates
from tillroll.sources.sinks import new_version, output_root, write_and_read


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    small_batches(spark)
    return good_documents(docs, table(spark, folder, "labels"))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    small_batches(spark)
    return without_near_duplicates(docs, shingle=4, distance=4)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    small_batches(spark)
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def redacted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, and bring their lengths up to date."""
    small_batches(spark)
    clean = without_secrets(docs, frequent_words(docs))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every text, as ``piece_ids``."""
    small_batches(spark)
    return with_piece_ids(docs, tokenizer_path("piece_bpe_32k.model"), "piece_ids")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", distinct),
    ("benchmark", uncontaminated),
    ("secrets", redacted),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the encoded documents."""
    docs = table(spark, folder, "documents")
    version = new_version()
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), output_root(spark) + "/corpus", name, version)
    return docs
