"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import benchmark_leaks
from tillroll.llm.language_model import language_model_scores
from tillroll.llm.lines import without_repeated_lines
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.periodic import longest, periodic_runs
from tillroll.llm.pieces import with_piece_ids
from tillroll.llm.quality import quality_scores
from tillroll.llm.repeats import without_repeats
from tillroll.llm.secrets import frequent_words
from tillroll.llm.secrets import secrets as find_secrets
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.token_counts import token_counts as count_tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = with_piece_ids(docs, model, "piece_ids", restored="restored")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "restored")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of the item that they cover."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level BPE vocabulary."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents outside the held-out fold."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near-duplicates it belongs to."""
    return near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a byte model and under word counts, both learnt from the other folds."""
    return language_model_scores(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes and more that occurred before."""
    kept = without_repeats(table(spark, folder, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of keys and tokens in documents, without the false positives."""
    docs = table(spark, folder, "documents")
    return find_secrets(docs, frequent_words(docs))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that an earlier document already had."""
    kept = without_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_wording(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with digests of all its runs and of the text without their repeats."""
    found = periodic_runs(docs).withColumn("most", longest("runs"))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                        F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
