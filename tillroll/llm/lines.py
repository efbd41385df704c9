"""Drop lines that an earlier document already had.

The lines seen so far are kept as sorted runs of hashes.  A new batch of
documents is merged against all runs; the lines that none of them holds become
a run of their own.  Once ``fanout`` runs of one level have gathered, they are merged into
one run of the next level, so that n batches leave about ``fanout * log(n)`` runs to read.

Runs are bucketed by hash: only the new batch is shuffled, never the runs.
Everything is built-in expressions; no text leaves the JVM.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sinks import committed_versions, new_version, scratch_root, write_table

_HASH = ["high", "low"]
_SPACE = " \t\n\x0b\f\r"


def stripped(line: str) -> Column:
    return F.btrim(F.col(line), F.lit(_SPACE))


def folded(line: Column) -> Column:
    """A text that is equal for lines which differ in the case of A to Z only.

    Each UTF-8 byte is read as one Latin-1 character and then lower-cased.  That may also
    turn the first byte of a two-byte character into that of a longer one, but the number of
    bytes after it still tells them apart.  It is several times as fast as ``translate``.
    """
    return F.lower(F.decode(line.cast("binary"), "ISO-8859-1"))


class LineRuns:
    """Lines seen so far with the id of the document that had them first, kept in a shared folder.

    A run is named by the batches it covers.  A run that a larger one covers is out of use, and a run without
    Spark's ``_SUCCESS`` marker does not count, so a stopped job goes on where it was.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder.rstrip("/"), fanout
        self.runs = {}
        for name in committed_versions(spark, self.folder):
            first, last, buckets, _ = name.split("-")
            self.runs[int(first), int(last)] = self._table(name, int(buckets))
        self._forget_covered()

    def _forget_covered(self) -> None:
        covered = [(a, b) for a, b in self.runs for c, d in self.runs if (a, b) != (c, d) and c <= a and b <= d]
        for run in covered:
            self.runs.pop(run, None)

    def _taken(self, table: str) -> DataFrame:
        """The table as a DataFrame; its name leaves the catalogue, its files stay."""
        run = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return run

    def _table(self, name: str, buckets: int) -> DataFrame:
        """A run that an earlier session wrote."""
        table = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {table} (high BIGINT, low BIGINT, id BIGINT) USING parquet "
                       f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {buckets} BUCKETS LOCATION '{self.folder}/v={name}'")
        return self._taken(table)

    def _write(self, run: DataFrame, first: int, last: int) -> None:
        """Keep ``run`` sorted, in as many buckets as the session's joins have partitions."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name, table = f"{first}-{last}-{buckets}-{uuid.uuid4().hex[:8]}", f"line_run_{uuid.uuid4().hex}"
        writer = run.select(*_HASH, "id").repartition(buckets, *_HASH).write.bucketBy(buckets, *_HASH).sortBy(*_HASH)
        writer.option("path", f"{self.folder}/v={name}").saveAsTable(table)
        self.runs[first, last] = self._taken(table)

    def _compact(self) -> None:
        """Merge the runs of every level that is full, the lowest level first."""
        size = 1
        while any(last - first + 1 >= size for first, last in self.runs):
            full = sorted(run for run in self.runs if run[1] - run[0] + 1 == size)
            if len(full) >= self.fanout:
                merged = reduce(DataFrame.unionByName, (self.runs[run] for run in full))
                self._write(merged, full[0][0], full[-1][1])
                self._forget_covered()
            size *= self.fanout

    def add(self, lines: DataFrame, batch: int) -> DataFrame:
        """The rows of ``lines`` whose line an earlier batch, or a smaller id of this one, already has.

        ``lines`` has ``high, low, id``, none of them null, and may have more columns; it is read twice.  Batches are numbered from 0
        without gaps.  The last one may be added again, after a stop for instance, with the same result.
        """
        if (batch, batch) not in self.runs:
            self._compact()
            new = lines.groupBy(*_HASH).agg(F.min("id").alias("id"))
            for run in self.runs.values():
                new = new.join(run.select(*_HASH).hint("merge"), _HASH, "left_anti")
            self._write(new, batch, batch)
        return lines.join(self.runs[batch, batch], [*_HASH, "id"], "left_anti")


def hashed_lines(texts: DataFrame, least: int) -> DataFrame:
    """``id, copy, at, high, low`` of every line of ``id, copy, lines`` with at least ``least`` characters."""
    lines = texts.select("id", "copy", F.posexplode("lines").alias("at", "line")).withColumn("line", stripped("line"))
    key = folded(F.col("line"))
    return lines.filter(F.length("line") >= least).select("id", "copy", "at", F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"))


def without_repeated_lines(docs: DataFrame, least: int = 10, batches: int = 8, fanout: int = 4, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept``: every text without the lines that a document with a smaller id has.

    Lines are compared without space at their ends and without regard to the case of A to Z.  Those under
    ``least`` characters stay, and so do repeats within the first document that has a line.  Null texts count as
    empty, which is one empty line.  A null id counts as smaller than all others; rows with equal ids are one
    document.  Documents are taken in ``batches`` of rising ids.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("copy"), F.split("text", "\n").alias("lines"))
    edges = sorted(set(texts.select("id").approxQuantile("id", [k / batches for k in range(1, batches)], 0.001))) if batches > 1 else []
    batch = sum((F.when(F.col("id").cast("double") > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    folder, version = scratch_root(spark) + "/lines", new_version() + uuid.uuid4().hex[:8]
    hashes = hashed_lines(texts, least).withColumn("batch", batch)
    lines = spark.read.schema(hashes.schema).parquet(write_table(hashes, folder, "hashes", version, ["batch"]))
    runs = LineRuns(spark, f"{folder}/runs/{version}", fanout)
    repeated = [runs.add(lines.filter(F.col("batch") == k).drop("batch"), k) for k in range(len(edges) + 1)]
    gone = reduce(DataFrame.unionByName, repeated).groupBy("id", "copy").agg(F.collect_set("at").alias("gone"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(left, lambda at: F.get("lines", at)))
    return texts.join(gone, ["id", "copy"], "left").select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept"))
