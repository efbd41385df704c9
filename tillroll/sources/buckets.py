"""Tables updated in place: rows lie in buckets by key, and an update writes only the buckets it changes.

``<folder>/rows/v=<version>/bucket=<n>`` holds rows, ``<folder>/heads/v=<version>`` says which version each bucket has.  The list is
written last, and readers take the newest one that Spark marked as complete: they see the table before or after an
update, never between.  Files of unchanged buckets are neither read nor copied.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.sinks import committed_versions, write_table


#: In the list of versions, the entry that holds the table's schema.
_SCHEMA = -1


class KeyBuckets:
    """A table whose rows are found by ``key``.  Versions are ordered by name; ``schema`` may be left out once there is one."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: T.StructType | None = None, count: int = 64):
        self.spark, self.folder, self.key, self.count = spark, folder.rstrip("/"), key, count
        self.schema = schema or self._stored_schema()

    def _stored_schema(self) -> T.StructType:
        if not self.versions():
            raise FileNotFoundError(f"nothing committed under {self.folder}")
        heads = self.spark.read.parquet(f"{self.folder}/heads/v={self.versions()[-1]}")
        return T.StructType.fromJson(json.loads(heads.filter(F.col("bucket") == _SCHEMA).first().version))

    def bucket(self, key: str | None = None) -> Column:
        return F.pmod(F.xxhash64(key or self.key), F.lit(self.count)).cast("int")

    def versions(self) -> list[str]:
        return committed_versions(self.spark, f"{self.folder}/heads")

    def heads(self, version: str | None = None) -> dict[int, str]:
        """The version of every bucket that has rows, as of ``version``; the newest by default."""
        known = self.versions()
        if not known:
            return {}
        rows = self.spark.read.parquet(f"{self.folder}/heads/v={version or known[-1]}").collect()
        return {r.bucket: r.version for r in rows if r.bucket != _SCHEMA}

    def touched(self, changes: DataFrame, key: str | None = None) -> set[int]:
        """The buckets of the rows in ``changes``; there are ``count`` at most."""
        return {r[0] for r in changes.select(self.bucket(key)).distinct().collect()}

    def read(self, heads: dict[int, str], only: set[int] | None = None) -> DataFrame:
        paths = [f"{self.folder}/rows/v={version}/bucket={n}" for n, version in sorted(heads.items()) if only is None or n in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, touched: set[int], heads: dict[int, str], version: str) -> None:
        """Put ``rows`` in place of all rows in the ``touched`` buckets of ``heads`` and commit the result as ``version``."""
        placed = rows.withColumn("bucket", self.bucket())
        path = write_table(placed.repartition("bucket"), self.folder, "rows", version, ["bucket"])
        written = self.spark.read.schema("bucket int").parquet(path).distinct().collect() if touched else []
        new = {n: v for n, v in heads.items() if n not in touched} | {r.bucket: version for r in written}
        listed = [(_SCHEMA, self.schema.json()), *sorted(new.items())]
        write_table(self.spark.createDataFrame(listed, "bucket int, version string").coalesce(1), self.folder, "heads", version)
