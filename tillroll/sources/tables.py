"""Table access: every scan uses a declared schema.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of
part files).  Reading with the declared schema keeps the plan's
``ReadSchema`` explicit, and Catalyst prunes it down to the columns a query
touches and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open ``name`` as a file stream under its declared schema.

    New Parquet files landing under the table's path become new micro-batches.
    The path is given as a one-name glob (``t.parq[u]et``) so that a table
    stored as a single file streams as well as one stored as a folder.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parq[u]et")


class Tables:
    """Lazy accessor for the tables under one root folder.

    ``Tables(spark, root).basket_lines`` returns a DataFrame scanning that
    table; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return read_stream(self.spark, self.root, name, max_files_per_trigger)
