"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import pin


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the ``a, b`` links; ``root`` is the smallest node of its component.

    Each round points every node at the smallest one it sees, first from its
    larger and then from its smaller neighbours, until nothing changes.  The
    number of links never grows, and a node with many of them is reduced
    before the shuffle and joined, never gathered.
    """
    def directed(df: DataFrame) -> DataFrame:
        return df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = pin(directed(links))
    before = None
    while True:
        n, digest = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (n, digest) == before or not n:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = (n, digest)
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = directed(both.filter("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        small = large.join(smallest, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = pin(directed(small.union(smallest.select("u", "m"))))
