"""Trees of any depth, stored as one row per node with the id of its parent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import checkpoint_root


def ancestors(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> tuple[DataFrame, DataFrame]:
    """``(id, ancestor, distance)`` of every node and each node above it, itself at distance 0; and the ids of stray nodes.

    A node whose parent is NULL or no node is a root.  Nodes whose chain of parents never ends, in a loop or below one, are stray
    and have no ancestors.  Each round doubles the distance looked at, so a tree of depth d takes log2(d) rounds.
    """
    checkpoint_root(nodes.sparkSession)
    own = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("up")).filter("id is not null").dropDuplicates(["id"])
    known = own.select(F.col("id").alias("up"))
    jump = own.join(known, "up", "left_semi").select("id", "up").checkpoint()
    reached = own.select("id", F.col("id").alias("ancestor"), F.lit(0).alias("distance"))
    total, span = own.count(), 1
    while span <= total and not jump.isEmpty():
        # From the node ``span`` steps up, everything within another ``span`` steps is known already.
        above = jump.join(reached.withColumnRenamed("id", "up"), "up").select("id", "ancestor", (F.col("distance") + span).alias("distance"))
        reached = reached.union(above).checkpoint()
        further = jump.select(F.col("id").alias("up"), F.col("up").alias("further"))
        jump = jump.join(further, "up").select("id", F.col("further").alias("up")).checkpoint()
        span *= 2
    stray = jump.select("id")
    return reached.join(stray, "id", "left_anti"), stray


def flatten_tree(nodes: DataFrame, level: str, keep: Sequence[str], id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """``id, path``: every node with the chain from its root down to itself, as structs of ``id, level, *keep``.

    Levels may be missing in some branches.  A node in a loop or below one stops the query with its id.
    """
    pairs, stray = ancestors(nodes, id_col, parent_col)
    caught = stray.agg(F.min("id")).first()[0]
    if caught is not None:
        raise ValueError(f"node {caught} is in a loop of parents or below one")
    fields = nodes.select(F.col(id_col).alias("ancestor"), F.struct(F.col(id_col).alias("id"), level, *keep).alias("node"))
    order = F.struct((-F.col("distance")).alias("depth"), "node")
    path = F.transform(F.array_sort(F.collect_list(order)), lambda x: x["node"])
    return pairs.join(fields, "ancestor").groupBy("id").agg(path.alias("path"))
