"""Bills of material: what goes into an item once parts were left out and others added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_modifiers(lines: DataFrame, base: DataFrame, key: str, part: str, remove: str, add: str, out: str = "parts") -> DataFrame:
    """Add ``out``: the parts of every line, as ``struct<part, quantity>`` sorted by part.

    ``base`` has one row per ``key`` and ``part``, with the ``quantity`` that the item has of it; rows for one part add up.  A line's
    ``remove`` and ``add`` are arrays of parts, or NULL: each part in ``remove`` loses all that ``base`` gives, and each entry
    in ``add`` gives one more, also of a removed part.  Lines whose ``key`` has no rows in ``base`` have only what is added.

    All steps stay within the line, so lines are not shuffled unless ``base`` is too large to be broadcast.
    """
    given = base.groupBy(key, part).agg(F.sum("quantity").cast("long").alias("quantity")).groupBy(key).agg(
        F.collect_list(F.struct(F.col(part).alias("part"), "quantity")).alias("_base"))
    removed, added = (F.coalesce(c, F.array().cast(lines.schema[c].dataType)) for c in (remove, add))
    joined = lines.join(given, key, "left").withColumn("_removed", removed)
    kept = F.coalesce(F.filter("_base", lambda x: ~F.array_contains("_removed", x["part"])), F.array().cast(given.schema["_base"].dataType))
    extra = F.transform(added, lambda x: F.struct(x.alias("part"), F.lit(1).cast("long").alias("quantity")))
    joined = joined.withColumn("_given", F.concat(kept, extra))

    def total(part_id):
        same = F.filter("_given", lambda x: x["part"] == part_id)
        return F.aggregate(same, F.lit(0).cast("long"), lambda acc, x: acc + x["quantity"])

    parts = F.array_sort(F.array_distinct(F.transform("_given", lambda x: x["part"])))
    return joined.withColumn(out, F.transform(parts, lambda p: F.struct(p.alias("part"), total(p).alias("quantity")))).drop("_base", "_removed", "_given")
