"""Basket operators: penetration, item pairs and larger combinations, frequent itemsets.

Combinations are formed inside each basket after reducing it to its
distinct items, so a basket of n distinct items yields at most C(n, k)
sets of k, and n is bounded by the catalogue size.
Counts are then summed with partial aggregation, so no basket or item is
ever gathered in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import checkpoint_root


def basket_items(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct ``(basket, item)`` pairs with both non-NULL."""
    return (df.select(basket, item)
              .filter(F.col(basket).isNotNull() & F.col(item).isNotNull())
              .distinct())


def penetration(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Per item: baskets containing it, and the total number of baskets.

    Returns ``item, baskets_with_item, all_baskets``.
    """
    pairs = basket_items(df, basket, item)
    per_item = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("baskets_with_item"))
    total = (df.filter(F.col(basket).isNotNull())
               .agg(F.count_distinct(basket).alias("all_baskets")))
    return per_item.crossJoin(F.broadcast(total))


def ordered_pairs(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Per ordered item pair ``(item_a, item_b)``, the baskets holding both.

    Returns ``item_a, item_b, together``.
    """
    pairs = basket_items(df, basket, item)
    per_basket = pairs.groupBy(basket).agg(F.collect_set(item).alias("_items"))
    exploded = (per_basket
                .select(F.explode("_items").alias("item_a"), "_items")
                .select("item_a", F.explode("_items").alias("item_b"))
                .filter(F.col("item_a") != F.col("item_b")))
    return exploded.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))


def item_combinations(df: DataFrame, basket: str, item: str, k: int, distinct_items: bool = False, min_baskets: int = 1) -> DataFrame:
    """``items, combos, baskets`` of every set of ``k`` different items bought together, ``items`` sorted.

    ``combos`` counts combinations of lines: an item on two lines of a basket counts twice, unless ``distinct_items``.
    Sets in fewer than ``min_baskets`` baskets are left out.  As no set is in more baskets than a part of it, the
    sets of each size are built from those of the size before that are in enough baskets.
    """
    checkpoint_root(df.sparkSession)
    lines = F.lit(1).cast("long") if distinct_items else F.count("*")
    counted = df.filter(F.col(basket).isNotNull() & F.col(item).isNotNull()).groupBy(basket, item).agg(lines.alias("m"))
    sets = counted.groupBy(basket).agg(F.sort_array(F.collect_list(F.struct(F.col(item).alias("i"), "m"))).alias("_rest"))
    sets = sets.filter(F.size("_rest") >= k).select("_rest", F.lit(1).cast("long").alias("combos"), F.slice("_rest.i", 1, 0).alias("items"))
    for size in range(1, k + 1):
        more = sets.select("items", "combos", "_rest", F.posexplode("_rest").alias("_at", "_x"))
        sets = more.select(F.concat("items", F.array("_x.i")).alias("items"), (F.col("combos") * F.col("_x.m")).alias("combos"),
                           F.slice("_rest", F.col("_at") + 2, F.size("_rest")).alias("_rest")).filter(F.size("_rest") >= k - size)
        if min_baskets > 1 and size < k:
            common = sets.groupBy("items").agg(F.count("*").alias("n")).filter(F.col("n") >= min_baskets).select("items").checkpoint()
            sets = sets.join(common, "items", "left_semi")
    return sets.groupBy("items").agg(F.sum("combos").alias("combos"), F.count("*").alias("baskets")).filter(F.col("baskets") >= min_baskets)


def frequent_itemsets(df: DataFrame, basket: str, item: str, min_share: float) -> DataFrame:
    """Every item set contained in at least ``min_share`` of the baskets.

    Uses Spark ML's parallel FP-growth.  FP-growth keeps sets whose count is
    at least ``ceil(minSupport * baskets)``; the threshold is set just below
    ``ceil(min_share * baskets)`` so that float error in the product cannot
    move the cut.  Returns ``items`` (sorted), ``size`` and ``support``.
    """
    from pyspark.ml.fpm import FPGrowth

    per_basket = (basket_items(df, basket, item)
                  .groupBy(basket).agg(F.collect_list(item).alias("items")))
    n = per_basket.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], "items array<string>, size int, support bigint")
    need = max(1, math.ceil(Fraction(str(min_share)) * n))
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(per_basket)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.size("items").cast("int").alias("size"),
                                     F.col("freq").cast("long").alias("support"))
