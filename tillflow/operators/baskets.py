"""Items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Baskets up to this many items list all their pairs.
SMALL_BASKET = 300


def _pairs_in(items: DataFrame, group: list[str]) -> DataFrame:
    """Every pair of items of each group."""
    others = items.withColumnRenamed("item_code", "other_item_code")
    return items.join(others, group).where("item_code < other_item_code")


def shared_baskets(items: DataFrame, small: int = SMALL_BASKET) -> DataFrame:
    """item_code, other_item_code, baskets: pairs that share at least two baskets.

    ``items`` has distinct (basket, item_code). Only small baskets list all their pairs. A
    larger one, such as a wholesale order, counts for the pairs that small ones list and for
    those that it shares with another large one; its other pairs occur once.
    """
    sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    pair = ["item_code", "other_item_code"]
    little = items.join(sizes.where(F.col("size") <= small).select("basket"), "basket")
    large = items.join(sizes.where(F.col("size") > small).select("basket"), "basket")
    counted = _pairs_in(little, ["basket"]).groupBy(*pair).agg(F.count("*").alias("n"))

    meeting = large.join(large.withColumnRenamed("basket", "other"), "item_code").where("basket < other")
    in_two = _pairs_in(meeting, ["basket", "other"]).select(*pair).distinct()
    listed = counted.select(*pair).unionAll(in_two).distinct()
    other = large.withColumnRenamed("item_code", "other_item_code")
    in_large = listed.join(large, "item_code").join(other, ["basket", "other_item_code"], "left_semi")
    in_large = in_large.groupBy(*pair).agg(F.count("*").alias("n"))
    total = counted.unionByName(in_large).groupBy(*pair).agg(F.sum("n").alias("baskets"))
    return total.where("baskets >= 2")


def items_bought_together(rows: DataFrame, small: int = SMALL_BASKET) -> DataFrame:
    """Pairs of items that share at least two baskets, and how much more often than chance.

    A basket is a transaction with its distinct items; rows without either are left out.
    ``lift`` is the number of shared baskets over what independent purchases would give.
    """
    known = rows.where("transaction_id <> 0 and item_code <> 0")
    items = known.select(F.col("transaction_id").alias("basket"), "item_code").distinct()
    held = items.groupBy("item_code").agg(F.count("*").alias("held"))
    often = items.join(held.where("held >= 2").select("item_code"), "item_code")
    pairs = shared_baskets(often.select("basket", "item_code"), small)
    n = items.agg(F.count_distinct("basket")).scalar()
    other = held.select(F.col("item_code").alias("other_item_code"), F.col("held").alias("other_held"))
    lift = F.col("baskets") * n / (F.col("held").cast("double") * F.col("other_held"))
    return (
        pairs.join(held, "item_code").join(other, "other_item_code")
        .select("item_code", "other_item_code", "baskets", lift.alias("lift"))
    )
