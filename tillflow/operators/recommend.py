"""Items that a buyer has not bought yet, learned from all buyers' purchases."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import ensure_checkpoint_dir

# Ids of the result table that stand for nobody: missing, and guests.
NOBODY = (0, 1)

# Buyers with up to this many items are served together; the others, such as wholesale
# buyers, need longer lists, from which more is taken out.
FEW_ITEMS = 100


def purchases(rows: DataFrame) -> DataFrame:
    """user_id, item_code, times: in how many baskets each known buyer had each item."""
    known = rows.where(~F.col("user_id").isin(*NOBODY) & (F.col("item_code") != 0))
    return known.groupBy("user_id", "item_code").agg(F.count_distinct("transaction_id").alias("times"))


def recommend_items(bought: DataFrame, n: int = 10, factors: int = 16, seed: int = 42) -> DataFrame:
    """user_id, rank, item_code, score: up to ``n`` new items for each buyer, best first.

    ``bought`` has user_id, item_code and times. An implicit-feedback factor model places
    buyers and items so that what similar buyers buy scores high. Only buyers of nearly
    all items get fewer than ``n``, and without purchases there is nothing to recommend.
    """
    if bought.isEmpty():
        return bought.selectExpr("user_id", "0 AS rank", "item_code", "0.0f AS score")
    ensure_checkpoint_dir(bought.sparkSession)
    bought = bought.persist()
    try:
        model = ALS(
            rank=factors, maxIter=8, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed,
            userCol="user_id", itemCol="item_code", ratingCol="times",
        ).fit(bought)
        sizes = bought.groupBy("user_id").agg(F.count("*").alias("items"))
        most = sizes.agg(F.max("items")).first()[0] or 0
    finally:
        bought.unpersist()
    scored = model.recommendForUserSubset(sizes.where(F.col("items") <= FEW_ITEMS), n + min(most, FEW_ITEMS))
    if most > FEW_ITEMS:
        scored = scored.unionAll(model.recommendForUserSubset(sizes.where(F.col("items") > FEW_ITEMS), n + most))
    items = scored.select("user_id", F.inline("recommendations")).withColumnRenamed("rating", "score")
    new = items.join(bought.select("user_id", "item_code"), ["user_id", "item_code"], "left_anti")
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_code")
    ranked = new.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "item_code", "score")
