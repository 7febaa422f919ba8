"""Analytics on the feed: buyer segments and item demand forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.cleaning import numeric_repair
from tillflow.operators.dates import sale_date
from tillflow.operators.recommend import purchases, recommend_items
from tillflow.sources.tables import source_rows, stored_rows

_FINITE = "total_cost IS NOT NULL AND NOT isnan(total_cost) AND abs(total_cost) < double('inf')"


def user_features(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Per user: revenue, baskets, items, lines, and the share of source lines that are returns.

    Stored rows carry repaired ids (guests as 1); source ids are repaired the
    same way so both sides meet on one user id. Both sides are aggregated per
    user before the join, so the join moves one row per user.
    """
    spend = stored.groupBy("user_id").agg(
        F.sum(F.when(F.expr(_FINITE), F.col("total_cost")).otherwise(F.lit(0.0))).alias("revenue"),
        F.count_distinct("transaction_id").alias("baskets"),
        F.sum("number_of_items_purchased").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("lines"),
    )
    returns = source.select(
        F.coalesce(numeric_repair("userid").try_cast("int"), F.lit(0)).alias("user_id"),
        F.col("numberofitemspurchased").alias("q"),
    ).groupBy("user_id").agg(
        (F.count_if(F.col("q") < 0) / F.count(F.lit(1))).alias("return_share")
    )
    return spend.join(returns, "user_id", "left").fillna({"return_share": 0.0})


def user_spend_segments(stored: DataFrame, source: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster users by revenue, baskets, items and return share into ``k`` segments.

    Revenue, baskets and items are log-scaled (spend is heavy-tailed), all four
    are standardised, and MLlib's k-means assigns a segment to every user.
    """
    features = user_features(stored, source).withColumns(
        {
            "_rev": F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))),
            "_bas": F.log1p(F.col("baskets").cast("double")),
            "_itm": F.log1p(F.greatest(F.col("items").cast("double"), F.lit(0.0))),
        }
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_rev", "_bas", "_itm", "return_share"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "user_id", "revenue", "baskets", "items", "return_share", F.col("segment").cast("int")
    )


def user_spend_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer segments from the stored table and the source table."""
    return user_spend_segments(stored_rows(spark, folder), source_rows(spark, folder))


def item_demand_forecast(stored: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Daily quantity forecast per item for the ``horizon`` days after the feed's last day.

    Seasonal by weekday: the forecast for a day is the item's mean daily
    quantity on that weekday over the last ``weeks`` weeks of history (days
    without sales count as zero). Everything is one aggregation per (item,
    weekday); every item gets a row for each of the few forecast days.
    """
    sales = stored.select("item_code", sale_date().alias("day"), "number_of_items_purchased") \
        .where(F.col("day").isNotNull())
    daily = sales.groupBy("item_code", "day").agg(
        F.sum("number_of_items_purchased").cast("double").alias("quantity")
    )
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return stored.sparkSession.createDataFrame(
            [], "item_code INT, forecast_day DATE, weekday INT, forecast_quantity DOUBLE"
        )
    start = F.date_sub(F.lit(last_day), weeks * 7 - 1)
    recent = daily.where(F.col("day") >= start)
    profile = recent.groupBy("item_code", F.dayofweek("day").alias("weekday")).agg(
        (F.sum("quantity") / F.lit(float(weeks))).alias("forecast_quantity")
    )
    spark = stored.sparkSession
    days = spark.range(1, horizon + 1).select(
        F.date_add(F.lit(last_day), F.col("id").cast("int")).alias("forecast_day")
    ).withColumn("weekday", F.dayofweek("forecast_day"))
    wanted = daily.select("item_code").distinct().crossJoin(F.broadcast(days))
    quantity = F.coalesce("forecast_quantity", F.lit(0.0)).alias("forecast_quantity")
    return wanted.join(profile, ["item_code", "weekday"], "left").select(
        "item_code", "forecast_day", "weekday", quantity
    )


def item_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's daily quantity per item from the stored history."""
    return item_demand_forecast(stored_rows(spark, folder))


def item_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten items for each known buyer that they have not bought yet, best first."""
    return recommend_items(purchases(stored_rows(spark, folder)))
