"""Reports over the stored result table.

Revenue sums only non-NULL totals: it is NULL when a group has none, and NaN
when any total is NaN, as a double sum propagates it. Every report is one
grouped aggregation with map-side partial aggregation, so a hot group (guest
checkouts, a wholesale buyer, item code 0) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.schemas import SENTINEL_TIME, UNKNOWN_TEXT


def country_totals(stored: DataFrame) -> DataFrame:
    """Lines, items and revenue per exact country text."""
    return stored.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("number_of_items_purchased").cast("bigint").alias("items"),
        F.sum("total_cost").alias("revenue"),
    )


def item_totals(stored: DataFrame) -> DataFrame:
    """Lines, quantity, revenue and distinct descriptions per item code."""
    return stored.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("number_of_items_purchased").cast("bigint").alias("items"),
        F.sum("total_cost").alias("revenue"),
        F.count_distinct("item_description").alias("descriptions"),
    )


def user_totals(stored: DataFrame) -> DataFrame:
    """Lines, distinct baskets and revenue per user."""
    return stored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("baskets"),
        F.sum("total_cost").alias("revenue"),
    )


def basket_totals(stored: DataFrame) -> DataFrame:
    """Lines, items, revenue and distinct buyers per basket."""
    return stored.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("number_of_items_purchased").cast("bigint").alias("items"),
        F.sum("total_cost").alias("revenue"),
        F.count_distinct("user_id").alias("users"),
    )


def quality_report(stored: DataFrame) -> DataFrame:
    """One row: how many stored rows carry each known defect."""
    total = F.col("total_cost")
    return stored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("country") == F.lit(UNKNOWN_TEXT)).alias("unknown_country"),
        F.count_if(F.col("country") == F.lit("")).alias("empty_country"),
        F.count_if(F.col("item_description") == F.lit("nan")).alias("nan_description"),
        F.count_if(F.col("transaction_time") == F.lit(SENTINEL_TIME)).alias("sentinel_time"),
        F.count_if(total.isNull()).alias("null_total"),
        F.count_if(F.isnan(total)).alias("nan_total"),
        F.count_if(total < 0).alias("negative_total"),
        F.count_if(F.col("number_of_items_purchased") == 0).alias("zero_quantity"),
    )


def numeric_country_rows(stored: DataFrame) -> DataFrame:
    """Rows whose country is a number: the mark of a comma that shifted fields."""
    return stored.where(F.btrim(F.col("country"), F.lit(" ")).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"))


def unit_price_outliers(stored: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines priced above ``factor`` x or below 1/``factor`` of their item's typical price.

    The typical price is the lower median (the ceil(m/2)-th smallest) of the
    item's finite positive prices. ``percentile_disc(0.5)`` gives exactly that
    element, computed per item in one aggregation.
    """
    price = F.col("cost_per_item")
    valid = price.isNotNull() & ~F.isnan(price) & (price > 0) & (price < F.lit(float("inf")))
    priced = stored.where(valid)
    typical = priced.groupBy("item_code").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cost_per_item)").alias("typical")
    )
    flagged = priced.join(typical, "item_code").where(
        (price > F.lit(factor) * F.col("typical")) | (price < F.col("typical") / F.lit(factor))
    )
    return flagged.select("id", "item_code", "cost_per_item", "typical")
