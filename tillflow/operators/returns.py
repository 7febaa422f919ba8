"""Returned items and the purchases they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.dates import clock_time

GUEST = -1


def match_returns(lines: DataFrame) -> DataFrame:
    """row_no, sale_row_no, refund: for each return line its buyer's latest purchase of the item.

    Lines that share buyer, item and time have one answer, so both sides are first reduced to
    such points. Points are then ordered within an hour only; where an hour has no earlier
    purchase, the latest of the hours before it counts. So no task gets all lines of a
    busy buyer. Guests, missing items and texts that are no time match nothing.
    """
    quantity = F.col("numberofitemspurchased")
    timed = lines.select(
        "row_no", "userid", "itemcode", clock_time("transactiontime").alias("time"), quantity.alias("quantity"),
        "costperitem",
    )
    known = timed.where((F.col("userid") != GUEST) & F.col("itemcode").isNotNull() & F.col("time").isNotNull())
    pair, point = ["userid", "itemcode"], ["userid", "itemcode", "time"]
    asked = known.where("quantity < 0").select(*point).distinct()
    sale = F.struct("time", "row_no", "costperitem")
    sales = known.where("quantity > 0").join(asked.select(*pair).distinct(), pair, "left_semi")
    sales = sales.groupBy(*point).agg(F.max_by(sale, "row_no").alias("sale"))

    hour = F.substring("time", 1, 13)
    points = asked.join(sales, point, "full").withColumn("hour", hour)
    hours = points.groupBy(*pair, "hour").agg(F.max_by("sale", F.col("sale.time")).alias("newest"))
    earlier = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*pair, "hour", F.last("newest", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy(*pair, "hour").orderBy("time")
    latest = points.withColumn("sale", F.last("sale", ignorenulls=True).over(so_far))
    answers = latest.join(hours, [*pair, "hour"]).select(*point, F.coalesce("sale", "before").alias("sale"))
    returns = timed.where("quantity < 0")
    return returns.join(answers.where("sale is not null"), point, "left").select(
        "row_no", F.col("sale.row_no").alias("sale_row_no"),
        (F.abs("quantity").cast("double") * F.col("sale.costperitem")).alias("refund"),
    )
