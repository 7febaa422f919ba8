"""Profiles of the feed's tables: missing values, field counts, repeats, returns.

Each profile is one aggregation pass with map-side partial aggregation, so a
hot key (a wholesale buyer, a popular item, one busy partition) adds only one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.schemas import CATEGORICAL_FIELDS


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its name, how many rows are NULL there, and all rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"))
               for i, c in enumerate(df.columns)]
    return one.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        "e.column", "e.nulls", F.col("_rows").alias("rows")
    )


def comma_count(c: Column | str) -> Column:
    """Commas in a text; NULL counts none."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(x) - F.length(F.replace(x, F.lit(","), F.lit(""))), F.lit(0))


def encoding_shift_check(df: DataFrame, text_fields=("transactiontime", *CATEGORICAL_FIELDS)) -> DataFrame:
    """Token count of each row's unquoted line, and whether it exceeds eight."""
    tokens = F.lit(8)
    for c in text_fields:
        tokens = tokens + comma_count(c)
    return df.select("row_no", tokens.cast("int").alias("tokens")).withColumn(
        "shifted", F.col("tokens") > 8
    )


def returns_by_country(df: DataFrame) -> DataFrame:
    """Sale lines, return lines and returned items per country (NULL is a group)."""
    q = F.col("numberofitemspurchased")
    return df.groupBy("country").agg(
        F.count_if(q > 0).alias("sale_lines"),
        F.count_if(q < 0).alias("return_lines"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("returned_items"),
    )


def top_values(df: DataFrame, column: str, k: int = 20, count_col: str = "lines") -> DataFrame:
    """The ``k`` most frequent values of ``column`` with their counts.

    Counts are exact: a partial count per task, one shuffle of distinct values,
    then a distributed top-k, so no task ever holds more than its share.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(column).asc()).limit(k)


def field_counts(messages: DataFrame, sizes: Column) -> DataFrame:
    """Messages per number of comma-separated fields (NULL payloads form a group).

    ``sizes`` is the token count of each payload (negative or NULL for none).
    """
    return messages.groupBy(sizes.cast("int").alias("fields_raw")).agg(
        F.count(F.lit(1)).alias("messages")
    ).select(
        F.when(F.col("fields_raw") >= 0, F.col("fields_raw")).cast("int").alias("fields"),
        "messages",
    )
