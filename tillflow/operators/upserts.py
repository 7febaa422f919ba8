"""Bookkeeping of keyed write batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_batch_summary(stored: DataFrame, writes: DataFrame, key: str = "id",
                         batch: str = "batch_id") -> DataFrame:
    """Per batch: distinct ids, rows written, ids it creates and ids it overwrites.

    An id is created by the first batch that writes it, unless the stored table
    already holds it; every other id of a batch is an overwrite.
    """
    per_batch = writes.groupBy(batch).agg(
        F.count_distinct(key).alias("ids"),
        F.count(F.lit(1)).alias("writes"),
    )
    first = writes.groupBy(key).agg(F.min(batch).alias(batch))
    # The written ids are the small side: find which of them the stored table
    # holds with the written ids as the join's build side (broadcast by
    # adaptive execution when small), so the stored table is scanned, not shuffled.
    existing = stored.select(key).join(first.select(key), key, "left_semi")
    created = first.join(existing, key, "left_anti").groupBy(batch).agg(
        F.count(F.lit(1)).alias("new_ids")
    )
    out = per_batch.join(created, batch, "left").withColumn(
        "new_ids", F.coalesce(F.col("new_ids"), F.lit(0)).cast("bigint")
    )
    return out.select(batch, "ids", "writes", "new_ids", (F.col("ids") - F.col("new_ids")).alias("updated_ids"))
