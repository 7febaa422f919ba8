"""Keyed writes: an equal key overwrites, so replaying a batch changes nothing.

A keyed table on files is merge-on-read: every write lands as its own
version, and readers keep, for each key, the row of the highest version.
Resolving a key needs all its versions in one task, hence one shuffle by the
key; a partial aggregation per task first collapses the versions a task
already holds, and keys are unique enough that no task gets more than its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str,
                   keep_version: bool = True) -> DataFrame:
    """For each key, the row with the highest ``version``.

    Rows that tie on (key, version) must be identical (a batch written twice);
    any one of them is the answer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    ordered = [version] + [c for c in values if c != version]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*ordered), F.col(version)).alias("_row"))
    out = newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in ordered])
    cols = [c for c in df.columns if keep_version or c != version]
    return out.select(*cols)


def apply_keyed_writes(base: DataFrame, writes: DataFrame, key: str, version: str) -> DataFrame:
    """The table after applying keyed ``writes`` on top of ``base``.

    A key written by any batch takes the row of its highest ``version``; other
    keys keep their base row. Only the writes are resolved per key; the base is
    filtered by an anti-join on the written keys, so it is never sorted or
    grouped. With adaptive execution the key set is broadcast when its runtime
    size is below the broadcast threshold, and the base is not shuffled at all.
    """
    latest = latest_per_key(writes.select(*base.columns, version), key, version, keep_version=False)
    untouched = base.join(latest.select(key), key, "left_anti")
    return untouched.unionByName(latest.select(*base.columns))


def apply_newer_writes(base: DataFrame, writes: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """The table after keyed ``writes`` that may be older than the rows of ``base``.

    Both sides carry ``version``; a key takes the row of the highest, and keeps its base
    row if versions are equal. A base row without a version is older than any write.
    As in :func:`apply_keyed_writes`, only the writes are resolved per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest = latest_per_key(writes.select(*base.columns), keys, version)
    held = base.select(*keys, F.col(version).alias("_held")).join(latest.select(*keys), keys, "left_semi")
    newer = latest.join(held, keys, "left").where(F.col("_held").isNull() | (F.col(version) > F.col("_held")))
    newer = newer.select(*base.columns)
    return base.join(newer.select(*keys), keys, "left_anti").select(*base.columns).unionByName(newer)


def distinct_content(df: DataFrame, key: str) -> DataFrame:
    """One row per identical content of every column but ``key``; smallest key kept.

    NULL equals NULL, NaN equals NaN and 0.0 equals -0.0 in the grouping, as
    Spark's grouping already normalises them.
    """
    content = [c for c in df.columns if c != key]
    kept = df.groupBy(*content).agg(F.min_by(F.struct(*df.columns), F.col(key)).alias("_row"))
    return kept.select("_row.*")


def exact_distinct(rows: DataFrame) -> DataFrame:
    """Distinct rows, hash-based, keeping every value bit for bit.

    A plain ``distinct`` groups 0.0 with -0.0 and outputs 0.0. Floating-point
    columns are therefore carried as their exact text (which tells -0.0, NaN
    and the infinities apart) through the distinct and read back after it.
    """
    floating = [f.name for f in rows.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if not floating:
        return rows.distinct()
    types = {f.name: f.dataType for f in rows.schema.fields}
    as_text = rows.select(*[F.col(c).cast("string").alias(c) if c in floating else F.col(c)
                            for c in rows.columns])
    return as_text.distinct().select(*[F.col(c).cast(types[c]).alias(c) if c in floating else F.col(c)
                                       for c in rows.columns])
