"""Repairs applied to parsed records before they are stored.

Only missing values and negative numbers are repaired. Empty text, ``nan``
text and odd prices pass through unchanged: the stored table keeps them so
that reports can count them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.schemas import CATEGORICAL_FIELDS, INTEGER_FIELDS, SENTINEL_TIME, UNKNOWN_TEXT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unknown_if_missing(c: Column | str, default: str = UNKNOWN_TEXT) -> Column:
    """NULL -> ``default``; every other text unchanged."""
    return F.coalesce(_col(c), F.lit(default))


def numeric_repair(c: Column | str) -> Column:
    """NULL -> 0, otherwise the absolute value, in the column's own integer type.

    The minimum value of the type has no positive counterpart and is passed
    through unchanged, as two's-complement ``abs`` leaves it, instead of
    raising under ANSI mode.
    """
    x = _col(c)
    negated = F.try_subtract(F.lit(0), x)
    return F.when(x.isNull(), F.lit(0)).when(x < 0, F.coalesce(negated, x)).otherwise(x)


def time_or_sentinel(c: Column | str, sentinel: str = SENTINEL_TIME) -> Column:
    """NULL -> the sentinel time text; other text is never parsed or checked."""
    return F.coalesce(_col(c), F.lit(sentinel))


def clean_categorical(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FIELDS,
                      default: str = UNKNOWN_TEXT) -> DataFrame:
    """Replace NULL with ``default`` in the given text columns."""
    return df.withColumns({c: unknown_if_missing(c, default) for c in columns})


def clean_numeric(df: DataFrame, columns: Sequence[str] = INTEGER_FIELDS) -> DataFrame:
    """NULL -> 0 and negatives -> positive in the given integer columns, types kept."""
    types = dict(df.dtypes)
    return df.withColumns({c: numeric_repair(c).cast(types[c]) for c in columns})


def fill_missing_time(df: DataFrame, column: str = "transactiontime",
                      sentinel: str = SENTINEL_TIME) -> DataFrame:
    """Replace a NULL transaction time with the sentinel text."""
    return df.withColumn(column, time_or_sentinel(column, sentinel))


def repair_record(df: DataFrame) -> DataFrame:
    """All repairs of a parsed record in one projection."""
    types = dict(df.dtypes)
    repairs: dict[str, Column] = {c: numeric_repair(c).cast(types[c]) for c in INTEGER_FIELDS}
    repairs.update({c: unknown_if_missing(c) for c in CATEGORICAL_FIELDS})
    repairs["transactiontime"] = time_or_sentinel("transactiontime")
    return df.withColumns(repairs)
