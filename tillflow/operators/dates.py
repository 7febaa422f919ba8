"""Dates in the feed's time texts.

Times are kept as text such as ``Sat Feb 07 12:50:00 IST 2026`` and are never
validated when stored; reports that need a calendar date read it from the
text and get NULL when there is none (a missing time, the sentinel with day 00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_date(time_text: str = "transaction_time") -> Column:
    """The calendar date in a time text such as 'Sat Feb 07 12:50:00 IST 2026'; NULL if none."""
    parts = r"^\s*\S+\s+(\S+)\s+(\d{1,2})\s+\S+\s+\S+\s+(\d{4})\s*\z"
    text = F.concat_ws(
        " ",
        F.regexp_extract(time_text, parts, 3),
        F.regexp_extract(time_text, parts, 1),
        F.regexp_extract(time_text, parts, 2),
    )
    return F.try_to_timestamp(text, F.lit("yyyy MMM d")).cast("date")


MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def clock_time(time_text: str = "transaction_time") -> Column:
    """A time text such as 'Sat Feb 07 12:50:00 IST 2026' as '2026-02-07 12:50:00'; NULL if it is none.

    The result sorts by date and clock time; weekday and zone are ignored, and no time zone
    of the session matters.
    """
    parts = r"^[A-Za-z]{3} ([A-Z][a-z]{2}) (\d{2}) ((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) \S+ (\d{4})\z"
    month = F.instr(F.lit(MONTHS), F.regexp_extract(time_text, parts, 1))
    day = F.concat_ws(
        "-",
        F.regexp_extract(time_text, parts, 4),
        F.lpad(((month + 2) / 3).cast("int").cast("string"), 2, "0"),
        F.regexp_extract(time_text, parts, 2),
    )
    is_time = F.col(time_text).rlike(parts) & (month % 3 == 1) & day.try_cast("date").isNotNull()
    return F.when(is_time, F.concat_ws(" ", day, F.regexp_extract(time_text, parts, 3)))
