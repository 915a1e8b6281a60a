"""Days of epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(milliseconds: str) -> Column:
    """The UTC date of a time in epoch milliseconds, whatever the session's time zone."""
    whole = F.col(milliseconds) - F.pmod(milliseconds, F.lit(86_400_000))
    return F.date_add(F.lit("1970-01-01").cast("date"), (whole / 86_400_000).cast("int"))
