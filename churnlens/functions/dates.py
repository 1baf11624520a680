"""Calendar parts of timestamps, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.columns import as_column

_MICROS_PER_DAY = 86_400_000_000


def utc_day(col) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(as_column(col))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(col) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(col), "month")
