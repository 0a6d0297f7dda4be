"""Date parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_month_year(text: Column) -> Column:
    """Text such as ``31/01/2025`` as a date; null for any other form and for days that don't exist."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    # Text of another form stays as it was; that of an ISO date must not pass.
    return F.when(text.contains("/"), iso.try_cast("date"))


def utc_date(moment: Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
