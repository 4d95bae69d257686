"""UTC calendar parts of epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(ts) / DAY_SECONDS).cast("int"))


def utc_day_start(ts) -> Column:
    """Epoch seconds of the start of the UTC day holding ``ts``."""
    return (F.floor(_col(ts) / DAY_SECONDS) * DAY_SECONDS).cast("bigint")


def utc_year(ts) -> Column:
    """The UTC calendar year of epoch seconds."""
    return F.year(utc_day(ts)).cast("int")
