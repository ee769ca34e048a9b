"""Epoch-second time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def local_seconds(epoch_s, tz: str = "UTC") -> Column:
    """Seconds since 1970-01-01 00:00 on the wall clock of ``tz``."""
    t = _c(epoch_s)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return t
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(t), tz))


def hour_of_day(epoch_s, tz: str = "UTC") -> Column:
    """Hour 0-23 of an epoch-second column on the wall clock of ``tz``."""
    return F.floor(F.pmod(local_seconds(epoch_s, tz), F.lit(86400)) / 3600).cast("int")


def unix_day(epoch_s, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-second column on the wall clock of ``tz``."""
    return F.date_from_unix_date(F.floor(local_seconds(epoch_s, tz) / 86400).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return unix_day(F.unix_seconds(_c(ts)))
