"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_start(ts) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def local_hour(epoch_seconds, zone) -> Column:
    """Clock hour (0..23) of an epoch-second instant in an IANA time zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (daylight saving included); reading the shifted value back as
    epoch seconds keeps the result independent of the session time zone.
    """
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_col(epoch_seconds)), _col(zone)))
    return F.floor(F.pmod(shifted, F.lit(86400)) / 3600).cast("int")
