"""UTC calendar helpers that do not depend on the session time zone.

Days and hours are cut on the epoch (UTC), so a job reports the same days and hours
whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """The timestamp floored to a multiple of ``seconds`` since the epoch (UTC hours, days)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)


def utc_hour(ts: Column | str) -> Column:
    return utc_floor(ts, SECONDS_PER_HOUR)
