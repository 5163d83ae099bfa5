"""Time helpers that do not depend on the session time zone.

Raw timestamps are instants (``TIMESTAMP``). UTC dates and local wall-clock times are derived from
the instant's epoch microseconds, so the result is the same whatever ``spark.sql.session.timeZone``
the caller's session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AUDIT_ZONE = "Europe/Prague"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def local_wall_clock(ts: Column | str, zone: str = AUDIT_ZONE) -> Column:
    """The wall-clock reading of an instant in ``zone`` (daylight saving applied), without zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def utc_instant(value: str | dt.datetime | dt.date) -> Column:
    """A literal instant given as UTC text (``YYYY-MM-DD[ HH:MM[:SS]]``), date or naive UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def audit_timestamp(clock: Column | None = None, zone: str = AUDIT_ZONE) -> Column:
    """Wall-clock time of a read or build in ``zone``; ``clock`` defaults to the query's start time."""
    return local_wall_clock(clock if clock is not None else F.current_timestamp(), zone)


def microsecond_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 UTC text with up to nine fractional digits into a microsecond ``TIMESTAMP``.

    Digits beyond the sixth are dropped, never rounded. The result is the same instant whatever the
    session time zone.
    """
    t = _col(text)
    body = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?", 0)
    day = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})", 1)
    clock = F.regexp_extract(t, r"^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2})", 1)
    frac = F.regexp_extract(t, r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.(\d{1,9})", 1)
    micros_text = F.rpad(F.substring(frac, 1, 6), 6, "0")
    whole_seconds = F.try_to_timestamp(
        F.concat(day, F.lit(" "), clock, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")
    )
    epoch_micros = F.unix_micros(whole_seconds) + micros_text.cast("bigint")
    return F.when(body != "", F.timestamp_micros(epoch_micros))
