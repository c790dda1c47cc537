"""Time arithmetic on the three clocks in use.

* Storage: UTC epoch seconds, floored.
* Search windows and report bounds: wall time in the local zone.
* Lead times: elapsed seconds, floored to whole days (no calendar involved).

All functions here are independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewatch.session import LOCAL_TZ

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time_epoch(date_col, hour: int, minute: int, tz: str = LOCAL_TZ) -> Column:
    """Epoch second of a wall-clock time on a local calendar date.

    Built from date fields, so 08:00 stays 08:00 across a daylight-saving change.
    """
    d = _col(date_col)
    return F.unix_seconds(
        F.make_timestamp(
            F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(minute), F.lit(0), F.lit(tz)
        )
    )


def local_literal_epoch(text: str, tz: str = LOCAL_TZ) -> Column:
    """Epoch second of a literal local wall time such as '2026-09-15 00:00:00'."""
    return F.unix_seconds(F.to_utc_timestamp(F.to_timestamp_ntz(F.lit(text)), tz))


def instant_seconds(text_col) -> Column:
    """ISO 8601 instant (offset or 'Z', optional fraction) to floored epoch seconds.

    Null when the text is null or does not parse.
    """
    return F.unix_seconds(F.try_to_timestamp(_col(text_col)))


def _utc_ntz(epoch_col) -> Column:
    # Wall time in UTC of an epoch second, as TIMESTAMP_NTZ.
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=_col(epoch_col).cast("decimal(18,6)")
    )


def epoch_to_local(epoch_col, tz: str = LOCAL_TZ) -> Column:
    """Local wall time (TIMESTAMP_NTZ) of an epoch second in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_ntz(epoch_col))


def local_date_of(epoch_col, tz: str = LOCAL_TZ) -> Column:
    """Local calendar date of an epoch second."""
    return F.to_date(epoch_to_local(epoch_col, tz))


def utc_date_of(epoch_col) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(F.floor(_col(epoch_col) / SECONDS_PER_DAY).cast("int"))


def days_between(later_col, earlier_col) -> Column:
    """Whole elapsed days, floored: 23 h gives 0 and minus one second gives -1."""
    return F.floor((_col(later_col) - _col(earlier_col)) / SECONDS_PER_DAY)
