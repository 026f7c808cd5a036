"""Epoch and calendar expressions.

All conversions are independent of the session time zone: timestamps are built
from epoch values and dates from whole UTC days, so results do not change with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that still fits Spark's microsecond timestamp (Long.MaxValue / 1e6).
_MAX_EPOCH_SECONDS = 9_223_372_036_854
_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_text_to_seconds(c: Column | str) -> Column:
    """Epoch-seconds text to whole seconds (bigint).

    A fraction is truncated; ``n/a``, empty or other unparsable text, NaN and
    values outside the timestamp range give NULL.
    """
    secs = _col(c).try_cast("double").try_cast("long")
    return F.when(F.abs(secs) <= F.lit(_MAX_EPOCH_SECONDS), secs)


def epoch_text_to_timestamp(c: Column | str) -> Column:
    """Epoch-seconds text to a timestamp truncated to the second (NULL when unparsable)."""
    return F.timestamp_seconds(epoch_text_to_seconds(c))


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Numeric epoch seconds (long or double) to a timestamp, keeping any fraction.

    A fractional value is rounded to the nearest microsecond, so a payload time
    such as ``1766515287.456`` keeps exactly its milliseconds (multiplying the
    binary double by 10^6 and truncating would give ``.455999``).  NULL, NaN
    and out-of-range values give NULL instead of failing the query.
    """
    v = _col(c).cast("double")
    ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= F.lit(_MAX_EPOCH_SECONDS))
    return F.when(ok, F.timestamp_micros(F.round(v * F.lit(1_000_000.0)).cast("long")))


def whole_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, fraction dropped."""
    return F.unix_seconds(_col(ts))


def utc_date_of_seconds(secs: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(secs) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_seconds(whole_seconds(ts))


def week_part(date: Column | str) -> Column:
    """Calendar year, '-', and the unpadded ISO week of a date.

    The two halves come from different calendars on purpose: 2025-12-29 gives
    '2025-1'.  The value is a partition label, never an ordering key.
    """
    d = _col(date)
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.weekofyear(d).cast("string"))
