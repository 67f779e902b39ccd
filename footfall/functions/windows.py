"""Event-time tumbling windows as plain column arithmetic.

A window is ``[ts_from, ts_to)`` with ``ts_from = floor(timestamp / size) * size``
on the epoch, so a timestamp exactly on a boundary opens the later window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall import settings


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(timestamp, size: float = settings.WINDOW_SECONDS) -> Column:
    """Start of the tumbling window holding an epoch-seconds timestamp, as a double."""
    return (F.floor(_col(timestamp) / F.lit(float(size))) * F.lit(float(size))).cast("double")


def window_end(timestamp, size: float = settings.WINDOW_SECONDS) -> Column:
    return window_start(timestamp, size) + F.lit(float(size))


def in_event_range(timestamp) -> Column:
    """True for timestamps the decoders accept (years 2000 to 2099)."""
    t = _col(timestamp)
    return (t >= F.lit(settings.MIN_EVENT_SECONDS)) & (t < F.lit(settings.MAX_EVENT_SECONDS))


def event_time(timestamp, size: float = settings.WINDOW_SECONDS) -> Column:
    """The timestamp as a Spark ``TimestampType`` for watermarks and ``F.window``.

    ``timestamp_seconds`` may round a value a fraction of a microsecond below a
    boundary up onto it; clamping into the arithmetic window keeps
    ``F.window(event_time)`` identical to :func:`window_start`.
    """
    start_us = window_start(timestamp, size) * F.lit(1_000_000.0)
    end_us = start_us + F.lit(float(size) * 1_000_000.0) - F.lit(1.0)
    micros = F.unix_micros(F.timestamp_seconds(_col(timestamp)))
    clamped = F.least(F.greatest(micros, start_us.cast("long")), end_us.cast("long"))
    return F.timestamp_micros(clamped)


def epoch_seconds(ts) -> Column:
    """A ``TimestampType`` column as epoch seconds (double), microseconds kept."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def utc_date(ts) -> Column:
    """UTC calendar date of a ``TimestampType`` column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def day_number(seconds) -> Column:
    """Days since 1970-01-01 of epoch seconds; unlike a date it exists for every number."""
    return F.floor(_col(seconds) / F.lit(86400.0))


def utc_date_of_seconds(seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400.0)).cast("int"))
