"""Wall-clock rendering of epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(seconds, time_zone: str = "UTC") -> Column:
    """Epoch seconds as ``YYYY-MM-DD HH:MM:SS`` in ``time_zone``.

    The value is rounded to the nearest microsecond; ``.ffffff`` follows only
    when the microseconds are not zero. Needs a UTC session (see
    ``footfall.session.prepare``) because Spark formats in the session zone.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    micros = F.round(s * F.lit(1_000_000.0)).cast("long")
    local = F.from_utc_timestamp(F.timestamp_micros(micros), time_zone)
    return F.when(
        F.pmod(micros, F.lit(1_000_000)) != 0,
        F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    ).otherwise(F.date_format(local, "yyyy-MM-dd HH:mm:ss"))
