"""The worker's text report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.timefmt import wall_clock


def _store_text() -> Column:
    # A null store is written as the word None.
    return F.coalesce(F.col("store_id"), F.lit("None"))


def close_notice() -> Column:
    """``Aggregated visits for account A's store S``."""
    return F.concat(
        F.lit("Aggregated visits for account "), F.col("account_id").cast("string"),
        F.lit("'s store "), _store_text(),
    )


def result_line(time_zone: str = "UTC") -> Column:
    """``(Account A, Store S): C visits in window <F => T>`` with bounds as wall-clock time."""
    return F.concat(
        F.lit("(Account "), F.col("account_id").cast("string"),
        F.lit(", Store "), _store_text(),
        F.lit("): "), F.col("count").cast("string"),
        F.lit(" visits in window <"), wall_clock("ts_from", time_zone),
        F.lit(" => "), wall_clock("ts_to", time_zone), F.lit(">"),
    )
