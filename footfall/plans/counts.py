"""Batch window counts over the typed visit archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall import session
from footfall.operators import counting
from footfall.sources.tables import read_table

# Reference SQL (DuckDB dialect, tables as views named after them) for the
# distinct counts per 60-second window.
WINDOW_COUNTS_SQL = """
SELECT account_id, store_id,
       floor(timestamp / 60) * 60 AS ts_from,
       floor(timestamp / 60) * 60 + 60 AS ts_to,
       count(DISTINCT id) AS count
FROM visits
GROUP BY 1, 2, 3
"""

WINDOW_COUNTS_HOURLY_SQL = WINDOW_COUNTS_SQL.replace("60", "3600")
WINDOW_COUNTS_DAILY_SQL = WINDOW_COUNTS_SQL.replace("60", "86400")
WINDOW_COUNTS_90S_SQL = WINDOW_COUNTS_SQL.replace("60", "90")


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "visits")


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visit ids per account, store and 60-second window."""
    return counting.window_counts(_visits(spark, folder), 60.0)


def window_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return counting.window_counts(_visits(spark, folder), 3600.0)


def window_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return counting.window_counts(_visits(spark, folder), 86400.0)


def window_counts_90s(spark: SparkSession, folder: str) -> DataFrame:
    """A window size that does not divide a minute."""
    return counting.window_counts(_visits(spark, folder), 90.0)


def window_id_sets(spark: SparkSession, folder: str) -> DataFrame:
    return counting.window_id_sets(_visits(spark, folder), 60.0)


def approx_window_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return counting.approx_window_counts(_visits(spark, folder), 86400.0)

# Reference SQL: sorted distinct ids per 60-second window (DuckDB sorts strings by UTF-8 bytes,
# which is code-point order).
WINDOW_ID_SETS_SQL = """
SELECT account_id, store_id,
       floor(timestamp / 60) * 60 AS ts_from,
       floor(timestamp / 60) * 60 + 60 AS ts_to,
       list_sort(list(DISTINCT id)) AS ids,
       count(DISTINCT id) AS count
FROM visits
GROUP BY 1, 2, 3
"""
