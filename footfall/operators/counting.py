"""Distinct visit counts per account, store and tumbling window.

The plan deduplicates ``(account, store, window, id)`` first and counts second.
The first shuffle hashes on the id as well, so a hot account or store is spread
over every task; the second shuffle only carries one partial count per task and
window. A null store is a group of its own (``groupBy`` keeps nulls apart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import settings
from footfall.functions.windows import window_start

KEY = ["account_id", "store_id"]
WINDOW_KEY = ["account_id", "store_id", "ts_from"]


def with_window(visits: DataFrame, size: float = settings.WINDOW_SECONDS) -> DataFrame:
    """Adds ``ts_from`` and ``ts_to`` of each visit's tumbling window."""
    return visits.withColumn("ts_from", window_start("timestamp", size)).withColumn(
        "ts_to", F.col("ts_from") + F.lit(float(size))
    )


def window_counts(visits: DataFrame, size: float = settings.WINDOW_SECONDS) -> DataFrame:
    """``account_id, store_id, ts_from, ts_to, count``: distinct ids per key and window."""
    distinct_ids = with_window(visits.select(*KEY, "id", "timestamp"), size).select(*WINDOW_KEY, "id").distinct()
    return (
        distinct_ids.groupBy(*WINDOW_KEY)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*KEY, "ts_from", (F.col("ts_from") + F.lit(float(size))).alias("ts_to"), "count")
    )


def window_id_sets(visits: DataFrame, size: float = settings.WINDOW_SECONDS) -> DataFrame:
    """Distinct ids of each key and window, sorted by code point, with their number.

    Ids are deduplicated on a shuffle spread by id before they are gathered, so
    only distinct ids travel to the task building a window's array.
    """
    distinct_ids = with_window(visits.select(*KEY, "id", "timestamp"), size).select(*WINDOW_KEY, "id").distinct()
    return (
        distinct_ids.groupBy(*WINDOW_KEY)
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select(
            *KEY,
            "ts_from",
            (F.col("ts_from") + F.lit(float(size))).alias("ts_to"),
            "ids",
            F.size("ids").cast("long").alias("count"),
        )
    )


# log2 of the HLL sketch size: 4096 slots, a relative standard error near 1.6%.
HLL_LG_K = 12


def spikes(counts: DataFrame, least: int = 5, factor: int = 3) -> DataFrame:
    """60-second windows with at least ``least`` visits and over ``factor`` times the mean minute of the hour before.

    Returns the window key, ``count`` and ``hour_before``; minutes without visits count as 0. A
    key has at most one row a minute here, however many visits it draws.
    """
    hour = Window.partitionBy("account_id", "store_id").orderBy(F.col("ts_from").cast("long")).rangeBetween(-3600, -1)
    rows = counts.withColumn("hour_before", F.coalesce(F.sum("count").over(hour), F.lit(0)))
    spike = (F.col("count") >= least) & (F.col("count") * 60 > F.col("hour_before") * factor)
    return rows.where(spike).select(*WINDOW_KEY, "count", "hour_before")


def approx_distinct(column: str, lg_k: int = HLL_LG_K):
    """Estimated distinct count from an Apache DataSketches HLL sketch.

    Small sets are kept as exact hash lists inside the sketch, so a window of
    two ids reads 2, unlike a register-only HyperLogLog where two ids sharing
    a register read 1. Sketches merge partially, like any aggregate. Null ids
    are not counted, as in the exact count.
    """
    # The sketch skips empty strings; a fixed prefix keeps "" countable and ids distinct.
    item = F.concat(F.lit("#"), F.col(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_k)).cast("long")


def approx_window_counts(visits: DataFrame, size: float = settings.WINDOW_SECONDS) -> DataFrame:
    """Estimated distinct ids per key and window.

    Partial sketches merge map-side, so no task ever holds a window's ids and
    the shuffle carries one sketch per task and window.
    """
    return (
        with_window(visits.select(*KEY, "id", "timestamp"), size)
        .groupBy(*WINDOW_KEY)
        .agg(approx_distinct("id").alias("approx_count"))
        .select(*KEY, "ts_from", (F.col("ts_from") + F.lit(float(size))).alias("ts_to"), "approx_count")
    )
