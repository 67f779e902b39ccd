"""Summaries of the visit topic: offsets, key catalogue and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.counting import KEY, WINDOW_KEY, with_window


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, the resume offset and gaps.

    Records are deduplicated on ``(partition, offset)`` first, a shuffle spread
    over offsets; the per-partition summary then only merges partial results,
    so a partition holding most records does not land on one task.
    """
    per_record = messages.groupBy("topic_partition", "msg_offset").agg(F.max("broker_time").alias("broker_time"))
    return (
        per_record.groupBy("topic_partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .select(
            "topic_partition", "records", "first_offset", "last_offset",
            (F.col("last_offset") + 1).alias("next_offset"),
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            "last_broker_time",
        )
    )


def key_catalogue(visits: DataFrame) -> DataFrame:
    """Per account and store: active windows, first and last window start, distinct ids.

    Both distinct counts deduplicate on their own keys first so a hot store is
    spread over tasks by window or id before the per-key totals.
    """
    windowed = with_window(visits.select(*KEY, "id", "timestamp"))
    windows = (
        windowed.select(*KEY, "ts_from").distinct()
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("windows"), F.min("ts_from").alias("first_ts_from"),
             F.max("ts_from").alias("last_ts_from"))
    )
    ids = windowed.select(*KEY, "id").distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("ids"))
    joined = windows.join(ids, [windows[k].eqNullSafe(ids[k]) for k in KEY])
    return joined.select(
        windows.account_id, windows.store_id, "windows", "first_ts_from", "last_ts_from", "ids"
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Ids carried by two or more records into the same key and window."""
    return (
        with_window(records)
        .groupBy(*WINDOW_KEY, "id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_arrival"),
            F.max("broker_time").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )
