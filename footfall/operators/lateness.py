"""Lateness of visits against the event-time watermark, replayed in arrival order.

Arrival order is ``broker_time, topic_partition, msg_offset``. A record's
watermark is the largest accepted event time among the records before it,
minus the expiry; it is late when its window ended at or before that. This is
the rule a streaming worker applies record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import settings
from footfall.functions.windows import epoch_seconds, utc_date
from footfall.operators import sequence
from footfall.operators.counting import WINDOW_KEY, with_window

ARRIVAL_ORDER = ["broker_time", "topic_partition", "msg_offset"]


def with_prior_max(records: DataFrame) -> DataFrame:
    """Adds ``prior_max``: the largest ``timestamp`` among records earlier in arrival order."""
    return sequence.running(
        records,
        order=ARRIVAL_ORDER,
        order_key=F.unix_micros("broker_time"),
        value=F.col("timestamp"),
        out="prior_max",
        how="max_before",
    )


def with_lateness(records: DataFrame, expiry: float = settings.WINDOW_EXPIRY_SECONDS,
                  size: float = settings.WINDOW_SECONDS) -> DataFrame:
    """Accepted records with their window, ``watermark`` and ``late`` flag."""
    scanned = with_prior_max(with_window(records, size))
    watermark = F.col("prior_max") - F.lit(float(expiry))
    return scanned.withColumn("watermark", watermark).withColumn(
        "late", F.coalesce(F.col("ts_to") <= F.col("watermark"), F.lit(False))
    )


def late_visits(records: DataFrame, expiry: float = settings.WINDOW_EXPIRY_SECONDS) -> DataFrame:
    """The records a streaming worker would drop as late."""
    return with_lateness(records, expiry).where("late").select(
        "topic_partition", "msg_offset", "broker_time", "account_id", "store_id", "id", "ts_from", "watermark"
    )


def dropped_in_steps(records: DataFrame, step_seconds: float = 1.0, expiry: float = settings.WINDOW_EXPIRY_SECONDS,
                     size: float = settings.WINDOW_SECONDS) -> DataFrame:
    """The records dropped by a worker that takes in the arrivals of ``step_seconds`` at a time.

    All records of a step meet one watermark: the largest event time of the steps
    before it, minus the expiry. ``batch_step`` counts steps since 1970.
    """
    step = F.floor(F.unix_micros("broker_time") / F.lit(round(step_seconds * 1_000_000))).cast("long")
    stepped = with_window(records, size).withColumn("batch_step", step)
    highest = stepped.groupBy("batch_step").agg(F.max("timestamp").alias("highest"))
    marks = sequence.running(
        highest,
        order=["batch_step"],
        order_key=F.col("batch_step"),
        value=F.col("highest"),
        out="prior_max",
        how="max_before",
    ).select("batch_step", (F.col("prior_max") - F.lit(float(expiry))).alias("watermark"))
    return stepped.join(marks, "batch_step").where(F.col("ts_to") <= F.col("watermark")).select(
        "topic_partition", "msg_offset", "broker_time", "account_id", "store_id", "id", "ts_from", "watermark", "batch_step"
    )


def late_visit_impact(flagged: DataFrame) -> DataFrame:
    """Windows whose distinct count drops when late records are left out.

    An id is lost only when every record of it in the window is late. Two-stage
    aggregation (per id, then per window) keeps a hot window spread by id.
    """
    per_id = flagged.groupBy(*WINDOW_KEY, "id").agg(F.max((~F.col("late")).cast("int")).alias("on_time"))
    per_window = per_id.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("batch_count"), F.sum("on_time").cast("long").alias("on_time_count")
    )
    return per_window.where(F.col("batch_count") != F.col("on_time_count")).select(
        *WINDOW_KEY, "batch_count", "on_time_count", (F.col("batch_count") - F.col("on_time_count")).alias("lost")
    )


def expiry_sensitivity(records: DataFrame, expiries=settings.EXPIRY_CANDIDATES,
                       size: float = settings.WINDOW_SECONDS) -> DataFrame:
    """Late records and changed windows for each candidate expiry, from one ordered scan.

    ``slack = prior_max - ts_to``: a record is late under expiry E exactly when
    ``slack >= E``. An id leaves a window under E when the smallest slack of its
    records there is ``>= E``, and a window changes when its largest such value
    is. So one scan and two small aggregations answer every candidate at once.
    """
    scanned = with_prior_max(with_window(records, size))
    slack = F.coalesce(F.col("prior_max") - F.col("ts_to"), F.lit(float("-inf")))
    scanned = scanned.withColumn("slack", slack)
    per_id = scanned.groupBy(*WINDOW_KEY, "id").agg(F.min("slack").alias("id_slack"))
    per_window = per_id.groupBy(*WINDOW_KEY).agg(F.max("id_slack").alias("window_slack"))
    # One aggregation over both inputs: record slacks count late records,
    # window slacks count changed windows.
    both = (
        scanned.select(F.col("slack"), F.lit(None).cast("double").alias("window_slack"))
        .unionByName(per_window.select(F.lit(None).cast("double").alias("slack"), "window_slack"))
        .agg(
            *[F.count(F.when(F.col("slack") >= F.lit(float(e)), 1)).alias(f"late_{i}") for i, e in enumerate(expiries)],
            *[F.count(F.when(F.col("window_slack") >= F.lit(float(e)), 1)).alias(f"changed_{i}")
              for i, e in enumerate(expiries)],
        )
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(float(e)).alias("expiry_seconds"),
                F.col(f"late_{i}").cast("long").alias("late_records"),
                F.col(f"changed_{i}").cast("long").alias("windows_changed"),
            )
            for i, e in enumerate(expiries)
        ]
    )
    return both.select(F.explode(rows).alias("r")).select("r.*")


def repeats_per_day(records: DataFrame) -> DataFrame:
    """Per UTC arrival day, ``records`` and the ``repeats`` among them, whose id an earlier record carried in the same key and window.

    Every record of a ``(key, window, id)`` group is a repeat except the first in
    arrival order, so a day's repeats are its records less the groups that begin on it.
    Both are partial aggregations, so an id re-sent a huge number of times is still
    combined map-side instead of landing in one task.
    """
    windowed = with_window(records).withColumn("day", utc_date("broker_time"))
    # A record without an arrival time comes before all others, so its group begins on no day.
    first_day = F.when(F.count("day") == F.count(F.lit(1)), F.min("day"))
    begun = windowed.groupBy(*WINDOW_KEY, "id").agg(first_day.alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("begun"))
    per_day = windowed.groupBy("day").agg(F.count(F.lit(1)).alias("records"))
    return per_day.join(begun, "day", "left").select(
        "day", "records", (F.col("records") - F.coalesce("begun", F.lit(0))).alias("repeats"))


def arrival_delays(records: DataFrame) -> DataFrame:
    """Per UTC arrival day: records, approximate delay quantiles and the largest delay."""
    delay = epoch_seconds("broker_time") - F.col("timestamp")
    return (
        records.withColumn("day", utc_date("broker_time"))
        .withColumn("delay", delay)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000).alias("q"),
            F.max("delay").alias("max_delay"),
        )
        .select(
            "day", "records",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
            "max_delay",
        )
    )


__all__ = [
    "ARRIVAL_ORDER", "with_prior_max", "with_lateness", "late_visits", "dropped_in_steps", "late_visit_impact",
    "expiry_sensitivity", "repeats_per_day", "arrival_delays",
]
