"""The producer as a running job: a clock moves on in ticks, and each tick's visits are published when it comes."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators import producer
from footfall.sources import sinks, visit_codec
from footfall.streaming import runner

TICK_SECONDS = 3600
# Ticks that one micro-batch publishes when the clock need not wait.
TICKS_PER_BATCH = 12
PUBLISHED_DDL = "run_id bigint, seq bigint, timestamp double, tick double, value string, batch int"


def clock(runs: DataFrame, ticks_per_batch: int) -> DataFrame:
    """A stream of tick numbers from 0 on, a fixed number in each micro-batch, that resumes where its checkpoint ends."""
    source = runs.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", ticks_per_batch).option("numPartitions", 1)
    return source.load()


def publish_until(runs: DataFrame, run: str, until: float, tick_seconds: int = TICK_SECONDS, speed: float = math.inf,
                  seed: int = 0, ticks_per_batch: int = TICKS_PER_BATCH) -> None:
    """Publish the visits of all valid runs, tick by tick, to the folder ``topic`` of ``run``.

    A tick publishes the visits with ``tick <= timestamp < tick + tick_seconds``. The
    job ends with the last visit, or with the first micro-batch that reaches ``until``
    (epoch seconds), and carries on from its checkpoint when called again. The clock
    runs ``speed`` times as fast as real time; an infinite speed waits for nothing.
    Micro-batches write a folder each, so that one run again replaces its messages.
    """
    batch_seconds = tick_seconds * ticks_per_batch
    bounds = producer.time_range(runs)
    if bounds is None:
        return
    start, last_visit = math.floor(bounds[0] / batch_seconds) * batch_seconds, bounds[1]
    reached = -math.inf

    def publish(ticks: DataFrame, batch_id: int) -> None:
        nonlocal reached
        begin = start + ticks.agg(F.min("value")).first()[0] * tick_seconds
        reached = begin + batch_seconds
        visits = producer.expand(runs, seed=seed, between=(begin, reached))
        tick = (F.floor(F.col("timestamp") / tick_seconds) * tick_seconds).cast("double")
        messages = visits.select("run_id", "seq", "timestamp", tick.alias("tick"), visit_codec.encode().alias("value"))
        sinks.write_parquet(messages, f"{run}/topic/batch={batch_id}")

    stream = clock(runs, ticks_per_batch).writeStream.foreachBatch(publish).option("checkpointLocation", f"{run}/checkpoints/clock")
    while reached < until and reached <= last_visit:
        began = time.monotonic()
        runner.drain(stream)
        time.sleep(max(0.0, batch_seconds / speed - (time.monotonic() - began)))
