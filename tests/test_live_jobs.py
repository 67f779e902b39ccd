"""Jobs that run on while their input arrives: wherever they are stopped, they lose and repeat nothing."""

import datetime as dt
import math

import pytest

from footfall import schemas, session
from footfall.operators import producer
from footfall.plans import streams, topic, visits
from footfall.sources.tables import read_table, stream_folder
from footfall.streaming import pacing, runner


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_state_partitions_do_not_change_counts(spark, tiny):
    found = streams.worker_state_partitions(spark, tiny).collect()
    assert all(r["count"] == r["count_same_partitions"] for r in found)
    assert sorted((tuple(r)[:5] for r in found), key=str) == rows(streams.worker_restart_recovery(spark, tiny))


def test_bucket_folders_hold_every_visit_once_after_a_crash(spark, odd, tmp_path):
    """The topic comes in three parts that overlap, as if records were exported again, and the second is cut off while written."""
    messages = read_table(spark, odd, "visit_messages")
    run, source = str(tmp_path), f"{tmp_path}/source"
    for step, part in enumerate(["msg_offset % 3 != 0", "msg_offset % 3 != 1", "true"]):
        messages.where(part).write.mode("append").parquet(source)
        stream = stream_folder(spark, source, schemas.VISIT_MESSAGES)
        if step == 1:
            with pytest.raises(Exception, match="stopped while writing batch 1"):
                runner.drain(streams.bucket_writer(stream, run, crash_in_batch=1))
        runner.drain(streams.bucket_writer(stream, run))
    found = streams.read_buckets(spark, run)
    assert rows(found.drop("bucket")) == rows(topic.decoded_visits(spark, odd).drop("broker_time"))
    assert found.select("account_id", "store_id", "bucket").distinct().count() == found.select("account_id", "store_id").distinct().count()
    assert rows(found) == rows(streams.bucket_stream_layout(spark, odd))


def test_paced_visits_are_those_of_the_producer(spark, tiny):
    published = streams.paced_producer(spark, tiny)
    assert rows(published.select("run_id", "seq", "value")) == rows(visits.visit_producer(spark, tiny))
    assert published.where("timestamp < tick OR timestamp >= tick + 3600 OR tick % 3600 != 0").isEmpty()


def test_the_clock_waits_and_stops(spark, tmp_path):
    """Ten visits a second for six seconds, in ticks of one second and batches of two, at twice the real speed."""
    session.prepare(spark)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(1, start, 10.0, 60, [1], ["a"]), (2, start, -1.0, 60, [1], ["a"])], schemas.PRODUCER_RUNS)
    begin = start.timestamp()

    def published():
        return spark.read.schema(pacing.PUBLISHED_DDL).parquet(f"{tmp_path}/topic").select("run_id", "seq", "tick")

    began = dt.datetime.now()
    pacing.publish_until(runs, str(tmp_path), begin + 2, tick_seconds=1, speed=2, ticks_per_batch=2)
    assert (dt.datetime.now() - began).total_seconds() >= 1
    assert rows(published()) == sorted(((1, n, begin + n // 10) for n in range(20)), key=str)
    pacing.publish_until(runs, str(tmp_path), math.inf, tick_seconds=1, ticks_per_batch=2)
    assert rows(published()) == sorted(((1, n, begin + n // 10) for n in range(60)), key=str)


def test_visits_of_a_time_are_a_part_of_all(spark, tiny):
    runs = read_table(spark, tiny, "producer_runs")
    begin, end = producer.time_range(runs)
    every = producer.expand(runs)
    middle = (begin + end) / 2
    parts = [producer.expand(runs, between=bounds) for bounds in ((begin, middle), (middle, end), (end, end + 1))]
    assert rows(parts[0].unionByName(parts[1]).unionByName(parts[2])) == rows(every)
