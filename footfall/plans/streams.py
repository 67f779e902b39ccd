"""Streaming jobs over the service's tables.

Each job streams a table folder (or a staged copy of parts of it, to replay
arrival in steps), drains it with AvailableNow triggers on a checkpoint in the
shared work folder, and returns its sink read back as a batch DataFrame.
"""

from __future__ import annotations

import contextlib
import datetime
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas, session, settings
from footfall.functions.windows import window_end
from footfall.operators import lateness, producer
from footfall.operators import subscriptions as subs
from footfall.plans import results as results_plans
from footfall.plans import subscribers as subscriber_plans
from footfall.plans import topic as topic_plans
from footfall.plans.subscribers import classified_commands
from footfall.sources import result_codec, sinks, visit_codec
from footfall.sources.tables import read_table, stream_folder, stream_table, table_path, table_version
from footfall.streaming import feed, live_feed, pacing, runner, worker

# Restart point of the recovery jobs: 2025-03-06 12:00:00 UTC, in broker time.
RESTART_AT = "2025-03-06 12:00:00"

# The producer's demonstration counts in five-minute windows.
PRODUCED_WINDOW_SECONDS = 300
PRODUCED_EXPIRY_SECONDS = 30

# With several stateful operators allowed to feed each other late rows, Spark filters
# input by the previous batch's watermark. The worker's operators do not need that.
ONE_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"
REPLAY_SETTINGS = {ONE_WATERMARK: "false", "spark.sql.streaming.noDataMicroBatches.enabled": "false"}

FEED_COLUMNS = ["subscriber_id", "msg_offset", "payload"]


def _start(spark: SparkSession, job: str) -> str:
    session.prepare(spark)
    return session.run_folder(spark, job)


def _read_results_topic(spark: SparkSession, path: str) -> DataFrame:
    """The JSON result records a worker published, decoded into window counts."""
    text = spark.read.text(path) if _exists(spark, path) else spark.createDataFrame([], "value string")
    return result_codec.decode(text, keep=()).select(*result_codec.RESULT_COLUMNS)


def worker_writers(messages: DataFrame, run: str, size: float = settings.WINDOW_SECONDS,
                   expiry: float = settings.WINDOW_EXPIRY_SECONDS, publish=None):
    """The worker's two sinks: JSON results to the result topic folder, rejects to the quarantine.

    ``messages`` has the columns of ``visit_messages``: a file stream of the
    captured topic, or ``footfall.sources.kafka.read_visit_topic`` on a broker.
    Windows last ``size`` seconds and are published ``expiry`` seconds after they end.
    Results go to a folder, or where ``publish(records, checkpoint=...)`` writes them, such as
    ``functools.partial(kafka.publish, broker_url=..., topic=...)``.
    """
    counts = worker.count_windows(worker.accepted_visits(messages), size, expiry)
    records, checkpoint = worker.as_result_records(counts), f"{run}/checkpoints/results"
    results = publish(records, checkpoint=checkpoint) if publish else runner.append_to(records, "text", f"{run}/result_topic", checkpoint)
    rejects = messages.writeStream.foreachBatch(feed.quarantine_writer(f"{run}/quarantine")).option(
        "checkpointLocation", f"{run}/checkpoints/quarantine"
    )
    return results, rejects


def run_worker(spark: SparkSession, folder: str, run: str, size: float = settings.WINDOW_SECONDS,
               expiry: float = settings.WINDOW_EXPIRY_SECONDS, publish=None) -> runner.RunReport:
    """Drain the visit topic through the counting worker into ``run``; see ``worker_writers`` for ``publish``."""
    messages = stream_table(spark, folder, "visit_messages")
    report = runner.drain(*worker_writers(messages, run, size, expiry, publish))
    runner.write_report(spark, report, f"{run}/progress")
    return report


def visit_count_worker(spark: SparkSession, folder: str) -> DataFrame:
    """The worker end to end; returns the windows it published."""
    run = _start(spark, "visit_count_worker")
    run_worker(spark, folder, run)
    return _read_results_topic(spark, f"{run}/result_topic")


def producer_to_counts(spark: SparkSession, folder: str, size: float = PRODUCED_WINDOW_SECONDS,
                       expiry: float = PRODUCED_EXPIRY_SECONDS) -> DataFrame:
    """Publish the requested runs' visits to a topic, let the worker count them, and total its results by window."""
    run = _start(spark, "producer_to_counts")
    visits = producer.expand(read_table(spark, folder, "producer_runs"))
    sinks.append_to_topic(visits.select(visit_codec.encode().alias("value")), table_path(run, "visit_messages"))
    run_worker(spark, run, run, size, expiry)
    published = _read_results_topic(spark, f"{run}/result_topic")
    return published.groupBy("ts_from", "ts_to").agg(F.sum("count").alias("visits"))


def stream_visit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The worker's quarantine after a run and a restart on the same checkpoint."""
    run = _start(spark, "stream_visit_rejects")
    messages = stream_table(spark, folder, "visit_messages")
    for _ in range(2):
        runner.drain(*worker_writers(messages, run))
    return _read_quarantine(spark, run)


def _read_quarantine(spark: SparkSession, run: str) -> DataFrame:
    schema = schemas.VISIT_QUARANTINE_DDL + ", date date, batch int"
    return sinks.read_parquet_or_empty(spark, f"{run}/quarantine", schema).select(
        "topic_partition", "msg_offset", "broker_time", "value", "reason"
    )


def pending_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the worker still holds open after draining the topic, read from its state store."""
    run = _start(spark, "pending_windows")
    run_worker(spark, folder, run)
    checkpoint = f"{run}/checkpoints/results"
    for operator in range(4):
        state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
        if "count" in state.schema["value"].dataType.fieldNames():
            return state.select(
                "key.account_id", "key.store_id",
                (F.unix_micros("key.w.start") / F.lit(1_000_000.0)).alias("ts_from"),
                (F.unix_micros("key.w.end") / F.lit(1_000_000.0)).alias("ts_to"),
                F.col("value.count").alias("count"),
            )
    raise RuntimeError("no counting operator found in the worker's checkpoint")


def _stage(df: DataFrame, path: str) -> None:
    """Add files to a streamed folder; the next drain picks them up as new input."""
    df.write.mode("append").parquet(path)


def worker_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the worker after the records before the restart point and resume on its checkpoint."""
    run = _start(spark, "worker_restart_recovery")
    messages = read_table(spark, folder, "visit_messages")
    source = f"{run}/source"
    cut = F.col("broker_time") < F.lit(RESTART_AT).cast("timestamp")
    for part in (messages.where(cut), messages.where(~cut)):
        _stage(part, source)
        stream = stream_folder(spark, source, schemas.VISIT_MESSAGES)
        runner.drain(*worker_writers(stream, run))
    return _read_results_topic(spark, f"{run}/result_topic")


def worker_state_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the worker with another number of shuffle partitions, and compare its counts with an unchanged worker's.

    The state of a checkpoint keeps the partitions it was first written with, so a
    session set for a larger cluster may resume it.
    """
    run = _start(spark, "worker_state_partitions")
    messages = read_table(spark, folder, "visit_messages")
    cut = F.col("broker_time") < F.lit(RESTART_AT).cast("timestamp")
    workers = {"changed": (4, 8), "same": (4, 4)}
    for step, part in enumerate((messages.where(cut), messages.where(~cut))):
        _stage(part, f"{run}/source")
        for name, partitions in workers.items():
            with _settings(spark, {"spark.sql.shuffle.partitions": str(partitions[step])}):
                runner.drain(*worker_writers(stream_folder(spark, f"{run}/source", schemas.VISIT_MESSAGES), f"{run}/{name}"))
    changed, same = (_read_results_topic(spark, f"{run}/{name}/result_topic") for name in workers)
    key = ["account_id", "store_id", "ts_from", "ts_to"]
    both = changed.withColumn("again", F.lit(False)).unionByName(same.withColumn("again", F.lit(True)))
    return both.groupBy(*key).agg(F.sum(F.when(~F.col("again"), F.col("count"))).alias("count"),
                                  F.sum(F.when(F.col("again"), F.col("count"))).alias("count_same_partitions"))


def bucket_stream_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Regroup the visit topic continuously: each visit is appended to the folder of its key's bucket."""
    run = _start(spark, "bucket_stream_layout")
    messages = stream_table(spark, folder, "visit_messages")
    for _ in range(2):
        runner.drain(bucket_writer(messages, run))
    return read_buckets(spark, run)


def bucket_writer(messages: DataFrame, run: str, buckets: int = settings.KEY_BUCKETS, crash_in_batch: int | None = None):
    """The regrouping stream of ``messages`` into ``run``; see ``feed.bucket_writer``."""
    write = feed.bucket_writer(f"{run}/buckets", buckets, crash_in_batch)
    return messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/checkpoints/buckets")


def read_buckets(spark: SparkSession, run: str) -> DataFrame:
    """All visits of the bucket folders."""
    return sinks.read_parquet_or_empty(spark, f"{run}/buckets", feed.BUCKETS_DDL).select(
        "topic_partition", "msg_offset", *visit_codec.VISIT_COLUMNS, "bucket")


def live_dashboard_feed(spark: SparkSession, folder: str, stops: tuple[str, ...] = (RESTART_AT,)) -> DataFrame:
    """Deliver published counts while the subscribers' commands arrive as a stream too.

    Both topics are released up to each of ``stops``, where the job is stopped, and is
    restarted on its checkpoint for what came later.
    """
    run = _start(spark, "live_dashboard_feed")
    results = read_table(spark, folder, "result_messages")
    commands = read_table(spark, folder, "subscriber_commands")
    bounds = [None, *(F.lit(stop).cast("timestamp") for stop in stops), None]
    for begin, end in zip(bounds, bounds[1:]):
        for name, rows, at in (("results", results, F.col("broker_time")), ("commands", commands, F.timestamp_micros((F.col("sent_at") * 1_000_000).cast("long")))):
            if begin is not None:
                rows = rows.where(at >= begin)
            _stage(rows if end is None else rows.where(at < end), f"{run}/{name}")
        arrivals = feed.decoded_arrivals(stream_folder(spark, f"{run}/results", schemas.RESULT_MESSAGES))
        classified = subs.classify(stream_folder(spark, f"{run}/commands", schemas.SUBSCRIBER_COMMANDS))
        events = live_feed.events(arrivals, classified)
        runner.drain(events.writeStream.foreachBatch(live_feed.writer(run)).option("checkpointLocation", f"{run}/checkpoint"))
    return sinks.read_parquet_or_empty(spark, f"{run}/feed", live_feed.DELIVERY_DDL + ", batch int").drop("payload", "batch")


def paced_producer(spark: SparkSession, folder: str, tick_seconds: int = pacing.TICK_SECONDS, speed: float = math.inf, seed: int = 0) -> DataFrame:
    """Publish the requested visits when their time comes; the job is stopped once and carries on from its checkpoint."""
    run = _start(spark, "paced_producer")
    runs = read_table(spark, folder, "producer_runs")
    for until in (datetime.datetime.fromisoformat(f"{RESTART_AT}+00:00").timestamp(), math.inf):
        pacing.publish_until(runs, run, until, tick_seconds, speed, seed)
    return sinks.read_parquet_or_empty(spark, f"{run}/topic", pacing.PUBLISHED_DDL).drop("batch")


def _set_aside_writer(spark: SparkSession, folder: str, run: str):
    """Appends archive rows with unusable event times to a set-aside table, beside the counts."""
    visits = stream_table(spark, folder, "visits")
    return runner.append_to(worker.out_of_range(visits), "parquet", f"{run}/set_aside", f"{run}/checkpoints/set_aside")


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed distinct counts over the typed archive read as a stream."""
    run = _start(spark, "stream_window_counts")
    counts = worker.count_windows(worker.in_range(stream_table(spark, folder, "visits")))
    runner.drain(
        runner.append_to(counts, "parquet", f"{run}/counts", f"{run}/checkpoints/counts"),
        _set_aside_writer(spark, folder, run),
    )
    return sinks.read_parquet_or_empty(spark, f"{run}/counts", schemas.COUNTS_DDL)


def stream_window_id_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct ids per window over the typed archive read as a stream."""
    run = _start(spark, "stream_window_id_sets")
    sets = worker.id_sets(worker.in_range(stream_table(spark, folder, "visits")))
    runner.drain(
        runner.append_to(sets, "parquet", f"{run}/sets", f"{run}/checkpoints/sets"),
        _set_aside_writer(spark, folder, run),
    )
    schema = "account_id bigint, store_id string, ts_from double, ts_to double, ids array<string>, count bigint"
    return sinks.read_parquet_or_empty(spark, f"{run}/sets", schema)


def approx_stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = _start(spark, "approx_stream_window_counts")
    messages = stream_table(spark, folder, "visit_messages")
    est = worker.approx_counts(worker.accepted_visits(messages))
    runner.drain(runner.append_to(est, "parquet", f"{run}/counts", f"{run}/checkpoint"))
    schema = "account_id bigint, store_id string, ts_from double, ts_to double, approx_count bigint"
    return sinks.read_parquet_or_empty(spark, f"{run}/counts", schema)


def arrival_drains(spark: SparkSession, folder: str, run: str, step_seconds: int = 3600,
                   state_partitions: int = settings.REPLAY_STATE_PARTITIONS) -> DataFrame:
    """Replay the topic one arrival step (say, an hour) per micro-batch on one checkpoint.

    All steps are staged by one parallel write, a folder per step. One streaming
    query stays alive while the steps are released in time order, each by renaming
    its folder into the streamed path (an atomic rename) and waiting until the query
    has taken it in. Every step thus is exactly one micro-batch and late visits are
    dropped against the watermark of the steps before it. ``REPLAY_SETTINGS`` make
    Spark drop late rows with the current watermark, not with that of the batch
    before, which would take an empty batch after each step. The last step runs
    without them, since only an empty batch after it publishes the windows it closes.
    Steps taken in leave the streamed path, so listing it costs the same for each.

    Every step pays for each of the ``state_partitions``; raise them with the volume of one step.

    Returns the dropped visits, each record once: the accepted visits whose window
    had ended by the watermark the query reported for their step. Their number per
    step is kept in ``drops_per_batch`` next to the results.
    """
    messages = read_table(spark, folder, "visit_messages")
    step_col = F.floor(F.unix_micros("broker_time") / F.lit(int(step_seconds) * 1_000_000)).cast("long")
    staged, source, taken = f"{run}/staged", f"{run}/source", f"{run}/taken"
    messages.withColumn("step", step_col).write.partitionBy("step").parquet(staged)
    fs, Path = _filesystem(spark, staged)
    fs.mkdirs(Path(source))
    fs.mkdirs(Path(taken))
    folders = [status.getPath().getName() for status in fs.listStatus(Path(staged))]
    steps = sorted(int(name[len("step="):]) for name in folders if name.startswith("step="))

    stream = stream_folder(spark, f"{source}/*", schemas.VISIT_MESSAGES)
    counts = worker.count_windows(worker.accepted_visits(stream))
    results = runner.append_to(worker.as_result_records(counts), "text", f"{run}/result_topic", f"{run}/checkpoint")
    marks, report = [], runner.RunReport()
    partitions = {"spark.sql.shuffle.partitions": str(state_partitions)}

    def move(step: int, before: str, after: str) -> None:
        fs.rename(Path(f"{before}/step={step}"), Path(f"{after}/step={step}"))

    if len(steps) > 1:
        with _settings(spark, REPLAY_SETTINGS | partitions):
            live = results.trigger(processingTime="0 seconds").start()
            try:
                for s in steps[:-1]:
                    move(s, staged, source)
                    live.processAllAvailable()
                    move(s, source, taken)
                    marks.append((s, report.add(live).data_watermark()))
            finally:
                live.stop()
    for s in steps[-1:]:
        move(s, staged, source)
        with _settings(spark, {ONE_WATERMARK: "false"} | partitions):
            marks.append((s, runner.drain(results).data_watermark()))
        move(s, source, taken)

    watermarks = spark.createDataFrame(marks, "step long, watermark double")
    columns = "topic_partition int, msg_offset bigint, broker_time timestamp, value string, step long"
    replayed = spark.read.schema(columns).parquet(taken) if steps else spark.createDataFrame([], columns)
    visits = visit_codec.decode(replayed, keep=("topic_partition", "msg_offset", "broker_time", "step"))
    late = visits.join(watermarks, "step").where(window_end("timestamp") <= F.col("watermark"))
    dropped = visit_codec.unique_records(late.select(
        "topic_partition", "msg_offset", "broker_time", "account_id", "store_id", "id",
        (F.floor(F.col("timestamp") / settings.WINDOW_SECONDS) * settings.WINDOW_SECONDS).cast("double").alias("ts_from"),
        "watermark", F.col("step").alias("batch_step")))
    dropped.write.parquet(f"{run}/dropped")
    dropped = spark.read.schema(dropped.schema).parquet(f"{run}/dropped")
    per_step = dropped.groupBy(F.col("batch_step").alias("step")).agg(F.count("*").alias("dropped"))
    watermarks.join(per_step, "step", "left").fillna(0, ["dropped"]).coalesce(1).write.parquet(f"{run}/drops_per_batch")
    return dropped


@contextlib.contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold for queries started inside the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, Path = _filesystem(spark, path)
    return bool(fs.exists(Path(path)))


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and its ``Path`` class."""
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    return Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), Path


def hourly_drain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows emitted when the topic is drained one arrival hour per micro-batch."""
    run = _start(spark, "hourly_drain_counts")
    arrival_drains(spark, folder, run)
    return _read_results_topic(spark, f"{run}/result_topic")


def stream_dropped_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visits a free-running streaming worker drops as late, each with the watermark it missed.

    Such a worker starts a micro-batch as soon as the one before has ended, about
    once a second. Its watermarks follow from the arrivals alone, so no stream is run.
    """
    return lateness.dropped_in_steps(session.materialize(topic_plans.decoded_visits(spark, folder)))


def result_report_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """Read published counts as a stream and write a report line for each."""
    run = _start(spark, "result_report_consumer")
    messages = stream_table(spark, folder, "result_messages")
    accepted = result_codec.decode(messages)
    writer = (
        accepted.writeStream.foreachBatch(feed.report_writer(f"{run}/report", f"{run}/lines", settings.REPORT_TIME_ZONE))
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    runner.drain(writer)
    return sinks.read_parquet_or_empty(spark, f"{run}/lines", "msg_offset bigint, line string, batch int").select(
        "msg_offset", "line"
    )


def result_table_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a results table current from the result topic, one merge per micro-batch.

    The topic is staged in order of arrival and read in about eight micro-batches,
    whatever its size, so the merge runs over several batches.
    """
    run = _start(spark, "result_table_upsert_stream")
    messages = read_table(spark, folder, "result_messages")
    source = f"{run}/source"
    files = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    messages.repartitionByRange(files, "broker_time", "msg_offset").write.parquet(source)
    stream = spark.readStream.schema(schemas.RESULT_MESSAGES).option("maxFilesPerTrigger", -(-files // 8)).parquet(source)
    accepted = result_codec.decode(stream)
    table = f"{run}/results"
    writer = accepted.writeStream.foreachBatch(feed.upsert_writer(table)).option("checkpointLocation", f"{run}/checkpoint")
    runner.drain(writer)
    runner.drain(writer)
    return sinks.read_parquet_or_empty(spark, table, feed.RESULTS_TABLE_DDL).drop("day")


def _intervals_reader(spark: SparkSession, folder: str):
    """A function giving the subscribers' filter intervals, computed anew only once their commands have changed."""
    version = found = None

    def intervals() -> DataFrame:
        nonlocal version, found
        now = table_version(spark, folder, "subscriber_commands")
        if now != version:
            path = session.run_folder(spark, "filter_intervals")
            current = subs.filter_intervals(classified_commands(spark, folder))
            current.write.parquet(path)
            version, found = now, spark.read.schema(current.schema).parquet(path)
        return found

    return intervals


def _feed_writer(spark, folder, run, crash_in_batch=None):
    return feed.dashboard_feed_writer(
        _intervals_reader(spark, folder),
        f"{run}/feed",
        at="arrival",
        columns=[*FEED_COLUMNS],
        crash_in_batch=crash_in_batch,
    )


def _payload_arrivals(stream: DataFrame) -> DataFrame:
    return feed.decoded_arrivals(stream).withColumn("payload", result_codec.dashboard_payload())


def _read_feed(spark: SparkSession, run: str) -> DataFrame:
    schema = "subscriber_id string, msg_offset bigint, payload string, batch int"
    return sinks.read_parquet_or_empty(spark, f"{run}/feed", schema).select(*FEED_COLUMNS)


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver each published count to the subscribers whose filter accepts it when it arrives."""
    run = _start(spark, "dashboard_feed")
    arrivals = _payload_arrivals(stream_table(spark, folder, "result_messages"))
    writer = arrivals.writeStream.foreachBatch(_feed_writer(spark, folder, run)).option(
        "checkpointLocation", f"{run}/checkpoint"
    )
    runner.drain(writer)
    return _read_feed(spark, run)


def feed_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the feed after the first part of the results, crash mid-batch, and recover."""
    run = _start(spark, "feed_restart_recovery")
    messages = read_table(spark, folder, "result_messages")
    source = f"{run}/source"
    cut = F.col("broker_time") < F.lit(RESTART_AT).cast("timestamp")

    def writer(crash_in_batch=None):
        arrivals = _payload_arrivals(stream_folder(spark, source, schemas.RESULT_MESSAGES))
        return arrivals.writeStream.foreachBatch(_feed_writer(spark, folder, run, crash_in_batch)).option(
            "checkpointLocation", f"{run}/checkpoint"
        )

    _stage(messages.where(cut), source)
    first = runner.drain(writer())
    _stage(messages.where(~cut), source)
    try:
        runner.drain(writer(crash_in_batch=first.batches))
    except Exception as exc:
        if "stopped while writing batch" not in str(exc):
            raise
    runner.drain(writer())
    return _read_feed(spark, run)


def visits_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Count expired windows from the visit topic, publish them, and route each to subscribers.

    Routing streams the published result topic, so it sees exactly what the
    worker published; a count is emitted (and arrives) when its window expires.
    """
    run = _start(spark, "visits_to_dashboard")
    run_worker(spark, folder, run)
    published = spark.readStream.schema("value string").text(f"{run}/result_topic")
    counts = result_codec.decode(published, keep=())
    arrivals = counts.withColumn("emitted_at", F.col("ts_to") + F.lit(settings.WINDOW_EXPIRY_SECONDS))
    columns = ["subscriber_id", *result_codec.RESULT_COLUMNS]
    writer = arrivals.writeStream.foreachBatch(
        feed.dashboard_feed_writer(_intervals_reader(spark, folder), f"{run}/feed", at="emitted_at", columns=columns)
    ).option("checkpointLocation", f"{run}/checkpoints/feed")
    runner.drain(writer)
    schema = "subscriber_id string, " + schemas.COUNTS_DDL + ", batch int"
    return sinks.read_parquet_or_empty(spark, f"{run}/feed", schema).select(*columns)



# Reference SQL (DuckDB) for what the drained streams must emit. W is the
# largest accepted event time; a window is emitted once ts_to <= W - 10.
_ACCEPTED = topic_plans.ACCEPTED_VISITS_SQL

VISIT_COUNT_WORKER_SQL = f"""
WITH accepted AS ({_ACCEPTED}), horizon AS (SELECT max(timestamp) AS w FROM accepted)
SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, floor(timestamp / 60) * 60 + 60 AS ts_to,
       count(DISTINCT id) AS count
FROM accepted, horizon
GROUP BY 1, 2, 3, w HAVING floor(timestamp / 60) * 60 + 60 <= w - 10
"""

PENDING_WINDOWS_SQL = VISIT_COUNT_WORKER_SQL.replace("HAVING floor(timestamp / 60) * 60 + 60 <= w - 10",
                                                     "HAVING floor(timestamp / 60) * 60 + 60 > w - 10")

STREAM_WINDOW_COUNTS_SQL = """
WITH kept AS (SELECT * FROM visits WHERE timestamp >= 946684800 AND timestamp < 4102444800),
horizon AS (SELECT max(timestamp) AS w FROM kept)
SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, floor(timestamp / 60) * 60 + 60 AS ts_to,
       count(DISTINCT id) AS count
FROM kept, horizon
GROUP BY 1, 2, 3, w HAVING floor(timestamp / 60) * 60 + 60 <= w - 10
"""

STREAM_WINDOW_ID_SETS_SQL = """
WITH kept AS (SELECT * FROM visits WHERE timestamp >= 946684800 AND timestamp < 4102444800),
horizon AS (SELECT max(timestamp) AS w FROM kept)
SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, floor(timestamp / 60) * 60 + 60 AS ts_to,
       list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS count
FROM kept, horizon
GROUP BY 1, 2, 3, w HAVING floor(timestamp / 60) * 60 + 60 <= w - 10
"""

# Run one reads records that arrived before the restart point; a later visit
# is dropped when its window closed by run one's watermark.
WORKER_RESTART_RECOVERY_SQL = f"""
WITH accepted AS ({_ACCEPTED}),
first_run AS (SELECT max(timestamp) AS w1 FROM accepted WHERE broker_time < TIMESTAMP '{RESTART_AT}'),
horizon AS (SELECT max(timestamp) AS w FROM accepted),
kept AS (
  SELECT a.* FROM accepted a, first_run
  WHERE a.broker_time < TIMESTAMP '{RESTART_AT}' OR floor(a.timestamp / 60) * 60 + 60 > first_run.w1 - 10
)
SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, floor(timestamp / 60) * 60 + 60 AS ts_to,
       count(DISTINCT id) AS count
FROM kept, horizon
GROUP BY 1, 2, 3, w HAVING floor(timestamp / 60) * 60 + 60 <= w - 10
"""

# One micro-batch per arrival hour: a visit is dropped when its window closed by
# the largest accepted event time of the earlier hours, minus 10 s.
HOURLY_DRAIN_COUNTS_SQL = f"""
WITH accepted AS ({_ACCEPTED}),
stepped AS (SELECT *, floor(epoch_us(broker_time) / 3600000000) AS h FROM accepted),
hour_max AS (SELECT h, max(timestamp) AS m FROM stepped GROUP BY h),
marks AS (
  SELECT h, max(m) OVER (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm FROM hour_max
),
kept AS (
  SELECT s.* FROM stepped s JOIN marks USING (h)
  WHERE marks.wm IS NULL OR floor(s.timestamp / 60) * 60 + 60 > marks.wm
),
horizon AS (SELECT max(timestamp) AS w FROM accepted)
SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, floor(timestamp / 60) * 60 + 60 AS ts_to,
       count(DISTINCT id) AS count
FROM kept, horizon
GROUP BY 1, 2, 3, w HAVING floor(timestamp / 60) * 60 + 60 <= w - 10
"""

RESULT_TABLE_UPSERT_STREAM_SQL = f"""
WITH latest AS ({results_plans.RESULT_LATEST_SQL})
SELECT account_id, store_id, ts_from, ts_to, count, msg_offset FROM latest
"""

# Each worker result reaches subscribers when its window expires, ts_to + 10.
VISITS_TO_DASHBOARD_SQL = f"""
WITH results AS ({VISIT_COUNT_WORKER_SQL}),
intervals AS ({subscriber_plans.SUBSCRIBER_FILTER_INTERVALS_SQL})
SELECT i.subscriber_id, r.account_id, r.store_id, r.ts_from, r.ts_to, r.count
FROM results r JOIN intervals i
  ON i.valid_from <= r.ts_to + 10 AND (i.valid_to IS NULL OR r.ts_to + 10 < i.valid_to)
WHERE i.filter_kind = 'all' OR (i.filter_kind = 'account' AND i.filter_account = r.account_id)
"""

RESULT_REPORT_CONSUMER_SQL = f"""
WITH accepted AS ({results_plans.ACCEPTED_RESULTS_SQL}),
bounds AS (
  SELECT *, CAST(round(ts_from * 1000000) AS BIGINT) AS f_us, CAST(round(ts_to * 1000000) AS BIGINT) AS t_us
  FROM accepted
)
SELECT msg_offset,
       '(Account ' || account_id || ', Store ' || coalesce(store_id, 'None') || '): ' || count
         || ' visits in window <'
         || CASE WHEN f_us % 1000000 = 0 THEN strftime(make_timestamp(f_us), '%Y-%m-%d %H:%M:%S')
                 ELSE strftime(make_timestamp(f_us), '%Y-%m-%d %H:%M:%S.%f') END
         || ' => '
         || CASE WHEN t_us % 1000000 = 0 THEN strftime(make_timestamp(t_us), '%Y-%m-%d %H:%M:%S')
                 ELSE strftime(make_timestamp(t_us), '%Y-%m-%d %H:%M:%S.%f') END
         || '>' AS line
FROM bounds
"""
