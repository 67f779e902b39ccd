"""Batch jobs over the captured visit topic (``visit_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas, session, settings
from footfall.functions.windows import utc_date, utc_date_of_seconds
from footfall.operators import counting, lateness, topic
from footfall.sources import daily_tables, sinks, visit_codec
from footfall.sources.tables import read_table

# Reference SQL (DuckDB): accepted visit records, one row per (partition, offset).
# JSON types decide acceptance: DuckDB types non-negative integer literals as
# UBIGINT, negative ones as BIGINT, and numbers with a fraction or exponent as DOUBLE.
ACCEPTED_VISITS_SQL = """
WITH records AS (
  SELECT DISTINCT topic_partition, msg_offset, timezone('UTC', broker_time) AS broker_time, value
  FROM visit_messages
), parsed AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM records
), typed AS (
  SELECT *, json_type(v) AS t, json_type(v, '$.id') AS t_id, json_type(v, '$.account_id') AS t_acc,
         json_type(v, '$.store_id') AS t_st, json_type(v, '$.timestamp') AS t_ts
  FROM parsed
)
SELECT topic_partition, msg_offset, broker_time,
       CASE WHEN t_id = 'VARCHAR' THEN v ->> '$.id' ELSE json_extract(v, '$.id')::VARCHAR END AS id,
       CAST(v ->> '$.account_id' AS BIGINT) AS account_id,
       v ->> '$.store_id' AS store_id,
       CAST(v ->> '$.timestamp' AS DOUBLE) AS timestamp
FROM typed
WHERE t = 'OBJECT'
  AND t_id IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND (t_acc = 'BIGINT' OR (t_acc = 'UBIGINT' AND CAST(v ->> '$.account_id' AS UBIGINT) <= 9223372036854775807))
  AND (t_st IS NULL OR t_st IN ('NULL', 'VARCHAR'))
  AND t_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND CAST(v ->> '$.timestamp' AS DOUBLE) >= 946684800
  AND CAST(v ->> '$.timestamp' AS DOUBLE) < 4102444800
"""

BACKFILL_WINDOW_COUNTS_SQL = f"""
WITH accepted AS ({ACCEPTED_VISITS_SQL})
SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, floor(timestamp / 60) * 60 + 60 AS ts_to,
       count(DISTINCT id) AS count
FROM accepted GROUP BY 1, 2, 3
"""

TRAFFIC_SPIKES_SQL = f"""
WITH recount AS ({BACKFILL_WINDOW_COUNTS_SQL}), hours AS (
  SELECT account_id, store_id, ts_from, count,
         CAST(coalesce(sum(count) OVER (PARTITION BY account_id, store_id ORDER BY ts_from
                                        RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS hour_before
  FROM recount
)
SELECT * FROM hours WHERE count >= 5 AND 20 * count > hour_before
"""

ACCOUNT_STORE_KEYS_SQL = f"""
WITH accepted AS ({ACCEPTED_VISITS_SQL})
SELECT account_id, store_id, count(DISTINCT floor(timestamp / 60) * 60) AS windows,
       min(floor(timestamp / 60) * 60) AS first_ts_from, max(floor(timestamp / 60) * 60) AS last_ts_from,
       count(DISTINCT id) AS ids
FROM accepted GROUP BY 1, 2
"""

VISIT_DUPLICATES_SQL = f"""
WITH accepted AS ({ACCEPTED_VISITS_SQL})
SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, id, count(*) AS copies,
       min(broker_time) AS first_arrival, max(broker_time) AS last_arrival
FROM accepted GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

TOPIC_PARTITION_OFFSETS_SQL = """
WITH records AS (
  SELECT topic_partition, msg_offset, max(timezone('UTC', broker_time)) AS broker_time
  FROM visit_messages GROUP BY 1, 2
)
SELECT topic_partition, count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) + 1 AS next_offset, max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
       max(broker_time) AS last_broker_time
FROM records GROUP BY 1
"""

DECODED_COLUMNS = ["topic_partition", "msg_offset", "broker_time", "id", "account_id", "store_id", "timestamp"]


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The visit topic as captured."""
    session.prepare(spark)
    return read_table(spark, folder, "visit_messages")


def stage_decoded(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode the topic once into ``path``, split by status, and return (accepted, rejected).

    One write job parses every message a single time; accepted visits keep
    their typed fields, rejected ones their raw value and reason. Records
    exported twice are written once. The ``status=rejected`` folder is the
    quarantine table.
    """
    decoded = visit_codec.decode_with_reason(messages)
    staged = decoded.select(
        *DECODED_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    sinks.write_parquet(visit_codec.unique_records(staged), path, partition_by=["status"])
    spark = messages.sparkSession
    schema = (
        "topic_partition int, msg_offset bigint, broker_time timestamp, id string, account_id bigint, "
        "store_id string, timestamp double, value string, reason string"
    )
    # A status folder exists only when some record has that status.
    accepted = sinks.read_parquet_or_empty(spark, f"{path}/status=accepted", schema).select(*DECODED_COLUMNS)
    rejected = sinks.read_parquet_or_empty(spark, f"{path}/status=rejected", schema).select(
        "topic_partition", "msg_offset", "broker_time", "value", "reason"
    )
    return accepted, rejected


def decoded_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visits of the topic, one row per record."""
    captured = messages(spark, folder)
    return visit_codec.unique_records(visit_codec.decode(captured)).select(*DECODED_COLUMNS)


def visit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of undecodable records, written to a table and read back."""
    captured = messages(spark, folder)
    rejected = visit_codec.unique_records(visit_codec.rejects(captured))
    path = f"{session.run_folder(spark, 'visit_rejects')}/quarantine"
    sinks.write_parquet(rejected, path)
    return sinks.read_parquet_or_empty(spark, path, schemas.VISIT_QUARANTINE_DDL)


def rejected_visit_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Repair quarantined messages whose fault is unambiguous and publish their visits to a topic of their own.

    Messages that no repair makes valid stay in the quarantine with their raw text.
    """
    run = session.run_folder(spark, "rejected_visit_recovery")
    again = visit_codec.repaired(visit_rejects(spark, folder))
    staged = again.withColumn("status", F.when(F.col("reason").isNull(), F.lit("recovered")).otherwise(F.lit("quarantined")))
    sinks.write_parquet(staged, f"{run}/repaired", partition_by=["status"])
    schema = schemas.VISIT_QUARANTINE_DDL + ", id string, account_id bigint, store_id string, timestamp double"
    recovered = sinks.read_parquet_or_empty(spark, f"{run}/repaired/status=recovered", schema)
    sinks.append_to_topic(recovered.select(visit_codec.encode().alias("value")), f"{run}/topic")
    return recovered.select("topic_partition", "msg_offset", *visit_codec.VISIT_COLUMNS)


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return topic.partition_offsets(messages(spark, folder))


def backfill_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recount every window from the archived topic and write the results table.

    The table is partitioned by the UTC date of ``ts_from``; dynamic partition
    overwrite makes a rerun replace the dates it covers.
    """
    run = session.run_folder(spark, "backfill_window_counts")
    accepted, _quarantine = stage_decoded(messages(spark, folder), f"{run}/decoded")
    counts = counting.window_counts(accepted).withColumn("date", utc_date_of_seconds("ts_from"))
    table = f"{run}/results"
    sinks.write_parquet(counts, table, partition_by=["date"])
    return sinks.read_parquet_or_empty(spark, table, schemas.COUNTS_DDL + ", date date").select(
        *counting.KEY, "ts_from", "ts_to", "count"
    )


def recount(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill's window counts over every accepted visit, computed without writing tables."""
    accepted = visit_codec.decode(messages(spark, folder), keep=())
    return counting.window_counts(accepted)


def traffic_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes in which a store drew over three times its average of the hour before, to alert its owner."""
    return counting.spikes(recount(spark, folder))


def visit_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load decoded visits into an archive partitioned by event date, idempotently.

    The load runs twice here to show that the second adds nothing.
    """
    run = session.run_folder(spark, "visit_archive_load")
    accepted, _quarantine = stage_decoded(messages(spark, folder), f"{run}/decoded")
    archive = f"{run}/archive"
    batch = accepted.drop("broker_time").withColumn("event_date", utc_date_of_seconds("timestamp"))
    for _ in range(2):
        load_archive(spark, batch, archive)
    return sinks.read_parquet_or_empty(spark, archive, schemas.ARCHIVE_DDL)


def load_archive(spark: SparkSession, batch: DataFrame, archive: str) -> None:
    """Append the records of ``batch`` that the archive does not hold yet, looking only at the dates it has."""
    record = ["event_date", "topic_partition", "msg_offset"]
    held = daily_tables.same_days(spark, archive, schemas.ARCHIVE_DDL, batch, "event_date")
    fresh = batch.join(held.select(*record), record, "left_anti").dropDuplicates(["topic_partition", "msg_offset"])
    fresh.select(*held.columns).write.mode("append").partitionBy("event_date").parquet(archive)


def account_store_keys(spark: SparkSession, folder: str) -> DataFrame:
    return topic.key_catalogue(session.materialize(visit_codec.decode(messages(spark, folder), keep=())))


def visit_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    records = decoded_visits(spark, folder)
    return topic.duplicate_deliveries(records).select(
        *counting.WINDOW_KEY, "id", "copies", "first_arrival", "last_arrival"
    )


def _checkpointed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted unique records, checkpointed: the ordered scans read them several times."""
    return session.materialize(decoded_visits(spark, folder))


def late_visits(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.late_visits(_checkpointed_records(spark, folder), settings.WINDOW_EXPIRY_SECONDS)


def late_visit_impact(spark: SparkSession, folder: str) -> DataFrame:
    flagged = lateness.with_lateness(_checkpointed_records(spark, folder), settings.WINDOW_EXPIRY_SECONDS)
    return lateness.late_visit_impact(flagged)


def expiry_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.expiry_sensitivity(_checkpointed_records(spark, folder), settings.EXPIRY_CANDIDATES)


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.arrival_delays(decoded_visits(spark, folder))


def ingestion_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: rows, records, accepted, rejected, repeats and late records."""
    captured = messages(spark, folder)
    rows = captured.groupBy(utc_date("broker_time").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    run = session.run_folder(spark, "ingestion_quality_daily")
    accepted, rejected = stage_decoded(captured, f"{run}/decoded")
    rejects = rejected.groupBy(utc_date("broker_time").alias("day")).agg(F.count(F.lit(1)).alias("rejected"))
    late = lateness.with_lateness(accepted).groupBy(utc_date("broker_time").alias("day")).agg(F.count_if("late").alias("late"))
    repeats = lateness.repeats_per_day(accepted).withColumnRenamed("records", "accepted")
    days = rows.join(rejects, "day", "left").join(late, "day", "left").join(repeats, "day", "left").na.fill(0)
    return days.select("day", "rows", (F.col("accepted") + F.col("rejected")).alias("records"), "accepted", "rejected", "repeats", "late")


# Reference SQL for the arrival-order jobs: the watermark of a record is the
# largest accepted event time among earlier records in arrival order, minus 10 s.
ARRIVAL_SCAN_SQL = f"""
WITH accepted AS ({ACCEPTED_VISITS_SQL})
SELECT *, floor(timestamp / 60) * 60 AS ts_from,
       max(timestamp) OVER (ORDER BY broker_time, topic_partition, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
FROM accepted
"""

LATE_VISITS_SQL = f"""
WITH scanned AS ({ARRIVAL_SCAN_SQL})
SELECT topic_partition, msg_offset, broker_time, account_id, store_id, id, ts_from, prior_max - 10 AS watermark
FROM scanned WHERE ts_from + 60 <= prior_max - 10
"""

LATE_VISIT_IMPACT_SQL = f"""
WITH scanned AS ({ARRIVAL_SCAN_SQL}),
flagged AS (SELECT *, coalesce(ts_from + 60 <= prior_max - 10, false) AS late FROM scanned),
windows AS (
  SELECT account_id, store_id, ts_from, count(DISTINCT id) AS batch_count,
         count(DISTINCT CASE WHEN NOT late THEN id END) AS on_time_count
  FROM flagged GROUP BY 1, 2, 3
)
SELECT account_id, store_id, ts_from, batch_count, on_time_count, batch_count - on_time_count AS lost
FROM windows WHERE batch_count <> on_time_count
"""

EXPIRY_SENSITIVITY_SQL = f"""
WITH scanned AS ({ARRIVAL_SCAN_SQL}),
expiries AS (SELECT unnest([0.0, 10.0, 30.0, 60.0, 300.0]) AS e),
flagged AS (
  SELECT e, account_id, store_id, ts_from, id, coalesce(ts_from + 60 <= prior_max - e, false) AS late
  FROM scanned, expiries
),
windows AS (
  SELECT e, count(DISTINCT id) AS all_ids, count(DISTINCT CASE WHEN NOT late THEN id END) AS kept_ids
  FROM flagged GROUP BY e, account_id, store_id, ts_from
)
SELECT e AS expiry_seconds,
       (SELECT count(*) FROM flagged f WHERE f.e = w.e AND f.late) AS late_records,
       count(*) FILTER (WHERE kept_ids < all_ids) AS windows_changed
FROM windows w GROUP BY e
"""

VISIT_ARCHIVE_LOAD_SQL = f"""
WITH accepted AS ({ACCEPTED_VISITS_SQL})
SELECT topic_partition, msg_offset, id, account_id, store_id, timestamp,
       DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS event_date
FROM accepted
"""

INGESTION_QUALITY_DAILY_SQL = f"""
WITH raw AS (
  SELECT CAST(timezone('UTC', broker_time) AS DATE) AS day, count(*) AS rows FROM visit_messages GROUP BY 1
), records AS (
  SELECT CAST(timezone('UTC', broker_time) AS DATE) AS day, count(*) AS records
  FROM (SELECT DISTINCT topic_partition, msg_offset, broker_time FROM visit_messages) GROUP BY 1
), scanned AS ({ARRIVAL_SCAN_SQL}),
flags AS (
  SELECT CAST(broker_time AS DATE) AS day,
         row_number() OVER (PARTITION BY account_id, store_id, ts_from, id
                            ORDER BY broker_time, topic_partition, msg_offset) > 1 AS repeat,
         coalesce(ts_from + 60 <= prior_max - 10, false) AS late
  FROM scanned
), behaviour AS (
  SELECT day, count(*) AS accepted, count(*) FILTER (WHERE repeat) AS repeats, count(*) FILTER (WHERE late) AS late
  FROM flags GROUP BY 1
)
SELECT raw.day, rows, coalesce(records, 0) AS records, coalesce(accepted, 0) AS accepted,
       coalesce(records, 0) - coalesce(accepted, 0) AS rejected, coalesce(repeats, 0) AS repeats,
       coalesce(late, 0) AS late
FROM raw LEFT JOIN records USING (day) LEFT JOIN behaviour USING (day)
"""
