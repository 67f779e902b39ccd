"""Batch jobs over the typed visit archive (``visits``) and producer runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import session, settings
from footfall.functions.keys import key_bucket, key_string
from footfall.functions.report import close_notice, result_line
from footfall.functions.windows import in_event_range
from footfall.operators import counting, producer
from footfall.sources import result_codec, sinks, visit_codec
from footfall.sources.tables import read_table

KEY = ["account_id", "store_id"]

# Reference SQL for the key text of every account and store.
KEY_STRINGS_SQL = """
SELECT DISTINCT account_id, store_id,
       CAST(account_id AS VARCHAR) || ':' || coalesce(store_id, 'None') AS key_string
FROM visits
"""

# Reference SQL: generated visits per run and minute depend only on the
# timestamps requested_at + seq / frequency of valid runs.
GENERATED_VISIT_WINDOW_TOTALS_SQL = """
WITH valid AS (
  SELECT run_id, epoch_us(requested_at) / 1e6 AS t0, frequency, greatest(max_messages, 0) AS n
  FROM producer_runs
  WHERE NOT (isnan(frequency) OR frequency <= 0) AND len(account_ids) > 0
), seqs AS (
  SELECT run_id, t0 + s / frequency AS ts FROM valid, range(0, n) t(s)
)
SELECT run_id, floor(ts / 60) * 60 AS ts_from, floor(ts / 60) * 60 + 60 AS ts_to, count(*) AS visits
FROM seqs GROUP BY 1, 2, 3
"""

PRODUCER_RUN_REJECTS_SQL = """
SELECT run_id,
       CASE WHEN isnan(frequency) OR frequency <= 0 THEN 'frequency' ELSE 'accounts' END AS reason
FROM producer_runs
WHERE isnan(frequency) OR frequency <= 0 OR len(account_ids) = 0
"""


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "visits")


def _keys(spark: SparkSession, folder: str) -> DataFrame:
    return _visits(spark, folder).select(*KEY).distinct()


def key_strings(spark: SparkSession, folder: str) -> DataFrame:
    return _keys(spark, folder).select(*KEY, key_string().alias("key_string"))


def key_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return _keys(spark, folder).select(
        *KEY, key_string().alias("key_string"), key_bucket(buckets=settings.KEY_BUCKETS).alias("bucket")
    )


def bucket_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and keys per bucket. Rows are summed per key first, so hashing runs once per key."""
    per_key = _visits(spark, folder).groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_key.withColumn("bucket", key_bucket(buckets=settings.KEY_BUCKETS))
        .groupBy("bucket")
        .agg(F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("keys"))
    )


def bucketed_visit_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The archive rewritten with one folder per key bucket.

    No repartition by bucket: with four buckets that would funnel everything
    through four tasks. Each task writes its rows into at most four folders.
    """
    visits = _visits(spark, folder).withColumn("bucket", key_bucket(buckets=settings.KEY_BUCKETS))
    path = f"{session.run_folder(spark, 'bucketed_visit_layout')}/visits"
    visits.write.partitionBy("bucket").parquet(path)
    schema = "id string, account_id bigint, store_id string, timestamp double, bucket string"
    return spark.read.schema(schema).parquet(path)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The worker's text report for every counted window, written as a text file."""
    visits = _visits(spark, folder).where(in_event_range("timestamp"))
    lines = counting.window_counts(visits).select(
        *KEY, "ts_from", close_notice().alias("notice"), result_line(settings.REPORT_TIME_ZONE).alias("line")
    )
    path = f"{session.run_folder(spark, 'report_lines')}"
    lines.write.parquet(f"{path}/table")
    table = sinks.read_parquet_or_empty(
        spark, f"{path}/table", "account_id bigint, store_id string, ts_from double, notice string, line string"
    )
    report = table.select(F.explode(F.array("notice", "line")).alias("text"))
    sinks.write_text(report, "text", f"{path}/report")
    return table


def encode_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits as JSON messages, written value-only to the visit topic folder."""
    encoded = _visits(spark, folder).withColumn("value", visit_codec.encode())
    path = f"{session.run_folder(spark, 'encode_visits')}/topic"
    sinks.write_text(encoded, "value", path)
    return encoded


def visit_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    encoded = _visits(spark, folder).select(visit_codec.encode().alias("value"))
    return visit_codec.decode(encoded, keep=())


def encode_results(spark: SparkSession, folder: str) -> DataFrame:
    """60-second counts as JSON result records, written as one collated output."""
    counts = counting.window_counts(_visits(spark, folder))
    encoded = counts.select(*KEY, "ts_from", result_codec.encode().alias("value"))
    path = f"{session.run_folder(spark, 'encode_results')}/topic"
    sinks.write_text(encoded.orderBy(*KEY, "ts_from"), "value", path)
    return encoded


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "producer_runs")


def producer_run_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return producer.run_rejects(_runs(spark, folder))


def generated_visits(spark: SparkSession, folder: str) -> DataFrame:
    return producer.expand(_runs(spark, folder), with_draws=True, seed=0)


def generated_visit_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    rows = producer.expand(_runs(spark, folder), with_draws=False)
    return counting.with_window(rows).groupBy("run_id", "ts_from", "ts_to").agg(F.count(F.lit(1)).alias("visits"))


def visit_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Generated visits published as JSON messages without a key."""
    visits = producer.expand(_runs(spark, folder), with_draws=True, seed=0)
    messages = visits.select("run_id", "seq", visit_codec.encode().alias("value"))
    path = f"{session.run_folder(spark, 'visit_producer')}/topic"
    messages.write.parquet(path)
    return sinks.read_parquet_or_empty(spark, path, "run_id bigint, seq bigint, value string")


# Reference SQL for buckets with N = 4: 16 is a multiple of 4, so the digest
# modulo 4 is its last hex digit modulo 4.
KEY_BUCKETS_SQL = """
SELECT DISTINCT account_id, store_id,
       CAST(account_id AS VARCHAR) || ':' || coalesce(store_id, 'None') AS key_string,
       CAST(CAST(('0x' || right(sha1(CAST(account_id AS VARCHAR) || ':' || coalesce(store_id, 'None')), 1)) AS INTEGER) % 4
            AS VARCHAR) AS bucket
FROM visits
"""

BUCKET_LOAD_SQL = """
WITH keyed AS (
  SELECT account_id, store_id,
         CAST(CAST(('0x' || right(sha1(CAST(account_id AS VARCHAR) || ':' || coalesce(store_id, 'None')), 1)) AS INTEGER) % 4
              AS VARCHAR) AS bucket
  FROM visits
)
SELECT bucket, count(*) AS rows, count(DISTINCT (account_id, coalesce(store_id, ''), store_id IS NULL)) AS keys
FROM keyed GROUP BY bucket
"""

REPORT_LINES_SQL = """
WITH counts AS (
  SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, count(DISTINCT id) AS n
  FROM visits
  WHERE timestamp >= 946684800 AND timestamp < 4102444800
  GROUP BY 1, 2, 3
)
SELECT account_id, store_id, ts_from,
       'Aggregated visits for account ' || account_id || '''s store ' || coalesce(store_id, 'None') AS notice,
       '(Account ' || account_id || ', Store ' || coalesce(store_id, 'None') || '): ' || n
         || ' visits in window <' || strftime(make_timestamp(CAST(ts_from * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S')
         || ' => ' || strftime(make_timestamp(CAST((ts_from + 60) * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') || '>'
         AS line
FROM counts
"""

# Decoding the encoded visits gives back every visit with a usable event time.
VISIT_JSON_ROUNDTRIP_SQL = """
SELECT id, account_id, store_id, timestamp FROM visits
WHERE timestamp >= 946684800 AND timestamp < 4102444800
"""

# Every archive row, repeats kept, with its key bucket (N = 4, the digest's last hex digit modulo 4).
BUCKETED_VISIT_LAYOUT_SQL = """
SELECT id, account_id, store_id, timestamp,
       CAST(CAST(('0x' || right(sha1(CAST(account_id AS VARCHAR) || ':' || coalesce(store_id, 'None')), 1)) AS INTEGER) % 4
            AS VARCHAR) AS bucket
FROM visits
"""
