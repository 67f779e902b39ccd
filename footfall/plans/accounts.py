"""Jobs for account owners, and the results table that is kept current day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import session
from footfall.functions.windows import utc_date_of_seconds
from footfall.operators import accounts, recounts
from footfall.plans import topic
from footfall.sources import sinks, visit_codec

HOUR, DAY = 3600, 86400

ACCOUNT_DAILY_REPORT_SQL = f"""
WITH visits_of_topic AS (
  SELECT account_id, store_id, id, CAST(floor(timestamp / 86400) AS INTEGER) AS d, floor(timestamp / 60) * 60 AS minute
  FROM ({topic.ACCEPTED_VISITS_SQL})
), days AS (
  SELECT account_id, d, count(DISTINCT id) AS visits FROM visits_of_topic GROUP BY 1, 2
), stores AS (
  SELECT account_id, d, store_id, count(DISTINCT id) AS n, count(*) OVER (PARTITION BY account_id, d) AS stores,
         row_number() OVER (PARTITION BY account_id, d ORDER BY count(DISTINCT id) DESC, store_id NULLS FIRST) AS place
  FROM visits_of_topic GROUP BY 1, 2, 3
), minutes AS (
  SELECT account_id, d, minute, count(DISTINCT id) AS n,
         row_number() OVER (PARTITION BY account_id, d ORDER BY count(DISTINCT id) DESC, minute) AS place
  FROM visits_of_topic GROUP BY 1, 2, 3
)
SELECT t.account_id, DATE '1970-01-01' + t.d AS day, t.visits, coalesce(y.visits, 0) AS day_before, s.stores,
       s.store_id AS busiest_store, s.n AS busiest_store_visits, m.minute AS busiest_minute, m.n AS busiest_minute_visits
FROM days t LEFT JOIN days y ON y.account_id = t.account_id AND y.d = t.d - 1
JOIN stores s ON s.account_id = t.account_id AND s.d = t.d AND s.place = 1
JOIN minutes m ON m.account_id = t.account_id AND m.d = t.d AND m.place = 1
"""

SILENT_STORES_SQL = f"""
WITH counts AS ({topic.BACKFILL_WINDOW_COUNTS_SQL}), gaps AS (
  SELECT account_id, store_id, ts_to AS silent_from, lead(ts_from) OVER (PARTITION BY account_id, store_id ORDER BY ts_from) AS next_from,
         max(ts_to) OVER () AS last_to
  FROM counts
), silences AS (
  SELECT account_id, store_id, silent_from, coalesce(next_from, last_to) AS silent_to, next_from IS NOT NULL AS ended FROM gaps
)
SELECT s.account_id, s.store_id, silent_from, silent_to, ended, CAST(sum(c.count) AS BIGINT) AS day_before
FROM silences s JOIN counts c
  ON c.account_id = s.account_id AND c.store_id IS NOT DISTINCT FROM s.store_id
 AND c.ts_from >= silent_from - 86400 AND c.ts_from < silent_to - 86400
WHERE silent_from < silent_to
GROUP BY 1, 2, 3, 4, 5 HAVING sum(c.count) >= 10
"""

INCREMENTAL_RECOUNT_SQL = f"""
WITH ids AS (
  SELECT account_id, store_id, floor(timestamp / 60) * 60 AS ts_from, id, min(CAST(broker_time AS DATE)) AS arrived
  FROM ({topic.ACCEPTED_VISITS_SQL}) GROUP BY 1, 2, 3, 4
)
SELECT account_id, store_id, ts_from, ts_from + 60 AS ts_to, count(*) AS count, min(arrived) AS first_day, max(arrived) AS changed_day
FROM ids GROUP BY 1, 2, 3
"""


def account_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's visits by day, those of the day before, and its busiest store and minute."""
    visits = visit_codec.decode(topic.messages(spark, folder), keep=())
    return accounts.daily_report(visits)


def silent_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Times in which a store had no visits although it was busy at the same time the day before."""
    return accounts.silences(session.materialize(topic.recount(spark, folder)))


def account_totals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a mergeable summary of ids per minute, then estimate hourly and daily account totals from that table alone."""
    run = session.run_folder(spark, "account_totals_rollup")
    summaries = accounts.minute_summaries(visit_codec.decode(topic.messages(spark, folder), keep=()))
    sinks.write_parquet(summaries, f"{run}/summaries")
    stored = sinks.read_parquet_or_empty(spark, f"{run}/summaries", "account_id bigint, store_id string, ts_from double, ids binary")
    return accounts.totals_of_summaries(stored, (HOUR, DAY))


def recount_day(spark: SparkSession, folder: str, table: str, day: int) -> None:
    """Bring the results under ``table`` up to date with the messages that arrived on a UTC day, given in days since 1970."""
    begin, end = (F.timestamp_seconds(F.lit((day + n) * DAY)) for n in (0, 1))
    arrived = topic.messages(spark, folder).where((F.col("broker_time") >= begin) & (F.col("broker_time") < end))
    new = recounts.unread(arrived, table, day)
    visits, quarantine = topic.stage_decoded(new, f"{table}/decoded/increment={day}")
    recounts.add(spark, visits, table, day)
    offsets = ["topic_partition", "msg_offset"]
    recounts.remember(visits.select(*offsets).unionByName(quarantine.select(*offsets)), table, day)


def incremental_recount(spark: SparkSession, folder: str) -> DataFrame:
    """Build the results table one arrival day at a time; the last day is run twice, which changes nothing."""
    table = session.run_folder(spark, "incremental_recount")
    seconds = F.unix_micros("broker_time") / 1_000_000
    first, last = topic.messages(spark, folder).agg(F.min(F.floor(seconds / DAY)), F.max(F.floor(seconds / DAY))).first()
    days = [] if first is None else [*range(first, last + 1), last]
    for day in days:
        recount_day(spark, folder, table, day)
    found = recounts.results(spark, table)
    return found.select("account_id", "store_id", "ts_from", "ts_to", "count",
                        utc_date_of_seconds(F.col("first_increment") * DAY).alias("first_day"),
                        utc_date_of_seconds(F.col("last_increment") * DAY).alias("changed_day"))
