"""Reports to account owners and the incremental results table, against reference SQL and plain statements of the rules."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from footfall.operators import accounts, recounts
from footfall.plans import accounts as jobs
from footfall.plans import topic
from tests import brute

VISIT = "id string, account_id long, store_id string, timestamp double"
DAY = 86400.0


def rounded(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows), key=str)


def id_counter(spark):
    """A counter, and a function that returns an id unchanged and counts it there."""
    asked = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(visit_id):
        asked.add(1)
        return visit_id

    return asked, counted


@pytest.mark.parametrize("job, sql", [
    (jobs.account_daily_report, jobs.ACCOUNT_DAILY_REPORT_SQL), (jobs.silent_stores, jobs.SILENT_STORES_SQL),
    (jobs.incremental_recount, jobs.INCREMENTAL_RECOUNT_SQL)])
def test_jobs_equal_their_reference_sql(spark, odd, job, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW visit_messages AS SELECT * FROM '{odd}/visit_messages.parquet'")
    assert rounded(job(spark, odd).collect()) == rounded(con.sql(sql).fetchall())


def test_the_null_store_and_the_earliest_minute_win_ties(spark):
    rows = [("a", 1, None, DAY), ("b", 1, "x", DAY + 60), ("c", 1, "x", DAY + 61), ("c", 1, None, DAY + 62), ("d", 1, "None", 2 * DAY)]
    found = accounts.daily_report(spark.createDataFrame(rows, VISIT)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(3, 0, 2, None, 2, DAY + 60, 2), (1, 3, 1, "None", 1, 2 * DAY, 1)]


def test_the_daily_report_works_out_its_ids_once(spark):
    """Ids that are null, sent again, or seen in several stores, minutes and days; visits without an account or a time tell nothing."""
    asked, counted = id_counter(spark)
    rows = [("a", 1, "x", DAY), ("a", 1, "x", DAY + 1), ("a", 1, None, DAY + 60), ("a", 1, None, DAY + 61), ("a", 1, "", 2 * DAY), (None, 1, "x", DAY + 60),
            (None, 1, "x", DAY + 60), ("b", 1, "y", DAY + 120), ("c", None, "x", DAY), ("d", 1, "x", None), ("a", 2, None, 3 * DAY), ("a", 2, None, DAY)]
    found = accounts.daily_report(spark.createDataFrame(rows, VISIT).withColumn("id", counted("id"))).drop("day").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, 1, 3, 1, "", 1, 2 * DAY, 1), (1, 3, 0, 3, "x", 2, DAY + 60, 2), (2, 1, 0, 1, None, 1, 3 * DAY, 1), (2, 1, 0, 1, None, 1, DAY, 1)]
    assert asked.value <= len(rows)


def test_silences_look_at_the_same_time_a_day_earlier(spark):
    """A store is busy at noon, silent at noon the next day, and gone after a last visit."""
    noon = 100 * DAY + DAY / 2
    windows = [(1, None, noon + 60 * n, noon + 60 * n + 60, 4) for n in range(5)]
    windows += [(1, None, t, t + 60, 1) for t in (noon + DAY - 60, noon + DAY + 180)] + [(2, "x", noon + 2 * DAY, noon + 2 * DAY + 60, 1)]
    found = accounts.silences(spark.createDataFrame(windows, "account_id long, store_id string, ts_from double, ts_to double, count long"))
    assert rounded(found.collect()) == [(1, None, noon + DAY, noon + DAY + 180, True, 12)]


def test_summaries_estimate_longer_windows(spark, sf001):
    exact = defaultdict(set)
    for message in brute.rows(sf001, "visit_messages"):
        if visit := brute.decode_visit(message["value"]):
            for size in (3600, 86400):
                exact[visit[1], size, brute.window_start(visit[3], size)].add(visit[0])
    found = {tuple(r)[:3]: r["approx_count"] for r in jobs.account_totals_rollup(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    errors = [abs(found[key] - len(ids)) / len(ids) for key, ids in exact.items()]
    assert max(errors) <= 0.25 and sum(error > 0.1 for error in errors) <= 0.05 * len(errors)


def test_increments_write_only_days_that_get_new_ids(spark, tmp_path):
    table = str(tmp_path)

    def add(increment, *visits):
        recounts.add(spark, spark.createDataFrame([(i, 1, store, t) for i, store, t in visits], VISIT), table, increment)
        files = spark.read.parquet(f"{table}/results").select("*", "_metadata.file_path")
        return {(r["store_id"], r["ts_from"]): (r["count"], r["first_increment"], r["last_increment"]) for r in files.collect()}, {
            r["day"]: r["file_path"] for r in files.collect()}

    first, files = add(1, ("a", None, 0.0), ("b", "x", DAY))
    assert first == {(None, 0.0): (1, 1, 1), ("x", DAY): (1, 1, 1)}
    second, later = add(2, ("a", None, 5.0), ("c", "x", DAY + 1), ("a", None, DAY + 2))
    assert second == {(None, 0.0): (1, 1, 1), ("x", DAY): (2, 1, 2), (None, DAY): (1, 2, 2)}
    assert later[0] == files[0] and later[1] != files[1]
    assert add(2, ("a", None, 5.0), ("c", "x", DAY + 1), ("a", None, DAY + 2))[0] == second


def test_an_increment_works_out_its_ids_once(spark, tmp_path):
    """The table's second increment finds ids of the first, odd visits and repeats; every visit's id is asked for once."""
    asked, counted = id_counter(spark)

    def add(increment, *visits):
        rows = spark.createDataFrame(visits, VISIT)
        recounts.add(spark, rows.withColumn("id", counted("id")), str(tmp_path), increment)

    add(1, ("a", 1, None, 0.0), ("b", 1, "x", 0.0))
    asked.value = 0
    add(2, ("a", 1, None, 1.0), (None, 1, None, 2.0), (None, 1, None, 3.0), ("", 1, "", 4.0), ("c", None, "x", 5.0), ("c", None, "x", 5.0))
    assert asked.value == 6
    found = recounts.results(spark, str(tmp_path)).drop("ts_from", "ts_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, None, 2, 1, 2), (1, "x", 1, 1, 1), (1, "", 1, 2, 2), (None, "x", 1, 2, 2)], key=str)


def test_increments_read_on_from_the_stored_offsets(spark, odd, tmp_path):
    messages = topic.messages(spark, odd)
    early = messages.where("msg_offset < 500")
    recounts.remember(early, str(tmp_path), 1)
    assert recounts.unread(messages, str(tmp_path), 1).count() == messages.count()
    assert recounts.unread(messages, str(tmp_path), 2).agg(F.min("msg_offset")).first()[0] >= 500
    assert recounts.unread(messages, str(tmp_path), 2).count() == messages.count() - early.count()


def test_an_increment_reads_the_topic_once(spark, tmp_path, monkeypatch):
    """Made-up messages, one of them sent twice and one without a visit; the second day goes on from the offsets of the first."""
    asked, counted = id_counter(spark)
    visit = '{"id": "a", "account_id": 1, "store_id": null, "timestamp": 1700000000}'
    captured = spark.createDataFrame([(0, 7, 5.0, visit), (0, 7, 5.0, visit), (0, 9, 6.0, "no visit"), (1, 3, 7.0, visit), (0, 10, DAY, visit)],
                                     "topic_partition int, msg_offset long, at double, value string")
    messages = captured.select("topic_partition", counted(F.col("msg_offset").cast("string")).cast("long").alias("msg_offset"),
                               F.timestamp_seconds("at").alias("broker_time"), "value")
    monkeypatch.setattr(topic, "messages", lambda spark, folder: messages)
    for day, read in ((0, 4), (1, 1)):
        asked.value = 0
        jobs.recount_day(spark, "", str(tmp_path), day)
        assert asked.value == read
    offsets = spark.read.parquet(f"{tmp_path}/offsets").select("increment", "topic_partition", "next_offset").collect()
    assert sorted(map(tuple, offsets)) == [(0, 0, 10), (0, 1, 4), (1, 0, 11)]


def test_new_messages_of_one_file_are_spread_over_tasks(spark, tmp_path):
    """Twelve megabytes of made-up messages that hardly compress, in a file that one task reads."""
    spark.range(0, 100_000, 1, 1).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("msg_offset"), F.sha2(F.col("id").cast("string"), 512).alias("value"),
    ).write.parquet(f"{tmp_path}/messages")
    found = recounts.unread(spark.read.parquet(f"{tmp_path}/messages"), f"{tmp_path}/table", 1)
    tasks = found.groupBy(F.spark_partition_id()).agg(F.count("value")).collect()
    assert len(tasks) > 1 and sum(n for _, n in tasks) == 100_000
