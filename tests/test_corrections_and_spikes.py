"""Jobs that act on recounts, and the producer feeding the worker. All rows here are made up for the tests."""

import json
import math
from collections import Counter

import duckdb

from footfall.operators import counting, producer, results
from footfall.plans import streams, topic
from footfall.sources.tables import read_table

COUNTS = "account_id long, store_id string, ts_from double, ts_to double, count long"


def test_spikes_compare_with_the_hour_before(spark):
    rows = [(1, None, 0.0, 60.0, 5), (1, None, 3600.0, 3660.0, 5), (1, None, 3660.0, 3720.0, 4), (1, None, 7200.0, 7260.0, 9),
            (2, "a", 0.0, 60.0, 100), (2, "a", 60.0, 120.0, 5), (2, "a", 120.0, 180.0, 6), (2, "b", 60.0, 120.0, 5)]
    found = {tuple(r) for r in counting.spikes(spark.createDataFrame(rows, COUNTS)).collect()}
    assert found == {(1, None, 0.0, 5, 0), (1, None, 3600.0, 5, 5), (1, None, 7200.0, 9, 9),
                     (2, "a", 0.0, 100, 0), (2, "a", 120.0, 6, 105), (2, "b", 60.0, 5, 0)}


def test_spikes_match_reference_sql(spark, tiny):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW visit_messages AS SELECT * FROM '{tiny}/visit_messages.parquet'")
    expected = Counter(con.execute(f"SELECT account_id, store_id, ts_from, count, hour_before FROM ({topic.TRAFFIC_SPIKES_SQL})").fetchall())
    assert Counter(tuple(r) for r in topic.traffic_spikes(spark, tiny).collect()) == expected


def test_corrections_pick_wrong_and_missing_windows(spark):
    recount = [(1, None, 0.0, 60.0, 5), (1, "None", 0.0, 60.0, 5), (2, "a", 0.0, 60.0, 7), (3, "a", 60.0, 120.0, 1)]
    published = [(1, None, 0.0, 60.0, 5), (2, "a", 0.0, 60.0, 6), (9, "a", 0.0, 60.0, 6)]
    found = results.corrections(spark.createDataFrame(published, COUNTS), spark.createDataFrame(recount, COUNTS), 60.0)
    assert {tuple(r) for r in found.collect()} == {(1, "None", 0.0, 60.0, 5), (2, "a", 0.0, 60.0, 7)}


def test_worker_counts_what_the_producer_published(spark, tiny):
    times = [r.timestamp for r in producer.expand(read_table(spark, tiny, "producer_runs"), with_draws=False).collect()]
    closed_at = max(times) - 30
    expected = Counter(math.floor(t / 300) * 300.0 for t in times)
    found = streams.producer_to_counts(spark, tiny).collect()
    assert {(r.ts_from, r.ts_to): r.visits for r in found} == {(t, t + 300): n for t, n in expected.items() if t + 300 <= closed_at}
