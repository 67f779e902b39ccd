"""Jobs over the typed visit archive and producer runs."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.functions.keys import key_bucket, key_string
from footfall.plans import counts, visits
from footfall.sources import visit_codec
from tests import brute


def _visits(folder):
    return brute.rows(folder, "visits")


@pytest.mark.parametrize("size", [60.0, 3600.0, 86400.0, 90.0])
def test_window_counts_on_odd_rows(spark, odd, size):
    ids = defaultdict(set)
    for v in _visits(odd):
        ids[(v["account_id"], v["store_id"], brute.window_start(v["timestamp"], size))].add(v["id"])
    fn = {60.0: counts.window_counts, 3600.0: counts.window_counts_hourly,
          86400.0: counts.window_counts_daily, 90.0: counts.window_counts_90s}[size]
    got = {(r.account_id, r.store_id, r.ts_from): (r.ts_to, r["count"]) for r in fn(spark, odd).collect()}
    assert got == {k: (k[2] + size, len(s)) for k, s in ids.items()}


def test_window_id_sets(spark, odd):
    ids = defaultdict(set)
    for v in _visits(odd):
        ids[(v["account_id"], v["store_id"], brute.window_start(v["timestamp"]))].add(v["id"])
    got = {(r.account_id, r.store_id, r.ts_from): (list(r.ids), r["count"]) for r in counts.window_id_sets(spark, odd).collect()}
    # Python sorts str by code point, the order Spark's sort_array uses for UTF-8 strings.
    assert got == {k: (sorted(s), len(s)) for k, s in ids.items()}


def test_key_strings_and_buckets(spark, odd):
    keys = {(v["account_id"], v["store_id"]) for v in _visits(odd)}
    got = {(r.account_id, r.store_id): (r.key_string, r.bucket) for r in visits.key_buckets(spark, odd).collect()}
    exp = {}
    for a, s in keys:
        text = f"{a}:{s if s is not None else 'None'}"
        exp[(a, s)] = (text, brute.sha1_bucket(text, 4))
    assert got == exp


def test_bucket_examples(spark):
    rows = [(1, None), (1, "None"), (1, ""), (1, "us"), (2, "é"), (3, "uk"), (352, None), (352, "default")]
    df = spark.createDataFrame(rows, "account_id bigint, store_id string")
    got = df.select(key_string().alias("k"), key_bucket(buckets=4).alias("b4"), key_bucket(buckets=7).alias("b7")).collect()
    assert [(r.k, r.b4, r.b7) for r in got] == [
        ("1:None", "2", "6"), ("1:None", "2", "6"), ("1:", "0", "4"), ("1:us", "0", "0"),
        ("2:é", "1", "5"), ("3:uk", "3", "4"), ("352:None", "3", "6"), ("352:default", "0", "0"),
    ]
    big = [(a, "s") for a in range(50)]
    got = spark.createDataFrame(big, "account_id bigint, store_id string").select(key_bucket(buckets=2**31 - 1).alias("b")).collect()
    assert [r.b for r in got] == [brute.sha1_bucket(f"{a}:s", 2**31 - 1) for a, _ in big]


def test_bucket_load_and_layout(spark, odd):
    rows = _visits(odd)
    per_bucket_rows, per_bucket_keys = Counter(), defaultdict(set)
    for v in rows:
        b = brute.sha1_bucket(f"{v['account_id']}:{v['store_id'] if v['store_id'] is not None else 'None'}", 4)
        per_bucket_rows[b] += 1
        per_bucket_keys[b].add((v["account_id"], v["store_id"]))
    got = {r.bucket: (r.rows, r.keys) for r in visits.bucket_load(spark, odd).collect()}
    assert got == {b: (per_bucket_rows[b], len(per_bucket_keys[b])) for b in per_bucket_rows}
    layout = visits.bucketed_visit_layout(spark, odd).collect()
    assert Counter((r.id, r.account_id, r.store_id, r.timestamp) for r in layout) == Counter(
        (v["id"], v["account_id"], v["store_id"], v["timestamp"]) for v in rows)
    assert Counter(r.bucket for r in layout) == per_bucket_rows


def test_report_lines(spark, odd):
    ids = defaultdict(set)
    for v in _visits(odd):
        if brute.MIN_TS <= v["timestamp"] < brute.MAX_TS:
            ids[(v["account_id"], v["store_id"], brute.window_start(v["timestamp"]))].add(v["id"])
    got = {(r.account_id, r.store_id, r.ts_from): (r.notice, r.line) for r in visits.report_lines(spark, odd).collect()}
    exp = {}
    for (a, s, f), i in ids.items():
        st = s if s is not None else "None"
        exp[(a, s, f)] = (f"Aggregated visits for account {a}'s store {st}",
                          f"(Account {a}, Store {st}): {len(i)} visits in window "
                          f"<{brute.wall_clock(f)} => {brute.wall_clock(f + 60)}>")
    assert got == exp


def test_wall_clock_fractions(spark):
    from footfall.functions.timefmt import wall_clock
    df = spark.createDataFrame([(1704067200.0,), (1704067200.5,), (1704067259.999999,)], "t double")
    got = [r.s for r in df.select(wall_clock("t").alias("s")).collect()]
    assert got == ["2024-01-01 00:00:00", "2024-01-01 00:00:00.500000", "2024-01-01 00:00:59.999999"]


def test_encode_and_roundtrip(spark, odd):
    rows = _visits(odd)
    encoded = visits.encode_visits(spark, odd).collect()
    assert len(encoded) == len(rows)
    for r in encoded:
        d = json.loads(r.value)
        assert set(d) == {"id", "account_id", "store_id", "timestamp"}
        assert (d["id"], d["account_id"], d["store_id"], d["timestamp"]) == (r.id, r.account_id, r.store_id, r.timestamp)
    back = visits.visit_json_roundtrip(spark, odd).collect()
    assert Counter((r.id, r.account_id, r.store_id, r.timestamp) for r in back) == Counter(
        (v["id"], v["account_id"], v["store_id"], v["timestamp"]) for v in rows
        if brute.MIN_TS <= v["timestamp"] < brute.MAX_TS)


def test_decode_fixture_messages(spark):
    # Made-up messages covering each acceptance rule.
    messages = [
        '{"id":"a","account_id":1,"store_id":"us","timestamp":1704067200.5,"extra":{"x":1}}',
        '{"id":"b","account_id":1,"timestamp":1704067201}',
        '{"id":7,"account_id":1,"timestamp":1704067203}',
        '{"id":"c","account_id":"1","timestamp":1704067202}',
        '{"account_id":1,"timestamp":1704067204}',
        '{"id":"f","account_id":1}',
        '{oops', '', 'null', '[1]', '"{\\"id\\":\\"a\\"}"',
        '{"id":"g","account_id":1.0,"timestamp":1704067204}',
        '{"id":"h","account_id":99999999999999999999,"timestamp":1704067204}',
        '{"id":"i","account_id":1,"timestamp":1704067204000}',
        '{"id":"j","account_id":1,"timestamp":"1704067204"}',
        '{"id":"k","account_id":1,"store_id":5,"timestamp":1704067204}',
        '{"id":"caf\\u00e9","account_id":-3,"store_id":null,"timestamp":946684800}',
    ]
    df = spark.createDataFrame([(m,) for m in messages] + [(None,)], "value string")
    got = [(r.id, r.account_id, r.store_id, r.timestamp) for r in visit_codec.decode(df, keep=()).collect()]
    assert got == [("a", 1, "us", 1704067200.5), ("b", 1, None, 1704067201.0), ("7", 1, None, 1704067203.0),
                   ("café", -3, None, 946684800.0)]
    assert visit_codec.rejects(df, keep=()).count() == len(messages) + 1 - 4


def test_producer(spark, odd):
    runs = {r["run_id"]: r for r in brute.rows(odd, "producer_runs")}
    bad = {i: ("frequency" if (math.isnan(r["frequency"]) or r["frequency"] <= 0) else "accounts")
           for i, r in runs.items()
           if math.isnan(r["frequency"]) or r["frequency"] <= 0 or len(r["account_ids"]) == 0}
    assert {r.run_id: r.reason for r in visits.producer_run_rejects(spark, odd).collect()} == bad
    gen = visits.generated_visits(spark, odd).collect()
    ids = [r.id for r in gen]
    assert len(ids) == len(set(ids))
    per_run = Counter(r.run_id for r in gen)
    assert per_run == {i: max(r["max_messages"], 0) for i, r in runs.items() if i not in bad and r["max_messages"] > 0}
    for r in gen:
        run = runs[r.run_id]
        assert r.account_id in run["account_ids"]
        assert r.store_id is None or r.store_id in run["store_ids"]
        assert r.timestamp == pytest.approx(brute.epoch(run["requested_at"]) + r.seq / run["frequency"], abs=1e-6)
    again = visits.generated_visits(spark, odd).repartition(3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, gen))
    messages = visits.visit_producer(spark, odd).collect()
    assert len(messages) == len(gen)
    by_key = {(r.run_id, r.seq): r for r in gen}
    for m in messages:
        d = json.loads(m.value)
        g = by_key[(m.run_id, m.seq)]
        assert (d["id"], d["account_id"], d["store_id"], d["timestamp"]) == (g.id, g.account_id, g.store_id, g.timestamp)


def test_generated_store_frequencies(spark):
    # A made-up run of 40,000 visits over two stores: null, us and uk each near one third.
    runs = spark.createDataFrame(
        [(1, 1741000000.0, 10.0, 40000, [1, 2], ["us", "uk"])],
        "run_id bigint, t double, frequency double, max_messages bigint, account_ids array<bigint>, store_ids array<string>",
    ).withColumn("requested_at", F.timestamp_seconds("t")).drop("t")
    from footfall.operators import producer
    got = Counter(r.store_id for r in producer.expand(runs).collect())
    assert sum(got.values()) == 40000
    for store in (None, "us", "uk"):
        assert abs(got[store] / 40000 - 1 / 3) < 0.02


def test_encoded_results_parse_to_the_counts(spark, odd):
    ids = defaultdict(set)
    for v in brute.rows(odd, "visits"):
        ids[v["account_id"], v["store_id"], brute.window_start(v["timestamp"])].add(v["id"])
    found = {tuple(r)[:3]: json.loads(r["value"]) for r in visits.encode_results(spark, odd).collect()}
    assert found == {(a, s, t): {"account_id": a, "store_id": s, "window": [t, t + 60], "count": len(i)} for (a, s, t), i in ids.items()}


def test_generated_windows_hold_every_visit(spark, odd):
    expected = defaultdict(int)
    for run in brute.rows(odd, "producer_runs"):
        if run["frequency"] > 0 and run["account_ids"]:
            for seq in range(run["max_messages"]):
                expected[run["run_id"], brute.window_start(brute.epoch(run["requested_at"]) + seq / run["frequency"])] += 1
    found = visits.generated_visit_window_totals(spark, odd).collect()
    assert {(r["run_id"], r["ts_from"]): (r["ts_to"], r["visits"]) for r in found} == {k: (k[1] + 60, n) for k, n in expected.items()}
