"""Streaming jobs: each drained stream is compared with a record-by-record replay."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from footfall import session
from footfall.plans import streams, topic
from tests import brute

T = 1704067200.0  # 2024-01-01 00:00:00 UTC; offsets below are seconds after it.


def _accepted(folder):
    recs = {}
    for r in brute.rows(folder, "visit_messages"):
        recs[(r["topic_partition"], r["msg_offset"])] = r
    return {k: (r, brute.decode_visit(r["value"])) for k, r in recs.items() if brute.decode_visit(r["value"])}


def _counts(rows):
    return {(r.account_id, r.store_id, r.ts_from): r["count"] for r in rows}


def _recount(acc):
    ids = defaultdict(set)
    for _, (r, v) in acc.items():
        ids[(v[1], v[2], brute.window_start(v[3]))].add(v[0])
    return {k: len(s) for k, s in ids.items()}


def test_worker_pending_and_backfill_laws(spark, odd):
    acc = _accepted(odd)
    w = max(v[3] for _, (r, v) in acc.items())
    full = _recount(acc)
    emitted = _counts(streams.visit_count_worker(spark, odd).collect())
    assert emitted == {k: c for k, c in full.items() if k[2] + 60 <= w - 10}
    pending = _counts(streams.pending_windows(spark, odd).collect())
    assert pending == {k: c for k, c in full.items() if k[2] + 60 > w - 10}


def test_restart_recovery(spark, odd):
    cut = dt.datetime(2025, 3, 6, 12, tzinfo=dt.timezone.utc)
    acc = _accepted(odd)
    first = {k: rv for k, rv in acc.items() if rv[0]["broker_time"] < cut}
    w1 = max(v[3] for _, (r, v) in first.items())
    w = max(v[3] for _, (r, v) in acc.items())
    ids = defaultdict(set)
    for k, (r, v) in acc.items():
        start = brute.window_start(v[3])
        if k not in first and start + 60 <= w1 - 10:
            continue
        ids[(v[1], v[2], start)].add(v[0])
    expected = {k: len(s) for k, s in ids.items() if k[2] + 60 <= w - 10}
    rows = streams.worker_restart_recovery(spark, odd).collect()
    assert len(rows) == len({(r.account_id, r.store_id, r.ts_from) for r in rows})
    assert _counts(rows) == expected


def test_typed_stream_counts_and_sets(spark, odd):
    visits = [v for v in brute.rows(odd, "visits") if brute.MIN_TS <= v["timestamp"] < brute.MAX_TS]
    w = max(v["timestamp"] for v in visits)
    ids = defaultdict(set)
    for v in visits:
        ids[(v["account_id"], v["store_id"], brute.window_start(v["timestamp"]))].add(v["id"])
    closed = {k: s for k, s in ids.items() if k[2] + 60 <= w - 10}
    assert _counts(streams.stream_window_counts(spark, odd).collect()) == {k: len(s) for k, s in closed.items()}
    sets = {(r.account_id, r.store_id, r.ts_from): (list(r.ids), r["count"])
            for r in streams.stream_window_id_sets(spark, odd).collect()}
    assert sets == {k: (sorted(s), len(s)) for k, s in closed.items()}


def test_approx_stream_counts(spark, sf001):
    acc = _accepted(sf001)
    w = max(v[3] for _, (r, v) in acc.items())
    exact = {k: c for k, c in _recount(acc).items() if k[2] + 60 <= w - 10}
    got = {(r.account_id, r.store_id, r.ts_from): r.approx_count
           for r in streams.approx_stream_window_counts(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - c) / c for k, c in exact.items()]
    assert all(got[k] >= 1 for k in got)
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_stream_quarantine_matches_batch(spark, odd):
    batch = {(r.topic_partition, r.msg_offset) for r in topic.visit_rejects(spark, odd).collect()}
    rows = streams.stream_visit_rejects(spark, odd).collect()
    keys = [(r.topic_partition, r.msg_offset) for r in rows]
    assert len(keys) == len(set(keys)) and set(keys) == batch


def _write_topic(folder, records):
    """A visit topic of made-up records: (hour of arrival, id, account, store, seconds after T)."""
    rows = []
    for offset, (hour, i, a, s, t) in enumerate(records):
        value = json.dumps({"id": i, "account_id": a, "store_id": s, "timestamp": T + t})
        rows.append({"topic_partition": 0, "msg_offset": offset,
                     "broker_time": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour, seconds=1),
                     "value": value})
    schema = pa.schema([("topic_partition", pa.int32()), ("msg_offset", pa.int64()),
                        ("broker_time", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/visit_messages.parquet")


def test_hourly_drains_drop_late_visits_batch_by_batch(spark, tmp_path):
    # Four arrival hours, one per step: repeats, both window edges, a null store
    # against the store named None, a visit behind the watermark whose window is
    # still open, one too late, and a far-future visit that closes the rest.
    _write_topic(tmp_path, [
        (0, "a", 1, "us", 0), (0, "a", 1, "us", 5), (0, "b", 1, "us", 59.95), (0, "a", 1, None, 10),
        (0, "a", 1, "None", 11), (0, "c", 2, "uk", 30), (0, "b", 1, "us", 60),
        (1, "d", 1, "us", 20), (1, "e", 2, "uk", 75),
        (2, "f", 1, "us", 30), (2, "g", 1, "us", 61), (2, "b", 1, "us", 80),
        (3, "z", 9, "flush", 600),
    ])
    run = session.run_folder(spark, "test_hourly")
    dropped = streams.arrival_drains(spark, str(tmp_path), run, 3600)
    assert [(r.id, r.msg_offset) for r in dropped.collect()] == [("f", 9)]
    per_step = spark.read.parquet(f"{run}/drops_per_batch").orderBy("step")
    assert [r.dropped for r in per_step.collect()] == [0, 0, 1, 0]
    got = _counts(streams._read_results_topic(spark, f"{run}/result_topic").collect())
    assert got == {(1, "us", T): 3, (1, None, T): 1, (1, "None", T): 1, (2, "uk", T): 1,
                   (1, "us", T + 60): 2, (2, "uk", T + 60): 1}


def test_tables_stored_as_folders_are_streamed(spark, odd, tmp_path):
    for name in ("visit_messages", "visits", "result_messages", "subscriber_commands"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.visit_count_worker, streams.stream_window_counts, streams.result_report_consumer, streams.dashboard_feed):
        one_file, parts = (sorted(map(str, job(spark, folder).collect())) for folder in (odd, str(tmp_path)))
        assert one_file == parts and one_file


def test_worker_takes_window_size_and_expiry(spark, tmp_path):
    _write_topic(tmp_path, [(0, "a", 1, "us", 0), (0, "b", 1, "us", 299), (0, "c", 1, "us", 300), (0, "z", 9, "flush", 400)])
    run = session.run_folder(spark, "test_window_size")
    report = streams.run_worker(spark, str(tmp_path), run, size=300, expiry=100)
    assert (report.input_rows, report.dropped_late) == (4, 0)
    rows = streams._read_results_topic(spark, f"{run}/result_topic").collect()
    assert [(r.account_id, r.ts_from, r.ts_to, r["count"]) for r in rows] == [(1, T, T + 300, 2)]


def test_approx_daily_counts(spark, sf001):
    from footfall.plans import counts
    ids = defaultdict(set)
    for v in brute.rows(sf001, "visits"):
        ids[(v["account_id"], v["store_id"], brute.window_start(v["timestamp"], 86400.0))].add(v["id"])
    got = {(r.account_id, r.store_id, r.ts_from): r.approx_count
           for r in counts.approx_window_counts_daily(spark, sf001).collect()}
    assert got.keys() == ids.keys()
    errors = [abs(got[k] - len(s)) / len(s) for k, s in ids.items()]
    assert max(errors) <= 0.25 and sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_dropped_visits_use_the_workers_watermark(spark, tmp_path):
    # Made-up topic: the lateness scenario above, a day between arrivals.
    _write_topic(tmp_path, [
        (0, "a", 1, "us", 0), (0, "b", 1, "us", 60),
        (24, "d", 1, "us", 20), (24, "e", 2, "uk", 75),
        (48, "f", 1, "us", 30), (48, "g", 1, "us", 61),
        (72, "z", 9, "flush", 600),
    ])
    rows = streams.stream_dropped_visits(spark, str(tmp_path)).collect()
    assert [(r.id, r.account_id, r.store_id, r.ts_from, r.watermark) for r in rows] == [("f", 1, "us", T, T + 65)]


def test_visits_minutes_late_are_dropped_within_their_hour(spark, tmp_path):
    # Made-up topic: "late" arrives in the hour of its window, after a visit five minutes newer.
    _write_topic(tmp_path, [(0, "a", 1, "us", 0), (0.1, "b", 1, "us", 300), (0.2, "late", 1, "us", 10), (0.2, "c", 1, "us", 900)])
    rows = streams.stream_dropped_visits(spark, str(tmp_path)).collect()
    assert [(r.id, r.ts_from, r.watermark) for r in rows] == [("late", T, T + 290)]


def test_quarantine_keeps_late_rejects_and_drops_later_copies(spark, tmp_path):
    # Made-up rejected messages: cut-off JSON, a string account, and a copy of the first one.
    schema = pa.schema([("topic_partition", pa.int32()), ("msg_offset", pa.int64()),
                        ("broker_time", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    day = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    first = [{"topic_partition": 0, "msg_offset": 1, "broker_time": day, "value": '{"id": "x", '}]
    second = first + [
        {"topic_partition": 1, "msg_offset": 7, "broker_time": day - dt.timedelta(days=2),
         "value": '{"id": "y", "account_id": "1", "timestamp": 1741000000}'},
    ]
    source = tmp_path / "source"
    source.mkdir()
    run = session.run_folder(spark, "test_quarantine")
    from footfall import schemas
    from footfall.sources.tables import stream_folder
    from footfall.streaming import runner
    for i, rows in enumerate((first, second)):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), source / f"part-{i}.parquet")
        stream = stream_folder(spark, str(source), schemas.VISIT_MESSAGES)
        runner.drain(*streams.worker_writers(stream, run))
    got = sorted((r.topic_partition, r.msg_offset) for r in streams._read_quarantine(spark, run).collect())
    assert got == [(0, 1), (1, 7)]
