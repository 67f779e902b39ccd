"""Jobs over the visit topic, checked against record-by-record statements of the rules."""

import re
from collections import defaultdict

import pytest

from footfall.operators import lateness
from footfall.plans import topic
from tests import brute


def _records(folder):
    """Distinct (partition, offset) records with their decoded visit or None."""
    out = {}
    for r in brute.rows(folder, "visit_messages"):
        out[(r["topic_partition"], r["msg_offset"])] = r
    return out


def _accepted(folder):
    acc = {}
    for k, r in _records(folder).items():
        v = brute.decode_visit(r["value"])
        if v is not None:
            acc[k] = (r, v)
    return acc


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_and_rejects_partition_the_records(spark, which, request):
    folder = request.getfixturevalue(which)
    accepted = _accepted(folder)
    got = {
        (r.topic_partition, r.msg_offset): (r.id, r.account_id, r.store_id, r.timestamp)
        for r in topic.decoded_visits(spark, folder).collect()
    }
    assert got == {k: v for k, (_, v) in accepted.items()}
    rejected = topic.visit_rejects(spark, folder).collect()
    keys = [(r.topic_partition, r.msg_offset) for r in rejected]
    assert len(keys) == len(set(keys))
    assert set(keys) | set(got) == set(_records(folder))
    assert not set(keys) & set(got)
    assert all(r.reason for r in rejected)


def test_partition_offsets(spark, odd):
    recs = _records(odd)
    per = defaultdict(list)
    for (p, o), r in recs.items():
        per[p].append((o, r["broker_time"]))
    got = {r.topic_partition: r for r in topic.topic_partition_offsets(spark, odd).collect()}
    assert set(got) == set(per)
    for p, items in per.items():
        offs = [o for o, _ in items]
        g = got[p]
        assert g.records == len(offs)
        assert (g.first_offset, g.last_offset, g.next_offset) == (min(offs), max(offs), max(offs) + 1)
        assert g.missing == max(offs) - min(offs) + 1 - len(offs)


def _arrival_sorted(folder):
    acc = _accepted(folder)
    return sorted(acc.items(), key=lambda kv: (kv[1][0]["broker_time"], kv[0][0], kv[0][1]))


def _brute_late(folder, expiry=10.0):
    late = {}
    prior = None
    for key, (r, v) in _arrival_sorted(folder):
        if prior is not None:
            wm = prior - expiry
            if brute.window_start(v[3]) + 60 <= wm:
                late[key] = wm
        prior = v[3] if prior is None else max(prior, v[3])
    return late


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_visits_follow_arrival_order(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = _brute_late(folder)
    got = {(r.topic_partition, r.msg_offset): r.watermark for r in topic.late_visits(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, wm in expected.items():
        assert got[k] == pytest.approx(wm, abs=1e-6)


def test_expiry_sensitivity_matches_replay(spark, sf001):
    acc = _arrival_sorted(sf001)
    got = {r.expiry_seconds: (r.late_records, r.windows_changed) for r in topic.expiry_sensitivity(spark, sf001).collect()}
    assert sorted(got) == [0.0, 10.0, 30.0, 60.0, 300.0]
    for e in got:
        late = set(_brute_late(sf001, e))
        all_ids, kept = defaultdict(set), defaultdict(set)
        for key, (r, v) in acc:
            w = (v[1], v[2], brute.window_start(v[3]))
            all_ids[w].add(v[0])
            if key not in late:
                kept[w].add(v[0])
        changed = sum(1 for w in all_ids if len(kept[w]) < len(all_ids[w]))
        assert got[e] == (len(late), changed)
    ordered = [got[e] for e in sorted(got)]
    assert all(a[0] >= b[0] and a[1] >= b[1] for a, b in zip(ordered, ordered[1:]))


def test_late_visit_impact(spark, sf001):
    late = set(_brute_late(sf001))
    all_ids, kept = defaultdict(set), defaultdict(set)
    for key, (r, v) in _accepted(sf001).items():
        w = (v[1], v[2], brute.window_start(v[3]))
        all_ids[w].add(v[0])
        if key not in late:
            kept[w].add(v[0])
    expected = {w: (len(all_ids[w]), len(kept[w])) for w in all_ids if len(kept[w]) != len(all_ids[w])}
    got = {(r.account_id, r.store_id, r.ts_from): (r.batch_count, r.on_time_count, r.lost)
           for r in topic.late_visit_impact(spark, sf001).collect()}
    assert got == {w: (b, o, b - o) for w, (b, o) in expected.items()}


def test_ingestion_quality_daily(spark, odd):
    raw = brute.rows(odd, "visit_messages")
    day = lambda r: r["broker_time"].date()
    exp = defaultdict(lambda: defaultdict(int))
    for r in raw:
        exp[day(r)]["rows"] += 1
    for key, r in _records(odd).items():
        exp[day(r)]["records"] += 1
        exp[day(r)]["accepted" if brute.decode_visit(r["value"]) else "rejected"] += 1
    seen = set()
    late = _brute_late(odd)
    for key, (r, v) in _arrival_sorted(odd):
        ident = (v[1], v[2], brute.window_start(v[3]), v[0])
        if ident in seen:
            exp[day(r)]["repeats"] += 1
        seen.add(ident)
        if key in late:
            exp[day(r)]["late"] += 1
    got = {r.day: r for r in topic.ingestion_quality_daily(spark, odd).collect()}
    assert set(got) == set(exp)
    for d, e in exp.items():
        g = got[d]
        assert (g.rows, g.records, g.accepted, g.rejected, g.repeats, g.late) == tuple(
            e[c] for c in ("rows", "records", "accepted", "rejected", "repeats", "late"))
        assert g.accepted + g.rejected == g.records <= g.rows


def test_repeats_are_counted_with_one_shuffle_of_the_ids(spark, capsys):
    """An id re-sent on the next day, null ids and stores, and a group with a record that has no arrival time."""
    records = spark.sql("""
        SELECT 0 AS topic_partition, o AS msg_offset, timestamp_seconds(d * 86400) AS broker_time, i AS id, 1L AS account_id, s AS store_id, 5D AS timestamp
        FROM VALUES (1, 1, 'a', NULL), (2, 2, 'a', NULL), (3, 2, 'a', NULL), (4, 2, 'a', ''), (5, 2, NULL, 'x'), (6, 3, NULL, 'x'),
                    (7, NULL, 'b', 'x'), (8, NULL, 'b', 'x'), (9, 3, 'b', 'x') AS t (o, d, i, s)""")
    found = lateness.repeats_per_day(records)
    found.explain()
    assert len(re.findall(r"Exchange hashpartitioning\(.*\bid#", capsys.readouterr().out)) == 1
    assert {(r.day and r.day.day, r.records, r.repeats) for r in found.collect()} == {(2, 1, 0), (3, 4, 2), (4, 2, 2), (None, 2, 2)}


def test_visit_duplicates_and_keys(spark, odd):
    copies = defaultdict(list)
    for key, (r, v) in _accepted(odd).items():
        copies[(v[1], v[2], brute.window_start(v[3]), v[0])].append(r["broker_time"])
    exp = {k: len(t) for k, t in copies.items() if len(t) >= 2}
    got = {(r.account_id, r.store_id, r.ts_from, r.id): r.copies for r in topic.visit_duplicates(spark, odd).collect()}
    assert got == exp
    keys = defaultdict(lambda: (set(), set()))
    for key, (r, v) in _accepted(odd).items():
        ws, ids = keys[(v[1], v[2])]
        ws.add(brute.window_start(v[3]))
        ids.add(v[0])
    got = {(r.account_id, r.store_id): (r.windows, r.first_ts_from, r.last_ts_from, r.ids)
           for r in topic.account_store_keys(spark, odd).collect()}
    assert got == {k: (len(w), min(w), max(w), len(i)) for k, (w, i) in keys.items()}


def test_arrival_delay_quantiles_rank(spark, sf001):
    per_day = defaultdict(list)
    for key, (r, v) in _accepted(sf001).items():
        per_day[r["broker_time"].date()].append(brute.epoch(r["broker_time"]) - v[3])
    got = {r.day: r for r in topic.arrival_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for d, delays in per_day.items():
        delays.sort()
        n = len(delays)
        g = got[d]
        assert g.records == n and g.max_delay == pytest.approx(delays[-1])
        for q, val in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i for i, x in enumerate(delays) if abs(x - val) < 1e-6]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1


def test_backfill_and_pending_laws(spark, odd):
    acc = _accepted(odd)
    ids = defaultdict(set)
    for key, (r, v) in acc.items():
        ids[(v[1], v[2], brute.window_start(v[3]))].add(v[0])
    got = {(r.account_id, r.store_id, r.ts_from): r["count"] for r in topic.backfill_window_counts(spark, odd).collect()}
    assert got == {k: len(s) for k, s in ids.items()}
    archive = topic.visit_archive_load(spark, odd).collect()
    assert len(archive) == len(acc)


def test_backfill_on_a_topic_without_rejects(spark, tmp_path):
    # Made-up topic of two valid visits of one id in one window: nothing to quarantine.
    import datetime as dt
    import json as js

    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("topic_partition", pa.int32()), ("msg_offset", pa.int64()),
                        ("broker_time", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
    at = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    rows = [{"topic_partition": 0, "msg_offset": i, "broker_time": at,
             "value": js.dumps({"id": "v", "account_id": 1, "store_id": None, "timestamp": 1741132800.5 + i})}
            for i in range(2)]
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), tmp_path / "visit_messages.parquet")
    got = [(r.account_id, r.store_id, r.ts_from, r["count"]) for r in topic.backfill_window_counts(spark, str(tmp_path)).collect()]
    assert got == [(1, None, 1741132800.0, 1)]
    assert topic.visit_archive_load(spark, str(tmp_path)).count() == 2
