"""Repairing rejected visit messages. All messages are made up and broken on purpose."""

import json

import pytest

from footfall.plans import topic
from footfall.sources import visit_codec

GOOD = {"id": "a", "account_id": 1, "store_id": "us", "timestamp": 1741000000.5}
REPAIRED = ("a", 1, "us", 1741000000.5)


def repaired(spark, *values):
    found = visit_codec.repaired(spark.createDataFrame([(v, "x") for v in values], "value string, reason string"))
    assert found.columns == ["value", *visit_codec.VISIT_COLUMNS, "reason"]
    return [None if r["reason"] else tuple(r)[1:5] for r in found.collect()]


@pytest.mark.parametrize("twice", [False, True])
def test_each_fault_and_all_together(spark, twice):
    changes = [{"account_id": "1"}, {"timestamp": "1741000000.5"}, {"timestamp": 1741000000500}, {"timestamp": "1.7410000005e12"},
               {"account_id": "1", "timestamp": "1741000000500"}]
    values = [json.dumps(GOOD | change) for change in changes]
    assert repaired(spark, *(json.dumps(v) if twice else v for v in values)) == [REPAIRED] * len(values)


def test_what_is_ambiguous_stays_in_quarantine(spark):
    changes = [{"account_id": " 1"}, {"account_id": "1\n"}, {"account_id": "01"}, {"account_id": "1.0"}, {"account_id": "+1"}, {"account_id": str(2**63)},
               {"account_id": True}, {"timestamp": "now"}, {"timestamp": ""}, {"timestamp": 1741000000500000}, {"timestamp": 5}, {"id": None}, {"store_id": 3}]
    thrice = json.dumps(json.dumps(json.dumps(GOOD)))
    values = [*(json.dumps(GOOD | change) for change in changes), thrice, json.dumps("text"), json.dumps(json.dumps([GOOD])), "{", "", None]
    assert repaired(spark, *values) == [None] * len(values)


def test_a_numeric_id_keeps_its_text_inside_a_packed_message(spark):
    packed = json.dumps('{"parent": {"id": 1.5}, "id": 1.50, "account_id": 1, "timestamp": 1741000000}')
    assert repaired(spark, packed) == [("1.50", 1, None, 1741000000.0)]


def test_recovered_records_were_rejected_before(spark, odd):
    recovered = topic.rejected_visit_recovery(spark, odd)
    records = ["topic_partition", "msg_offset"]
    assert recovered.count() == recovered.select(*records).distinct().count() > 0
    assert recovered.join(topic.decoded_visits(spark, odd), records).isEmpty()
    assert recovered.join(topic.visit_rejects(spark, odd), records, "left_anti").isEmpty()
