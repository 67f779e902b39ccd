"""What counts as one JSON message, and how numeric ids are kept. All messages here are made up."""

import pytest

from footfall import session
from footfall.sources import result_codec, visit_codec

VISIT = '{"id": "a", "account_id": 1, "store_id": null, "timestamp": 1741000000.5}'
RESULT = '{"account_id": 1, "store_id": null, "window": [1741000020, 1741000080], "count": 3}'
COMMAND = '{"type": "setFilter", "filter": {"account": 1}}'
AFTER = ["{0} x", "{0}{0}", "{0}] x", "{0}, {0}", "{0}, 1", "{0}]", "[{0}", "{0}, 1] x", "x {0}", ","]


@pytest.mark.parametrize("codec, value", [(visit_codec, VISIT), (result_codec, RESULT)])
def test_text_after_the_object_is_rejected(spark, codec, value):
    values = [value, f" {value}\n", *(x.replace("{0}", value) for x in AFTER)]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    reasons = {r["value"]: r["reason"] for r in codec.decode_with_reason(rows).collect()}
    assert [v for v in values if reasons[v] is None] == values[:2]


def test_numeric_ids_keep_their_text(spark):
    ids = ["7", "1.0", "1.50", "1e3", "-0", "123456789012345678901234567890123456789012345"]
    rows = [('{"metadata": {"id": 5}, "id": 8, "account_id": 1, "timestamp": 1741000000}',)]
    rows += [(VISIT.replace('"a"', i),) for i in ids]
    found = visit_codec.decode(spark.createDataFrame(rows, "value string"), keep=())
    assert [r["id"] for r in found.collect()] == ["8", *ids]


@pytest.mark.parametrize("own, nested", [("1111111111111111111", "1111111111111111112"), ("1.50", "1.5"), ("2e1", "20")])
def test_nested_ids_are_not_the_visits(spark, own, nested):
    """The last row hides numbers and an id inside a text."""
    inside = f'"parent": {{"id": {nested}}}, "others": [{{"id": {nested}}}]'
    rows = [(f'{{"id": {own}, {inside}, {VISIT[12:]}',), (f'{{{inside}, "id": {own}, {VISIT[12:]}',),
            (f'{{"debug": "\\"id\\": 3, {"9 " * 5000}", "id": {own}, {VISIT[12:]}',)]
    found = visit_codec.decode(spark.createDataFrame(rows, "value string"), keep=())
    assert [r["id"] for r in found.collect()] == [own] * 3


def test_the_last_of_repeated_members_counts(spark):
    session.prepare(spark)
    rows = [(VISIT.replace('"a"', f'{first}, "id": {last}'),) for first, last in [('"b"', '"a"'), ("1.0", "2.50"), ("true", "3"), ('"b"', "2.0")]]
    rows.append((VISIT.replace('"a"', '"a", "id": null'),))
    found = visit_codec.decode(spark.createDataFrame(rows, "value string"), keep=())
    assert [r["id"] for r in found.collect()] == ["a", "2.50", "3", "2.0"]


def test_decoding_is_compiled(spark):
    """Spark marks compiled steps with a star; one expression it cannot compile leaves a whole step interpreted."""
    decoded = visit_codec.decode(spark.createDataFrame([("{}",)], "value string"), keep=())
    steps = decoded._jdf.queryExecution().executedPlan().toString().splitlines()
    projections = [step for step in steps if "Project [" in step]
    assert projections and all("*(" in step.split("Project [")[0] for step in projections)


@pytest.mark.parametrize("window, accepted", [("[0, 60]", True), ("[0]", False), ("[0, 60, 120]", False), ("[0, 60, null]", False), ("[]", False),
                                              ("60", False), ('{"0": 0, "1": 60}', False), ("null", False), ("[0, null]", False)])
def test_a_window_is_an_array_of_two_numbers(spark, window, accepted):
    session.prepare(spark)
    record = f'{{"account_id": 1, "store_id": null, "window": {window}, "count": 1}}'
    found = result_codec.decode_with_reason(spark.createDataFrame([(record,)], "value string")).first()
    assert (found.reason is None) == accepted
