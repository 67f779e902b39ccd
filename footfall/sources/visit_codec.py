"""JSON visit messages: decode into typed visits (with a quarantine) and encode.

A message is a valid visit when it parses as one JSON object whose ``id`` is a
string or a number (a number keeps its JSON text), ``account_id`` is an
integer literal within signed 64 bits, ``store_id`` is a string, null or
absent, and ``timestamp`` is a JSON number within the accepted event range.
Other members are ignored. Strings are kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import jsonvalues as J
from footfall.functions.windows import in_event_range

VISIT_COLUMNS = ["id", "account_id", "store_id", "timestamp"]

JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _members(df: DataFrame, value: str) -> DataFrame:
    """Adds the parsed message ``_v``, its text ``_text`` and the members a visit has."""
    return _with_members(df.withColumn("_text", F.col(value)).withColumn("_v", J.parse(value)))


def _with_members(parsed: DataFrame) -> DataFrame:
    members = {"_id": "$.id", "_acc": "$.account_id", "_st": "$.store_id", "_ts": "$.timestamp"}
    return parsed.select("*", *[J.member(F.col("_v"), path).alias(name) for name, path in members.items()])


def _typed(members: DataFrame, columns: list[str], timestamp: Column) -> DataFrame:
    """``columns`` with ``id, account_id, store_id, timestamp`` and ``reason`` (null when valid)."""
    text, v, i, a, s, t = (F.col(c) for c in ("_text", "_v", "_id", "_acc", "_st", "_ts"))
    reason: Column = (
        F.when(text.isNull(), F.lit("null value"))
        .when(v.isNull(), F.lit("not valid JSON"))
        .when(i.isNull() & ~J.is_object(v), F.lit("not a JSON object"))
        .when(J.is_null_or_missing(i), F.lit("id missing"))
        .when(~(J.is_string(i) | J.is_number(i)), F.lit("id not a string or number"))
        .when(J.is_null_or_missing(a), F.lit("account_id missing"))
        .when(~J.is_integer_literal(a), F.lit("account_id not a 64-bit integer"))
        .when(~(J.is_null_or_missing(s) | J.is_string(s)), F.lit("store_id not a string"))
        .when(J.is_null_or_missing(t), F.lit("timestamp missing"))
        .when(~J.is_number(t), F.lit("timestamp not a number"))
        .when(~in_event_range(timestamp), F.lit("timestamp out of range"))
    )
    return J.evaluate_once(
        members.select(
            *columns,
            F.when(J.is_number(i), J.number_text(i, text, "id")).otherwise(J.as_string(i)).alias("id"),
            J.as_long(a).alias("account_id"),
            J.as_string(s).alias("store_id"),
            timestamp.alias("timestamp"),
            reason.alias("reason"),
        )
    )


def _decode(df: DataFrame, value: str) -> DataFrame:
    """Adds ``id, account_id, store_id, timestamp`` and ``reason`` (null when valid)."""
    return _typed(_members(df, value), df.columns, J.as_double(F.col("_ts")))


def repaired(rejected: DataFrame, value: str = "value") -> DataFrame:
    """Decodes rejected messages once more with three unambiguous faults repaired.

    A message encoded as JSON twice is unpacked; an account or timestamp sent as text
    that is exactly one JSON number is taken as that number; and a timestamp in
    milliseconds is divided by 1000. Faults may be combined. Adds the visit fields and,
    for messages that still hold no valid visit, a ``reason``, as ``decode_with_reason`` does.
    """
    columns = [c for c in rejected.columns if c != "reason"]
    parsed = rejected.select(*columns, F.col(value).alias("_text"), J.parse(value).alias("_v"))
    inner = F.when(J.is_string(F.col("_v")), J.as_string(F.col("_v")))
    unpacked = J.evaluate_once(parsed.withColumn("_inner", inner)).withColumn("_inner_v", J.parse("_inner"))
    twice = J.is_object(F.col("_inner_v"))
    members = _with_members(unpacked.select(
        *columns, F.when(twice, F.col("_inner")).otherwise(F.col("_text")).alias("_text"),
        F.when(twice, F.col("_inner_v")).otherwise(F.col("_v")).alias("_v")))
    for name in ("_acc", "_ts"):
        text = J.as_string(F.col(name))
        members = members.withColumn(name, F.when(J.is_string(F.col(name)) & text.rlike(JSON_NUMBER), J.parse(text)).otherwise(F.col(name)))
    seconds = J.as_double(F.col("_ts"))
    return _typed(members, columns, F.when(in_event_range(seconds / 1000), seconds / 1000).otherwise(seconds))


def decode_with_reason(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every message with its decoded fields and a rejection ``reason`` (null when accepted)."""
    return _decode(messages, value)


def decode(messages: DataFrame, keep=("topic_partition", "msg_offset", "broker_time"), value: str = "value") -> DataFrame:
    """Accepted visits: the ``keep`` columns followed by the four visit fields."""
    d = _decode(messages, value)
    return d.where(F.col("reason").isNull()).select(*keep, *VISIT_COLUMNS)


def rejects(messages: DataFrame, keep=("topic_partition", "msg_offset", "broker_time"), value: str = "value") -> DataFrame:
    """Rejected messages with the raw ``value`` exactly as stored and a ``reason``."""
    d = _decode(messages, value)
    return d.where(F.col("reason").isNotNull()).select(*keep, value, "reason")


def encode() -> Column:
    """The JSON message of a visit; a null store is written as an explicit null."""
    return F.to_json(
        F.struct(
            F.col("id").cast("string").alias("id"),
            F.col("account_id").cast("long").alias("account_id"),
            F.col("store_id").cast("string").alias("store_id"),
            F.col("timestamp").cast("double").alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )


def unique_records(messages: DataFrame) -> DataFrame:
    """One row per ``(topic_partition, msg_offset)``: a record exported twice is one record.

    Copies are identical rows, so this can run after decoding, where rows are
    narrow typed columns instead of the raw message text, and a plain
    ``distinct`` (a hash aggregate without buffers) removes them.
    """
    return messages.distinct()
