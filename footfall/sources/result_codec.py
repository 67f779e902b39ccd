"""JSON result records of the published-results topic and the dashboard payload.

A result record is ``{"account_id", "store_id", "window": [start, end], "count"}``.
It is accepted when ``account_id`` is an integer literal within signed 64
bits, ``store_id`` is a string, null or absent, ``window`` is an array of
exactly two numbers and ``count`` is an integer literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import jsonvalues as J

RESULT_COLUMNS = ["account_id", "store_id", "ts_from", "ts_to", "count"]


def decode_with_reason(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every record with decoded fields and a rejection ``reason`` (null when accepted)."""
    parsed = messages.withColumn("_v", J.parse(value))
    members = parsed.select(
        "*",
        J.member(F.col("_v"), "$.account_id").alias("_acc"),
        J.member(F.col("_v"), "$.store_id").alias("_st"),
        J.member(F.col("_v"), "$.window[0]").alias("_w0"),
        J.member(F.col("_v"), "$.window[1]").alias("_w1"),
        J.member(F.col("_v"), "$.window[2]").alias("_w2"),
        J.member(F.col("_v"), "$.count").alias("_n"),
    )
    v, a, s, w0, w1, w2, n = (F.col(c) for c in ("_v", "_acc", "_st", "_w0", "_w1", "_w2", "_n"))
    reason: Column = (
        F.when(F.col(value).isNull(), F.lit("null value"))
        .when(v.isNull(), F.lit("not valid JSON"))
        .when(a.isNull() & ~J.is_object(v), F.lit("not a JSON object"))
        .when(~J.is_integer_literal(a), F.lit("account_id missing or not a 64-bit integer"))
        .when(~(J.is_null_or_missing(s) | J.is_string(s)), F.lit("store_id not a string"))
        .when(w1.isNull() | w2.isNotNull(), F.lit("window not an array of two"))
        .when(~(J.is_number(w0) & J.is_number(w1)), F.lit("window bounds not numbers"))
        .when(~J.is_integer_literal(n), F.lit("count missing or not an integer"))
    )
    return J.evaluate_once(
        members.select(
            *messages.columns,
            J.as_long(a).alias("account_id"),
            J.as_string(s).alias("store_id"),
            J.as_double(w0).alias("ts_from"),
            J.as_double(w1).alias("ts_to"),
            J.as_long(n).alias("count"),
            reason.alias("reason"),
        )
    )


def decode(messages: DataFrame, keep=("msg_offset", "broker_time"), value: str = "value") -> DataFrame:
    """Accepted result records: the ``keep`` columns and the decoded window count."""
    d = decode_with_reason(messages, value)
    return d.where(F.col("reason").isNull()).select(*keep, *RESULT_COLUMNS)


def rejects(messages: DataFrame, keep=("msg_offset", "broker_time"), value: str = "value") -> DataFrame:
    d = decode_with_reason(messages, value)
    return d.where(F.col("reason").isNotNull()).select(*keep, value, "reason")


def encode() -> Column:
    """The published JSON record of a window count; the window is ``[ts_from, ts_to]``."""
    return F.to_json(
        F.struct(
            F.col("account_id").cast("long").alias("account_id"),
            F.col("store_id").cast("string").alias("store_id"),
            F.array(F.col("ts_from").cast("double"), F.col("ts_to").cast("double")).alias("window"),
            F.col("count").cast("long").alias("count"),
        ),
        {"ignoreNullFields": "false"},
    )


def dashboard_payload() -> Column:
    """The flat JSON message a dashboard subscriber receives for one count."""
    return F.to_json(
        F.struct(
            F.col("account_id").cast("long").alias("account_id"),
            F.col("store_id").cast("string").alias("store_id"),
            F.col("ts_from").cast("double").alias("ts_from"),
            F.col("ts_to").cast("double").alias("ts_to"),
            F.col("count").cast("long").alias("count"),
        ),
        {"ignoreNullFields": "false"},
    )
