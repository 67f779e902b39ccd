"""Declared schemas. Nothing is inferred at run time."""

from pyspark.sql import types as T

VISIT_MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

VISITS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

RESULT_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SUBSCRIBER_COMMANDS = T.StructType(
    [
        T.StructField("subscriber_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("sent_at", T.DoubleType()),
        T.StructField("kind", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PRODUCER_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("max_messages", T.LongType()),
        T.StructField("account_ids", T.ArrayType(T.LongType())),
        T.StructField("store_ids", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS = {
    "visit_messages": VISIT_MESSAGES,
    "visits": VISITS,
    "result_messages": RESULT_MESSAGES,
    "subscriber_commands": SUBSCRIBER_COMMANDS,
    "producer_runs": PRODUCER_RUNS,
}


# Column lists (DDL) of the tables the jobs write and read back. Reading with a
# declared schema also reads an output that is legitimately empty.
VISIT_QUARANTINE_DDL = "topic_partition int, msg_offset bigint, broker_time timestamp, value string, reason string"
RESULT_QUARANTINE_DDL = "msg_offset bigint, broker_time timestamp, value string, reason string"
COUNTS_DDL = "account_id bigint, store_id string, ts_from double, ts_to double, count bigint"
ARCHIVE_DDL = ("topic_partition int, msg_offset bigint, id string, account_id bigint, store_id string, "
               "timestamp double, event_date date")
