"""Kafka transport for the two topics.

The Kafka source yields ``topic, partition, offset, timestamp, key, value``.
:func:`read_visit_topic` maps it onto the columns of the captured topic tables
(``topic_partition, msg_offset, broker_time, value``), so every job that
decodes ``visit_messages`` or ``result_messages`` runs unchanged on a live
broker. Publishing writes the ``value`` column only: visits and results are
sent without a key, and the single-partition result topic keeps one order.

These need the ``spark-sql-kafka`` connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _servers(broker_url: str) -> str:
    """``kafka://host:9092`` or ``host:9092`` as Kafka's bootstrap server list."""
    return ",".join(part.split("://", 1)[-1] for part in broker_url.split(","))


def read_visit_topic(spark: SparkSession, broker_url: str, topic: str = "visits",
                     starting_offsets: str = "earliest") -> DataFrame:
    """The visit topic as a stream with the columns of ``visit_messages``."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", _servers(broker_url))
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_result_topic(spark: SparkSession, broker_url: str, topic: str = "active-visitors",
                      starting_offsets: str = "earliest") -> DataFrame:
    """The published-results topic as a stream with the columns of ``result_messages``."""
    return read_visit_topic(spark, broker_url, topic, starting_offsets).drop("topic_partition")


def publish(messages: DataFrame, broker_url: str, topic: str, checkpoint: str):
    """A ``DataStreamWriter`` sending the ``value`` column to ``topic`` without a key.

    Kafka delivery from Spark is at-least-once; consumers keep the latest
    record per window (see ``footfall.operators.results.latest``).
    """
    return (
        messages.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", _servers(broker_url))
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
