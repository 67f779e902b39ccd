"""A results table kept current in increments, each of which counts newly arrived messages only.

Beside the results lies a table of the distinct ids of every window, in folders by
event day and by the increment that brought them. An increment adds the ids that its
windows did not hold yet, and counts anew just the windows that got some.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.windows import day_number
from footfall.operators.counting import KEY, WINDOW_KEY, with_window
from footfall.sources import daily_tables, sinks

IDS_DDL = "account_id bigint, store_id string, ts_from double, id string, day bigint, increment bigint"
RESULTS_DDL = schemas.COUNTS_DDL + ", first_increment bigint, last_increment bigint, day bigint"
OFFSETS_DDL = "topic_partition int, next_offset bigint, increment bigint"


def unread(messages: DataFrame, table: str, increment: int) -> DataFrame:
    """The messages past the offsets that increments before this one have read, of each topic partition.

    New messages lie together in few files. They are spread over all tasks, so that more than those files' tasks decode them.
    """
    offsets = sinks.read_parquet_or_empty(messages.sparkSession, f"{table}/offsets", OFFSETS_DDL).where(F.col("increment") < increment)
    read = offsets.groupBy("topic_partition").agg(F.max("next_offset").alias("next_offset"))
    new = messages.join(read, "topic_partition", "left").where("next_offset IS NULL OR msg_offset >= next_offset").drop("next_offset")
    return new.repartition("topic_partition", "msg_offset")


def remember(messages: DataFrame, table: str, increment: int) -> None:
    """Store how far this increment has read each topic partition."""
    ends = messages.groupBy("topic_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))
    sinks.write_parquet(ends.withColumn("increment", F.lit(increment).cast("long")), f"{table}/offsets", partition_by=["increment"])


def add(spark: SparkSession, visits: DataFrame, table: str, increment: int) -> None:
    """Bring the results under ``table`` up to date with newly arrived ``visits``.

    Increments come in rising order. Only days that get a new id are written. Running
    the last increment again replaces what it wrote with the same rows.
    """
    rows = with_window(visits).select(*WINDOW_KEY, "id", day_number("ts_from").alias("day"), F.lit(increment).cast("long").alias("increment"))
    touched = rows.select(*WINDOW_KEY, "day").distinct().persist()
    held = daily_tables.same_days(spark, f"{table}/ids", IDS_DDL, touched).where(F.col("increment") < increment)
    same_window = [F.col(f"h.{c}").eqNullSafe(F.col(f"t.{c}")) for c in WINDOW_KEY]
    held = held.alias("h").join(touched.alias("t"), same_window, "left_semi").select(*[f"h.{c}" for c in rows.columns])
    first = held.unionByName(rows).groupBy(*WINDOW_KEY, "id", "day").agg(F.min("increment").alias("increment")).persist()
    try:
        windows = first.groupBy(*WINDOW_KEY, "day").agg(
            F.count("*").alias("count"), F.min("increment").alias("first_increment"), F.max("increment").alias("last_increment"))
        changed = windows.where(F.col("last_increment") == increment).withColumn("ts_to", F.col("ts_from") + 60).persist()
        daily_tables.merge(spark, f"{table}/results", RESULTS_DDL, changed, replaced, f"increment={increment}")
        changed.unpersist()
        # The ids come last: writing a table makes Spark drop what it has kept of queries that read it, such as ``first``.
        sinks.write_parquet(first.where(F.col("increment") == increment), f"{table}/ids", partition_by=["day", "increment"])
    finally:
        first.unpersist()
        touched.unpersist()


def replaced(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored windows with those of ``new`` in place of their older counts."""
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}")) for c in WINDOW_KEY]
    kept = stored.alias("s").join(new.alias("n"), same, "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def results(spark: SparkSession, table: str) -> DataFrame:
    """The results table as it is now."""
    return sinks.read_parquet_or_empty(spark, f"{table}/results", RESULTS_DDL).select(
        *KEY, "ts_from", "ts_to", "count", "first_increment", "last_increment")
