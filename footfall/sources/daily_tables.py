"""Tables stored as one folder a day, of which a merge reads and rewrites only the days it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import sinks


def same_days(spark: SparkSession, table: str, schema: str, rows: DataFrame, day: str = "day") -> DataFrame:
    """The stored rows of the days that ``rows`` has; other days' folders are not opened."""
    days = [r[0] for r in rows.select(day).distinct().collect()]
    return sinks.read_parquet_or_empty(spark, table, schema).where(F.col(day).isin(days))


def merge(spark: SparkSession, table: str, schema: str, rows: DataFrame,
          merged: Callable[[DataFrame, DataFrame], DataFrame], step: str) -> None:
    """Put ``merged(stored, rows)`` in place of the stored rows of the days that ``rows`` has.

    ``schema`` lists the table's columns with ``day``, which is never null. The new
    rows are first written beside the table, in a folder named after ``step``. If the
    job stops while they are moved in, merging the same step again starts from that
    folder, so no stored row is lost.
    """
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    staged = files.Path(f"{table}_steps/{step}")
    done = files.Path(staged, "_SUCCESS")
    storage = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    left_over = storage.exists(done)
    if not left_over:
        stored = same_days(spark, table, schema, rows)
        merged(stored, rows).select(*stored.columns).write.mode("overwrite").parquet(staged.toString())
    # Rebalancing gives each day few files, and a day with most rows several tasks.
    days = spark.read.schema(schema).parquet(staged.toString()).hint("rebalance", F.col("day"))
    sinks.write_parquet(days, table, partition_by=["day"])
    if not left_over:
        # The mark goes first: without it a half-removed folder is never taken for a finished one.
        storage.delete(done, False)
        storage.delete(staged, True)
