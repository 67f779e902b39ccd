"""Writing tables and quarantines, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet.

    With ``partition_by`` and mode ``overwrite`` only the partitions present in
    ``df`` are replaced (dynamic partition overwrite), so rerunning a load for
    the same input replaces its rows instead of adding copies.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one string column as a text file, one line per row."""
    df.select(column).write.mode(mode).text(path)


def append_to_topic(messages: DataFrame, path: str) -> None:
    """Publish the ``value`` column to a topic kept as a folder, without a key.

    Like a broker, this gives every message a partition, an offset rising within it and an arrival time.
    """
    place = F.monotonically_increasing_id()
    messages.select(
        F.shiftright(place, 33).cast("int").alias("topic_partition"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("msg_offset"),
        F.current_timestamp().alias("broker_time"), "value",
    ).write.mode("append").parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet at ``path`` read with ``schema``, or an empty DataFrame when nothing was written there."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
