"""Reading the service's tables as batch DataFrames or as file streams.

Each table is a Parquet dataset ``<folder>/<name>.parquet`` read with its
declared schema. A table may be one file or a growing folder of part files, and
either feeds a Structured Streaming query; a Kafka topic plugs in through ``footfall.sources.kafka``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A service table as a batch DataFrame, read with its declared schema."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> set[tuple[str, int]]:
    """The files of a table with the times of their last change; differs once the table has changed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = set()
    while files.hasNext():
        status = files.next()
        found.add((status.getPath().toString(), status.getModificationTime()))
    return found


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A service table as a streaming DataFrame, whether it is one file or a folder of part files.

    Spark streams folders only, but takes whatever a pattern matches; the
    bracket makes the table's own path such a pattern.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")


def stream_folder(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A folder of Parquet files, new files forming new micro-batches."""
    return spark.readStream.schema(schema).parquet(folder)

