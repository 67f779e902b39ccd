"""Helpers used by several corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import run_folder

FOLDS = 5


BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def written(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage so that a lost executor does not repeat the work, and
    tells Spark the table's true size, by which it picks broadcast or shuffle joins.
    Where single rows are large, ``batch_rows`` bounds how many reach a Python process at once.
    """
    path, conf = run_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(BATCH_ROWS_CONF)
    conf.set(BATCH_ROWS_CONF, str(batch_rows or before))
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS_CONF, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str) -> Column:
    """The cross-validation fold of a row, 0 to 4, from the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS


def held_out(id_col: str) -> Column:
    """True for rows in fold 0, whose labels no model may learn from."""
    return fold(id_col) == 0


def labelled_sample(labels: DataFrame, label_col: str, id_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids outside the held-out fold, picked by a hash of the id.

    Null ids and null labels are left out, and of repeated ids the largest label counts.
    """
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~held_out(id_col))
    return (
        usable.groupBy(F.col(id_col).alias("sample_id")).agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("sample_id"), "sample_id").limit(max_rows)
    )


def without(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped``; columns stay as they are, whatever their names."""
    rows = docs.select(F.struct("*").alias("row"))
    ids = dropped.select(F.col(id_col).alias("dropped_id")).distinct()
    return rows.join(ids, F.col(f"row.{id_col}").eqNullSafe(F.col("dropped_id")), "left_anti").select("row.*")
