"""Exact duplicates: documents whose whole texts are equal, combined in three steps so that no group meets in one task.

Each task first merges its own copies, then salted groups of a text merge, and
last the few winners of the salts. Each of these steps groups by the text itself
beside its digest. Only ``groups``, which then tells each document its group, finds
it by digests: SHA-256 and a 64-bit hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

SALTS = 16


def _merged(docs: DataFrame, text_col: str, row: Column, salts: int) -> DataFrame:
    """One row per distinct text: its ``content``, ``digest``, the greatest ``row`` and the number of rows ``n``."""
    rows = docs.select(row.alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("content"))
    rows = rows.select("row", "content", F.sha2("content", 256).alias("digest"),
                       F.pmod(F.xxhash64("row"), F.lit(salts)).alias("salt"))
    # Spark aggregates within each task before it shuffles: that is the local step.
    salted = rows.groupBy("digest", "content", "salt").agg(F.max("row").alias("row"), F.count(F.lit(1)).alias("n"))
    return salted.groupBy("digest", "content").agg(F.max("row").alias("row"), F.sum("n").alias("n"))


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Each document with the group of equal texts it belongs to.

    Returns ``id, keep_id, group_size, kept, text_sha256``, one row for each row of
    ``docs``. The greatest id of a group stays. Null texts equal the empty text; a
    null id is the smallest id; rows repeated with one id and text are marked
    alike. No documents give no rows. Other columns of ``docs`` are not looked at.
    """
    winners = _merged(docs, text_col, F.struct(F.col(id_col).alias("id")), salts).select(
        "digest", F.xxhash64("content").alias("second_digest"), F.col("row.id").alias("keep_id"), F.col("n").alias("group_size"))
    content = F.coalesce(F.col(text_col), F.lit(""))
    members = docs.select(F.col(id_col).alias("id"), F.sha2(content, 256).alias("text_sha256"), F.xxhash64(content).alias("own_digest"))
    same = (F.col("text_sha256") == F.col("digest")) & (F.col("own_digest") == F.col("second_digest"))
    return members.join(winners, same).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """``docs`` with one row left of every group of equal texts, the one with the greatest id; columns stay as they are.

    Null texts equal the empty text. Of rows repeated with one id and text the one
    with the greatest other values stays. Map columns are ordered by their sorted
    entries; maps inside other columns are not supported.
    """
    others = [c for c in docs.columns if c != text_col]
    maps = {f.name for f in docs.schema if isinstance(f.dataType, MapType)}
    row = F.struct(F.col(id_col).alias("id"), F.col(text_col).isNotNull().alias("has_text"),
                   *[(F.array_sort(F.map_entries(f"`{c}`")) if c in maps else F.col(f"`{c}`")).alias(f"value{i}") for i, c in enumerate(others)])
    kept = _merged(docs, text_col, row, salts)
    text = F.when(F.col("row.has_text"), F.col("content")).alias(text_col)
    values = {c: (F.map_from_entries(f"row.value{i}") if c in maps else F.col(f"row.value{i}")).alias(c) for i, c in enumerate(others)}
    return kept.select(*[values.get(c, text) for c in docs.columns])
