"""Published window counts: latest per window, merges and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.counting import WINDOW_KEY


def _key_match(left: DataFrame, right: DataFrame):
    """Equal accounts and window starts; a null store matches only a null store."""
    return [left[k].eqNullSafe(right[k]) for k in WINDOW_KEY]


def latest(results: DataFrame) -> DataFrame:
    """One row per window from the record with the largest offset, and how many records it had."""
    return (
        results.groupBy(*WINDOW_KEY)
        .agg(
            F.max_by(F.struct("ts_to", "count", "msg_offset"), "msg_offset").alias("r"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(*WINDOW_KEY, "r.ts_to", "r.count", "r.msg_offset", "copies")
    )


def keep_newest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per window, the row with the larger offset; new windows are added."""
    cols = [*WINDOW_KEY, "ts_to", "count", "msg_offset"]
    return latest(stored.select(*cols).unionByName(incoming.select(*cols))).drop("copies")


def merge(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Recounted windows replace stored ones; windows only stored stay, with the ``source`` they have.

    A full outer join on the window key with null-safe store equality; Spark
    turns ``<=>`` into ordinary hash-partitioned join keys.
    """
    p = stored.select(*WINDOW_KEY, "ts_to", "count", "source").alias("p")
    r = recount.select(*WINDOW_KEY, "ts_to", "count").alias("r")
    joined = p.join(r, _key_match(p, r), "full_outer")
    in_recount = F.col("r.ts_from").isNotNull()
    return joined.select(
        *[F.when(in_recount, F.col(f"r.{k}")).otherwise(F.col(f"p.{k}")).alias(k) for k in WINDOW_KEY],
        F.when(in_recount, F.col("r.ts_to")).otherwise(F.col("p.ts_to")).alias("ts_to"),
        F.when(in_recount, F.col("r.count")).otherwise(F.col("p.count")).alias("count"),
        F.when(in_recount, F.lit("recomputed")).otherwise(F.col("p.source")).alias("source"),
    )


def reconcile(published: DataFrame, recount: DataFrame) -> DataFrame:
    """Window-by-window audit of published counts against a recount."""
    p = published.select(*WINDOW_KEY, F.col("count").alias("published_count")).alias("p")
    r = recount.select(*WINDOW_KEY, F.col("count").alias("recomputed_count")).alias("r")
    joined = p.join(r, _key_match(p, r), "full_outer")
    in_p = F.col("p.ts_from").isNotNull()
    in_r = F.col("r.ts_from").isNotNull()
    status = (
        F.when(in_p & in_r & (F.col("published_count") == F.col("recomputed_count")), F.lit("match"))
        .when(in_p & in_r, F.lit("differ"))
        .when(in_r, F.lit("unpublished"))
        .otherwise(F.lit("unbacked"))
    )
    return joined.select(
        *[F.when(in_p, F.col(f"p.{k}")).otherwise(F.col(f"r.{k}")).alias(k) for k in WINDOW_KEY],
        "published_count",
        "recomputed_count",
        status.alias("status"),
    )


def corrections(published: DataFrame, recount: DataFrame, closed_at: float) -> DataFrame:
    """Recounted windows that ended by ``closed_at`` and were published with another count or not at all."""
    p = published.select(*WINDOW_KEY, "count")
    r = recount.where(F.col("ts_to") <= F.lit(closed_at))
    return r.join(p, [*_key_match(r, p), r["count"] == p["count"]], "left_anti").select(*WINDOW_KEY, "ts_to", "count")


__all__ = ["WINDOW_KEY", "corrections", "keep_newest", "latest", "merge", "reconcile"]
