"""Fixity of web archives: find damaged records by comparing hash trees of two copies.

Records are hashed whole. Their hashes are joined over ranges of offsets, ranges
over ranges, up to one root for each archive file. Two copies are compared from
the roots down, following only the branches that differ.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.shared import written

RANGE_BYTES = 1 << 16
FANOUT = 16
FILE_RECORDS = 500


def response_records(pages: DataFrame, file_records: int = FILE_RECORDS, date: datetime | None = None) -> DataFrame:
    """Pages as WARC/1.1 records: ``file, offset, record``, about ``file_records`` pages in a file.

    Expects ``page_id, url, html``. ``date`` is when the pages were fetched, by default now. A null url or page is written as empty. Records
    follow each other by page id; pages without an id are spread over files of their own.
    """
    fetched = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: {fetched}\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    spread = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(1 << 20))
    records = pages.select(
        F.coalesce(F.floor(F.col("page_id") / file_records), spread).alias("file"), "page_id", "url",
        F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
    before = Window.partitionBy("file").orderBy("page_id", "url", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def joined_hash(order: Column, digest: Column) -> Column:
    """One hash for a group's hashes, taken in the order of their places."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct(order.cast("long").alias("place"), digest.alias("digest")))),
                          lambda x: F.concat(x["place"].cast("string"), F.lit(":"), x["digest"]))
    return F.sha2(F.array_join(ordered, ","), 256)


def tree(records: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """The hash tree of each file: ``file, level, place, digest``.

    Level 0 holds records by offset, level 1 ranges of ``range_bytes``, each further
    level ``fanout`` ranges of the one below; the last has one root a file. A null record hashes as empty.
    """
    level = records.select(
        "file", F.col("offset").alias("place"), F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256).alias("digest"))
    # Records repeated at one offset become one node.
    level = written(level.groupBy("file", "place").agg(joined_hash(F.lit(0), F.col("digest")).alias("digest")), "record_hashes")
    leaves, nodes = level.select("file", F.lit(0).alias("level"), "place", "digest"), []
    for k in range(1, levels):
        width = range_bytes if k == 1 else fanout
        above = F.lit(0).cast("long") if k == levels - 1 else F.floor(F.col("place") / width)
        level = level.groupBy("file", above.alias("above")).agg(joined_hash(F.col("place"), F.col("digest")).alias("digest"))
        level = level.withColumnRenamed("above", "place")
        nodes.append(level.select("file", F.lit(k).alias("level"), "place", "digest"))
    return leaves.unionByName(written(reduce(DataFrame.unionByName, nodes), "hash_tree"))


def damaged(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """Records in which two copies differ: ``file, offset, state``, the state being changed, missing or added.

    Both copies have the columns ``file, offset, record``. A record that only moved,
    because one before it was changed in length, lost or added, is not damaged. Offsets
    are those of the original, or of the replica for records only there. Equal copies,
    also empty ones, give no rows.
    """
    highest = original.select("offset").unionByName(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, span = 3, range_bytes * fanout
    while span <= highest:
        levels, span = levels + 1, span * fanout
    trees = [tree(copy, levels, range_bytes, fanout) for copy in (original, replica)]
    suspect = None
    for k in reversed(range(1, levels)):
        left, right = (t.where(F.col("level") == k).select("file", "place", F.col("digest").alias(name))
                       for t, name in zip(trees, ("ours", "theirs")))
        if suspect is not None:
            above = F.lit(0).cast("long") if k == levels - 2 else F.floor(F.col("place") / fanout)
            left, right = (side.withColumn("above", above).join(suspect, ["file", "above"], "left_semi").drop("above") for side in (left, right))
        differing = left.join(right, ["file", "place"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        suspect = written(differing.select("file", F.col("place").alias("above")), "differing_ranges")
    return unmatched(*(t.where("level = 0").withColumn("above", F.floor(F.col("place") / range_bytes)) for t in trees), suspect)


def unmatched(original: DataFrame, replica: DataFrame, ranges: DataFrame) -> DataFrame:
    """The record hashes of differing ranges that have no counterpart in the other copy.

    Neighbouring ranges form a stretch, before and behind which the copies agree. In a
    stretch equal hashes belong together, in order. What is left between the same two
    of these is a changed record, as far as both copies have one, else a missing or an added one.
    """
    in_order = Window.partitionBy("file").orderBy("above")
    stretches = ranges.withColumn("stretch", F.col("above") - F.row_number().over(in_order))
    stretch = ["file", "stretch"]
    both = reduce(DataFrame.unionByName, (
        side.join(stretches, ["file", "above"]).select(*stretch, "place", "digest", F.lit(is_copy).alias("copy"))
        for side, is_copy in ((original, False), (replica, True))))
    again = Window.partitionBy(*stretch, "copy", "digest").orderBy("place")
    numbered = both.withColumn("time", F.row_number().over(again))
    matched = F.count("*").over(Window.partitionBy(*stretch, "digest", "time")) == 2
    so_far = Window.partitionBy(*stretch, "copy").orderBy("place")
    left = numbered.withColumn("matched", matched).withColumn("gap", F.count_if("matched").over(so_far)).where("NOT matched")
    turn = F.row_number().over(Window.partitionBy(*stretch, "copy", "gap").orderBy("place"))
    pairs = left.withColumn("turn", turn).groupBy(*stretch, "gap", "turn").agg(
        F.min(F.when(~F.col("copy"), F.col("place"))).alias("ours"), F.min(F.when(F.col("copy"), F.col("place"))).alias("theirs"))
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return pairs.select("file", F.coalesce("ours", "theirs").alias("offset"), state.alias("state"))
