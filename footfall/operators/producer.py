"""Synthetic visits from producer runs, generated in parallel and repeatably.

Each run asks for ``max_messages`` visits at ``frequency`` per second from
``requested_at``. A run is cut into chunks of at most ``CHUNK`` visits; chunks
are spread over tasks and expanded there, so one huge run never sits in one
task. Every draw is a hash of (seed, run, seq, field), so the output does not
depend on the partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.windows import epoch_seconds

CHUNK = 100_000


def run_rejects(runs: DataFrame) -> DataFrame:
    """Runs that cannot be produced: bad frequency first, then no accounts to draw from."""
    bad_frequency = F.isnan("frequency") | (F.col("frequency") <= 0)
    no_accounts = F.size("account_ids") == 0
    reason = F.when(bad_frequency, F.lit("frequency")).when(no_accounts, F.lit("accounts"))
    return runs.select("run_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_runs(runs: DataFrame) -> DataFrame:
    return runs.join(run_rejects(runs), "run_id", "left_anti")


def time_range(runs: DataFrame) -> tuple[float, float] | None:
    """Event times of the first and the last visit of all valid runs, or None when they ask for no visits."""
    start = epoch_seconds("requested_at")
    found = valid_runs(runs).where("max_messages > 0").agg(
        F.min(start), F.max(start + (F.col("max_messages") - 1).cast("double") / F.col("frequency"))).first()
    return None if found[0] is None else (found[0], found[1])


def expand(runs: DataFrame, with_draws: bool = True, seed: int = 0, between: tuple[float, float] | None = None) -> DataFrame:
    """One row per visit of every valid run: ``run_id, seq, timestamp`` and, with draws, ``id, account_id, store_id``.

    With ``between`` only visits of that time are made, its end excluded.
    """
    valid = valid_runs(runs).withColumn("_n", F.greatest(F.col("max_messages"), F.lit(0))).withColumn("_from", F.lit(0).cast("long"))
    if between:
        # Times are rounded to about a quarter of a microsecond, so a few visits more are made and then left out.
        first, last = ((F.lit(float(t)) - epoch_seconds("requested_at")) * F.col("frequency") for t in between)
        spare = F.col("frequency") * 1e-6 + 1
        valid = valid.withColumn("_from", F.greatest(F.floor(first - spare).cast("long"), F.lit(0)))
        valid = valid.withColumn("_n", F.least(F.ceil(last + spare).cast("long"), "_n"))
    chunks = valid.where(F.col("_n") > F.col("_from")).withColumn(
        "_chunk", F.explode(F.sequence(F.floor(F.col("_from") / F.lit(CHUNK)), F.ceil(F.col("_n") / F.lit(CHUNK)) - 1)))
    # Chunk rows are tiny before they expand; an explicit number keeps Spark from merging their partitions.
    partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(partitions, "run_id", "_chunk")
    first = F.greatest(F.col("_chunk") * F.lit(CHUNK), F.col("_from"))
    last = F.least((F.col("_chunk") + 1) * F.lit(CHUNK), F.col("_n")) - 1
    rows = chunks.withColumn("seq", F.explode(F.sequence(first, last)))
    rows = rows.withColumn(
        "timestamp", epoch_seconds("requested_at") + F.col("seq").cast("double") / F.col("frequency")
    )
    if between:
        rows = rows.where((F.col("timestamp") >= between[0]) & (F.col("timestamp") < between[1]))
    if not with_draws:
        return rows.select("run_id", "seq", "timestamp")
    s = F.lit(int(seed)).cast("long")
    account_pick = F.pmod(F.xxhash64(s, F.lit("account"), "run_id", "seq"), F.size("account_ids"))
    store_pick = F.pmod(F.xxhash64(s, F.lit("store"), "run_id", "seq"), F.size("store_ids") + 1)
    digest = F.md5(F.concat_ws(":", s.cast("string"), F.col("run_id").cast("string"), F.col("seq").cast("string")))
    uuid_text = F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )
    return rows.select(
        "run_id",
        "seq",
        uuid_text.alias("id"),
        F.element_at("account_ids", (account_pick + 1).cast("int")).alias("account_id"),
        F.when(store_pick == 0, F.lit(None).cast("string"))
        .otherwise(F.element_at("store_ids", store_pick.cast("int")))
        .alias("store_id"),
        "timestamp",
    )
