"""What an account's owner is told: daily totals, silent stores, and estimates from stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import session
from footfall.functions.windows import day_number, utc_date_of_seconds, window_start
from footfall.operators.counting import HLL_LG_K, KEY, WINDOW_KEY

DAY_SECONDS = 86400
LEAST_DAY_BEFORE = 10


def daily_report(visits: DataFrame) -> DataFrame:
    """One row per account and UTC day with visits, told by distinct ids.

    Ids are the bulk of the data, so they are shuffled once, into a row per id with the
    stores and the minutes it was seen in that day. The shuffle includes the id, so one busy
    account is spread over all tasks, and repeats are combined before it. However often
    an id is sent, its row lists each store of the account and each minute of the day once.
    """
    day = ["account_id", "number"]
    rows = visits.select(*KEY, "id", day_number("timestamp").alias("number"), window_start("timestamp").alias("minute")).dropna(subset=day)
    stores = F.collect_set("store_id")
    # A set leaves out nulls, but the null store counts like any other.
    stores = F.when(F.bool_or(F.col("store_id").isNull()), F.array_append(stores, F.lit(None))).otherwise(stores)
    ids = session.materialize(rows.groupBy(*day, "id").agg(stores.alias("stores"), F.collect_set("minute").alias("minutes")))

    def distinct_ids(*key: Column) -> DataFrame:
        counted = ids.select(*day, *key)
        return counted.groupBy(*counted.columns).agg(F.count("*").alias("ids"))

    # Of equals the null store wins, then the first in code-point order; of minutes the earliest.
    stores = distinct_ids(F.explode("stores").alias("store_id")).groupBy(*day).agg(
        F.count("*").alias("stores"),
        F.min(F.struct(-F.col("ids"), F.col("store_id").isNotNull(), "store_id")).alias("store"))
    minutes = distinct_ids(F.explode("minutes").alias("minute")).groupBy(*day).agg(F.min(F.struct(-F.col("ids"), "minute")).alias("minute"))
    yesterday = Window.partitionBy("account_id").orderBy("number").rangeBetween(-1, -1)
    totals = distinct_ids().withColumn("day_before", F.coalesce(F.sum("ids").over(yesterday), F.lit(0)))
    return totals.join(stores, day).join(minutes, day).select(
        "account_id", utc_date_of_seconds(F.col("number") * DAY_SECONDS).alias("day"), F.col("ids").alias("visits"), "day_before", "stores",
        F.col("store.store_id").alias("busiest_store"), (-F.col("store.col1")).alias("busiest_store_visits"),
        F.col("minute.minute").alias("busiest_minute"), (-F.col("minute.col1")).alias("busiest_minute_visits"))


def silences(counts: DataFrame, least: int = LEAST_DAY_BEFORE) -> DataFrame:
    """Times without a visit in which a store had at least ``least`` visits one day earlier.

    A silence lies between two windows of a store, or follows its last one until the end
    of all ``counts``. The visits of the day before are read off a running total: each
    silence asks for it at two times, which are sorted in among the store's windows. A
    store has at most one window a minute, however many visits it draws.
    """
    end = counts.agg(F.max("ts_to")).first()[0]
    ordered = Window.partitionBy(*KEY).orderBy("ts_from")
    following = F.lead("ts_from").over(ordered)
    quiet = counts.select(*KEY, F.col("ts_to").alias("silent_from"), F.coalesce(following, F.lit(end)).alias("silent_to"),
                          following.isNotNull().alias("ended")).where("silent_from < silent_to")
    asked = quiet.select("*", F.explode(F.array(
        F.struct((F.col("silent_from") - DAY_SECONDS).alias("at"), F.lit(-1).alias("sign")),
        F.struct((F.col("silent_to") - DAY_SECONDS).alias("at"), F.lit(1).alias("sign")))).alias("ask")).select(*quiet.columns, "ask.*")
    both = asked.unionByName(counts.select(*KEY, F.col("ts_from").alias("at"), "count"), allowMissingColumns=True)
    before = Window.partitionBy(*KEY).orderBy("at", F.col("count").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    totals = both.withColumn("total", F.coalesce(F.sum("count").over(before), F.lit(0))).where("sign IS NOT NULL")
    return (
        totals.groupBy(*quiet.columns).agg(F.sum(F.col("sign") * F.col("total")).alias("day_before"))
        .where(F.col("day_before") >= least)
    )


def minute_summaries(visits: DataFrame) -> DataFrame:
    """A sketch of the distinct ids of every account, store and minute; it stays small however many ids it has seen."""
    # The sketch skips empty strings, hence the prefix.
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), F.col("id")), HLL_LG_K)
    return visits.withColumn("ts_from", window_start("timestamp")).groupBy(*WINDOW_KEY).agg(sketch.alias("ids"))


def totals_of_summaries(summaries: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Estimated distinct ids of each account over longer windows of ``sizes`` seconds, all stores together."""
    sized = summaries.withColumn("window_size", F.explode(F.array(*[F.lit(size).cast("long") for size in sizes])))
    start = (F.floor(F.col("ts_from") / F.col("window_size")) * F.col("window_size")).cast("double")
    merged = sized.groupBy("account_id", "window_size", start.alias("ts_from")).agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_count"))
    return merged.select("account_id", "window_size", "ts_from", (F.col("ts_from") + F.col("window_size")).alias("ts_to"), "approx_count")
