"""footfall: website visit analytics on Spark.

Visits arrive as JSON messages on a topic. footfall decodes them, counts exact
distinct visit ids per account, store and event-time tumbling window, publishes
each count when its window expires, and routes the counts to dashboard
subscribers according to their account filters. Everything is expressed with
DataFrames and Structured Streaming so the same code runs on a laptop and on a
cluster.
"""

__all__ = ["settings", "schemas", "session"]
