"""Jobs over the service's tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``. Jobs that write (tables,
quarantines, streams' sinks and checkpoints) do so under the shared work
folder named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
