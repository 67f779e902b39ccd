"""Running streaming queries to completion and collecting their progress.

Jobs here drain their input with ``Trigger.AvailableNow``: every file present
when the run starts is processed, the closing no-data batch evicts expired
state, and the query stops. Restarting on the same checkpoint resumes after
the last committed batch.
"""

from __future__ import annotations

import datetime
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


#: Seconds between looks at a running query, which remembers its latest progress updates only.
POLL_SECONDS = 1


@dataclass
class RunReport:
    """What a query did: batches run, rows read, and rows dropped as late.

    A record exported twice and dropped counts twice here, as the query sees rows.
    """

    batches: int = 0
    input_rows: int = 0
    dropped_late: int = 0
    per_batch: list = field(default_factory=list)
    latest: str = ""

    def add(self, query: StreamingQuery) -> "RunReport":
        """Take in the query's progress updates that are newer than those taken in before."""
        for p in query.recentProgress:
            if p["timestamp"] <= self.latest:
                continue
            self.latest = p["timestamp"]
            # Each operator reports the rows it dropped itself; a row dropped upstream never
            # reaches the next operator, so the sum counts every dropped row once.
            dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
            self.batches += 1
            self.input_rows += p.get("numInputRows", 0)
            self.dropped_late += dropped
            self.per_batch.append(
                {"batch_id": p.get("batchId"), "input_rows": p.get("numInputRows", 0), "dropped_late": dropped,
                 "watermark": p.get("eventTime", {}).get("watermark")}
            )
        return self

    def data_watermark(self) -> float | None:
        """Epoch seconds of the watermark that the latest batch with input filtered late rows with, or None."""
        for b in reversed(self.per_batch):
            if b["input_rows"] and b["watermark"]:
                seconds = datetime.datetime.fromisoformat(b["watermark"].replace("Z", "+00:00")).timestamp()
                return seconds if seconds > 0 else None
        return None

    def to_json(self) -> str:
        return json.dumps(self.__dict__)


def drain(*writers) -> RunReport:
    """Start each ``DataStreamWriter`` with an AvailableNow trigger, wait for all, and report on the first."""
    report = RunReport()
    queries = [w.trigger(availableNow=True).start() for w in writers]
    try:
        for q in queries:
            while not q.awaitTermination(POLL_SECONDS):
                report.add(queries[0])
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return report.add(queries[0])


def append_to(df: DataFrame, fmt: str, path: str, checkpoint: str):
    """An append-mode file sink: exactly-once through the sink's own commit log."""
    return (
        df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    )


def write_report(spark, report: RunReport, path: str) -> None:
    """Keep a run's progress summary next to its output, as one JSON line."""
    spark.createDataFrame([(report.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)
