"""Session settings footfall relies on, and where it keeps its working files."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"
REPEATED_MEMBERS_CONF = "spark.sql.variant.allowDuplicateKeys"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and let the last of an object's repeated JSON members count.

    Dates, report times and window bounds are defined in UTC, and Spark renders
    and truncates timestamps in the session time zone. By default Spark refuses
    JSON objects that repeat a member.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(REPEATED_MEMBERS_CONF) != "true":
        spark.conf.set(REPEATED_MEMBERS_CONF, "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged inputs and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When that is
    unset, a session in one process (as in tests) gets a fresh temporary folder,
    which is set so that every later call agrees on it; a cluster, whose
    executors could not see such a folder, gets an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master.split("[")[0] != "local":
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors of {master} share")
        root = tempfile.mkdtemp(prefix="footfall-")
        log.warning("%s is unset; using local folder %s", CHECKPOINT_CONF, root)
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a costly input (decoded JSON) feeds several passes; a lost
    executor then recomputes from the checkpoint, not from the raw topic.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
