"""Where jobs keep their files, and what they leave changed in the session."""

from footfall import session
from footfall.plans import streams


def test_work_root_follows_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.work_root(spark) == configured.rstrip("/")
    run = session.run_folder(spark, "some_job")
    assert run.startswith(configured.rstrip("/") + "/some_job/")
    assert session.run_folder(spark, "some_job") != run


def test_streaming_jobs_restore_shuffle_partitions(spark, tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    streams.stream_window_counts(spark, tiny).count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
