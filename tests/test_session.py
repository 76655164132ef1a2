"""Session helpers: the shared root comes from the session, job folders are fresh."""

from desklake import session


def test_shared_root_and_job_dirs(spark):
    root = session.shared_root(spark)
    assert root
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/") == root
    a, b = session.new_job_dir(spark, "job"), session.new_job_dir(spark, "job")
    assert a != b and a.startswith(root + "/desklake/job/")
    session.ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()


def test_profiles():
    assert session.RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert session.RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert set(session.CLUSTER_CONF) >= {"spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions",
                                         "spark.sql.autoBroadcastJoinThreshold"}
