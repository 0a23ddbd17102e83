"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tvlforge") -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh temporary folder of its own; a cluster session
    without it is an error, since a machine-local folder is not shared.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if conf := spark.conf.get(CHECKPOINT_CONF, None):
        if not current.isDefined():
            context.setCheckpointDir(conf)
        return conf
    if current.isDefined():
        return current.get()
    if not context.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="tvlforge-")
    context.setCheckpointDir(path)
    return context._jsc.sc().getCheckpointDir().get()


def cluster_conf(shuffle_partitions: int = 4000, advisory_bytes: str = "256m", max_partition_bytes: str = "256m") -> dict[str, str]:
    """Settings for large runs: many initial shuffle partitions that adaptive execution
    coalesces to ``advisory_bytes`` each, skewed partitions split, input splits of
    ``max_partition_bytes``, and UTC days.  Pass them to ``SparkSession.builder.config``
    or ``spark-submit --conf``; the library itself never changes a session's settings.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
