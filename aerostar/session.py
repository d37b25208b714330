"""Session settings for warehouse jobs, and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale. Adaptive execution re-plans joins from
# measured shuffle sizes (turning small sides into broadcasts and splitting
# skewed partitions, such as the group-booking passenger that holds a large
# share of all tickets), and coalesces small shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Also where later steps then need another shuffle: chained joins on skewed keys do.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "aerostar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's scale settings.

    On a cluster leave ``master`` unset so that the launcher decides, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _base_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir`` or the context's checkpoint directory.

    Jobs that must survive lost executors write there, never to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running this job")
    return f"{base.rstrip('/')}/aerostar"


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder."""
    return f"{_base_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """A path under the shared checkpoint folder that later calls for the same source find again."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{_base_dir(spark)}/{name}-{source}"
