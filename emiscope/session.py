"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for calendar years, adaptive
# execution for runtime re-planning (partition coalescing, skew splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "emiscope", extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target size of one task's input split and of one shuffle partition. A few
# hundred MiB per task keeps partial aggregates and sorts within executor
# memory while keeping task counts (and scheduling overhead) moderate.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int,
                   partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Shuffle partitions start at the number a full shuffle of the input would
    need at ``partition_bytes`` each (at least two waves of tasks); adaptive
    execution then coalesces the small shuffles of aggregated figures and
    splits skewed join partitions. Pass the result as ``extra`` to
    :func:`build_session`, or set it on a running session.
    """
    full_shuffle = -(-input_bytes // partition_bytes)
    partitions = max(2 * total_cores, full_shuffle)
    size = str(partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 * 1024 * 1024),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Reads the checkpoint directory of the SparkContext or
    ``spark.checkpoint.dir``. When neither is set and the session runs in
    local mode, a new folder under the machine's temp directory is created and
    set; on a cluster an unset folder is an error, because a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared checkpoint folder: set spark.checkpoint.dir before running "
                "jobs that write tables or checkpoint intermediate results")
        import tempfile
        directory = tempfile.mkdtemp(prefix="emiscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return sc.getCheckpointDir().rstrip("/")


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
