"""Session settings and the shared folder for staged and checkpointed data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Keys of this package's own session settings.
BROADCAST_MAX_ROWS_KEY = "ratingscope.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES_KEY = "ratingscope.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024


# Settings the jobs are written for.  They apply only where the launcher has
# not set a value, so cluster-specific choices always win.
SESSION_DEFAULTS = {
    # Adaptive execution: re-plan joins at run time, coalesce small shuffle
    # partitions and split partitions that a hot key makes too large.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits of a size that keeps a task's input well inside its memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Semi-joins too large to broadcast get a runtime Bloom filter (at most
    # 8 MB) built from the key side, dropping non-matching rows before the
    # shuffle; allow it for key sides up to this estimated size.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
    # Calendar days are UTC days.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state in RocksDB, so per-business totals can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ratingscope", master: str | None = None) -> SparkSession:
    """The active session, or a new one, with :data:`SESSION_DEFAULTS` filled in.

    On a cluster, ``master`` stays ``None`` and the launcher's settings apply.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def broadcast_max_rows(spark: SparkSession) -> int:
    """Most rows a join side may have to be broadcast to every executor."""
    value = spark.conf.get(BROADCAST_MAX_ROWS_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def broadcast_max_bytes(spark: SparkSession) -> int:
    """Most bytes of row data a join side may hold to be broadcast."""
    value = spark.conf.get(BROADCAST_MAX_BYTES_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_BYTES


def task_slots(spark: SparkSession) -> int:
    """Partitions enough to keep every task slot busy.

    The larger of the shuffle partition setting and the cluster's default
    parallelism (its total executor cores).
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged tables, stream checkpoints and lineage checkpoints go there, since
    every executor must reach them.  A local session without the setting gets
    a fresh temporary folder; a cluster session without it is an error, as a
    machine-local folder would be invisible to the other machines.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ratingscope-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run's files.

    Each run gets its own folder, so a rerun after a stopped run never trips
    over files the earlier run left behind.
    """
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has its shared folder."""
    shared_root(spark)
