"""Session settings and the shared work folder used for checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "rillet",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for.

    * Adaptive query execution re-plans joins and coalesces shuffle output at
      run time and splits skewed join partitions.
    * The session time zone is UTC; day and hour columns are computed from
      epoch microseconds anyway, so results never depend on it.
    * Streaming state lives in RocksDB so that large key sets spill to disk.
    * Spark deletes its checkpoint files of intermediate tables when nothing refers to
      them any more, so endless streams don't fill the checkpoint folder.
    * The web UI is off: batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes per scan split and per shuffle partition on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def sizing_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings that size scan splits and shuffle partitions for an input.

    Adaptive execution can coalesce small shuffle partitions but cannot split
    beyond the initial count, so the count starts at about one partition per
    ``partition_bytes`` of input (at least 200) and is coalesced at run time;
    skewed join partitions are split as well.  100 TB make about 370,000.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


# State partitions that a stream of small micro-batches gets at least.
FEWEST_STATE_PARTITIONS = 8


@contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """New streams started inside spread their state over about one partition per core.

    Every micro-batch saves every state partition, whether its rows touch it or
    not.  With small micro-batches that takes most of their time if the state has
    as many partitions as a shuffle of the whole input.  A stream that goes on from
    its checkpoint keeps the number it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(setting, str(min(int(before), max(cores, FEWEST_STATE_PARTITIONS))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster-shared folder for checkpoints and stored tables.

    The folder is the one the cluster names in ``spark.checkpoint.dir`` (or
    the one set with ``SparkContext.setCheckpointDir``).  When neither is set,
    a fresh folder under the session's warehouse directory is registered as
    the checkpoint directory, so ``DataFrame.checkpoint()`` and the jobs'
    state agree on one place.  That is for local sessions: on a cluster, a
    warehouse on the driver's own disk can't hold them and raises an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        on_disk = warehouse.startswith(("/", "file:"))
        if on_disk and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse}/_rillet_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and keep it in the checkpoint folder.

    Used where a shuffled intermediate (for example de-duplicated records)
    feeds several later steps: each step then reads the stored result
    instead of repeating the shuffle, and a lost executor does not force a
    recomputation from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
