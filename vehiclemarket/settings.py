"""Session settings the jobs rely on, and where jobs keep their own files.

The caller owns the SparkSession. ``RECOMMENDED_CONF`` lists the settings the
jobs are designed for; apply them when building the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates are compared as calendar days; keep timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Partitioned appends add partitions; they never replace other months.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams keep a row of state for every sale ever: on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Added on a cluster reading large inputs: read and shuffle in partitions of
# about 256 MiB, let adaptive execution merge small shuffle partitions by size
# rather than keep them all for parallelism, and split a skewed partition
# once it is five times the median and above 256 MiB.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024**2, minimum: int = 200) -> int:
    """Initial ``spark.sql.shuffle.partitions`` for an input size: one
    partition per ``partition_bytes``, so that no shuffle partition outgrows
    executor memory; adaptive execution merges the ones that turn out small.
    100 TB gives about 400,000."""
    return max(minimum, -(-input_bytes // partition_bytes))


# Largest lookup or group-statistics table that is broadcast to every task.
# Above it the jobs fall back to a shuffled join, which AQE splits when one
# key is hot.
DEFAULT_BROADCAST_ROWS = 2_000_000


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write for themselves.

    This is the cluster's ``spark.checkpoint.dir``. When the session has none,
    the warehouse directory is used; on a cluster it is an error if that lies
    on the machine's own disk, which other machines cannot read.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run, under the shared scratch root."""
    return f"{scratch_root(spark)}/vehiclemarket/{purpose}-{uuid.uuid4().hex[:12]}"

