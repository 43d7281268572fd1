"""Session helpers: where jobs may write shared intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

#: Bytes of compressed input for each shuffle partition.
SHUFFLE_INPUT = 4 << 20
#: The most bytes that one task should read of tables and of shuffles.  An aggregation can take 20 times as much memory.
TASK_INPUT = {"spark.sql.files.maxPartitionBytes": 32 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and stored tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set with ``SparkContext.setCheckpointDir``).  When none is configured
    and the session runs in local mode -- as in tests -- a fresh local folder
    is created and made the checkpoint directory.  A cluster session without
    one is an error: executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any storage that Spark reads; a missing path is an error."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def size_shuffles(spark: SparkSession, paths: Iterable[str]) -> None:
    """Let the session's shuffles have enough partitions for input as large as ``paths``, so that no task gets too much.

    Adaptive execution joins small partitions again, up to a size that :data:`TASK_INPUT` limits, as it does what a
    task reads of a table.  A larger number or a lower limit that the session already has stays.
    """
    for limit, most in TASK_INPUT.items():
        held = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(limit))
        spark.conf.set(limit, min(held, most))
    conf, size = spark.sparkContext._jsc.hadoopConfiguration(), 0
    for path in paths:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = where.getFileSystem(conf)
        size += files.getContentSummary(where).getLength() if files.exists(where) else 0
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    held = int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if size > held * SHUFFLE_INPUT:
        spark.conf.set(name, -(-size // SHUFFLE_INPUT))


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
