"""Checkpointing of intermediate results to shared storage, so that jobs survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import uuid

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from canvass.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder of its own,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _local_folder(
            spark
        )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="canvass-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    shared_folder(df.sparkSession)
    return _reset_size_estimate(df.checkpoint())


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    """Reset the size estimate a checkpoint inherits from its plan if it exceeds ``sys.maxsize``.

    A join's estimate is the product of both sides, so in a loop its digit count doubles with every
    join, until query planning takes longer than execution.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() <= sys.maxsize:
        return df
    jdf = spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False)
    return DataFrame(jdf, spark)


class LoopState:
    """Checkpointed state of an iterative job. Each update deletes the previous checkpoint."""

    def __init__(self, initial_df: DataFrame) -> None:
        self.rows = materialize(initial_df)

    def update(self, df: DataFrame) -> None:
        next_state = materialize(df)
        self.close()
        self.rows = next_state

    def close(self) -> None:
        """Delete this object's latest checkpoint."""
        checkpoint = (
            self.rows._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )
        fs, hadoop_path = files.resolve_hadoop_path(self.rows.sparkSession, checkpoint)
        fs.delete(hadoop_path, True)


class CachedState:
    """RDD state cached on the executors, for jobs with many short iterations.

    Updates are lazy and are computed by the first job that reads them. Every ``interval`` updates,
    the state is also checkpointed to shared storage, and lost partitions are recomputed from there.
    """

    def __init__(self, spark: SparkSession, initial_rdd: RDD, interval: int) -> None:
        shared_folder(spark)
        self._spark = spark
        self._interval = interval
        self._updates = 0
        self._outdated: list[RDD] = []
        self._checkpoint: str | None = None
        self.items = initial_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def update(self, rdd: RDD) -> None:
        self._outdated.append(self.items)
        self._updates += 1
        self.items = rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._updates % self._interval == 0:
            self.items.checkpoint()

    def release_outdated(self) -> None:
        """Release superseded caches and checkpoints. Call after a job reads the current state."""
        while self._outdated:
            self._outdated.pop().unpersist()
        if (checkpoint := self.items.getCheckpointFile()) not in (
            None,
            self._checkpoint,
        ):
            self._remove_checkpoint()
            self._checkpoint = checkpoint

    def close(self) -> None:
        """Unpersist the cached RDDs and delete this object's latest checkpoint."""
        self.release_outdated()
        self.items.unpersist()
        self._remove_checkpoint()

    def _remove_checkpoint(self) -> None:
        if self._checkpoint:
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._checkpoint)
            fs.delete(hadoop_path, True)
