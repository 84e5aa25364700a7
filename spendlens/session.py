"""Session helpers: where durable intermediate results go."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: How many partitions a shuffle has before Spark merges the small ones.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a
    private temporary folder; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="spendlens-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


_made: list[str] = []


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's written tables."""
    import uuid

    _made.append(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")
    return _made[-1]


def delete_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has written so far.

    Call it when all results have been shown or written elsewhere: results that
    jobs return may still read from these tables.
    """
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while _made:
        path = paths(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def finely_shuffled(spark: SparkSession, parts: int = 1000) -> Iterator[None]:
    """Jobs run inside deal their rows to ``parts`` partitions, which Spark merges up to its advisory size.

    So a task reads no more of a larger input. A number that the session sets itself stays.
    """
    if spark.conf.get(FIRST_PARTITIONS, None):
        yield
        return
    spark.conf.set(FIRST_PARTITIONS, max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    try:
        yield
    finally:
        spark.conf.unset(FIRST_PARTITIONS)


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads at once.

    Each task is a no-argument callable that triggers its own job (a write, a
    count). Spark schedules the jobs side by side, so many small outputs do not
    wait for each other; results come back in the order of ``tasks``.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table under the checkpoint root and read it back.

    Use it for a small intermediate result that several branches of a plan
    read: its input is computed once, the lineage is cut, and a lost executor
    costs a re-read, not a recomputation.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.parquet(folder)
