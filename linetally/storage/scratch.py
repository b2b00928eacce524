"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from linetally.storage.filesystem import TemporaryFolder
from linetally.storage.partitions import (
    FAST_WRITE_OPTIONS,
    create_table,
    get_input_bytes,
)

SCRATCH_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 2**20


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is accessible to all executors and deleted on application exit."""
    return TemporaryFolder(spark, _scratch_root(spark)).prefix + name


@contextmanager
def temporary_path(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a scratch path that is deleted after the ``with`` block. Intended for large files."""
    temp_dir = TemporaryFolder(spark, _scratch_root(spark))
    try:
        yield temp_dir.prefix + name
    finally:
        temp_dir.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in a scratch table that survives executor loss."""
    return create_table(
        rows, scratch_path(rows.sparkSession, "rows"), options=FAST_WRITE_OPTIONS
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the table when the ``with`` block exits."""
    with temporary_path(rows.sparkSession, "rows") as path:
        yield create_table(rows, path, options=FAST_WRITE_OPTIONS)


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint the small result of a large shuffle and clean up the shuffle files immediately.

    Spark would otherwise retain them until the next full garbage collection.
    """
    root = _scratch_root(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    checkpointed_df = rows.checkpoint()
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def broadcast_if_small(
    table_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored table if its files total at most ``max_bytes``.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(table_df) if get_input_bytes(table_df) <= max_bytes else table_df


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SCRATCH_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linetally-"))
    return spark.sparkContext.getCheckpointDir()
