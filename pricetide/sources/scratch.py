"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pricetide.sources.folders import OwnedFolder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pricetide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that every later action sees the same rows in the same partitions."""
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _scoped_folders.get([]).append(OwnedFolder(spark, checkpoint_path))
    return checkpointed_df


def _stage_to_parquet(rows: DataFrame, tracked_folders: list[OwnedFolder]) -> DataFrame:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    tracked_folders.append(folder)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Files last until `passing_stages` or the application exits.

    Unlike a checkpoint, which inherits its plan's size estimate, a staged table has accurate size statistics,
    so Spark can choose the right join strategy downstream.
    """
    return _stage_to_parquet(rows, _scoped_folders.get([]))


@contextmanager
def passing_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's staged data and checkpoints on exit, so a long-running job does not fill the shared folder.

    Yields a function that stages a result in the enclosing scope, so that it outlives the block.
    """
    outer_folders = _scoped_folders.get([])
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield lambda rows: _stage_to_parquet(rows, outer_folders)
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like `passing_stages`, but also delete each step's shuffle files as soon as its result is staged.

    By default Spark keeps them until garbage collection, so a chain of large steps needs disk space for all at once.
    The setting is session-wide during the block, so another thread's query may have to recompute a shuffle.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with passing_stages() as stage_in_outer_scope:
            yield stage_in_outer_scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)
