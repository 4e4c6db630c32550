"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Such a table outlives any executor, can be read column by
column, and tells the optimizer its true size, which a broadcast decision needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.files import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, where it defaults to a path under Spark's temporary
    directory, which Spark removes when the session ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(f"{SparkFiles.getRootDirectory()}/checkpoints")
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, label: str) -> TempFolder:
    """Return a unique scratch directory for this run under the checkpoint directory."""
    return TempFolder(spark, f"{get_checkpoint_dir(spark).rstrip('/')}/lastleg", label)


def materialize(
    rows: DataFrame,
    workspace: TempFolder | None = None,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage. ``options`` are passed to the writer.

    The files are deleted with the workspace or, without one, when the checkpoint directory is cleaned up.
    """
    spark = rows.sparkSession
    output_dir = (
        TempFolder(spark, workspace.path, "rows")
        if workspace
        else create_workspace(spark, "rows")
    )
    rows.write.options(**(options or {})).parquet(
        output_dir.path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(output_dir.path)


@contextmanager
def temporary_workspace(spark: SparkSession, label: str) -> Iterator[TempFolder]:
    """Yield a workspace that is deleted on exit."""
    workspace = create_workspace(spark, label)
    try:
        yield workspace
    finally:
        workspace.discard()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` that is valid only inside the ``with`` block."""
    with temporary_workspace(rows.sparkSession, "rows") as workspace:
        yield materialize(rows, workspace)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query instead of waiting for garbage collection.

    For jobs that pass materialized tables between steps, this limits disk usage to that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def release_broadcasts(spark: SparkSession) -> None:
    """Trigger a driver GC to free unused broadcasts before creating another large one (tens of megabytes).

    Spark cleans up a broadcast only after garbage collection finds it unreferenced. Without an explicit GC, the
    driver heap grows to its limit first.
    """
    spark._jvm.System.gc()
