"""Plain Parquet tables, partitioned by date or bucket, with crash-safe partition overwrites.

New partitions are written once, in their final layout, to a staging directory that is then marked ready.
Committing only renames them into place, so the next writer can complete an interrupted commit. Replaced
partitions are kept under ``_replaced`` and can be restored until an operator expires them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lastleg.session import create_literal_df
from lastleg.sizes import fits_broadcast
from lastleg.sources.files import Folder, TempFolder
from lastleg.sources.scratch import materialize, temporary_workspace

DATE_COLUMN = "date"
# Spark skips names that start with an underscore, so any reader can open the table as Parquet.
_STAGED = "_staged"
_FINISHED = "_finished"
_REPLACED = "_replaced"
_READY = "ready"
_ROWS = "rows"
_SMALL_WRITERS = 64


class IncompleteCommitError(RuntimeError):
    """Raised when a table is opened while a commit is only partially applied."""


class Partitioning(NamedTuple):
    """A partition column and a parser for its values in directory names."""

    column: str
    parse: Callable[[str], Any]

    def name(self, value: object) -> str:
        """Return the directory name for a partition value."""
        return f"{self.column}={value}"

    def stored(self, folder: Folder) -> list:
        """Return the dataset's existing partition values in sorted order."""
        prefix = self.name("")
        entries = [name for name in folder.names() if not name.startswith(("_", "."))]
        if not all(name.startswith(prefix) for name in entries):
            raise ValueError(
                f"{folder.path} holds data that is not partitioned by {self.column}"
            )
        return sorted(self.parse(name.removeprefix(prefix)) for name in entries)


BY_DAY = Partitioning(DATE_COLUMN, date.fromisoformat)
BY_BUCKET = Partitioning("bucket", int)


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Return the sorted, distinct non-null dates. Dates have low cardinality, so they are safe to collect."""
    return sorted(
        row[DATE_COLUMN] for row in df.select(DATE_COLUMN).dropna().distinct().collect()
    )


def materialize_with_dates(
    df: DataFrame, workspace: TempFolder
) -> tuple[DataFrame, list[date]]:
    """Materialize the DataFrame and return it with its distinct dates."""
    materialized_df = materialize(df, workspace)
    return materialized_df, collect_distinct_dates(materialized_df)


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that produces few files per partition but splits large partitions across tasks."""
    if fits_broadcast(df):
        # Rebalancing a small DataFrame would leave a single task writing all the files sequentially.
        repartitioned_df = df.repartition(
            min(df.sparkSession.sparkContext.defaultParallelism, _SMALL_WRITERS),
            *columns,
        )
    else:
        repartitioned_df = df.hint("rebalance", *columns)
    return repartitioned_df.write.partitionBy(*columns)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    partitioned_writer(df, *columns).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    """Open a Parquet table for a read-only job, raising an error rather than exposing a partial commit.

    Spark lists the files eagerly, so the read also fails if a later commit replaces any of them.
    """
    folder = Folder(spark, path)
    commit_markers = folder.names(_FINISHED)
    _raise_if_commit_pending(bool(_list_pending_commits(folder)), path)
    df = spark.read.parquet(path)
    _raise_if_commit_pending(
        bool(_list_pending_commits(folder))
        or folder.names(_FINISHED) != commit_markers,
        path,
    )
    return df


def read_partitions(
    spark: SparkSession,
    folder: Folder,
    schema: StructType,
    values: Iterable | None = None,
    partitioning: Partitioning = BY_DAY,
) -> DataFrame:
    """Read all or selected partitions without listing files in the others. A missing dataset reads as empty."""
    if values is None:
        paths = [folder.path] if folder.has() else []
    else:
        paths = [
            folder / partitioning.name(value)
            for value in sorted(set(values).intersection(partitioning.stored(folder)))
        ]
    if not paths:
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", folder.path)
        .parquet(*paths)
        .select(*schema.names)
    )


class PartitionedTable:
    """A table partitioned by a single column. Not safe for use by concurrent jobs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.by = partitioning
        self.folder = Folder(spark, path)

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``values``."""
        self.recover()
        return read_partitions(self.spark, self.folder, self.schema, values, self.by)

    def rewrite(
        self, df: DataFrame, commit_id: str | None = None, clear: Collection = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        Retries with the same ``commit_id`` are idempotent. Partitions in ``clear`` are truncated
        if ``df`` has no rows for them.
        """
        commit_id = commit_id or uuid4().hex
        if self.has_applied(commit_id):
            return
        staging_dir = TempFolder(self.spark, self.folder / _STAGED, commit_id)
        try:
            partitioned_writer(df.select(*self.schema.names), self.by.column).parquet(
                staging_dir / _ROWS
            )
            for value in set(clear).intersection(
                self.by.stored(self.folder) if clear else ()
            ):
                if not staging_dir.has(
                    partition_path := f"{_ROWS}/{self.by.name(value)}"
                ):
                    create_literal_df(self.spark, [], self.schema).drop(
                        self.by.column
                    ).write.parquet(staging_dir / partition_path)
        except Exception:
            staging_dir.discard()
            raise
        staging_dir.touch(_READY)
        self._publish(staging_dir.name)
        staging_dir.discard()

    def has_applied(self, commit_id: str) -> bool:
        """Return whether the commit has already been applied."""
        self.recover()
        return self.folder.has(f"{_FINISHED}/{commit_id}")

    def recover(self) -> None:
        """Complete any pending commit left by an earlier run."""
        for staging_name in _list_pending_commits(self.folder):
            self._publish(staging_name)

    def check_settled(self) -> None:
        """Raise ``IncompleteCommitError`` if a commit is pending."""
        _raise_if_commit_pending(
            bool(_list_pending_commits(self.folder)), self.folder.path
        )

    def spent_folders(self) -> list[str]:
        """List directories of replaced partitions and abandoned commits, safe to expire while no job is writing."""
        pending_commits = _list_pending_commits(self.folder)
        candidates = (
            (parent, name)
            for parent in (_REPLACED, _STAGED)
            for name in self.folder.names(parent)
        )
        return [
            self.folder / f"{parent}/{name}"
            for parent, name in candidates
            if name not in pending_commits
        ]

    def swap_in(self, staging_name: str, partition: str) -> None:
        """Move a staged partition into place, backing up the existing one under ``_replaced``."""
        if self.folder.has(partition):
            self.folder.move(partition, f"{_REPLACED}/{staging_name}/{partition}")
        self.folder.move(f"{_STAGED}/{staging_name}/{_ROWS}/{partition}", partition)

    def _publish(self, staging_name: str) -> None:
        for name in self.folder.names(f"{_STAGED}/{staging_name}/{_ROWS}"):
            if name.startswith(self.by.name("")):
                self.swap_in(staging_name, name)
        self.folder.touch(_commit_marker_path(staging_name))


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by its ``date`` column."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema, BY_DAY)

    def days(self) -> list[date]:
        """Return the table's partition dates in sorted order."""
        self.recover()
        return self.by.stored(self.folder)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit_id: str,
    ) -> None:
        """Rewrite the affected date partitions with ``merge_fn(existing_df, df)``, exactly once per ``commit_id``."""
        if not self.has_applied(commit_id):
            with temporary_workspace(self.spark, "merge") as workspace:
                materialized_df, dates = materialize_with_dates(df, workspace)
                self.rewrite(merge_fn(self.read(dates), materialized_df), commit_id)


def _list_pending_commits(folder: Folder) -> list[str]:
    """List staged commits that are marked ready but not finished, and so may be partially applied."""
    ready_commits = (
        name
        for name in folder.names(_STAGED)
        if folder.has(f"{_STAGED}/{name}/{_READY}")
    )
    return [name for name in ready_commits if not folder.has(_commit_marker_path(name))]


def _commit_marker_path(staging_name: str) -> str:
    return f"{_FINISHED}/{staging_name.rpartition('-')[0]}"


def _raise_if_commit_pending(is_pending: bool, path: str) -> None:
    if is_pending:
        raise IncompleteCommitError(
            f"a load into {path} is unfinished; wait for it, or run it again if it has stopped"
        )
