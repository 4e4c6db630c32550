"""Shared input, checkpointing and ``foreachBatch`` handling for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.day_table import DatePartitionedTable
from lastleg.sources.schemas import SCHEMAS
from lastleg.sources.tables import Tables

# Raise maxFileAge: by default, Spark ignores files modified over a week before the newest file it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_table_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Stream the Parquet files under ``<landing_dir>/<table_name>`` using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(f"{landing_dir}/{table_name}")
    )


def start_foreach_batch_query(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` per micro-batch, resuming from the checkpoint in ``folder``.

    With a trigger ``interval`` such as "5 minutes" the query runs indefinitely; otherwise it stops when caught up.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(batch_handler).trigger(**trigger)
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


class StreamJob(ABC):
    """Base class for jobs that read the ``streamed`` tables as streams and the rest as static tables.

    The checkpoint and the job's own tables are stored in ``folder``. After a restart, Spark may replay the
    last micro-batch with the same ID, so ``update`` must be idempotent.
    """

    streamed: ClassVar[tuple[str, ...]]

    def __init__(
        self, tables: Tables, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.tables = tables
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def update(self, batch: Tables, batch_id: int) -> None:
        """Persist the changes from one micro-batch. The streamed tables in ``batch`` contain only its rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed micro-batches."""

    def watch(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the job on files arriving in ``landing_dir``, which has one subdirectory per streamed table."""
        return self.start(
            {
                name: read_table_stream(self.tables.spark, landing_dir, name)
                for name in self.streamed
            },
            interval,
        )

    def start(
        self, streams: Mapping[str, DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        """Start the job on the given streaming DataFrames, one per streamed table.

        The streams are unioned into one query so that a single checkpoint tracks all of their offsets.
        """
        tagged_streams = (
            streams[name].withColumn("source_table", F.lit(name))
            for name in self.streamed
        )
        events = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_streams,
        )
        return start_foreach_batch_query(events, self._handle, self.folder, interval)

    def day_table(self, name: str, schema: StructType) -> DatePartitionedTable:
        """Return a date-partitioned table stored in the job's directory."""
        return DatePartitionedTable(self.tables.spark, f"{self.folder}/{name}", schema)

    def _handle(self, events: DataFrame, batch_id: int) -> None:
        # Not cached: scanning a batch's columnar files once per table is cheaper than building a cache.
        events_by_table = {
            name: events.where(F.col("source_table") == name) for name in self.streamed
        }
        self.update(self.tables.replace(**events_by_table), batch_id)
