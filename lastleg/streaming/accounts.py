"""SCD Type 2 dimension of each rider's home cluster and account status, maintained from the change log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lastleg.operators.accounts import ACCOUNT_VERSION_SCHEMA, account_versions
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.session import get_shuffle_partitions
from lastleg.sizes import broadcast_if_small
from lastleg.sources.day_table import (
    BY_BUCKET,
    PartitionedTable,
    overwrite_partitions,
    read_partitions,
)
from lastleg.sources.files import Folder
from lastleg.sources.schemas import INT, SCHEMAS
from lastleg.sources.scratch import materialized
from lastleg.sources.tables import Tables
from lastleg.streaming.job import StreamJob

_BUCKET_FIELD = StructField(BY_BUCKET.column, INT)
_BUCKETED_VERSION_SCHEMA = StructType([*ACCOUNT_VERSION_SCHEMA, _BUCKET_FIELD])
# Directory containing a single empty marker file whose name is the bucket count.
_BUCKET_COUNT = "buckets"


class RiderDimensionStream(StreamJob):
    """Rebuilds the account versions of the riders in each micro-batch from their full change history.

    The full log is retained because a no-op change can start a version once a backdated change precedes it.
    The log and the versions are both hash-partitioned into ``buckets`` by rider ID. A batch reads only its riders'
    buckets and rewrites only those with changed versions. The bucket count is fixed on the first run and
    defaults to the session's shuffle partition count.
    """

    streamed = ("rider_changes",)

    def __init__(
        self,
        tables: Tables,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        buckets: int | None = None,
    ) -> None:
        super().__init__(tables, folder, rules)
        self._first_buckets = buckets or get_shuffle_partitions(tables.spark)
        self.versions = PartitionedTable(
            tables.spark, f"{folder}/versions", _BUCKETED_VERSION_SCHEMA, BY_BUCKET
        )

    def update(self, batch: Tables, batch_id: int) -> None:
        spark = self.tables.spark
        change_id = f"batch{batch_id}"
        if self.versions.has_applied(change_id):
            return
        log_dir = Folder(spark, f"{self.folder}/log")
        with materialized(
            self._filed(batch.rider_changes.dropna(subset=["rider_id", "effective_at"]))
        ) as incoming_df:
            overwrite_partitions(
                incoming_df.withColumn("batch", F.lit(batch_id)),
                log_dir.path,
                _BUCKET_FIELD.name,
                "batch",
            )
            buckets = _get_distinct_buckets(incoming_df)
            rider_ids = broadcast_if_small(incoming_df.select("rider_id").distinct())
            changes = read_partitions(
                spark, log_dir, SCHEMAS["rider_changes"], buckets, BY_BUCKET
            )
            with materialized(
                self._filed(
                    account_versions(changes.join(rider_ids, "rider_id", "left_semi"))
                )
            ) as new_df:
                stored_df = self.versions.read(buckets).join(
                    rider_ids, "rider_id", "left_semi"
                )
                changed_buckets = _get_distinct_buckets(
                    new_df.union(stored_df)
                    .groupBy(*new_df.columns)
                    .count()
                    .where("count = 1")
                )
                unchanged_df = self.versions.read(changed_buckets).join(
                    rider_ids, "rider_id", "left_anti"
                )
                self.versions.rewrite(
                    unchanged_df.union(
                        new_df.where(F.col(_BUCKET_FIELD.name).isin(changed_buckets))
                    ),
                    change_id,
                )

    def result(self) -> DataFrame:
        return self.versions.read().select(*ACCOUNT_VERSION_SCHEMA.names)

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_BUCKET_FIELD.name, self._bucket)

    @cached_property
    def _bucket(self) -> Column:
        marker_dir = Folder(self.tables.spark, f"{self.folder}/{_BUCKET_COUNT}")
        if not marker_dir.names():
            marker_dir.touch(str(self._first_buckets))
        return F.pmod(F.xxhash64("rider_id"), F.lit(int(marker_dir.names()[0]))).cast(
            _BUCKET_FIELD.dataType
        )


def _get_distinct_buckets(df: DataFrame) -> list[int]:
    return [bucket for (bucket,) in df.select(_BUCKET_FIELD.name).distinct().collect()]
