"""Snapshot the source tables to Parquet, partitioning event tables by day, and audit the result.

``Tables.from_parquet`` reads a snapshot like any other directory of tables and scans only the
partitions that a job requests.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from lastleg.session import create_literal_df, run_concurrently
from lastleg.sources.day_table import partitioned_writer, overwrite_partitions
from lastleg.sources.files import Folder, validate_overwrite_path
from lastleg.sources.schemas import (
    DATE,
    EVENT_DAY_COLUMN,
    EVENT_TIME_COLUMNS,
    SOURCE_SCHEMAS,
    build_schema,
)
from lastleg.sources.scratch import materialized, create_workspace
from lastleg.sources.tables import Tables, event_day, recorded_since, table_path

# Directory with one empty marker file per completed sync, named after its watermark (the ``until`` timestamp).
_SYNC_MARKER = "_synced"
# Relative to an event table. Stores one fingerprint per set of null-``recorded_at`` events loaded into a partition.
_FINGERPRINTS_PATH = "_unstamped/landed"
_FINGERPRINT_SCHEMA = "folder string, events long, checksum decimal(38, 0)"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def take_snapshot(tables: Tables, snapshot_dir: str) -> None:
    """Overwrite the snapshot in ``snapshot_dir``. All schemas are validated before anything is written."""
    _update_snapshot(tables, snapshot_dir, land_table)


def reload_day(tables: Tables, snapshot_dir: str, day: date) -> None:
    """Overwrite one day's event partitions, even if the source has no rows, and refresh the dimension tables."""
    _update_snapshot(
        tables.during(day),
        snapshot_dir,
        lambda _, df, path: _overwrite_day_partition(df, path, day),
    )


def sync_snapshot(
    tables: Tables,
    snapshot_dir: str,
    until: datetime | None,
    overlap: timedelta = timedelta(hours=1),
) -> None:
    """Incrementally sync a snapshot with the source data recorded before ``until``, or all of it if ``None``.

    The first sync is a full load. Later syncs refresh the non-event tables and append events recorded since the
    watermark (the last ``until``) to their day partitions, without rewriting stored events. They also look back
    by ``overlap`` to catch transactions that were still open, and check all events with a null ``recorded_at``.
    Only missing events are appended, so a sync is safe to interrupt or rerun. To find them, a sync reads only
    the partitions of the candidate events. Events with a null ``recorded_at`` are fingerprinted per day and
    trigger a partition read only when the fingerprint changes.
    """
    source = tables.known_before(until) if until else tables
    marker_dir = Folder(tables.spark, f"{snapshot_dir}/{_SYNC_MARKER}")
    if watermarks := [
        datetime.fromisoformat(name.replace("_", ":")) for name in marker_dir.names()
    ]:
        _update_snapshot(
            source,
            snapshot_dir,
            partial(_append_missing_events, synced=max(watermarks), overlap=overlap),
        )
    else:
        _update_snapshot(source, snapshot_dir, _write_initial_events)
    if until:
        marker_dir.touch(until.isoformat().replace(":", "_"))


def audit_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the rows and null cells in a snapshot, per table and day partition."""

    def count_nulls_per_row(name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        # For unpartitioned tables, the partition column is read as null.
        read_schema = build_schema(
            **{field.name: field.dataType for field in schema},
            **{EVENT_DAY_COLUMN: DATE},
        )
        null_count = sum(F.col(column).isNull().cast("long") for column in schema.names)
        df = spark.read.schema(read_schema).parquet(table_path(snapshot_dir, name))
        return df.select(
            F.lit(name).alias("table_name"),
            F.col(EVENT_DAY_COLUMN).alias("date"),
            null_count.alias("nulls"),
        )

    by_partition = reduce(
        DataFrame.unionByName, map(count_nulls_per_row, SOURCE_SCHEMAS)
    ).groupBy("table_name", "date")
    return by_partition.agg(
        F.count("*").alias("row_count"), F.sum("nulls").alias("null_cells")
    )


def source_snapshot(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Take a fresh snapshot of the sources and return its row and null cell counts per table and day."""
    folder = folder or create_workspace(spark, "snapshot").path
    take_snapshot(Tables.from_parquet(spark, data_dir), folder)
    return audit_snapshot(spark, folder)


def land_table(name: str, rows: DataFrame, path: str) -> None:
    """Write one table in the snapshot layout, partitioned by day if it is an event table."""
    if name not in EVENT_TIME_COLUMNS:
        rows.write.parquet(path, mode="overwrite")
        return
    writer = partitioned_writer(
        rows.withColumn(EVENT_DAY_COLUMN, event_day(name)), EVENT_DAY_COLUMN
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    if not any(
        entry.startswith(EVENT_DAY_COLUMN)
        for entry in Folder(rows.sparkSession, path).names()
    ):
        # An empty partitioned write produces no data files, leaving readers with no schema to validate.
        _write_empty_partition(rows, path, date.min)


def _update_snapshot(
    tables: Tables,
    snapshot_dir: str,
    write_events: Callable[[str, DataFrame, str], None],
) -> None:
    tables.open(*SOURCE_SCHEMAS)
    paths = {
        name: validate_overwrite_path(
            tables.spark, table_path(snapshot_dir, name), EVENT_DAY_COLUMN
        )
        for name in SOURCE_SCHEMAS
    }
    writers = {
        name: write_events if name in EVENT_TIME_COLUMNS else land_table
        for name in paths
    }
    run_concurrently(
        tables.spark,
        *(
            partial(writers[name], name, tables[name], path)
            for name, path in paths.items()
        ),
    )


def _write_initial_events(name: str, rows: DataFrame, path: str) -> None:
    land_table(name, rows, path)
    _compute_fingerprints(name, rows.sparkSession.read.parquet(path)).write.parquet(
        f"{path}/{_FINGERPRINTS_PATH}"
    )


def _append_missing_events(
    name: str, rows: DataFrame, path: str, synced: datetime, overlap: timedelta
) -> None:
    spark = rows.sparkSession
    table_dir = Folder(rows.sparkSession, path)
    day = event_day(name)
    has_recorded_at = F.col("recorded_at").isNotNull()
    observation = Observation()

    def select_candidates(events_df: DataFrame) -> DataFrame:
        # Spark can skip Parquet pages using a stored boolean column, but not a TIMESTAMP_NTZ column.
        return events_df.where(
            recorded_since(synced - overlap) | ~has_recorded_at
        ).withColumn("is_new", recorded_since(synced))

    # Read the source once, so the partitions to scan are derived from exactly the rows being compared.
    observed_df = select_candidates(rows).observe(
        observation,
        F.transform(
            F.collect_set(F.when(has_recorded_at, day)), _day_partition_name
        ).alias("days"),
        F.count_if(has_recorded_at & day.isNull()).alias("undated"),
        F.count_if(~has_recorded_at).alias("unstamped"),
    )
    with materialized(observed_df) as incoming_df:
        metrics = observation.get
        changed_fingerprints = (
            _find_changed_fingerprints(name, incoming_df.where("NOT is_new"), table_dir)
            if metrics["unstamped"]
            else []
        )
        changed_partitions = [row.folder for row in changed_fingerprints]
        partitions = {*metrics["days"], *changed_partitions}
        if metrics["undated"]:
            partitions.add(f"{EVENT_DAY_COLUMN}={_NULL_PARTITION}")

        candidates_df = incoming_df.where(
            has_recorded_at | _day_partition_name(day).isin(changed_partitions)
        )
        if existing_partitions := sorted(partitions.intersection(table_dir.names())):
            existing_df = spark.read.schema(rows.schema).parquet(
                *(table_dir / partition for partition in existing_partitions)
            )
            _append_except_existing(
                name,
                candidates_df,
                select_candidates(existing_df.select(*rows.columns)),
                path,
            )
        elif partitions:
            _append_events(name, candidates_df, path)
    if changed_fingerprints:
        create_literal_df(spark, changed_fingerprints, _FINGERPRINT_SCHEMA).coalesce(
            1
        ).write.parquet(table_dir / _FINGERPRINTS_PATH, mode="append")


def _append_except_existing(
    name: str, incoming_df: DataFrame, existing_df: DataFrame, path: str
) -> None:
    """Append the incoming events that are not already stored, preserving duplicate counts.

    Stored events are newer than the watermark only after an interrupted sync, a rerun or a reload. Otherwise,
    new events cannot already be stored, so they skip the ``exceptAll``, which shuffles entire rows.
    """
    observation = Observation()
    with materialized(
        existing_df.observe(observation, F.count_if("is_new").alias("new"))
    ) as materialized_df:
        if observation.get["new"]:
            missing_df = incoming_df.exceptAll(materialized_df)
        else:
            missing_df = (
                incoming_df.where("NOT is_new")
                .exceptAll(materialized_df)
                .union(incoming_df.where("is_new"))
            )
        _append_events(name, missing_df, path)


def _append_events(name: str, events_df: DataFrame, path: str) -> None:
    dated_df = events_df.drop("is_new").withColumn(EVENT_DAY_COLUMN, event_day(name))
    partitioned_writer(dated_df, EVENT_DAY_COLUMN).parquet(path, mode="append")


def _day_partition_name(day: Column) -> Column:
    return F.concat(
        F.lit(f"{EVENT_DAY_COLUMN}="),
        F.coalesce(day.cast("string"), F.lit(_NULL_PARTITION)),
    )


def _find_changed_fingerprints(
    name: str, rows: DataFrame, table_dir: Folder
) -> list[Row]:
    """Collect the fingerprints of ``rows`` that are not already stored. There is at most one per day."""
    changed_df = _compute_fingerprints(name, rows)
    if table_dir.has(_FINGERPRINTS_PATH):
        changed_df = changed_df.subtract(
            rows.sparkSession.read.schema(_FINGERPRINT_SCHEMA).parquet(
                table_dir / _FINGERPRINTS_PATH
            )
        )
    return changed_df.collect()


def _compute_fingerprints(name: str, rows: DataFrame) -> DataFrame:
    """Return the count and sum of row hashes of the events with a null ``recorded_at``, per day partition."""
    columns = SOURCE_SCHEMAS[name].names
    # xxhash64 ignores nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    by_partition = rows.where(F.col("recorded_at").isNull()).groupBy(
        _day_partition_name(event_day(name)).alias("folder")
    )
    return by_partition.agg(
        F.count("*").alias("events"), F.sum(row_hash).alias("checksum")
    )


def _overwrite_day_partition(rows: DataFrame, path: str, day: date) -> None:
    if rows.isEmpty():
        _write_empty_partition(rows, path, day)
    else:
        overwrite_partitions(
            rows.withColumn(EVENT_DAY_COLUMN, F.lit(day)), path, EVENT_DAY_COLUMN
        )


def _write_empty_partition(template_df: DataFrame, path: str, day: date) -> None:
    template_df.limit(0).write.parquet(
        f"{path}/{EVENT_DAY_COLUMN}={day}", mode="overwrite"
    )
