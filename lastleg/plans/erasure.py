"""Erase riders, such as those with closed accounts, from a directory of tables.

The output is a new directory in which no file contains their data: only live rows are copied, not superseded or
staged copies. The source directory is never modified. The operator removes it after pointing the jobs at the new
one, so an incorrect rider list cannot cause data loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.functions.eligibility import is_non_placeholder_rider
from lastleg.operators.joins import lookup_join
from lastleg.plans.snapshot import land_table
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.session import run_concurrently
from lastleg.sources.day_table import BY_DAY, DATE_COLUMN, partitioned_writer
from lastleg.sources.files import Folder, TempFolder
from lastleg.sources.schemas import EVENT_TIME_COLUMNS, SCHEMAS
from lastleg.sources.scratch import materialize, materialized, temporary_workspace
from lastleg.sources.tables import Tables, event_day

_RIDER_OWNED_TABLES = ("attendance", "tickets", "rider_changes", "rating_history")
PERSONAL_TABLES = ("riders", "rider_profiles", "deliveries", *_RIDER_OWNED_TABLES)
# Contains one empty marker file, named after the count and checksum of the erased rider IDs.
_ERASED_DIR = "_erased"


def select_closed_riders(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ``rider_id`` of each closed account, excluding the placeholder rider for unassigned orders."""
    is_closed = (
        F.col("status") == rules.closed_rider_status
    ) & is_non_placeholder_rider(F.col("id"), rules)
    return tables.riders.where(is_closed).select(F.col("id").alias("rider_id"))


def erase_riders(tables: Tables, rider_ids_df: DataFrame) -> Tables:
    """Return the tables without the given riders' rows. Their orders are kept with a null ``rider_id``.

    The rider IDs must be distinct. A profile is removed only if every account that references it is erased.
    Rows with a null or unknown rider ID are kept.
    """

    def erase_from_table(name: str) -> DataFrame:
        df = tables[name]
        if name in _RIDER_OWNED_TABLES:
            return lookup_join(
                df,
                rider_ids_df,
                "rider_id",
                "left_anti",
                spread_by=F.struct(*df.columns),
            )
        if name == "deliveries":
            flagged_df = lookup_join(
                df,
                rider_ids_df.withColumn("erased", F.lit(True)),
                "rider_id",
                "left",
                spread_by="id",
            )
            return flagged_df.withColumn(
                "rider_id", F.when(F.col("erased").isNull(), F.col("rider_id"))
            )
        if name == "riders":
            return df.join(rider_ids_df.toDF("id"), "id", "left_anti")
        if name == "rider_profiles":
            accounts_df = tables.riders.join(
                rider_ids_df.toDF("erased"), F.col("id") == F.col("erased"), "left"
            )
            by_profile = accounts_df.groupBy(F.col("rider_id").alias("id"))
            erased_profiles_df = by_profile.agg(
                F.every(F.col("erased").isNotNull()).alias("only_theirs")
            ).where("only_theirs")
            return df.join(erased_profiles_df, "id", "left_anti")
        return df

    return Tables(tables.spark, erase_from_table)


def run_erasure(
    spark: SparkSession, source: str, riders_df: DataFrame, target: str
) -> None:
    """Copy the tables from ``source`` to ``target``, erasing the riders in the ``rider_id`` column of ``riders_df``.

    Staged CSV lines are not copied, because unparseable lines could refer to any rider. Each table is published
    atomically, so rerunning resumes an interrupted run and is a no-op after a completed one. Raises
    ``FileExistsError`` if ``target`` contains unrelated data or output from an erasure of different riders.
    """
    source_dir = Folder(spark, source)
    target_dir = Folder(spark, target)
    with materialized(
        riders_df.select(F.col("rider_id").cast("long")).dropna().distinct()
    ) as rider_ids_df:
        count, checksum = rider_ids_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("rider_id"))
        ).first()
        marker = f"{_ERASED_DIR}/{count}_{checksum or 0}"
        if set(target_dir.names()) - {_ERASED_DIR} and not target_dir.has(marker):
            raise FileExistsError(
                f"{target} is neither empty nor this erasure's own, and is left as it is"
            )
        target_dir.touch(marker)
        table_names = [
            name
            for name in SCHEMAS
            if name != "rating_uploads" and source_dir.has(f"{name}.parquet")
        ]
        _write_tables(
            erase_riders(Tables.from_parquet(spark, source), rider_ids_df),
            table_names,
            target_dir,
        )


def rider_erasure(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Erase closed accounts from a temporary copy and return before/after row counts per table and date."""
    tables = Tables.from_parquet(spark, data_dir)
    with temporary_workspace(spark, "erasure") as workspace:
        before_dir = workspace / "before"
        after_dir = workspace / "after"
        _write_tables(tables, PERSONAL_TABLES, Folder(spark, before_dir))
        run_erasure(spark, before_dir, select_closed_riders(tables, rules), after_dir)

        is_after = F.col("folder") == after_dir
        id_dfs = (
            _read_dated_ids(spark, folder, name)
            for folder in (before_dir, after_dir)
            for name in PERSONAL_TABLES
        )
        counts_df = (
            reduce(DataFrame.union, id_dfs)
            .groupBy("table_name", "date")
            .agg(
                F.count_if(~is_after).alias("rows_before"),
                F.count_if(is_after).alias("rows_after"),
                F.count_distinct(F.when(is_after, F.col("id"))).alias("ids_after"),
            )
        )
        return materialize(counts_df)


def _write_tables(tables: Tables, table_names: Sequence[str], folder: Folder) -> None:
    missing_tables = [name for name in table_names if not folder.has(f"{name}.parquet")]
    run_concurrently(
        tables.spark,
        *(partial(_write_table, tables, name, folder) for name in missing_tables),
    )


def _write_table(tables: Tables, name: str, folder: Folder) -> None:
    df = tables[name]
    staging_dir = TempFolder(tables.spark, folder.path, "_staged")
    try:
        if name == "rating_history":
            partitioned_writer(df, DATE_COLUMN).parquet(staging_dir / name)
            if not BY_DAY.stored(Folder(tables.spark, staging_dir / name)):
                df.limit(0).drop(DATE_COLUMN).write.parquet(
                    staging_dir / f"{name}/{BY_DAY.name(date.min)}"
                )
        else:
            land_table(name, df, staging_dir / name)
        folder.move(f"{staging_dir.name}/{name}", f"{name}.parquet")
    finally:
        staging_dir.discard()


def _read_dated_ids(spark: SparkSession, folder: str, name: str) -> DataFrame:
    id_col = F.col("id" if name in ("riders", "rider_profiles") else "rider_id")
    df = Tables.from_parquet(spark, folder)[name].select(
        F.lit(name), _partition_date(name), id_col, F.lit(folder)
    )
    return df.toDF("table_name", "date", "id", "folder")


def _partition_date(name: str) -> Column:
    if name in EVENT_TIME_COLUMNS:
        return event_day(name)
    return F.col(DATE_COLUMN) if name == "rating_history" else F.lit(None).cast("date")
