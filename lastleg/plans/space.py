"""Report how much of the rating history's storage is used by superseded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.plans.uploads import run_upload
from lastleg.sources.day_table import DATE_COLUMN, DatePartitionedTable, read_partitions
from lastleg.sources.history import create_scratch_history
from lastleg.sources.scratch import temporary_workspace
from lastleg.sources.tables import Tables


def audit_space(table: DatePartitionedTable) -> DataFrame:
    """Count, per date, the ``live_rows`` visible to readers and the superseded ``spent_rows`` in ``spent_folders``.

    Counts come from the Parquet footers. The audit is read-only and raises if the table has an incomplete write.
    """
    table.check_settled()
    df = read_partitions(table.spark, table.folder, table.schema).select(
        DATE_COLUMN, F.lit(True).alias("live")
    )
    if superseded_dirs := table.spent_folders():
        superseded_df = (
            table.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*superseded_dirs)
        )
        partition_date = F.regexp_extract(
            "_metadata.file_path", f"/{DATE_COLUMN}=([^/]+)/[^/]+$", 1
        ).try_cast("date")
        df = df.union(superseded_df.select(partition_date, F.lit(False)))
    is_live = F.col("live")
    return df.groupBy(DATE_COLUMN).agg(
        F.count_if(is_live).alias("live_rows"), F.count_if(~is_live).alias("spent_rows")
    )


def history_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files into a copy of the history and return live and superseded row counts per date."""
    tables = Tables.from_parquet(spark, data_dir)
    history = create_scratch_history(spark, tables.rating_history)
    with temporary_workspace(spark, "quarantine") as quarantine_dir:
        run_upload(tables.rating_uploads, history, quarantine_dir.path)
    return audit_space(history.table)
