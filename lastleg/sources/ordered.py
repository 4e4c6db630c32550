"""Globally sorted datasets and row numbering without a single-partition window."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastleg.session import create_literal_df
from lastleg.sizes import broadcast_reference_table
from lastleg.sources.files import validate_overwrite_path
from lastleg.sources.scratch import create_workspace

# Part file names encode the writing task's partition ID and its file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def write_sorted(df: DataFrame, sort_keys: Sequence[Column | str], path: str) -> None:
    """Overwrite the dataset at ``path`` with ``df``, sorted within and across files."""
    df.orderBy(*sort_keys).write.parquet(
        validate_overwrite_path(df.sparkSession, path), mode="overwrite"
    )


def read_with_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_sorted`` and add a consecutive, 1-based ``position`` column.

    Each position is the row's index in its file, offset by the row counts of the preceding files, so
    only one count per file is collected and broadcast.
    """
    metadata_columns = {
        "_file": F.col("_metadata.file_name"),
        "_index": F.col("_metadata.row_index"),
    }
    df = spark.read.schema(schema).parquet(path).withColumns(metadata_columns)
    row_counts = dict(df.groupBy("_file").count().collect())
    files = sorted(
        row_counts,
        key=lambda name: tuple(map(int, _PART_FILE_PATTERN.match(name).groups())),
    )
    offsets = accumulate((row_counts[name] for name in files), initial=1)
    offsets_df = create_literal_df(
        spark, zip(files, offsets), "_file string, _first bigint"
    )
    position = (F.col("_first") + F.col("_index")).alias("position")
    return df.join(broadcast_reference_table(offsets_df), "_file").select(
        position, *schema.names
    )


def with_position(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Add a global row number, ``position``, by writing a sorted copy to the checkpoint directory."""
    path = create_workspace(df.sparkSession, "sorted").path
    write_sorted(df, sort_keys, path)
    return read_with_position(df.sparkSession, path, df.schema)
