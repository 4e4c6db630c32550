"""Export the current ratings as CSV for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastleg.operators.ratings import get_latest_rows
from lastleg.sources.csv_files import read_csv, write_csv


def export_latest_ratings(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the CSV export with each rider's latest history row, then read it back and return it."""
    write_csv(get_latest_rows(history_df), output_dir)
    return read_csv(history_df.sparkSession, output_dir)
