"""Read and write the daily report, stored as two sorted Parquet datasets in one directory.

``ratings`` holds each rider's latest rating sorted by score, and ``raw_data`` holds the two underlying days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.session import run_concurrently
from lastleg.sources.ordered import read_with_position, write_sorted
from lastleg.sources.schemas import REPORTED_RATINGS_SCHEMA, RIDER_DAY_KEY

RATINGS_DATASET = "ratings"
DETAIL_DATASET = "raw_data"


def score_order(descending: bool = False) -> list[Column]:
    """Return sort keys for smoothed score, nulls last. Defaults to ascending so riders needing attention come first."""
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    return [direction("weighted_score"), F.asc("rider_id")]


def write_report(
    ratings: DataFrame, detail: DataFrame, folder: str, descending: bool = False
) -> None:
    """Overwrite both report datasets in ``folder``."""
    columns = REPORTED_RATINGS_SCHEMA.names
    run_concurrently(
        ratings.sparkSession,
        lambda: write_sorted(
            ratings.select(*columns),
            score_order(descending),
            f"{folder}/{RATINGS_DATASET}",
        ),
        lambda: write_sorted(
            detail.select(*columns), RIDER_DAY_KEY, f"{folder}/{DETAIL_DATASET}"
        ),
    )


def read_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read one report dataset without adding row positions."""
    return spark.read.schema(REPORTED_RATINGS_SCHEMA).parquet(f"{folder}/{dataset}")


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Union both datasets, tagging each row with its ``dataset`` and its ``position`` within it."""

    def read_numbered_dataset(dataset: str) -> DataFrame:
        df = read_with_position(spark, f"{folder}/{dataset}", REPORTED_RATINGS_SCHEMA)
        return df.select(F.lit(dataset).alias("dataset"), "*")

    ratings, detail = run_concurrently(
        spark,
        lambda: read_numbered_dataset(RATINGS_DATASET),
        lambda: read_numbered_dataset(DETAIL_DATASET),
    )
    return ratings.unionByName(detail)
