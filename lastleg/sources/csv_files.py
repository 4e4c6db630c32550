"""Read and write ratings as RFC 4180-compatible CSV files that round-trip without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lastleg.sources.files import validate_overwrite_path
from lastleg.sources.schemas import RATINGS_SCHEMA

# Spark's defaults would escape quotes with a backslash and trim whitespace from city names.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(ratings_df: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Each file has a header, and nulls are written as empty fields."""
    writer = ratings_df.select(*RATINGS_SCHEMA.names).write.options(**_CSV_OPTIONS)
    writer.csv(validate_overwrite_path(ratings_df.sparkSession, path), mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType = RATINGS_SCHEMA
) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match the schema.

    For external files, use ``lastleg.sources.uploads``, which quarantines invalid lines instead.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # The city column is never null, so an empty field represents an empty string.
    return reader.csv(path).fillna({"city": ""})
