"""Synthetic documents and helpers shared across the operator tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.session import create_literal_df

# Names of the operators' intermediate columns, plus one name that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "line",
    "words",
    "items",
    "repeats",
    "hit_words",
    "node",
    "size",
    "score",
    "start",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns)),
    )


def generate_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: tuple(row[1:]) for row in rows}


def run_sql(query: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the text tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir / name}.parquet')"
            )
        return connection.sql(query).to_arrow_table()
