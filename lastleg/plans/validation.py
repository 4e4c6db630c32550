"""Validate key uniqueness, referential integrity and event times in the source tables before rating."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.operators.joins import lookup_join
from lastleg.session import create_literal_df, run_concurrently
from lastleg.sizes import broadcast_reference_table
from lastleg.sources.files import validate_overwrite_path
from lastleg.sources.schemas import REFERENCE_TABLES, EVENT_TIME_COLUMNS, SOURCE_SCHEMAS
from lastleg.sources.scratch import create_workspace
from lastleg.sources.tables import Tables, table_path

DUPLICATE_KEY = "repeated_key"
# Table name -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    "deliveries": {
        "rider_id": "riders",
        "seller_id": "sellers",
        "cluster_id": "clusters",
    },
    "attendance": {"rider_id": "riders"},
    "tickets": {"rider_id": "riders", "category_id": "ticket_categories"},
    "riders": {"rider_id": "rider_profiles", "cluster_id": "clusters"},
    "merchant_sla": {},
}


class ValidationError(ValueError):
    """Raised when strict validation finds duplicate keys."""


class TableValidator:
    """Data quality checks for one table, combined so they can be evaluated in a single pass."""

    def __init__(self, tables: Tables, name: str) -> None:
        self._table = self._rows = tables[name]
        self.fails: dict[str, Column] = {}
        for column, parent_table in FOREIGN_KEYS[name].items():
            self._check_reference(
                column, tables[parent_table], parent_table in REFERENCE_TABLES
            )
        if name in EVENT_TIME_COLUMNS:
            self.fails["null_day"] = F.col(EVENT_TIME_COLUMNS[name]).isNull()
        if name == "deliveries":
            self.fails["negative_duration"] = F.col("delivered_time") < F.col(
                "scheduled_time"
            )
        elif name == "attendance":
            self._check_repeated_markings()
        elif name == "merchant_sla":
            self._check_repeated_limits()

    def offending_rows(self) -> DataFrame:
        """Return each invalid row once per failed check, labeled with ``check_name``."""
        failures = F.array(
            *(F.when(condition, check) for check, condition in self.fails.items())
        )
        invalid_df = self._rows.where(reduce(or_, self.fails.values()))
        return invalid_df.select(
            *self._table.columns,
            F.explode(F.array_compact(failures)).alias("check_name"),
        )

    def _check_reference(
        self, column: str, parent_df: DataFrame, is_reference_table: bool
    ) -> None:
        match_column = f"known_{column}"
        ids_df = parent_df.select(
            F.col("id").alias(column), F.lit(True).alias(match_column)
        )
        self._rows = (
            self._rows.join(broadcast_reference_table(ids_df), column, "left")
            if is_reference_table
            else self._beside(ids_df, [column])
        )
        self.fails[f"null_{column}"] = F.col(column).isNull()
        self.fails[f"unknown_{column}"] = (
            F.col(column).isNotNull() & F.col(match_column).isNull()
        )

    def _check_repeated_markings(self) -> None:
        keys = ["rider_id", "attendancedate"]
        id_bounds_df = (
            self._table.dropna(subset=keys)
            .groupBy(*keys)
            .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        )
        self._rows = self._beside(
            id_bounds_df.where(F.col("first") < F.col("last")), keys
        )
        self.fails[DUPLICATE_KEY] = F.col("id") > F.col("first")

    def _check_repeated_limits(self) -> None:
        sla_window = Window.partitionBy("chain_id").orderBy(
            F.asc_nulls_last("delivered_sla")
        )
        self._rows = self._rows.withColumn("entry", F.row_number().over(sla_window))
        self.fails[DUPLICATE_KEY] = F.col("chain_id").isNotNull() & (F.col("entry") > 1)

    def _beside(self, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
        # Tickets have no id and may be exact duplicates, so distribute them by input partition ID.
        distribute_by = "id" if "id" in self._table.columns else F.spark_partition_id()
        return lookup_join(
            self._rows,
            lookup_df,
            join_keys,
            "left",
            spread_by=distribute_by,
            sample_from=self._table,
        )


def run_validation(tables: Tables, quarantine: str, strict: bool = False) -> DataFrame:
    """Write each table's offending rows to ``<quarantine>/<table>_offending.parquet``, and count them per check.

    With ``strict``, repeated keys then raise. The rating jobs settle them by rule and do not need that.
    """
    tables.open(*SOURCE_SCHEMAS)
    validators = {name: TableValidator(tables, name) for name in FOREIGN_KEYS}

    def quarantine_rows(name: str, validator: TableValidator) -> DataFrame:
        path = validate_overwrite_path(
            tables.spark, table_path(quarantine, f"{name}_offending")
        )
        validator.offending_rows().write.parquet(path, mode="overwrite")
        return (
            tables.spark.read.schema("check_name string")
            .parquet(path)
            .withColumn("table_name", F.lit(name))
        )

    violation_dfs = run_concurrently(
        tables.spark, *(partial(quarantine_rows, *item) for item in validators.items())
    )
    counts_df = (
        reduce(DataFrame.unionByName, violation_dfs)
        .groupBy("table_name", "check_name")
        .count()
    )
    violation_counts = {
        (name, check): count for name, check, count in counts_df.collect()
    }

    tables_with_duplicates = sorted(
        name for name, check in violation_counts if check == DUPLICATE_KEY
    )
    if strict and tables_with_duplicates:
        raise ValidationError(
            f"repeated keys in {', '.join(tables_with_duplicates)}; the rows are in {quarantine}"
        )
    checks = [
        (name, check)
        for name, validator in validators.items()
        for check in validator.fails
    ]
    return create_literal_df(
        tables.spark,
        [
            (*check, violation_counts.get(check, 0), check not in violation_counts)
            for check in checks
        ],
        "table_name string, check_name string, violations bigint, passed boolean",
    )


def input_validation(
    spark: SparkSession,
    data_dir: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the source rows that fail each uniqueness, foreign key and event time check."""
    quarantine = quarantine or create_workspace(spark, "quarantine").path
    return run_validation(Tables.from_parquet(spark, data_dir), quarantine, strict)
