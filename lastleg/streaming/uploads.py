"""Stream staged CSV files from a landing directory into the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastleg.plans.uploads import screen_lines
from lastleg.sources.day_table import (
    partitioned_writer,
    collect_distinct_dates,
    read_partitions,
)
from lastleg.sources.files import Folder
from lastleg.sources.history import HistoryStore
from lastleg.sources.schemas import DATE, LONG, RIDER_DAY_KEY, build_schema
from lastleg.sources.scratch import materialize, temporary_workspace
from lastleg.sources.uploads import (
    number_lines,
    winning_lines,
    with_file_place,
    with_read_order,
)
from lastleg.streaming.job import FILE_STREAM_OPTIONS, start_foreach_batch_query

_LEDGER_SCHEMA = build_schema(rider_id=LONG, date=DATE, file_id=LONG)


class UploadStream:
    """Ingests files in any arrival order, with the same result as loading them in file ID order.

    A ledger in ``folder`` records which file wrote each rider and date, so a late-arriving file cannot
    overwrite a newer one. Rejected lines go to ``<folder>/quarantine``. Both are append-only, and every
    step is idempotent. See ``number_lines`` for ``id_pattern``.
    """

    def __init__(
        self,
        spark: SparkSession,
        history: HistoryStore,
        folder: str,
        id_pattern: str | None = None,
    ) -> None:
        self.spark = spark
        self.history = history
        self.folder = folder
        self.id_pattern = id_pattern
        self.quarantine = f"{folder}/quarantine"

    def watch(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        line_sep: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query on ``landing_dir``. The default line separators are CR, LF and CRLF."""
        text_stream = self.spark.readStream.options(**FILE_STREAM_OPTIONS).text(
            landing_dir, lineSep=line_sep
        )
        return start_foreach_batch_query(
            with_file_place(text_stream), self._load, self.folder, trigger_interval
        )

    def _load(self, batch_df: DataFrame, _batch_id: int) -> None:
        ledger_dir = Folder(self.spark, f"{self.folder}/ledger")
        with temporary_workspace(self.spark, "batch") as workspace:
            lines_df = number_lines(
                materialize(with_read_order(batch_df), workspace), self.id_pattern
            )
            parsed_df = screen_lines(lines_df, self.quarantine, workspace)
            days = collect_distinct_dates(parsed_df)
            ledger_df = read_partitions(self.spark, ledger_dir, _LEDGER_SCHEMA, days)
            latest_file_ids = ledger_df.groupBy(*RIDER_DAY_KEY).agg(
                F.max("file_id").alias("loaded_from")
            )
            candidates_df = winning_lines(parsed_df).join(
                latest_file_ids, list(RIDER_DAY_KEY), "left"
            )
            upserts_df = materialize(
                candidates_df.where("loaded_from IS NULL OR loaded_from <= file_id"),
                workspace,
            )
            self.history.upsert(upserts_df, days)
            new_ledger_entries = upserts_df.where("NOT loaded_from <=> file_id").select(
                *_LEDGER_SCHEMA.names
            )
            partitioned_writer(new_ledger_entries, "date", "file_id").parquet(
                ledger_dir.path, mode="append"
            )
