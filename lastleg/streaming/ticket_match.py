"""Join tickets to their rider's recently delivered orders so that complaints can be traced."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastleg.functions.eligibility import is_non_placeholder_rider
from lastleg.functions.times import calendar_day, time_slot
from lastleg.operators.joins import salted_join
from lastleg.periods import expand_by_offsets
from lastleg.session import run_concurrently
from lastleg.sources.day_table import (
    BY_DAY,
    collect_distinct_dates,
    overwrite_partitions,
    read_partitions,
)
from lastleg.sources.files import Folder
from lastleg.sources.schemas import DATE, LONG, TIME, build_schema
from lastleg.sources.tables import Tables
from lastleg.streaming.job import StreamJob

MAX_TICKET_DELAY = timedelta(hours=2)
_ORDERS_SCHEMA = build_schema(
    rider_id=LONG,
    order_id=LONG,
    seller_id=LONG,
    delivered_time=TIME,
    date=DATE,
    batch=LONG,
)
_TICKETS_SCHEMA = build_schema(
    rider_id=LONG, date_raised=TIME, category_id=LONG, date=DATE, batch=LONG
)
MATCHES_SCHEMA = build_schema(
    rider_id=LONG,
    date_raised=TIME,
    category_id=LONG,
    order_id=LONG,
    seller_id=LONG,
    delivered_time=TIME,
)


def match_tickets(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each ticket to its rider's orders delivered at most ``MAX_TICKET_DELAY`` before it.

    Timestamps are bucketed into slots of that width, and each ticket joins only its own and the previous slot.
    This turns the range join into an equi-join and avoids a per-rider cross product of tickets and orders.
    """
    raised_at = F.col("date_raised")
    slot = time_slot(raised_at, MAX_TICKET_DELAY)
    bucketed_tickets = tickets.withColumn("slot", F.explode(F.array(slot - 1, slot)))
    bucketed_orders = orders.withColumn(
        "slot", time_slot(F.col("delivered_time"), MAX_TICKET_DELAY)
    )
    candidate_pairs = salted_join(
        bucketed_orders, bucketed_tickets, ["rider_id", "slot"], spread_by="order_id"
    )
    delay = raised_at - F.col("delivered_time")
    return candidate_pairs.where(
        delay.between(F.lit(timedelta(0)), F.lit(MAX_TICKET_DELAY))
    )


class _JoinStateStore:
    """State for one side of the join, partitioned by date and batch. A replayed batch overwrites its partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def add(self, df: DataFrame, timestamp_col: str, batch_id: int) -> list[date]:
        """Write the rows with a non-null timestamp and return their distinct dates."""
        state_df = df.dropna(subset=timestamp_col).withColumns(
            {"date": calendar_day(F.col(timestamp_col)), "batch": F.lit(batch_id)}
        )
        overwrite_partitions(
            state_df.select(*self.schema.names), self.folder.path, "date", "batch"
        )
        # Collecting dates from the input would rescan all of the batch's sources. Partition values need no decoding.
        batch_glob = f"date=*/batch={batch_id}"
        if not self.folder.has_match(batch_glob):
            return []
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return collect_distinct_dates(reader.parquet(self.folder / batch_glob))

    def filled_before(self, days: Iterable[date], batch_id: int) -> list[date]:
        """Return the subset of ``days`` that has rows from an earlier batch."""
        return [
            day
            for day in days
            if set(self.folder.names(BY_DAY.name(day))) - {f"batch={batch_id}"}
        ]

    def read(self, days: Iterable[date], batch_filter: Column) -> DataFrame:
        """Read the partitions matching ``days`` and ``batch_filter``. All other partitions are pruned."""
        return (
            read_partitions(self.spark, self.folder, self.schema, days)
            .where(batch_filter)
            .drop("date", "batch")
        )


class TicketOrderMatchStream(StreamJob):
    """Writes each match once, in the batch where its second side arrives, with no limit on lateness."""

    streamed = ("tickets", "deliveries")

    def update(self, batch: Tables, batch_id: int) -> None:
        spark = self.tables.spark
        order_state = _JoinStateStore(spark, f"{self.folder}/orders", _ORDERS_SCHEMA)
        ticket_state = _JoinStateStore(spark, f"{self.folder}/tickets", _TICKETS_SCHEMA)
        has_rider = is_non_placeholder_rider(F.col("rider_id"), self.rules)
        new_orders = batch.deliveries.where(has_rider).withColumnRenamed(
            "id", "order_id"
        )
        order_days, ticket_days = run_concurrently(
            spark,
            lambda: order_state.add(new_orders, "delivered_time", batch_id),
            lambda: ticket_state.add(
                batch.tickets.where(has_rider), "date_raised", batch_id
            ),
        )

        # Join incrementally: new tickets against all orders, and earlier tickets against new orders.
        is_current_batch = F.col("batch") == batch_id
        new_ticket_matches = match_tickets(
            ticket_state.read(ticket_days, is_current_batch),
            order_state.read(expand_by_offsets(ticket_days, -1), F.lit(True)),
        )
        prior_ticket_days = ticket_state.filled_before(
            expand_by_offsets(order_days, 1), batch_id
        )
        candidate_order_days = expand_by_offsets(prior_ticket_days, -1).intersection(
            order_days
        )
        new_order_matches = match_tickets(
            ticket_state.read(prior_ticket_days, ~is_current_batch),
            order_state.read(candidate_order_days, is_current_batch),
        )
        matches = new_ticket_matches.select(*MATCHES_SCHEMA.names).union(
            new_order_matches.select(*MATCHES_SCHEMA.names)
        )
        matches.write.parquet(f"{self.folder}/pairs/batch={batch_id}", mode="overwrite")

    def result(self) -> DataFrame:
        return read_partitions(
            self.tables.spark,
            Folder(self.tables.spark, f"{self.folder}/pairs"),
            MATCHES_SCHEMA,
        )
