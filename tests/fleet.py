"""Builders for small test input tables. All names and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lastleg import Period, Tables
from lastleg.sources.schemas import MEASURE, RATINGS_SCHEMA, SCHEMAS

BUSINESS_DATE = date(2024, 1, 30)
RANDOM_FLEET_PERIOD = Period(BUSINESS_DATE - timedelta(6), BUSINESS_DATE + timedelta(4))
HOME, AWAY, HUB = 2, 3, 4
SHOP = 1
GROCER = 2
CHEMIST = 3
RETURNS = 4
TEST_SHOP = 5
COMPLAINT, REQUEST = 1, 2


def day(offset: int) -> date:
    """Return the business date plus ``offset`` days."""
    return BUSINESS_DATE + timedelta(offset)


def at(time_of_day: str, offset: int = 0) -> datetime:
    """Return the timestamp at ``time_of_day`` on the business date plus ``offset`` days."""
    return datetime.combine(day(offset), time.fromisoformat(time_of_day))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, converting decimals to floats."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_upload_line(**overrides: str) -> str:
    """Build a CSV line for rider 2 on the business date, with optional field overrides."""
    defaults = {
        "rider_id": "2",
        "cluster_id": "2",
        "city": "VELM",
        "date": str(BUSINESS_DATE),
    }
    return ",".join(
        (defaults | overrides).get(name, "") for name in RATINGS_SCHEMA.names
    )


def to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to Arrow using the table's declared schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


class Fleet:
    """Test data builder seeded with riders 2 to 9 (active, full-time, same cluster) and one outlet of each type."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        for cluster, name in {
            1: "Unassigned",
            HOME: "Old Town",
            AWAY: "Harbour",
            HUB: "North HUB",
        }.items():
            self.add("clusters", id=cluster, cluster_name=name)
        for rider in range(2, 10):
            self.rider(rider)
        self.add("sellers", id=SHOP, chain_id=101, outlet_name="Corner Shop")
        self.add("sellers", id=GROCER, chain_id=85, outlet_name="Grocer")
        self.add("sellers", id=CHEMIST, chain_id=1205, outlet_name="Chemist")
        self.add("sellers", id=RETURNS, outlet_name="Parcels REVERSE")
        self.add("sellers", id=TEST_SHOP, chain_id=101, outlet_name="Greatest Hits")
        self.add("merchant_sla", chain_id=101, delivered_sla=45)
        self.add("merchant_sla", chain_id=85, delivered_sla=75)
        self.add("ticket_categories", id=COMPLAINT, category="Late drop")
        self.add("ticket_categories", id=REQUEST, category="Payout ADDITION")

    def add(self, table: str, **row: object) -> dict:
        """Append a row, defaulting to an auto-incremented ``id`` if the table has that column."""
        if "id" in SCHEMAS[table].names:
            row.setdefault(
                "id", self.rows[table][-1]["id"] + 1 if self.rows[table] else 1
            )
        self.rows[table].append(row)
        return row

    def rider(
        self,
        rider: int,
        cluster: int | None = HOME,
        status: int | None = 1,
        **profile: object,
    ) -> None:
        self.add(
            "riders", id=rider, rider_id=100 + rider, cluster_id=cluster, status=status
        )
        defaults = {
            "first_name": "Rider",
            "last_name": str(rider),
            "city": "VELM",
            "role": "FT",
            "shift_type": 1,
        }
        self.add("rider_profiles", id=100 + rider, **defaults | profile)

    def order(
        self,
        rider: int | None = 2,
        start: datetime = at("12:00"),
        minutes: float | None = 30,
        **overrides: object,
    ) -> dict:
        end = None if minutes is None else start + timedelta(minutes=minutes)
        defaults = {"seller_id": SHOP, "cluster_id": HOME, "source": 1, "status": 5}
        timestamps = {"scheduled_time": start, "delivered_time": end}
        return self.add(
            "deliveries", rider_id=rider, **defaults | timestamps | overrides
        )

    def mark(
        self,
        rider: int | None = 2,
        on: date | None = BUSINESS_DATE,
        status: int | None = 0,
        hours: float | None = 9,
        **overrides,
    ) -> dict:
        attendance = {
            "attendancedate": on,
            "status": status,
            "total_working_hours": hours,
        }
        return self.add("attendance", rider_id=rider, **attendance | overrides)

    def ticket(
        self,
        rider: int | None = 2,
        raised: datetime | None = at("15:00"),
        category: int | None = COMPLAINT,
        **extra_fields,
    ) -> dict:
        return self.add(
            "tickets",
            rider_id=rider,
            date_raised=raised,
            category_id=category,
            **extra_fields,
        )

    def change(
        self,
        rider: int | None,
        effective_at: datetime | None,
        cluster: int | None = HOME,
        status: int | None = 1,
    ) -> dict:
        return self.add(
            "rider_changes",
            rider_id=rider,
            cluster_id=cluster,
            status=status,
            effective_at=effective_at,
        )

    def stored(self, rider: int = 2, on: date = day(-1), **values: object) -> dict:
        """Add a row to the rating history."""
        for name, value in values.items():
            if RATINGS_SCHEMA[name].dataType == MEASURE and value is not None:
                values[name] = Decimal(str(value))
        return self.add(
            "rating_history",
            rider_id=rider,
            date=on,
            **{"cluster_id": HOME, "city": "VELM"} | values,
        )

    @property
    def tables(self) -> Tables:
        """A snapshot of the rows added so far."""
        snapshot = {
            name: to_arrow_table(name, rows) for name, rows in self.rows.items()
        }
        return Tables(
            self.spark,
            lambda name: self.spark.createDataFrame(snapshot[name], SCHEMAS[name]),
        )

    def write(self, output_dir: Path) -> str:
        """Write all tables as Parquet files to ``output_dir`` and return its path."""
        output_dir.mkdir(exist_ok=True)
        for name, rows in self.rows.items():
            pq.write_table(to_arrow_table(name, rows), output_dir / f"{name}.parquet")
        return str(output_dir)


def make_random_fleet(spark: SparkSession, seed: int = 1) -> Fleet:
    """Generate skewed events over ``RANDOM_FLEET_PERIOD``: one rider, outlet and cluster each have at least a third."""
    fleet, rng = Fleet(spark), Random(seed)
    choice = rng.choice
    fleet.rider(1)
    fleet.rider(10, AWAY, city='O"R,V ', role="prt", shift_type=0, last_name=None)
    fleet.rider(11, city=None, role=" FT", shift_type=2)
    fleet.rider(12, HUB)
    fleet.rider(13, None)
    fleet.rider(14, status=None)
    fleet.add("riders", id=15, cluster_id=HOME, status=1)
    fleet.add("clusters")
    fleet.add("ticket_categories")
    fleet.add("sellers", chain_id=85, outlet_name="Grocer reverse")
    fleet.add("sellers", chain_id=101)
    fleet.add("sellers", outlet_name="Café Zoë")
    for chain_id, sla in [(101, 50), (101, None), (85, 75), (None, 5)]:
        fleet.add("merchant_sla", chain_id=chain_id, delivered_sla=sla)

    def sample_recorded_at(event_date: date) -> datetime | None:
        return choice(
            [
                None,
                *(
                    datetime.combine(event_date + timedelta(delay_days), time(23))
                    for delay_days in (0, 0, 0, 0, 0, 1, 9)
                ),
            ]
        )

    for event_date in RANDOM_FLEET_PERIOD:
        midnight = datetime.combine(event_date, time())
        for rider in [*range(1, 17), None]:
            for _ in range(choice([0, 1, 1, 1, 1, 1, 2, 3])):
                status = choice([0] * 9 + [1, 2, 2, 3, 4, 4, 5, 6, None])
                hours = choice([None, -1, 3.99, 4, 7.25, 8.46, 8.5, 9, 13, 13.01])
                fleet.mark(
                    rider,
                    choice([event_date] * 40 + [None]),
                    status,
                    hours,
                    recorded_at=sample_recorded_at(event_date),
                )
            for _ in range(30 if rider == 2 else choice([0, 1, 3, 5, 8])):
                order = fleet.order(
                    rider,
                    midnight
                    + timedelta(
                        minutes=30 * rng.randrange(48),
                        microseconds=choice([0, 0, 0, 1]),
                    ),
                    choice(
                        [None, -0.5, -7, 0, 30, 30, 45.99, 46, 60, 61, 75, 120, 3000]
                    ),
                    seller_id=(
                        GROCER
                        if rider in (3, 10)
                        else choice([SHOP] * 9 + [*range(2, 10), None])
                    ),
                    cluster_id=choice(
                        [AWAY if rider == 10 else HOME] * 20
                        + [1, AWAY, AWAY, HUB, 5, 99, None]
                    ),
                    source=choice([1] * 8 + [9, None]),
                    status=choice([5] * 12 + [0, 6, 7, 8, None]),
                    recorded_at=sample_recorded_at(event_date),
                )
                if rng.random() < 0.1:
                    overrides = choice([{}, {}, {"scheduled_time": None}])
                    fleet.add(
                        "deliveries", **order | {"id": order["id"] + 1} | overrides
                    )
            raised_at = midnight + timedelta(minutes=30 * rng.randrange(48))
            for _ in range(choice([0, 0, 0, 0, 1, 2, 20])):
                category = choice([COMPLAINT] * 6 + [REQUEST, 3, 99, None])
                fleet.ticket(
                    rider,
                    choice([raised_at] * 20 + [None]),
                    category,
                    recorded_at=sample_recorded_at(event_date),
                )

    for event_date, status in zip(
        RANDOM_FLEET_PERIOD, [1, 2, 3, 4, 2, 5, 0, 2, 2, 4, None], strict=True
    ):
        fleet.mark(17, event_date, status)

    for event_date in Period.ending(BUSINESS_DATE, 18):
        for rider in range(2, 17):
            if event_date != day(-9) and rng.random() < (
                0.5 if event_date == BUSINESS_DATE else 0.9
            ):
                measures = {
                    "attendance_status": choice([0, 0, 0, 0, 0, 1, 2]),
                    "score": choice([rng.randrange(400, 800)] * 9 + [9990, -1360]) / 10,
                    "count": rng.randrange(6),
                    "weighted_score": choice(
                        [61.8, 61.8, 200, rng.randrange(-400, 1800) / 10]
                    ),
                    "rating": rng.randrange(-5, 51) / 10,
                    "total_hours": 9,
                }
                non_null_measures = {
                    name: value
                    for name, value in measures.items()
                    if rng.random() < 0.9
                }
                fleet.stored(
                    rider,
                    event_date,
                    cluster_id=choice([HOME] * 6 + [AWAY]),
                    city=choice(["VELM", "velm "]),
                    **non_null_measures,
                )

    for rider in [*range(1, 8), *range(10, 17), None] * 6:
        effective_at = at(
            choice(["00:00", "12:00", "23:59:59.999999"]),
            choice([-400, -40, -5, -3, -3, 0, 0, 2, 9]),
        )
        cluster_and_status = choice([HOME] * 5 + [AWAY, AWAY, HUB, None]), choice(
            [1] * 6 + [0, None]
        )
        fleet.change(rider, choice([effective_at] * 15 + [None]), *cluster_and_status)
    return fleet
