"""Schema definitions for all tables.

``riders.rider_id`` references ``rider_profiles``; every other ``rider_id`` references ``riders``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MEASURE = DecimalType(5, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# n_order_count is the weighted order volume, delivery_sla is the weighted on-time order count,
# percent_delivery_sla is their ratio, and count is the number of days included in weighted_score.
RATINGS_SCHEMA = build_schema(
    rider_id=LONG,
    cluster_id=LONG,
    city=TEXT,
    date=DATE,
    attendance_status=INT,
    total_hours=INT,
    order_per_hour=MEASURE,
    n_order_count=INT,
    ecom_orders=INT,
    bb_orders=INT,
    pharmacy_orders=INT,
    other_orders=INT,
    delivery_sla=MEASURE,
    percent_delivery_sla=MEASURE,
    tickets_count=INT,
    score=MEASURE,
    count=INT,
    weighted_score=MEASURE,
    rating=MEASURE,
)
RIDER_DAY_KEY = ("rider_id", "date")
REQUIRED_COLUMNS = ("rider_id", "cluster_id", "city", "date")
# Computed and reported as doubles, but stored in the history as narrower types.
DOUBLE_COLUMNS = (
    "total_hours",
    "order_per_hour",
    "n_order_count",
    "delivery_sla",
    "percent_delivery_sla",
    "score",
    "weighted_score",
    "rating",
)
REPORTED_RATINGS_SCHEMA = build_schema(
    **{
        f.name: DOUBLE if f.name in DOUBLE_COLUMNS else f.dataType
        for f in RATINGS_SCHEMA
    }
)

SOURCE_SCHEMAS = {
    "deliveries": build_schema(
        id=LONG,
        rider_id=LONG,
        seller_id=LONG,
        cluster_id=LONG,
        source=INT,
        status=INT,
        scheduled_time=TIME,
        delivered_time=TIME,
        recorded_at=TIME,
    ),
    "attendance": build_schema(
        id=LONG,
        rider_id=LONG,
        attendancedate=DATE,
        status=INT,
        total_working_hours=DOUBLE,
        recorded_at=TIME,
    ),
    "tickets": build_schema(
        rider_id=LONG,
        date_raised=TIME,
        category_id=LONG,
        remarks=TEXT,
        recorded_at=TIME,
    ),
    "riders": build_schema(id=LONG, rider_id=LONG, cluster_id=LONG, status=INT),
    "rider_profiles": build_schema(
        id=LONG, first_name=TEXT, last_name=TEXT, city=TEXT, role=TEXT, shift_type=INT
    ),
    "sellers": build_schema(id=LONG, chain_id=LONG, outlet_name=TEXT),
    "merchant_sla": build_schema(chain_id=LONG, delivered_sla=INT),
    "clusters": build_schema(id=LONG, cluster_name=TEXT),
    "ticket_categories": build_schema(id=LONG, category=TEXT),
}
SCHEMAS = {
    **SOURCE_SCHEMAS,
    "rating_history": RATINGS_SCHEMA,
    "rating_uploads": build_schema(file_id=LONG, line_no=INT, line=TEXT),
    "rider_changes": build_schema(
        id=LONG,
        rider_id=LONG,
        cluster_id=LONG,
        status=INT,
        effective_at=TIME,
        recorded_at=TIME,
    ),
}

# Lookup tables whose size does not grow with business volume.
REFERENCE_TABLES = ("merchant_sla", "clusters", "ticket_categories")
# The event-time column of each event table.
EVENT_TIME_COLUMNS = {
    "deliveries": "scheduled_time",
    "attendance": "attendancedate",
    "tickets": "date_raised",
}
# The partition column of date-partitioned event tables.
EVENT_DAY_COLUMN = "event_day"


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def check_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise if any expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
