"""Schemas and business constants for the five exported entities."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values with a business meaning. All are matched exactly, without trimming or case folding.
CONFIRMED = "confirmed"
CANCELLED = "cancelled"
VALID_CURRENCIES = ("EUR", "USD", "GBP")
INVALID_COUNTRY = "XX"

# A payment can match a booking if it lands between 30 days before and 120 days after the booking.
DAYS_BEFORE_BOOKING = 30
DAYS_AFTER_BOOKING = 120

MONEY = DecimalType(18, 2)

# The columns in the source system's data contract, in file order.
EXPECTED_COLUMNS = {
    "hotels": ("hotel_id", "hotel_name", "stars", "country"),
    "rooms": (
        "room_id",
        "hotel_id",
        "room_type_code",
        "room_type_desc",
        "max_occupancy",
    ),
    "customers": ("customer_id", "first_name", "last_name", "email"),
    "bookings": (
        "booking_id",
        "customer_id",
        "hotel_id",
        "room_id",
        "checkin_date",
        "checkout_date",
        "total_amount",
        "currency",
        "status",
        "source",
        "notes",
    ),
    "payments": ("booking_id", "amount", "currency"),
}
ENTITIES = tuple(EXPECTED_COLUMNS)

# Payments have no primary key.
ENTITY_KEYS = {
    "hotels": "hotel_id",
    "rooms": "room_id",
    "customers": "customer_id",
    "bookings": "booking_id",
}

# Entities deduplicated by keeping the first exported row per key, which requires the export order.
ORDERED_ENTITIES = ("rooms", "customers")

# Metadata columns added during ingestion. Only the ingestion timestamp is propagated beyond bronze.
INGESTION_DATE = "ingestion_date"
RESCUED_DATA = "rescued_data"
SOURCE_FILE = "_source_file"
SOURCE_POSITION = "_source_place"
LOAD_ID = "_load_id"
BRONZE_METADATA_SCHEMA = (
    StructType()
    .add(RESCUED_DATA, "string")
    .add(SOURCE_FILE, "string")
    .add(SOURCE_POSITION, "long")
    .add(INGESTION_DATE, "timestamp")
)
TECHNICAL_COLUMNS = (
    RESCUED_DATA,
    "_rescued_data",
    SOURCE_FILE,
    SOURCE_POSITION,
    LOAD_ID,
    "row_no",
)

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

# Target types for the columns that are cast during cleaning. The other expected columns remain strings.
_CLEAN_TYPES = {
    "stars": "int",
    "max_occupancy": "int",
    "checkin_date": "timestamp_ntz",
    "checkout_date": "timestamp_ntz",
    "total_amount": MONEY.simpleString(),
    "amount": MONEY.simpleString(),
}
_SILVER_TYPES = {
    entity: {name: _CLEAN_TYPES.get(name, "string") for name in columns}
    | {"landed_at": "timestamp_ntz"}
    for entity, columns in EXPECTED_COLUMNS.items()
}
_SILVER_TYPES["payments"] |= {"dq_orphan": "boolean", "dq_over_amount": "boolean"}

_GOLD_TYPES = {
    "kpi_daily_revenue": {
        "date": "date",
        "gross_revenue": "double",
        "bookings_count": "bigint",
    },
    "kpi_cancellation_rate": {
        "source": "string",
        "total_bookings": "bigint",
        "cancelled": "bigint",
        "cancellation_rate_pct": "double",
    },
    "kpi_collection_rate": {
        "hotel_id": "string",
        "total_bookings_value": "double",
        "total_payments_value": "double",
        "collection_rate": "double",
    },
    "kpi_overbooking_alerts": {
        "room_id": "string",
        "booking_id_1": "string",
        "booking_id_2": "string",
        "overlap_start": "timestamp_ntz",
        "overlap_end": "timestamp_ntz",
    },
    "kpi_customer_value": {
        **dict.fromkeys(EXPECTED_COLUMNS["customers"], "string"),
        "bookings_count": "bigint",
        "revenue_sum": "double",
        "avg_ticket": "double",
    },
}

# Declared column types of the stored tables, by layer and table. Required to read the tables back from CSV.
DECLARED_TYPES = {SILVER: _SILVER_TYPES, GOLD: _GOLD_TYPES}

LANDING_LINES_SCHEMA = (
    StructType()
    .add("file_path", "string")
    .add("line_no", "long")
    .add("line_text", "string")
)
LANDING_HEADERS_SCHEMA = (
    StructType()
    .add("file_path", "string")
    .add("header_line", "long")
    .add("header_text", "string")
    .add("header", ArrayType(StringType()))
)


def string_schema(columns: Iterable[str]) -> StructType:
    """Return a schema with the given columns typed as strings."""
    return StructType([StructField(name, StringType()) for name in columns])


def raw_schema(entity: str) -> StructType:
    """Return an entity's expected columns as strings, plus ``landed_at`` and, for ordered entities, ``row_no``."""
    order_fields = (
        [StructField("row_no", LongType())] if entity in ORDERED_ENTITIES else []
    )
    return StructType(
        [
            *order_fields,
            *string_schema(EXPECTED_COLUMNS[entity]),
            StructField("landed_at", TimestampNTZType()),
        ]
    )


def bronze_table_comment(table: str) -> str:
    """Return the catalog comment for a bronze table."""
    return f"Raw {table}"
