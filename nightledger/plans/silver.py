"""The five silver tables. Suspect values are nulled or flagged; columns without a cleaning rule pass through."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.parsing import (
    parse_amount,
    parse_timestamp,
    parse_whole_number,
)
from nightledger.operators import rules
from nightledger.operators.dedup import dedup_any, dedup_in_place, dedup_keep_first
from nightledger.operators.joins import lookup_join
from nightledger.schemas import (
    EXPECTED_COLUMNS,
    INVALID_COUNTRY,
    LOAD_ID,
    SOURCE_FILE,
    SOURCE_POSITION,
    VALID_CURRENCIES,
)
from nightledger.sources.raw import read_raw

# Sort columns for selecting a booking's latest version, in order of precedence. All are sorted descending.
VERSION_ORDER = ("landed_at", *EXPECTED_COLUMNS["bookings"][1:])

BOOKING_PARSERS = {
    "checkin_date": parse_timestamp,
    "checkout_date": parse_timestamp,
    "total_amount": parse_amount,
}
_LANDED_AT_PARSERS = {"landed_at": lambda column: column.try_cast("timestamp_ntz")}


def clean_hotels(raw: DataFrame, keep_null_country: bool = False) -> DataFrame:
    """Drop hotels whose country is the invalid sentinel or, by default, null, and parse the star rating."""
    hotels = rules.exclude_sentinel(
        rules.drop_technical_columns(raw), "country", INVALID_COUNTRY, keep_null_country
    )
    return rules.parse_columns(
        hotels, {"stars": parse_whole_number, **_LANDED_AT_PARSERS}
    )


def clean_rooms(raw: DataFrame) -> DataFrame:
    """Deduplicate rooms, keeping the first row in export order, and parse the maximum occupancy."""
    rooms = rules.drop_technical_columns(
        dedup_keep_first(raw, ["room_id"], _export_order(raw))
    )
    return rules.parse_columns(
        rooms, {"max_occupancy": parse_whole_number, **_LANDED_AT_PARSERS}
    )


def clean_customers(raw: DataFrame, stored: bool = False) -> DataFrame:
    """Deduplicate customers, keeping the first row in export order, and replace blank emails with null.

    Set ``stored`` for a materialised input. It is then scanned several times so that only rows with duplicate keys
    are shuffled.
    """
    deduplicate = dedup_in_place if stored else dedup_keep_first
    customers = rules.drop_technical_columns(
        deduplicate(raw, ["customer_id"], _export_order(raw))
    )
    return rules.parse_columns(
        rules.blank_to_null(customers, "email"), _LANDED_AT_PARSERS
    )


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Parse booking columns, swap inverted dates, and replace negative amounts and invalid currencies with null."""
    return (
        rules.parse_columns(
            rules.drop_technical_columns(raw), BOOKING_PARSERS | _LANDED_AT_PARSERS
        )
        .transform(rules.repair_interval, "checkin_date", "checkout_date")
        .transform(rules.negative_to_null, "total_amount")
        .transform(rules.restrict_to_domain, "currency", VALID_CURRENCIES)
    )


def parse_payments(raw: DataFrame) -> DataFrame:
    """Parse payment amounts, including refunds, and replace invalid currencies with null."""
    payments = rules.parse_columns(
        rules.drop_technical_columns(raw),
        {"amount": parse_amount, **_LANDED_AT_PARSERS},
    )
    return rules.restrict_to_domain(payments, "currency", VALID_CURRENCIES)


def payment_flags(
    amount: Column, booking_total: Column, null_as_false: bool = False
) -> dict[str, Column]:
    """Return the data quality flag expressions for a payment.

    ``dq_orphan`` is true if the booking total is null, even when the booking exists. ``dq_over_amount`` is
    evaluated per payment, not cumulatively, and is null if either amount is null unless ``null_as_false`` is set.
    """
    exceeds_total = amount > booking_total
    return {
        "dq_orphan": booking_total.isNull(),
        "dq_over_amount": (
            F.coalesce(exceeds_total, F.lit(False)) if null_as_false else exceeds_total
        ),
    }


def clean_payments(
    raw: DataFrame, bookings: DataFrame, null_as_false: bool = False
) -> DataFrame:
    """Left join payments to clean bookings and add quality flags. Duplicate booking ids fan out the payment."""
    booking_totals = bookings.select(
        "booking_id", F.col("total_amount").alias("_booking_total")
    )
    return (
        lookup_join(parse_payments(raw), booking_totals, ["booking_id"], "left")
        .withColumns(
            payment_flags(F.col("amount"), F.col("_booking_total"), null_as_false)
        )
        .drop("_booking_total")
    )


def latest_bookings(bookings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each clean booking with a non-null id: full rows, or the id and ``columns``.

    Tie-breakers after the last requested column cannot affect the result, so they are pruned.
    This keeps the long notes out of most shuffles.
    """
    sort_columns = VERSION_ORDER[
        : max(map(VERSION_ORDER.index, columns or VERSION_ORDER)) + 1
    ]
    bookings_with_id = rules.drop_null_rows(bookings, ["booking_id"])
    latest = dedup_keep_first(
        bookings_with_id,
        ["booking_id"],
        [F.desc_nulls_last(name) for name in sort_columns],
    )
    return latest.select("booking_id", *columns) if columns else latest


def enrich_bookings(
    bookings: DataFrame, rooms: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Join room and hotel attributes on the booking's own ids, dropping bookings that lack either match."""
    return lookup_join(lookup_join(bookings, rooms, ["room_id"]), hotels, ["hotel_id"])


def _export_order(raw: DataFrame) -> list[Column]:
    """Return the export sort order: the source row number if present, then the ingestion load id, file and position."""
    column_types = {
        "row_no": "long",
        LOAD_ID: "long",
        SOURCE_FILE: "string",
        SOURCE_POSITION: "long",
    }
    sort_order = [
        F.col(name).try_cast(data_type).asc_nulls_last()
        for name, data_type in column_types.items()
        if name in raw.columns
    ]
    if not sort_order:
        raise ValueError(
            f"The first exported row cannot be told without a row_no or {SOURCE_POSITION} column."
        )
    return sort_order


def silver_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid hotels."""
    return clean_hotels(read_raw(spark, data_dir, "hotels"))


def silver_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rooms, deduplicated to the first exported row per room."""
    return clean_rooms(read_raw(spark, data_dir, "rooms"))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean customers, deduplicated to the first exported row per customer."""
    return clean_customers(read_raw(spark, data_dir, "customers"))


def silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings, parsed and cleaned."""
    return clean_bookings(read_raw(spark, data_dir, "bookings"))


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, parsed but not joined to bookings, so each appears once."""
    return parse_payments(read_raw(spark, data_dir, "payments"))


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments with their orphan and over-amount flags."""
    return clean_payments(
        read_raw(spark, data_dir, "payments"), silver_bookings(spark, data_dir)
    )


def bookings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean bookings enriched with room and hotel attributes."""
    return enrich_bookings(
        silver_bookings(spark, data_dir),
        silver_rooms(spark, data_dir),
        silver_hotels(spark, data_dir),
    )


def rooms_dedup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per room, ignoring export order."""
    return dedup_any(
        read_raw(spark, data_dir, "rooms").select(*EXPECTED_COLUMNS["rooms"]),
        ["room_id"],
    )
