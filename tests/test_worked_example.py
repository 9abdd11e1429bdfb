"""Tests for cleaning, KPIs and price features on a small synthetic dataset with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from nightledger.models.features import price_features
from nightledger.plans import kpis, silver
from nightledger.plans.reconciliation import age_receivables
from nightledger.schemas import EXPECTED_COLUMNS, DECLARED_TYPES, GOLD, SILVER
from nightledger.sources.raw import read_raw
from tests.compare import assert_same_rows, collect_rows
from tests.exports import write_exports

EXPORTS = {
    "hotels": [
        ("HA", "Alpha", "4", "IT"),
        ("HB", "Beta", "3", "XX"),
        ("HC", "Gamma", "5", None),
    ],
    "rooms": [
        ("A1", "HA", "STD", "Standard", "2"),
        ("A2", "HA", "STE", "Suite", "4 "),
        ("B1", "HB", "DLX", "Deluxe", "3"),
        ("C1", "HC", "STD", "Standard", "2"),
        ("A1", "HA", "DLX", "Deluxe", "3"),
    ],
    "customers": [
        ("u1", "Ada", "One", "u1@example.com"),
        ("u2", "Bo", "Two", "  "),
        ("u3", "Cy", "Three", "\t"),
        ("u4", "Di", "Four", "u4@example.com"),
        ("u1", "Ada", "One", "late@example.com"),
    ],
    "bookings": [
        (
            "b1",
            "u1",
            "HA",
            "A1",
            "2024-03-04",
            "2024-03-08",
            "400.00",
            "EUR",
            "confirmed",
            "web",
        ),
        (
            "b2",
            "u2",
            "HA",
            "A1",
            "2024-03-10",
            "2024-03-06",
            "100.00",
            "USD",
            "cancelled",
            "web",
        ),
        (
            "b3",
            "u1",
            "HA",
            "A1",
            "2024-03-10",
            "2024-03-12",
            "200.00",
            "eur",
            "confirmed",
            "web",
        ),
        (
            "b4",
            "u3",
            "HC",
            "C1",
            "2024-03-05",
            "2024-03-06",
            "-0.50",
            "EUR",
            "confirmed",
            "agency",
        ),
        (
            "b5",
            "u2",
            "HA",
            "A2",
            "not-a-date",
            "2024-03-09",
            "50.00",
            "GBP",
            "confirmed",
            None,
        ),
        (
            "b6",
            "u9",
            "HB",
            "B1",
            "2024-03-04",
            "2024-03-05",
            "80.00",
            "XXX",
            "confirmed",
            "agency",
        ),
        (
            "b7",
            "u1",
            "HA",
            "A1",
            "2024-03-05",
            "2024-03-05",
            "0.00",
            "EUR",
            "pending",
            "agency",
        ),
    ],
    "payments": [
        ("b1", "95.00", "EUR"),
        ("b1", "400.00", "XXX"),
        ("b2", "105.00", "USD"),
        ("b4", "10.00", "EUR"),
        ("b0", "20.00", "EUR"),
        ("b3", None, "EUR"),
    ],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    tables = {
        name: [dict(zip(EXPECTED_COLUMNS[name], row)) for row in rows]
        for name, rows in EXPORTS.items()
    }
    return write_exports(tmp_path_factory.mktemp("example"), **tables)


def march_datetime(day):
    return datetime(2024, 3, day)


def test_hotels_with_null_country_are_kept_only_when_enabled(spark, exports):
    raw_df = read_raw(spark, exports, "hotels")
    assert_same_rows(
        silver.clean_hotels(raw_df).select("hotel_id", "stars"), [("HA", 4)]
    )
    assert_same_rows(
        silver.clean_hotels(raw_df, keep_null_country=True).select("hotel_id"),
        [("HA",), ("HC",)],
    )


def test_deduplication_keeps_first_exported_row(spark, exports):
    assert_same_rows(
        silver.silver_customers(spark, exports).select("customer_id", "email"),
        [
            ("u1", "u1@example.com"),
            ("u2", None),
            ("u3", None),
            ("u4", "u4@example.com"),
        ],
    )
    assert_same_rows(
        silver.silver_rooms(spark, exports).select("room_id", "max_occupancy"),
        [("A1", 2), ("A2", 4), ("B1", 3), ("C1", 2)],
    )


def test_deduplication_requires_row_no_column(spark, exports):
    with pytest.raises(ValueError, match="row_no"):
        silver.clean_rooms(read_raw(spark, exports, "rooms").drop("row_no"))


def test_dedup_any_keeps_one_intact_source_row_per_room(spark, awkward):
    raw_rows = collect_rows(
        read_raw(spark, awkward, "rooms").select(*EXPECTED_COLUMNS["rooms"])
    )
    deduplicated_rows = collect_rows(silver.rooms_dedup_any(spark, awkward))
    assert set(deduplicated_rows) <= set(raw_rows)
    assert_same_rows(
        [row[:1] for row in deduplicated_rows], {row[:1] for row in raw_rows}
    )


def test_invalid_booking_values_are_cleaned(spark, exports):
    clean_df = silver.silver_bookings(spark, exports).filter(
        "booking_id between 'b2' and 'b5'"
    )
    assert_same_rows(
        clean_df.select("checkin_date", "checkout_date", "total_amount", "currency"),
        [
            (march_datetime(6), march_datetime(10), 100, "USD"),
            (march_datetime(10), march_datetime(12), 200, None),
            (march_datetime(5), march_datetime(6), None, "EUR"),
            (None, march_datetime(9), 50, "GBP"),
        ],
    )


def test_clean_bookings_is_idempotent(spark, awkward):
    clean_df = silver.silver_bookings(spark, awkward)
    string_df = clean_df.select(
        *[F.col(name).cast("string") for name in clean_df.columns]
    )
    assert_same_rows(silver.clean_bookings(clean_df), clean_df)
    assert_same_rows(silver.clean_bookings(string_df), clean_df)


def test_cleaning_preserves_unknown_columns_and_drops_internal_columns(spark, exports):
    extra_columns = {
        name: F.lit("x")
        for name in ("paid.by", "total_amount", "rescued_data", "_load_id")
    }
    raw_df = read_raw(spark, exports, "payments").withColumns(extra_columns)
    clean_df = silver.clean_payments(raw_df, silver.silver_bookings(spark, exports))
    assert set(clean_df.columns) == {
        *DECLARED_TYPES[SILVER]["payments"],
        "paid.by",
        "total_amount",
    }
    assert set(collect_rows(clean_df.select("`paid.by`", "total_amount"))) == {
        ("x", "x")
    }


def test_payment_flags(spark, exports):
    assert_same_rows(
        silver.silver_payments(spark, exports).drop("landed_at"),
        [
            ("b1", 95, "EUR", False, False),
            ("b1", 400, None, False, False),
            ("b2", 105, "USD", False, True),
            ("b4", 10, "EUR", True, None),
            ("b0", 20, "EUR", True, None),
            ("b3", None, "EUR", False, None),
        ],
    )


EXPECTED_KPIS = {
    kpis.kpi_daily_revenue: [
        (date(2024, 3, 4), 480.0, 2),
        (date(2024, 3, 5), None, 1),
        (date(2024, 3, 10), 200.0, 1),
        (None, 50.0, 1),
    ],
    kpis.kpi_cancellation_rate: [
        ("agency", 3, 0, 0.0),
        ("web", 3, 1, 100 / 3),
        (None, 1, 0, 0.0),
    ],
    kpis.kpi_collection_rate: [
        ("HA", 750.0, 600.0, 0.8),
        ("HB", 80.0, 0.0, 0.0),
        ("HC", 0.0, 10.0, 0.0),
    ],
    kpis.kpi_overbooking_alerts: [
        ("A1", "b1", "b2", march_datetime(6), march_datetime(8)),
        ("A1", "b1", "b7", march_datetime(5), march_datetime(5)),
    ],
    kpis.kpi_customer_value: [
        ("u1", "Ada", "One", "u1@example.com", 3, 600.0, 200.0),
        ("u2", "Bo", "Two", None, 2, 150.0, 75.0),
        ("u3", "Cy", "Three", None, 1, None, None),
    ],
}


@pytest.mark.parametrize("kpi", EXPECTED_KPIS, ids=lambda kpi: kpi.__name__)
def test_kpis(spark, exports, kpi):
    result_df = kpi(spark, exports)
    assert result_df.dtypes == list(DECLARED_TYPES[GOLD][kpi.__name__].items())
    assert_same_rows(result_df, EXPECTED_KPIS[kpi])


def test_receivables_are_aged_from_checkout_date(spark, exports):
    bookings_df = silver.silver_bookings(spark, exports)
    payments_df = silver.typed_payments(spark, exports)
    assert_same_rows(
        age_receivables(bookings_df, payments_df, as_of=date(2024, 4, 11)),
        [
            ("HA", "1-30 days", 1, 200.0),
            ("HA", "31-60 days", 1, 50.0),
            ("HB", "31-60 days", 1, 80.0),
        ],
    )


def test_price_features(spark, exports):
    assert_same_rows(
        price_features(spark, exports).select(
            "booking_id", "duration_of_stay", "booking_month", "day_of_week_checkin"
        ),
        [("b1", 4, 3, 0), ("b2", 4, 3, 2), ("b3", 2, 3, 6)],
    )
