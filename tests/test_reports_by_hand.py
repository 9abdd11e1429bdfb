"""Tests for reports on a small synthetic dataset with hand-computed expected results."""

from datetime import date, datetime

import pytest

from nightledger.plans import allocation, quality, reconciliation, silver
from nightledger.schemas import EXPECTED_COLUMNS
from nightledger.sources.raw import read_all_raw, read_raw
from tests.compare import assert_same_rows
from tests.exports import DEFAULT_LANDED_AT, make_raw_df, make_booking, write_exports

LATER = datetime(2024, 4, 15)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Booking a is duplicated, b overlaps it by one night in the same room, and d has several data quality issues.
EXPORTS = {
    "hotels": [("H", "Harbour", "4", "IT"), ("X", "Gone", "3", "XX")],
    "rooms": [("R1", "H", "S", "Solo", "1"), ("R2", "H", "S", "Solo", "1")],
    "customers": [
        ("u", "Ada", "One", "ada@example.com"),
        ("v", "Bo", "Two", " "),
        ("w", "Cy", "Three", "cy@example.com"),
        ("v", "Bo", "Two", "ADA@example.com", LATER),
    ],
    "bookings": [
        (
            "a",
            "u",
            "H",
            "R1",
            "2024-01-30",
            "2024-02-02",
            "300",
            "EUR",
            "confirmed",
            "web",
        ),
        (
            "a",
            "u",
            "H",
            "R1",
            "2024-01-30",
            "2024-02-02",
            "300",
            "EUR",
            "confirmed",
            "web",
            None,
            LATER,
        ),
        (
            "b",
            "v",
            "H",
            "R1",
            "2024-02-03",
            "2024-02-01",
            "400",
            "USD",
            "confirmed",
            "web",
        ),
        (
            "c",
            "w",
            "H",
            "R2",
            "2024-02-05",
            "2024-02-06",
            "250",
            "EUR",
            "cancelled",
            "web",
        ),
        (
            "d",
            "u",
            "X",
            "R2",
            "2024-02-01",
            "2024-02-02",
            "-5",
            "CHF",
            "confirmed",
            None,
        ),
    ],
    "payments": [
        *[("a", "100", "EUR")] * 2,
        ("b", "500", "CHF"),
        ("b", "500", "JPY"),
        ("d", "n/a", "EUR"),
        *[("UNALLOCATED", "7", "EUR")] * 2,
    ],
}


def booking_faults(spark, data_dir):
    return quality.booking_faults(read_raw(spark, data_dir, "bookings")).drop(
        "landed_at"
    )


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    columns_by_table = {
        name: (*columns, "landed_at") for name, columns in EXPECTED_COLUMNS.items()
    }
    tables = {
        name: [dict(zip(columns_by_table[name], row)) for row in rows]
        for name, rows in EXPORTS.items()
    }
    return write_exports(tmp_path_factory.mktemp("by-hand"), **tables)


def test_receivables_exclude_records_landed_after_as_of_date(spark):
    bookings = [
        make_booking("a", "2024-01-05", "2024-01-06", total_amount="90"),
        make_booking("b", None, None, total_amount="5"),
    ]
    bookings_df = silver.clean_bookings(
        make_raw_df(spark, "bookings", bookings[0], bookings[1] | {"landed_at": LATER})
    )
    payments_df = silver.parse_payments(
        make_raw_df(
            spark, "payments", {"booking_id": "a", "amount": "90", "landed_at": LATER}
        )
    )
    expected = {
        date(2023, 12, 31): [],
        JANUARY: [("H", "not due", 1, 90.0)],
        LATER.date(): [("H", "unknown", 1, 5.0)],
    }
    for as_of, receivables in expected.items():
        assert_same_rows(
            reconciliation.age_receivables(bookings_df, payments_df, as_of=as_of),
            receivables,
        )


def test_hot_key_rule_hits_are_counted_without_materializing_ten_billion_pairs(
    spark, exports
):
    n = 100_000
    raw_tables = read_all_raw(spark, exports)
    for entity, column in (("bookings", "total_amount"), ("payments", "amount")):
        hot_key_df = spark.range(n).selectExpr(
            "'hot' as booking_id", f"string(id) as {column}"
        )
        raw_tables[entity] = (
            raw_tables[entity]
            .limit(0)
            .unionByName(hot_key_df, allowMissingColumns=True)
        )
    rule_hits_df = (
        quality.summarise_rule_hits(raw_tables)
        .filter("rule in ('orphan', 'over_amount')")
        .drop("table_name")
    )
    assert_same_rows(
        rule_hits_df, [("orphan", n * n, 0), ("over_amount", n * n, n * (n - 1) // 2)]
    )


@pytest.mark.usefixtures("unusual_session")
def test_orphan_payment_allocation_proposes_only_unambiguous_matches(spark, tmp_path):
    totals = {
        "first": 10,
        "last": 20,
        "twin": 30,
        "other twin": 30,
        "wanted twice": 40,
        "named": 50,
        "part paid": 100,
    }
    bookings = [
        make_booking(key, None, None, total_amount=str(total), currency="EUR")
        for key, total in totals.items()
    ]
    earliest = datetime(2023, 12, 2, 8)
    latest = datetime(2024, 4, 30, 8)
    expected = [
        (None, 10, "EUR", earliest, "by_amount", 1, "first", "H"),
        (None, 10, "EUR", earliest.replace(hour=7), "unmatched", 0, None, None),
        (None, 10, "USD", DEFAULT_LANDED_AT, "unmatched", 0, None, None),
        ("?", 20, "EUR", latest, "by_amount", 1, "last", "H"),
        ("?", 20, "EUR", latest.replace(microsecond=1), "unmatched", 0, None, None),
        ("?", 30, "EUR", DEFAULT_LANDED_AT, "ambiguous", 2, None, None),
        *[("?", 40, "EUR", DEFAULT_LANDED_AT, "ambiguous", 1, None, None)] * 2,
        (" named\t", 1, None, DEFAULT_LANDED_AT, "by_id", 1, "named", "H"),
        ("?", 50, "EUR", DEFAULT_LANDED_AT, "ambiguous", 1, None, None),
        ("?", 60, "EUR", DEFAULT_LANDED_AT, "by_amount", 1, "part paid", "H"),
    ]
    rows = [*expected, ("part paid", 40, "EUR", DEFAULT_LANDED_AT)]
    payments = [
        {"booking_id": r[0], "amount": str(r[1]), "currency": r[2], "landed_at": r[3]}
        for r in rows
    ]
    data_dir = write_exports(tmp_path, bookings=bookings, payments=payments)
    assert_same_rows(allocation.orphan_payment_allocation(spark, data_dir), expected)
