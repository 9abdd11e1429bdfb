"""Tests for the per-hotel collection rate from flagged payments. All bookings and payments are synthetic."""

import pytest
from nightledger.plans import kpis


@pytest.mark.usefixtures("unusual_session")
def test_collection_rate_shuffles_each_side_once_without_booked_amounts(
    spark, shuffled_bytes
):
    bookings_df = spark.range(50_000).selectExpr(
        "format_string('B%010d', id) as booking_id",
        "'H' || id % 9 as hotel_id",
        "decimal(id % 997) as total_amount",
    )
    payments_df = bookings_df.selectExpr("booking_id", "total_amount as amount")
    baseline_df = bookings_df.drop("total_amount").join(
        payments_df.groupBy("booking_id").sum("amount"), "booking_id"
    )
    actual_bytes = shuffled_bytes(
        lambda: kpis.collection_rate(bookings_df, payments_df, flagged=True).collect()
    )
    assert actual_bytes < 1.2 * shuffled_bytes(baseline_df.toArrow)
