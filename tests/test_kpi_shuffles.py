"""Tests for KPI shuffle volume. All bookings and payments are synthetic."""

import pytest
from nightledger.plans import kpis, silver
from tests.compare import assert_same_rows


@pytest.fixture
def bookings(spark):
    return spark.range(50_000).selectExpr(
        "if(id % 1000 = 0, null, format_string('B%010d', id % 49000)) as booking_id",
        "nullif('H' || id % 9, 'H0') as hotel_id",
        "'R' || id % 499 as room_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, int(id)) as checkin_date",
        "timestamp_ntz'2024-01-03' + make_dt_interval(0, int(id)) as checkout_date",
        "cast(id % 997 as decimal(18,2)) as total_amount",
        "'confirmed' as status",
    )


@pytest.mark.usefixtures("unusual_session")
def test_flagged_payments_give_same_collection_rate_with_less_shuffle(
    bookings, shuffled_bytes
):
    typed_df = bookings.selectExpr(
        "booking_id", "total_amount as amount", "'EUR' as currency"
    )
    flagged_df = silver.clean_payments(typed_df, bookings).localCheckpoint()
    actual_df = kpis.collection_rate(bookings, flagged_df, True)
    baseline_df = kpis.collection_rate(bookings, typed_df)
    assert shuffled_bytes(actual_df.collect) < 0.8 * shuffled_bytes(baseline_df.collect)
    assert_same_rows(actual_df, baseline_df)


def test_stays_are_shuffled_once_under_a_low_broadcast_threshold(
    bookings, configure, shuffled_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    single_shuffle_bytes = shuffled_bytes(
        kpis.get_complete_stays(bookings).repartition("room_id").toArrow
    )
    assert (
        shuffled_bytes(lambda: kpis.get_overlap_candidates(bookings).collect())
        < 1.6 * single_shuffle_bytes
    )
