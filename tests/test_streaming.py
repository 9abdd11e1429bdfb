"""Tests that streaming results match batch results despite out-of-order data and job crashes."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from nightledger.operators.records import encode_column_name
from nightledger.plans import kpis_sql, silver_sql
from nightledger.schemas import BRONZE, raw_schema
from nightledger.sources.loads import LoadStore
from nightledger.sources.raw import stream_deliveries
from nightledger.sources.text import stream_lines
from nightledger.streaming import evolution, ingest, kpis, matching
from nightledger.streaming.queries import read_appended_rows
from nightledger.streaming.silver import start_cleaning_bookings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.exports import (
    write_landing_files,
    stream_random_batches,
    make_booking,
    make_raw_table,
    write_exports,
)


class CrashingStore(LoadStore):
    """A LoadStore that fails just before or just after committing, before the stream checkpoints the batch."""

    def __init__(self, store, after_commit):
        super().__init__(store.spark, store.folder)
        self.after_commit = after_commit

    def commit(self, load_id):
        if self.after_commit:
            super().commit(load_id)
        raise RuntimeError("made-up crash")


@pytest.fixture
def replay(spark, store, tmp_path):
    def run(start_query, data_dir, *entities, crash=True):
        for batch_index, streams in enumerate(
            stream_random_batches(spark, data_dir, tmp_path, *entities)
        ):
            if crash:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start_query(
                        *streams, CrashingStore(store, after_commit=batch_index == 0)
                    ).awaitTermination()
            start_query(*streams, store).awaitTermination()
        return store

    return run


def test_clean_bookings_are_appended_exactly_once(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "silver")
    for (stream,) in stream_random_batches(spark, awkward, tmp_path, "bookings"):
        start_cleaning_bookings(stream, output_dir).awaitTermination()
    interval_query = start_cleaning_bookings(stream, output_dir, interval="1 second")
    interval_query.processAllAvailable()
    interval_query.stop()
    assert_matches_sql(
        read_appended_rows(spark, output_dir), silver_sql.CLEAN_BOOKINGS, awkward
    )


def test_daily_revenue(replay, awkward):
    store = replay(kpis.start_daily_revenue, awkward, "bookings")
    assert_matches_sql(
        kpis.current_daily_revenue(store), kpis_sql.DAILY_REVENUE, awkward
    )


def test_backlog_is_processed_in_bounded_batches_across_compaction(spark, tmp_path):
    for i in range(4):
        (tmp_path / f"inbox/{i}").mkdir(parents=True)
        bookings = [
            make_booking("b", day, None, total_amount="10")
            for day in ("2024-01-09", f"2024-01-0{i + 1}")
        ]
        pq.write_table(
            make_raw_table("bookings", bookings),
            tmp_path / f"inbox/{i}/bookings.parquet",
        )

    store = LoadStore(spark, str(tmp_path / "store"), merge_factor=2)
    backlog = stream_deliveries(
        spark, str(tmp_path / "inbox"), raw_schema("bookings"), max_bytes_per_batch=1
    )
    kpis.start_daily_revenue(backlog, store).awaitTermination()
    assert store.applied_loads() == [0, 1, 2, 3]
    expected = [(date(2024, 1, day), 10.0, 1) for day in range(1, 5)] + [
        (date(2024, 1, 9), 40.0, 4)
    ]
    assert_same_rows(kpis.current_daily_revenue(store), expected)


def test_customer_value(replay, awkward):
    store = replay(kpis.start_customer_value, awkward, "bookings", "customers")
    assert_matches_sql(
        kpis.current_customer_value(store), kpis_sql.CUSTOMER_VALUE, awkward
    )


def test_collection_rate(replay, awkward):
    store = replay(kpis.start_collection_rate, awkward, "bookings", "payments")
    assert_matches_sql(
        kpis.current_collection_rate(store), kpis_sql.COLLECTION_RATE, awkward
    )


def test_overbooking_alerts(replay, awkward):
    store = replay(matching.start_overbooking_alerts, awkward, "bookings")
    assert_matches_sql(matching.raised_alerts(store), kpis_sql.DETECTED_ALERTS, awkward)


@pytest.mark.usefixtures("unusual_session")
def test_booking_is_counted_in_seven_sliding_windows_by_landing_time(replay, tmp_path):
    bookings = [
        make_booking(
            "a",
            None,
            None,
            status="cancelled",
            landed_at=datetime(2024, 3, 10, 23, 59, 59),
        ),
        make_booking("b", None, None, landed_at=datetime(2024, 3, 11)),
    ]
    store = replay(
        kpis.start_cancellation_windows,
        write_exports(tmp_path, bookings=bookings),
        "bookings",
        crash=False,
    )
    shared_windows = [(date(2024, 3, day), None, 2, 1, 50.0) for day in range(5, 11)]
    boundary_windows = [
        (date(2024, 3, 4), None, 1, 1, 100.0),
        (date(2024, 3, 11), None, 1, 0, 0.0),
    ]
    assert_same_rows(
        kpis.current_cancellation_windows(store), shared_windows + boundary_windows
    )


@pytest.mark.usefixtures("unusual_session")
def test_payment_matching_time_bounds_are_inclusive(replay, tmp_path):
    booked_at = datetime(2024, 4, 1, 12)
    epsilon = timedelta(microseconds=1)
    earliest = booked_at - timedelta(days=30)
    latest = booked_at + timedelta(days=120)
    times = {"1": earliest - epsilon, "2": earliest, "3": latest, "4": latest + epsilon}
    ids = [None, *"abcdefgh"]
    data_dir = write_exports(
        tmp_path,
        bookings=[
            make_booking(key, None, None, total_amount="2", landed_at=booked_at)
            for key in ids * 2
        ],
        payments=[
            {"booking_id": key, "amount": amount, "landed_at": times[amount]}
            for key in ids
            for amount in times
        ],
    )
    store = replay(matching.start_payment_matching, data_dir, "payments", "bookings")
    expected = [
        (key, "H", times[str(amount)], booked_at, amount, 2, amount > 2)
        for key in ids[1:]
        for amount in (2, 3)
    ]
    assert_same_rows(matching.matched_payments(store), expected * 2)


def test_csv_ingestion_loads_each_file_once_and_preserves_multiline_fields(
    warehouse, tmp_path
):
    # The unclosed quote is synthetic test data.
    for files in (
        {"1/payments.csv": 'booking_id,amount\n"a,1\nb,2\n'},
        {"2/payments.csv": 'amount\n"3\n"\n'},
        {},
    ):
        ingest.start_csv_ingestion(
            warehouse, write_landing_files(tmp_path, files), "payments"
        ).awaitTermination()
    assert_same_rows(
        warehouse.read(BRONZE, "payments").select(
            "booking_id", "amount", "rescued_data"
        ),
        [(None, None, '"a,1'), ("b", "2", None), (None, "3\n", None)],
    )


def test_new_header_columns_evolve_bronze_schema(spark, warehouse, tmp_path):
    for i, content in enumerate(
        ["Booking_ID,amount\na,1\nshort\n", "Ref,É,é,line_no\nr,big,small,7\n"]
    ):
        lines_df = stream_lines(
            spark, write_landing_files(tmp_path, {f"{i}/payments.csv": content})
        )
        evolution.start_evolving_ingestion(
            warehouse, lines_df, "payments"
        ).awaitTermination()

    columns = [
        encode_column_name(name) for name in ("booking_id", "ref", "É", "é", "line_no")
    ]
    assert_same_rows(
        warehouse.read(BRONZE, "payments").select(columns),
        [("a", None, None, None, None), (None, "r", "big", "small", "7")],
    )
    assert_same_rows(
        warehouse.read(BRONZE, "payments_quarantine").select("line_no", "line_text"),
        [(3, "short")],
    )
    assert_same_rows(
        evolution.compute_column_coverage(warehouse, "payments").filter(
            "column_name in ('amount', 'currency', 'É')"
        ),
        [
            ("amount", False, 1, 2, 1),
            ("currency", False, 0, 2, 0),
            ("É", True, 1, 2, 1),
        ],
    )
