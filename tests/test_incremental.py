"""Tests that incrementally maintained tables match a full rebuild, regardless of load order."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nightledger.jobs import incremental, landing
from nightledger.plans import kpis_sql, silver_sql
from nightledger.sources.loads import Layout, LoadStore
from nightledger.sources.raw import read_raw
from tests.compare import assert_matches_sql, assert_same_rows
from tests.exports import make_landing_lines, make_raw_df, make_booking

pytestmark = pytest.mark.usefixtures("unusual_session")


def apply_out_of_order_loads(job, store, data_dir, *entities):
    """Split the input into three non-chronological loads by hash and apply them out of order, replaying one."""
    raw_dfs = [read_raw(store.spark, data_dir, entity) for entity in entities]
    for load_id in (2, 0, 2, 1):
        job(
            store,
            load_id,
            *[df.filter(F.pmod(F.hash("landed_at"), 3) == load_id) for df in raw_dfs],
        )


def test_merged_customers_match_full_rebuild(store, awkward):
    apply_out_of_order_loads(incremental.merge_customers, store, awkward, "customers")
    merged_df = incremental.stored_customers(store).drop(
        "row_no", "inserted_in", "updated_in"
    )
    assert_matches_sql(merged_df, silver_sql.CLEAN_CUSTOMERS, awkward)


def test_merge_updates_customer_only_for_lower_row_number(spark, store):
    loads = {5: [("a", 10), (None, 20)], 2: [("a", 30), (None, 1), ("b", 40)]}
    for load_id, rows in loads.items():
        customers_df = make_raw_df(
            spark,
            "customers",
            *[{"customer_id": key, "row_no": row_no} for key, row_no in rows],
        )
        incremental.merge_customers(store, load_id, customers_df)
    assert_same_rows(
        incremental.stored_customers(store).select(
            "customer_id", "row_no", "inserted_in", "updated_in"
        ),
        [("a", 10, 5, 5), (None, 1, 5, 2), ("b", 40, 2, 2)],
    )


def test_upserted_bookings_match_full_rebuild(store, awkward):
    apply_out_of_order_loads(incremental.upsert_bookings, store, awkward, "bookings")
    assert_matches_sql(
        incremental.stored_bookings(store), silver_sql.LATEST_BOOKINGS, awkward
    )
    assert_matches_sql(
        incremental.read_quarantined_bookings(store),
        "FROM bookings WHERE booking_id IS NULL",
        awkward,
    )


def test_single_key_load_prunes_to_one_of_32_partitions(spark, tmp_path, small):
    """Corrupt the files in all other partitions so the jobs fail if they read any of them."""
    bookings_df = read_raw(spark, small, "bookings")
    payments_df = read_raw(spark, small, "payments")
    amended_df = (
        bookings_df.dropna()
        .orderBy("booking_id")
        .limit(1)
        .withColumn("landed_at", F.expr("timestamp_ntz'2030'"))
    )
    partition_id = Layout.by_key("booking_id").place(amended_df).first()["_part"]
    for job, extra_dfs in [
        (incremental.upsert_bookings, []),
        (incremental.flag_payments, [payments_df]),
    ]:
        store = LoadStore(spark, str(tmp_path / job.__name__))
        job(store, 1, *extra_dfs, bookings_df)
        data_files = list(Path(store.folder).glob("*/*/*/_part=*/*.parquet"))
        other_partition_files = [
            path for path in data_files if path.parent.name != f"_part={partition_id}"
        ]
        assert len(other_partition_files) > 0.95 * len(data_files)
        for path in other_partition_files:
            path.write_bytes(b"spoiled for the test")
        job(store, 2, *[df.limit(0) for df in extra_dfs], amended_df)
        assert store.applied_loads() == [1, 2]


def test_booking_history_matches_full_rebuild(store, awkward):
    apply_out_of_order_loads(
        incremental.extend_booking_history, store, awkward, "bookings"
    )
    assert_matches_sql(
        incremental.stored_booking_history(store), silver_sql.BOOKING_VERSIONS, awkward
    )


def test_unchanged_bookings_are_shuffled_only_on_write(spark, store, shuffled_bytes):
    template_df = make_raw_df(
        spark, "bookings", make_booking("b", None, None, landed_at=datetime(2024, 1, 1))
    )
    synthetic_df = spark.range(20_000).selectExpr(
        "string(id) as booking_id", "sha2(string(id), 512) as notes"
    )
    initial_df = synthetic_df.crossJoin(
        F.broadcast(template_df.drop(*synthetic_df.columns))
    )
    amended_df = initial_df.filter("booking_id like '%00'").withColumns(
        {"notes": F.lit("amended"), "landed_at": F.expr("timestamp_ntz'2025'")}
    )
    versions = []

    def load_and_read():
        for load_id, df in enumerate([initial_df, amended_df]):
            incremental.extend_booking_history(store, load_id, df)
        versions.extend(incremental.stored_booking_history(store).collect())

    assert shuffled_bytes(load_and_read) < 2 * shuffled_bytes(
        initial_df.repartition("booking_id").toArrow
    )
    version_counts = Counter((row.version_no, row.valid_to) for row in versions)
    assert version_counts == {
        (1, None): 19_801,
        (1, datetime(2025, 1, 1)): 199,
        (2, None): 199,
    }


def test_late_arriving_row_turns_duplicate_into_new_version(spark, store):
    def apply_load(load_id, *updates):
        rows = [
            make_booking("b", None, None, status=status, landed_at=landed_at)
            for landed_at, status in updates
        ]
        incremental.extend_booking_history(
            store, load_id, make_raw_df(spark, "bookings", *rows)
        )
        return incremental.stored_booking_history(store).select(
            "version_no", "status", "valid_from", "valid_to"
        )

    jan, feb, mar = (datetime(2024, month, 1) for month in (1, 2, 3))
    assert_same_rows(
        apply_load(1, (jan, "confirmed"), (mar, "confirmed")),
        [(1, "confirmed", jan, None)],
    )
    expected = [
        (1, "confirmed", jan, feb),
        (2, None, feb, mar),
        (3, "confirmed", mar, None),
    ]
    assert_same_rows(apply_load(2, (feb, None)), expected)


def test_daily_revenue_matches_full_rebuild(store, awkward):
    apply_out_of_order_loads(incremental.add_daily_revenue, store, awkward, "bookings")
    revenue_df = incremental.stored_daily_revenue(store).drop("first_load", "last_load")
    assert_matches_sql(revenue_df, kpis_sql.DAILY_REVENUE, awkward)


def test_payment_flags_match_full_rebuild(store, awkward):
    apply_out_of_order_loads(
        incremental.flag_payments, store, awkward, "payments", "bookings"
    )
    assert_matches_sql(
        incremental.stored_payments(store).drop("resolved_late"),
        silver_sql.CLEAN_PAYMENTS,
        awkward,
    )


def test_orphan_payment_resolves_to_one_row_per_booking_version(spark, store):
    def apply_load(load_id, payments, bookings):
        raw_dfs = make_raw_df(spark, "payments", *payments), make_raw_df(
            spark, "bookings", *bookings
        )
        incremental.flag_payments(store, load_id, *raw_dfs)
        return incremental.stored_payments(store).select(
            "dq_orphan", "dq_over_amount", "resolved_late"
        )

    assert_same_rows(
        apply_load(1, [{"booking_id": "b", "amount": "50"}], []), [(True, None, False)]
    )
    assert_same_rows(
        apply_load(2, [], [{"booking_id": "b", "total_amount": "60"}]),
        [(False, False, True)],
    )
    both_versions_df = apply_load(3, [], [{"booking_id": "b", "total_amount": "40"}])
    assert_same_rows(both_versions_df, [(False, False, True), (False, True, True)])


def test_changed_files_replace_previously_loaded_rows(spark, store):
    header = "booking_id,amount,currency"
    before = {
        name: [header, "a,1,EUR", "b,2,EUR", "too short"]
        for name in ("same", "edited", "emptied", "archived")
    }
    after = {
        "same": before["same"],
        "edited": [header, "a,1,EUR", "b,9,EUR", "c,10,EUR"],
        "emptied": [header],
        "new": ["amount", "5"],
    }
    for load_id, files in enumerate([before, after], start=1):
        lines = make_landing_lines(
            {f"{name}/payments.csv": content for name, content in files.items()}
        )
        landing.load_changed_files(
            store, load_id, make_raw_df(spark, "landing_lines", *lines), "payments"
        )

    folder_col = F.substring_index("file_path", "/", 1)
    assert_same_rows(
        landing.summarize_payment_files(store).withColumn("file_path", folder_col),
        [
            ("same", 1, 2, 3.0),
            ("archived", 1, 2, 3.0),
            ("edited", 2, 3, 20.0),
            ("emptied", 2, 0, None),
            ("new", 2, 1, 5.0),
        ],
    )
    assert landing.read_latest_file_rows(store).count() == 8
    assert_same_rows(
        landing.read_latest_file_rows(store, "quarantine").select(folder_col),
        [("same",), ("archived",)],
    )
