"""Incrementally maintained KPI tables. Each micro-batch upserts only the rows that changed.

No watermarks are used, because a booking can arrive months after the stay and must still be counted. State is
limited to one aggregate row per day, window or customer, and rows are partially aggregated before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.dates import calendar_day
from nightledger.functions.ratios import sum_or_zero
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.layout import prepare_shuffle_reuse
from nightledger.operators.rules import cast_to_double, blank_to_null, drop_null_rows
from nightledger.plans import kpis
from nightledger.plans.silver import clean_bookings, parse_payments
from nightledger.sources.loads import Layout, LoadStore
from nightledger.streaming.queries import start_updating

CANCELLATION_WINDOW = "7 days"
CANCELLATION_SLIDE = "1 day"

_KPI_TABLE = "kpi"


def start_daily_revenue(
    raw_bookings: DataFrame, store: LoadStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain confirmed revenue per check-in date."""
    return _start_upserting(
        kpis.compute_daily_totals(clean_bookings(raw_bookings)),
        ["date"],
        store,
        interval,
    )


def current_daily_revenue(store: LoadStore) -> DataFrame:
    """Read the table maintained by :func:`start_daily_revenue`."""
    return cast_to_double(store.current(_KPI_TABLE, ["date"]), "gross_revenue")


def start_cancellation_windows(
    raw_bookings: DataFrame, store: LoadStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain cancellation rates per sales channel over midnight-aligned, 7-day sliding windows on ``landed_at``."""
    window = F.window("landed_at", CANCELLATION_WINDOW, CANCELLATION_SLIDE)
    rates = raw_bookings.groupBy(window, "source").agg(*kpis.cancellation_measures())
    rates = rates.select(
        calendar_day(F.col("window.start")).alias("window_start"), *rates.columns[1:]
    )
    return _start_upserting(rates, ["window_start", "source"], store, interval)


def current_cancellation_windows(store: LoadStore) -> DataFrame:
    """Read the table maintained by :func:`start_cancellation_windows`."""
    return store.current(_KPI_TABLE, ["window_start", "source"])


def start_customer_value(
    raw_bookings: DataFrame,
    raw_customers: DataFrame,
    store: LoadStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the booking count and revenue per customer.

    The streams are unioned and aggregated instead of joined, so either side may arrive first. State per customer
    is two totals and the earliest exported record, regardless of how many bookings and records arrive.
    """
    customer_record = F.struct("row_no", "first_name", "last_name", "email").alias(
        "record"
    )
    events = union_all(
        [
            clean_bookings(raw_bookings).select(
                "customer_id", "booking_id", "total_amount"
            ),
            blank_to_null(raw_customers, "email").select(
                "customer_id", customer_record
            ),
        ]
    )
    totals = (
        drop_null_rows(events, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.min("record").alias("record"),
            F.bool_or(F.isnull("record")).alias("has_booked"),
            *kpis.revenue_measures("revenue_sum"),
        )
        .filter("has_booked and record is not null")
        .select("customer_id", "record.*", "bookings_count", "revenue_sum")
    )
    return _start_upserting(totals, ["customer_id"], store, interval)


def current_customer_value(store: LoadStore) -> DataFrame:
    """Read the table maintained by :func:`start_customer_value`."""
    return kpis.with_average_ticket(store.current(_KPI_TABLE, ["customer_id"]))


def start_collection_rate(
    raw_bookings: DataFrame,
    raw_payments: DataFrame,
    store: LoadStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the booked and paid amounts per hotel.

    A payment can remain unmatched indefinitely, so per-booking totals are persisted in a ledger table instead of
    the executors' state store. The ledger is partitioned by ID, and each batch reads only the partitions for its IDs.
    """
    events = union_all(
        [
            clean_bookings(raw_bookings).select(
                "booking_id", "hotel_id", "total_amount", F.lit(1).alias("rows")
            ),
            parse_payments(raw_payments).select("booking_id", "amount"),
        ]
    )

    def process_batch(batch_df: DataFrame) -> None:
        sums = [F.sum(name).alias(name) for name in ("rows", "total_amount", "amount")]
        new_df = store.append(
            "ledger",
            batch_df.groupBy("booking_id", "hotel_id").agg(*sums),
            Layout.by_key("booking_id"),
        )
        history_df = store.history_of("ledger", new_df, "booking_id", wanted=new_df)
        store.merge(
            _KPI_TABLE,
            ["hotel_id"],
            prepare_shuffle_reuse(_compute_collection_deltas(history_df, new_df)),
            _sum_by_hotel,
        )

    return start_updating(events, store, process_batch, interval)


def current_collection_rate(store: LoadStore) -> DataFrame:
    """Read the table maintained by :func:`start_collection_rate`."""
    return kpis.with_collection_rate(store.current(_KPI_TABLE, ["hotel_id"]))


def _compute_collection_deltas(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute per-hotel deltas from new ledger entries and the existing entries for the same booking IDs.

    As in the batch KPI, if a booking ID has k rows, each row counts that booking's payments k times.
    """
    entries = prepare_shuffle_reuse(
        history_df.withColumn("old", F.lit(True)).unionByName(
            new_df.withColumn("old", F.lit(False))
        )
    )

    def paid_per_row(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("amount"))) * sum_or_zero(
            F.when(condition, F.col("rows"))
        )

    paid_by_booking = entries.groupBy("booking_id").agg(
        paid_per_row(F.col("old")).alias("before"),
        paid_per_row(F.lit(True)).alias("after"),
    )
    paid_delta = F.col("after") - F.when(F.col("old"), F.col("before")).otherwise(0)
    return (
        lookup_join(entries.filter("rows > 0"), paid_by_booking, ["booking_id"], "left")
        .withColumns(
            {
                "paid": paid_delta * F.col("rows"),
                "total_amount": F.when(~F.col("old"), F.col("total_amount")),
            }
        )
        .groupBy("hotel_id")
        .agg(*kpis.collection_measures())
    )


def _sum_by_hotel(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hotel_id").agg(
        *[F.sum(name).alias(name) for name in rows.drop("hotel_id").columns]
    )


def _start_upserting(
    totals: DataFrame, keys: list[str], store: LoadStore, interval: str | None
) -> StreamingQuery:
    return start_updating(
        totals,
        store,
        lambda batch_df: store.upsert(_KPI_TABLE, keys, batch_df),
        interval,
    )
