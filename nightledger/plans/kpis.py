"""The five KPIs and the dashboard's headline metrics, computed from the silver tables.

Amounts are summed as decimals, across currencies without conversion, and cast to double at the end. The
``*_totals`` functions skip the cast so that callers can aggregate further. Only daily revenue filters
on status; all other KPIs include cancelled bookings.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import calendar_day
from nightledger.functions.ratios import safe_divide, percent, sum_or_zero
from nightledger.operators.dedup import dedup_with_counts
from nightledger.operators.joins import union_all
from nightledger.operators.layout import add_optimizer_barrier, repeat_rows
from nightledger.operators.overlaps import (
    IntervalColumns,
    drop_isolated,
    overlap_self_join,
)
from nightledger.operators.rules import cast_to_double, drop_null_rows, filter_status
from nightledger.operators.skew import count_hot_copies, hot_keys
from nightledger.plans.silver import silver_bookings, silver_customers, typed_payments
from nightledger.schemas import EXPECTED_COLUMNS, CANCELLED, CONFIRMED
from nightledger.sources.scratch import materialize

STAY_INTERVAL = IntervalColumns(
    key="room_id", id="booking_id", start="checkin_date", end="checkout_date"
)


def revenue_measures(revenue_alias: str) -> list[Column]:
    """Return aggregate expressions for exact revenue and the count of non-null booking ids."""
    return [
        F.sum("total_amount").alias(revenue_alias),
        F.count("booking_id").alias("bookings_count"),
    ]


def compute_daily_totals(bookings: DataFrame, *keys: str) -> DataFrame:
    """Compute exact confirmed revenue and booking counts by ``keys`` and check-in day."""
    checkin_day = calendar_day(F.col("checkin_date")).alias("date")
    return (
        filter_status(bookings, CONFIRMED)
        .groupBy(*keys, checkin_day)
        .agg(*revenue_measures("gross_revenue"))
    )


def daily_revenue(bookings: DataFrame) -> DataFrame:
    """Compute confirmed revenue per day, attributing each stay's full amount to its check-in day."""
    return cast_to_double(compute_daily_totals(bookings), "gross_revenue")


def cancellation_measures() -> list[Column]:
    """Return aggregate expressions for the non-null booking id count, cancelled count and cancellation rate."""
    total = F.count("booking_id")
    cancelled = F.count_if(F.col("status") == CANCELLED)
    return [
        total.alias("total_bookings"),
        cancelled.alias("cancelled"),
        percent(cancelled, total).alias("cancellation_rate_pct"),
    ]


def cancellation_rate(bookings: DataFrame) -> DataFrame:
    """Compute the percentage of cancelled bookings per sales channel."""
    return bookings.groupBy("source").agg(*cancellation_measures())


def collection_measures() -> list[Column]:
    """Return aggregate expressions for booked and ``paid`` totals, excluding payments with a null hotel id."""
    return [
        sum_or_zero("total_amount").alias("total_bookings_value"),
        sum_or_zero(F.when(F.col("hotel_id").isNotNull(), F.col("paid"))).alias(
            "total_payments_value"
        ),
    ]


def with_collection_rate(totals: DataFrame) -> DataFrame:
    """Add the ratio of paid to booked value, then cast both exact totals to double."""
    rate = safe_divide(F.col("total_payments_value"), F.col("total_bookings_value"))
    return cast_to_double(
        totals.withColumn("collection_rate", rate),
        "total_bookings_value",
        "total_payments_value",
    )


def collection_rate(
    bookings: DataFrame, payments: DataFrame, flagged: bool = False
) -> DataFrame:
    """Compute the collection rate per hotel, crediting each booking row with all clean payments for its id.

    Flagging duplicates a payment for every booking row with the same id. For typed but unflagged payments,
    multiplying by that row count gives the same sum without the join fan-out. Flagged payments do not need the
    count, so their sums keep their partitioning and only the booking and hotel ids are shuffled for the join.
    """
    if flagged:
        payment_totals = payments.groupBy("booking_id").agg(
            F.sum("amount").alias("paid")
        )
        key_columns = ["booking_id", "hotel_id"]
        booking_keys = count_hot_copies(
            drop_null_rows(bookings, key_columns).select(key_columns), ["booking_id"]
        )
        hotel_payments = booking_keys.join(payment_totals, "booking_id").selectExpr(
            "hotel_id", "paid * copies as paid"
        )
        amounts = union_all(
            [bookings.select("hotel_id", "total_amount"), hotel_payments]
        )
        return with_collection_rate(
            amounts.groupBy("hotel_id").agg(*collection_measures())
        )
    booking_window = Window.partitionBy("booking_id")
    paid = F.sum("amount").over(booking_window) * F.sum("rows").over(booking_window)
    amounts = _build_ledger(bookings, payments, "hotel_id").withColumn(
        "paid", paid * F.col("rows")
    )
    return with_collection_rate(
        amounts.filter("rows > 0").groupBy("hotel_id").agg(*collection_measures())
    )


def compute_headline_kpis(
    bookings: DataFrame, payments: DataFrame, flagged: bool = False
) -> DataFrame:
    """Return one row with the grand totals of daily revenue and :func:`collection_rate`, plus the overall rate."""
    paid = _paid_per_row(F.col("amount"), F.col("rows"), flagged) * F.col(
        "rows_with_hotel"
    )
    totals = _build_ledger(bookings, payments).agg(
        sum_or_zero("gross_revenue").cast("double").alias("gross_revenue"),
        sum_or_zero("bookings_count").alias("bookings_count"),
        sum_or_zero("total_amount").alias("total_bookings_value"),
        sum_or_zero(paid).alias("total_payments_value"),
    )
    return with_collection_rate(totals)


def _build_ledger(bookings: DataFrame, payments: DataFrame, *keys: str) -> DataFrame:
    """Aggregate bookings and payments by booking id and ``keys`` with one scan of each, one shuffle and no join."""
    is_confirmed = F.col("status") == CONFIRMED
    booking_rows = bookings.select(
        "booking_id",
        "hotel_id",
        "status",
        "total_amount",
        F.lit(True).alias("is_booking"),
    )
    return (
        union_all(
            [
                booking_rows,
                drop_null_rows(payments, ["booking_id"]).select("booking_id", "amount"),
            ]
        )
        .groupBy("booking_id", *keys)
        .agg(
            F.count("is_booking").alias("rows"),
            F.count("hotel_id").alias("rows_with_hotel"),
            F.count(F.when(is_confirmed, F.col("booking_id"))).alias("bookings_count"),
            F.sum(F.when(is_confirmed, F.col("total_amount"))).alias("gross_revenue"),
            *[F.sum(name).alias(name) for name in ("total_amount", "amount")],
        )
    )


def _paid_per_row(amount: Column, row_count: Column, flagged: bool) -> Column:
    return amount if flagged else amount * row_count


def get_complete_stays(bookings: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return stays with a non-null room id, booking id and both dates, along with ``extra_columns``."""
    return drop_null_rows(
        add_optimizer_barrier(
            bookings.select(*STAY_INTERVAL, *extra_columns),
            STAY_INTERVAL.start,
            STAY_INTERVAL.end,
        ),
        STAY_INTERVAL,
    )


def get_overlap_candidates(
    bookings: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Prefilter :func:`get_complete_stays`, dropping most stays that overlap no other stay in their room."""
    # Materialize the hot rooms so that Spark knows how small the table is and avoids shuffling the stays to join it.
    hot_rooms = materialize(hot_keys(bookings, [STAY_INTERVAL.key]), "hot-rooms")
    return drop_isolated(
        get_complete_stays(bookings, *extra_columns), STAY_INTERVAL, hot_rooms
    )


def expand_pairs_to_alerts(
    pairs: DataFrame, stays: DataFrame, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Expand overlapping pairs of materialized stays by their ``copies`` into one alert per original row pair."""
    max_copies = stays.agg(F.max("copies")).first()[0] or 1
    booking_ids = F.col("earlier.booking_id"), F.col("later.booking_id")
    alerts = pairs.select(
        "room_id",
        F.least(*booking_ids).alias("booking_id_1"),
        F.greatest(*booking_ids).alias("booking_id_2"),
        "overlap_start",
        "overlap_end",
        *extra_columns,
        (F.col("earlier.copies") * F.col("later.copies")).alias("copies"),
    )
    return repeat_rows(alerts, F.col("copies"), max_copies**2).drop("copies")


def overbooking_alerts(bookings: DataFrame) -> DataFrame:
    """Return every pair of bookings that overlap in the same room. Back-to-back stays do not overlap."""
    stays = materialize(dedup_with_counts(get_overlap_candidates(bookings)), "stays")
    return expand_pairs_to_alerts(overlap_self_join(stays, STAY_INTERVAL), stays)


def compute_customer_totals(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact revenue and booking counts per known customer.

    Bookings are aggregated before the join to avoid skew: even a customer with a third of them joins as one row.
    """
    totals = bookings.groupBy("customer_id").agg(*revenue_measures("revenue_sum"))
    return customers.select(*EXPECTED_COLUMNS["customers"]).join(totals, "customer_id")


def with_average_ticket(totals: DataFrame) -> DataFrame:
    """Add average revenue per booking and cast revenue to double. Bookings with a null amount lower the average."""
    return totals.select(
        *EXPECTED_COLUMNS["customers"],
        "bookings_count",
        F.col("revenue_sum").cast("double"),
        safe_divide(F.col("revenue_sum"), F.col("bookings_count")).alias("avg_ticket"),
    )


def customer_value(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute booking count, revenue and average ticket for each known customer with bookings."""
    return with_average_ticket(compute_customer_totals(bookings, customers))


def all_kpis(
    bookings: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    flagged: bool = False,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the five KPIs, keyed by table name, so that they can run concurrently."""
    return {
        "kpi_overbooking_alerts": partial(overbooking_alerts, bookings),
        "kpi_collection_rate": partial(collection_rate, bookings, payments, flagged),
        "kpi_customer_value": partial(customer_value, bookings, customers),
        "kpi_daily_revenue": partial(daily_revenue, bookings),
        "kpi_cancellation_rate": partial(cancellation_rate, bookings),
    }


def kpi_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed revenue and booking counts per check-in day."""
    return daily_revenue(silver_bookings(spark, data_dir))


def kpi_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per sales channel."""
    return cancellation_rate(silver_bookings(spark, data_dir))


def kpi_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked value, payments received and collection rate per hotel."""
    return collection_rate(
        silver_bookings(spark, data_dir), typed_payments(spark, data_dir)
    )


def kpi_overbooking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of bookings that overlap in the same room."""
    return overbooking_alerts(silver_bookings(spark, data_dir))


def kpi_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking count, revenue and average ticket per customer."""
    return customer_value(
        silver_bookings(spark, data_dir), silver_customers(spark, data_dir)
    )


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline metrics: revenue, booking count and overall collection rate."""
    return compute_headline_kpis(
        silver_bookings(spark, data_dir), typed_payments(spark, data_dir)
    )
