"""Reconcile payments against bookings. Unlike in the KPIs, duplicate booking ids never fan out payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import calendar_day
from nightledger.functions.parsing import parse_amount
from nightledger.functions.ratios import sum_or_zero
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.layout import prepare_shuffle_reuse
from nightledger.operators.rules import (
    cast_to_double,
    drop_null_rows,
    fill_nulls_with_zero,
    filter_status,
)
from nightledger.plans.kpis import with_collection_rate
from nightledger.plans.silver import latest_bookings, silver_bookings, typed_payments
from nightledger.schemas import CONFIRMED
from nightledger.sources.raw import read_raw

# Inclusive upper bound of each aging bucket, in days since check-out. Anything older is "over 90 days".
AGING_BUCKETS = {"not due": 0, "1-30 days": 30, "31-60 days": 60, "61-90 days": 90}


def balances(
    bookings: DataFrame, payments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute the exact outstanding balance of each booking's latest version, net of all its payments."""
    latest = latest_bookings(
        bookings, "hotel_id", "status", "total_amount", *extra_columns
    )
    payment_totals = payments.groupBy("booking_id").agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("paid_amount")
    )
    balance = F.col("total_amount") - F.col("paid_amount")
    settlement = (
        F.when(balance.isNull(), "unknown")
        .when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .when(F.col("paid_amount") <= 0, "unpaid")
        .otherwise("partial")
    )
    joined = fill_nulls_with_zero(
        latest.join(payment_totals, "booking_id", "left"),
        ["payment_count", "paid_amount"],
    )
    return joined.withColumns({"balance": balance, "settlement": settlement})


def age_receivables(
    bookings: DataFrame, payments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate outstanding balances of confirmed bookings by hotel and aging bucket (days since check-out).

    If ``as_of`` is given, only rows that landed on or before that date are included. Otherwise, ages are measured
    as of the latest landing date in the bookings.
    """
    if as_of:
        bookings, payments = (
            df.filter(calendar_day(F.col("landed_at")) <= as_of)
            for df in (bookings, payments)
        )
    reference_date = (
        F.lit(as_of)
        if as_of
        else calendar_day(bookings.agg(F.max("landed_at")).scalar())
    )
    days = F.col("days")
    bucket_cases = [
        F.when(days <= max_days, label) for label, max_days in AGING_BUCKETS.items()
    ]
    aging_bucket = F.when(days.isNull(), "unknown").otherwise(
        F.coalesce(*bucket_cases, F.lit("over 90 days"))
    )
    return (
        filter_status(balances(bookings, payments, "checkout_date"), CONFIRMED)
        .filter("balance > 0")
        .withColumn(
            "days", F.datediff(reference_date, calendar_day(F.col("checkout_date")))
        )
        .groupBy("hotel_id", aging_bucket.alias("age"))
        .agg(
            F.count("*").alias("open_bookings"),
            F.sum("balance").cast("double").alias("open_balance"),
        )
    )


def find_duplicate_payments(raw_payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find exact duplicate payments within a batch and the excess amount that the duplicates add.

    If the id matches no booking, as with a placeholder, identical rows may be distinct payments. For those rows,
    ``names_booking`` is false and ``excess`` is null.
    """
    duplicates = (
        drop_null_rows(raw_payments, ["booking_id"])
        .groupBy("booking_id", "amount", "currency", "landed_at")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    booking_ids = bookings.select("booking_id", F.lit(True).alias("known")).distinct()
    excess = F.when(
        F.col("known"), parse_amount(F.col("amount")) * (F.col("copies") - 1)
    )
    return lookup_join(duplicates, booking_ids, ["booking_id"], "left").select(
        *duplicates.columns,
        F.isnotnull("known").alias("names_booking"),
        excess.cast("double").alias("excess")
    )


def compute_collection_by_currency(
    bookings: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute booked and paid totals per hotel and currency. Payments are grouped by their own currency."""
    latest = prepare_shuffle_reuse(
        latest_bookings(bookings, "hotel_id", "total_amount", "currency")
    )
    matched_payments = lookup_join(
        payments, latest.select("booking_id", "hotel_id"), ["booking_id"]
    )
    totals = (
        union_all([latest, matched_payments])
        .groupBy("hotel_id", "currency")
        .agg(
            sum_or_zero("total_amount").alias("total_bookings_value"),
            sum_or_zero("amount").alias("total_payments_value"),
        )
    )
    return with_collection_rate(totals)


def classify_orphan_payments(payments: DataFrame, raw_bookings: DataFrame) -> DataFrame:
    """Return orphan payments with their cause. Raw bookings are needed to distinguish negative from missing totals."""
    total = F.col("total")
    booking_flags = (
        raw_bookings.select(
            "booking_id", parse_amount(F.col("total_amount")).alias("total")
        )
        .groupBy("booking_id")
        .agg(
            F.bool_or(total < 0).alias("_negative"),
            F.bool_or(total.isNull()).alias("_missing"),
        )
    )
    is_unmatched = F.col("_missing").isNull()
    cause = (
        F.when(F.col("booking_id").isNull(), "no_reference")
        .when(is_unmatched, "missing_booking")
        .when(F.col("_negative"), "negative_total")
        .when(F.col("_missing"), "missing_total")
    )
    classified = lookup_join(
        payments, booking_flags, ["booking_id"], "left"
    ).withColumns({"cause": cause, "dq_missing_booking": is_unmatched})
    return drop_null_rows(classified, ["cause"]).drop("_negative", "_missing")


def booking_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's payment totals, outstanding balance and settlement status."""
    decimal_balances = balances(
        silver_bookings(spark, data_dir), typed_payments(spark, data_dir)
    )
    return cast_to_double(decimal_balances, "paid_amount", "balance")


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's outstanding receivables by aging bucket."""
    return age_receivables(
        silver_bookings(spark, data_dir), typed_payments(spark, data_dir)
    )


def dq_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that were probably charged or exported more than once, with the excess amount."""
    return find_duplicate_payments(
        read_raw(spark, data_dir, "payments"), read_raw(spark, data_dir, "bookings")
    )


def collection_rate_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection rate per hotel and currency."""
    return compute_collection_by_currency(
        silver_bookings(spark, data_dir), typed_payments(spark, data_dir)
    )


def payment_orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphan payment with the reason it was flagged."""
    return classify_orphan_payments(
        typed_payments(spark, data_dir), read_raw(spark, data_dir, "bookings")
    )
