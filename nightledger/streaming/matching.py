"""Match incoming rows against each other and against history, emitting each pair exactly once.

Spark's stream-stream join keeps all rows for a key in one task's state and drops rows older than the watermark.
Here the data can be heavily skewed towards one room or placeholder ID, and no rows may be dropped. Each
micro-batch is therefore stored in roughly monthly partitions and batch-joined to the partitions that could
contain matches. Hot keys are split as in any batch join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.dates import calendar_day
from nightledger.operators.dedup import dedup_with_counts
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.overlaps import starts_within
from nightledger.operators.rules import drop_null_rows
from nightledger.plans.kpis import (
    STAY_INTERVAL,
    expand_pairs_to_alerts,
    get_complete_stays,
)
from nightledger.plans.silver import clean_bookings, payment_flags, parse_payments
from nightledger.schemas import DAYS_AFTER_BOOKING, DAYS_BEFORE_BOOKING
from nightledger.sources.loads import Layout, LoadStore
from nightledger.streaming.queries import start_updating

_PERIOD_DAYS = 32
# Sentinel partition for stays longer than one period. Every batch reads it, and no date maps to it.
_LONG_STAYS = 1_000_000
_MATCHING_DAYS = DAYS_BEFORE_BOOKING + DAYS_AFTER_BOOKING + 1


def start_overbooking_alerts(
    raw_bookings: DataFrame, store: LoadStore, interval: str | None = None
) -> StreamingQuery:
    """Append an alert as soon as the second of two overlapping bookings arrives."""

    def process_batch(batch_df: DataFrame) -> None:
        checkin = _epoch_day("checkin_date")
        checkout = _epoch_day("checkout_date")
        layout = Layout(
            F.when(checkout - checkin > _PERIOD_DAYS, _LONG_STAYS).otherwise(
                _period_index(checkin)
            )
        )
        new_df = store.append(
            "stays",
            dedup_with_counts(get_complete_stays(batch_df, "landed_at")),
            layout,
        )
        partitions = F.array_append(
            F.sequence(_period_index(checkin) - 1, _period_index(checkout)),
            F.lit(_LONG_STAYS).cast("long"),
        )
        history_df = store.history_in(
            "stays", new_df, layout, new_df.select(F.explode(partitions))
        )
        pairs = starts_within(
            new_df, new_df.unionByName(history_df), STAY_INTERVAL
        ).unionByName(starts_within(history_df, new_df, STAY_INTERVAL))
        detected_at = F.greatest("earlier.landed_at", "later.landed_at").alias(
            "detected_at"
        )
        store.append(
            "alerts",
            expand_pairs_to_alerts(
                pairs, new_df.unionByName(history_df), [detected_at]
            ),
        )

    return start_updating(
        clean_bookings(raw_bookings).select(*STAY_INTERVAL, "landed_at"),
        store,
        process_batch,
        interval,
    )


def raised_alerts(store: LoadStore) -> DataFrame:
    """Read the alerts from :func:`start_overbooking_alerts`, each stamped with the later ``landed_at`` of its pair."""
    return store.history("alerts")


def start_payment_matching(
    raw_payments: DataFrame,
    raw_bookings: DataFrame,
    store: LoadStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each payment joined to its booking rows that landed within the matching window, flagging overpayments."""
    payments = parse_payments(raw_payments).select("booking_id", "landed_at", "amount")
    bookings = clean_bookings(raw_bookings).select(
        "booking_id", "landed_at", "hotel_id", "total_amount"
    )
    events = union_all(
        [
            payments.withColumn("paid", F.lit(True)),
            bookings.withColumn("paid", F.lit(False)),
        ]
    )

    def process_batch(batch_df: DataFrame) -> None:
        landed_day = _epoch_day("landed_at")
        layout = Layout(_period_index(landed_day))
        new_df = store.append("events", batch_df, layout)
        window_start = landed_day - F.when(F.col("paid"), DAYS_AFTER_BOOKING).otherwise(
            DAYS_BEFORE_BOOKING
        )
        partitions = F.sequence(
            _period_index(window_start),
            _period_index(window_start + _MATCHING_DAYS - 1),
        )
        history_df = store.history_in(
            "events", new_df, layout, new_df.select(F.explode(partitions))
        )
        store.append(
            "matches",
            _match_payments_to_bookings(
                new_df, new_df.unionByName(history_df)
            ).unionByName(_match_payments_to_bookings(history_df, new_df)),
        )

    return start_updating(
        drop_null_rows(events, ["booking_id"]), store, process_batch, interval
    )


def matched_payments(store: LoadStore) -> DataFrame:
    """Read the payment-booking pairs written by :func:`start_payment_matching`."""
    return store.history("matches")


def _match_payments_to_bookings(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join the payments in ``left_events`` to the bookings in ``right_events``.

    The join key is the booking ID plus a time bucket, so rows of a hot key are compared only if close in time.
    """
    payments = left_events.filter("paid").selectExpr(
        "booking_id", "landed_at as payment_landed_at", "amount"
    )
    bookings = right_events.filter("not paid").selectExpr(
        "booking_id", "hotel_id", "landed_at as booking_landed_at", "total_amount"
    )
    booking_day = _epoch_day("booking_landed_at")
    bucket_bounds = [
        F.floor((booking_day + days) / _MATCHING_DAYS)
        for days in (-DAYS_BEFORE_BOOKING, DAYS_AFTER_BOOKING)
    ]
    bookings = bookings.withColumn("stretch", F.explode(F.sequence(*bucket_bounds)))
    payments = payments.withColumn(
        "stretch", F.floor(_epoch_day("payment_landed_at") / _MATCHING_DAYS)
    )
    delay = F.col("payment_landed_at") - F.col("booking_landed_at")
    min_delay = F.make_dt_interval(F.lit(-DAYS_BEFORE_BOOKING))
    max_delay = F.make_dt_interval(F.lit(DAYS_AFTER_BOOKING))
    return (
        lookup_join(payments, bookings, ["booking_id", "stretch"])
        .filter(delay.between(min_delay, max_delay))
        .select(
            "booking_id",
            "hotel_id",
            "payment_landed_at",
            "booking_landed_at",
            "amount",
            "total_amount",
        )
        .withColumn(
            "dq_over_amount",
            payment_flags(F.col("amount"), F.col("total_amount"))["dq_over_amount"],
        )
    )


def _epoch_day(column_name: str) -> Column:
    return F.unix_date(calendar_day(F.col(column_name)))


def _period_index(epoch_day: Column) -> Column:
    return F.floor(epoch_day / _PERIOD_DAYS)
