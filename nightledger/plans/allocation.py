"""Propose a booking for each orphan payment (one without a valid booking reference) so that it can be credited.

Many bookings and orphan payments share the same round amounts, so joining them on amount would fan out. Instead,
a single sweep-line pass counts the candidate bookings per payment and the matching payments per booking.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import calendar_day, timestamp_ntz_literal
from nightledger.functions.rows import stack_rows
from nightledger.functions.text import strip_whitespace
from nightledger.operators.joins import anti_join, lookup_join, union_all
from nightledger.operators.rules import drop_null_rows, filter_status
from nightledger.operators.running import with_running_aggregates
from nightledger.plans.reconciliation import balances
from nightledger.plans.silver import silver_bookings, typed_payments
from nightledger.schemas import CONFIRMED, DAYS_AFTER_BOOKING, DAYS_BEFORE_BOOKING
from nightledger.sources.scratch import materialize

_AMOUNT_KEYS = ["currency", "amount"]
_PAYMENT_KEYS = [*_AMOUNT_KEYS, "landed_at"]
_EPOCH_SECONDS_TYPE = "decimal(20,6)"


def allocate_orphan_payments(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each payment with a null or unknown booking id, its ``outcome`` and, if unambiguous, a proposed booking.

    ``by_id``: the id matches a booking after trimming whitespace. Otherwise the candidates are the current, confirmed
    bookings with exactly this outstanding balance in this currency that landed around the same time.
    ``by_amount``: there is exactly one candidate, and no other orphan payment matches it. All remaining payments
    are ``ambiguous`` or ``unmatched``.
    """
    current = materialize(
        balances(bookings, payments, "currency", "landed_at"), "balances"
    )
    id_lookup = current.select(
        F.col("booking_id").alias("stripped_id"),
        F.struct("booking_id", "hotel_id").alias("named"),
    )
    orphans = anti_join(
        payments.select("booking_id", "amount", "currency", "landed_at"),
        current,
        ["booking_id"],
    )
    orphans = orphans.withColumn("stripped_id", strip_whitespace(F.col("booking_id")))
    orphans = materialize(
        lookup_join(orphans, id_lookup, ["stripped_id"], "left"), "strays"
    )

    debts = (
        filter_status(current, CONFIRMED)
        .filter("balance > 0")
        .withColumnRenamed("balance", "amount")
    )
    amount = F.col("amount").try_cast(orphans.schema["amount"].dataType)
    events = materialize(
        _build_sweep_events(
            orphans.filter("named is null"), debts.withColumn("amount", amount)
        ),
        "sweep",
    )
    unique_matches = anti_join(
        _find_single_match_debts(events),
        orphans.select("named.booking_id"),
        ["booking_id"],
    )
    candidate_ts = (
        F.when(F.col("candidates") == 1, F.col("stamps"))
        .cast(_EPOCH_SECONDS_TYPE)
        .alias("stamp")
    )
    payment_events = events.filter("step = 0").select(
        *_PAYMENT_KEYS, "candidates", candidate_ts
    )
    joined = lookup_join(
        orphans,
        lookup_join(payment_events, unique_matches, [*_AMOUNT_KEYS, "stamp"], "left"),
        _PAYMENT_KEYS,
        "left",
    )

    by_id = F.isnotnull("named")
    candidates = F.coalesce("candidates", F.lit(0))
    proposal = F.coalesce("named", "debt")
    outcome = (
        F.when(by_id, "by_id")
        .when(F.isnotnull("debt"), "by_amount")
        .when(candidates > 0, "ambiguous")
    )
    return joined.select(
        *orphans.columns[:4],
        outcome.otherwise("unmatched").alias("outcome"),
        F.when(by_id, 1).otherwise(candidates).alias("candidate_count"),
        proposal["booking_id"].alias("proposed_booking_id"),
        proposal["hotel_id"].alias("hotel_id"),
    )


def _build_sweep_events(orphans: DataFrame, debts: DataFrame) -> DataFrame:
    """Build the sweep-line events for each currency and amount.

    ``step`` is 1 when a debt's matching window opens, -1 when it closes, and 0 when orphan payments land. Each event
    has running totals of open debts (``candidates``), payments so far (``claimants``) and the open debts' landing
    times in epoch seconds (``stamps``). When exactly one debt is open, ``stamps`` identifies it.
    """

    def make_boundary(step: int, days: int) -> dict[str, Column | int]:
        return {
            "step": step,
            "landed_at": F.col("landed_at") + F.make_dt_interval(F.lit(days)),
        }

    landed_ts = (
        (F.col("landed_at") - timestamp_ntz_literal("1970-01-01"))
        .cast(_EPOCH_SECONDS_TYPE)
        .alias("stamp")
    )
    boundaries = stack_rows(
        make_boundary(1, -DAYS_BEFORE_BOOKING), make_boundary(-1, DAYS_AFTER_BOOKING)
    )
    events = union_all(
        [
            drop_null_rows(debts, _AMOUNT_KEYS).select(
                *_AMOUNT_KEYS, "booking_id", "hotel_id", landed_ts, boundaries
            ),
            drop_null_rows(orphans, _AMOUNT_KEYS)
            .groupBy(_PAYMENT_KEYS)
            .agg(F.lit(0).alias("step"), F.count("*").alias("copies")),
        ]
    )
    step = F.col("step")
    deltas = {
        "candidates": step,
        "stamps": step * F.col("stamp"),
        "claimants": F.coalesce("copies", F.lit(0)),
    }
    dated_events = events.withColumn("day", calendar_day(F.col("landed_at")))
    return with_running_aggregates(
        dated_events, _AMOUNT_KEYS, "day", ["landed_at", step.desc()], deltas
    )


def _find_single_match_debts(events: DataFrame) -> DataFrame:
    """Return the debts with exactly one orphan payment in their matching window."""
    return (
        events.filter("step <> 0")
        .groupBy(*_AMOUNT_KEYS, "stamp", "booking_id", "hotel_id")
        .agg(F.sum(-F.col("step") * F.col("claimants")).alias("claims"))
        .filter("claims = 1")
        .select(
            *_AMOUNT_KEYS,
            "stamp",
            "booking_id",
            F.struct("booking_id", "hotel_id").alias("debt"),
        )
    )


def orphan_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the likely booking for each payment without a valid booking reference."""
    return allocate_orphan_payments(
        typed_payments(spark, data_dir), silver_bookings(spark, data_dir)
    )
