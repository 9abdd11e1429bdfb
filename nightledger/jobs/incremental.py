"""Incremental jobs that update stored tables one load at a time.

Each job writes only the rows that the load changes, and reads only the partitions that contain the load's keys. Loads
are idempotent: one that was already applied is skipped, and an interrupted one can safely be retried.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.concurrency import run_concurrently
from nightledger.operators.bloom import BloomFilter
from nightledger.operators.dedup import dedup_keep_first
from nightledger.operators.joins import anti_join, lookup_join
from nightledger.operators.layout import prepare_shuffle_reuse
from nightledger.operators.rules import cast_to_double, drop_null_rows
from nightledger.plans import kpis, silver
from nightledger.sources.loads import Layout, LoadStore, once_per_load
from nightledger.sources.scratch import materialized

_DELIVERY_KEY = ("booking_id", "landed_at")
_BOOKING_VALUES = silver.VERSION_ORDER[1:]


@once_per_load
def merge_customers(store: LoadStore, load_id: int, raw_customers: DataFrame) -> None:
    """Insert new customers, and update an existing one only if the incoming row was exported earlier."""
    incoming = (
        silver.clean_customers(raw_customers.withColumn("position", F.col("row_no")))
        .withColumnRenamed("position", "row_no")
        .withColumns({"inserted_in": F.lit(load_id), "updated_in": F.lit(load_id)})
    )

    def keep_first_exported(df: DataFrame) -> DataFrame:
        existing_first = Window.partitionBy("customer_id").orderBy(
            F.col("inserted_in") == load_id
        )
        df = df.withColumn("inserted_in", F.first("inserted_in").over(existing_first))
        return dedup_keep_first(
            df, ["customer_id"], ["row_no", F.col("updated_in") == load_id]
        )

    store.merge(
        "customers",
        ["customer_id"],
        prepare_shuffle_reuse(incoming),
        keep_first_exported,
        Layout.by_key("customer_id"),
    )


def stored_customers(store: LoadStore) -> DataFrame:
    """Return the clean customers, with the ids of the loads that inserted and last updated each one."""
    return store.current("customers", ["customer_id"])


@once_per_load
def upsert_bookings(store: LoadStore, load_id: int, raw_bookings: DataFrame) -> None:
    """Upsert the latest version of each booking, regardless of load order. Rows with a null id are quarantined."""
    incoming = silver.clean_bookings(raw_bookings)
    layout = Layout.by_key("booking_id")
    run_concurrently(
        store.spark,
        [
            lambda: store.merge(
                "bookings", ["booking_id"], incoming, silver.latest_bookings, layout
            ),
            lambda: store.append(
                "quarantine", raw_bookings.filter("booking_id is null")
            ),
        ],
    )


def stored_bookings(store: LoadStore) -> DataFrame:
    """Return one clean row per booking id."""
    return store.current("bookings", ["booking_id"])


def read_quarantined_bookings(store: LoadStore) -> DataFrame:
    """Return the raw rows that were quarantined for having a null booking id."""
    return store.history("quarantine")


@once_per_load
def extend_booking_history(
    store: LoadStore, load_id: int, raw_bookings: DataFrame
) -> None:
    """Update the SCD Type 2 history of each booking. Rows with a null id are quarantined.

    A record that is unchanged from the previous version is also stored, with a null version number: a late-arriving
    row may fall between the two and turn it into a separate version.

    A booking with a single row is always version 1, so only bookings with multiple rows need to be sorted.
    """
    valid_bookings = drop_null_rows(silver.clean_bookings(raw_bookings), ["booking_id"])
    incoming = valid_bookings.select("booking_id", *silver.VERSION_ORDER).withColumns(
        {
            "version_no": F.lit(None).cast("int"),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )
    layout = Layout.by_key("booking_id")
    partition_rows = store.history_in(
        "deliveries", incoming, layout, incoming.select(layout.slot)
    )
    ids = incoming.selectExpr("booking_id", "true as is_offered").union(
        partition_rows.selectExpr("booking_id", "false")
    )
    recurring_ids = (
        ids.groupBy("booking_id")
        .agg(F.expr("count(*) > 1 and any(is_offered) as recurs"))
        .filter("recurs")
    )
    with materialized(recurring_ids, "recurring-ids") as recurring_ids:
        amended, single_version = BloomFilter.of(recurring_ids, ["booking_id"]).split(
            incoming
        )
        with materialized(amended, "amended-bookings") as amended:
            existing = store.current_of_few(
                "deliveries", _DELIVERY_KEY, amended, layout
            )
            versioned = _build_version_history(amended.unionByName(existing))
            store.upsert(
                "deliveries",
                _DELIVERY_KEY,
                single_version.fillna({"version_no": 1}).unionByName(versioned),
                layout,
            )
    store.append("quarantine", raw_bookings.filter("booking_id is null"))


def stored_booking_history(store: LoadStore) -> DataFrame:
    """Return one row per booking version, valid from its ``landed_at`` to the next version's (null if current)."""
    versions = drop_null_rows(
        store.current_in_place("deliveries", _DELIVERY_KEY), ["version_no"]
    )
    valid_from = F.col("landed_at").alias("valid_from")
    return versions.select(
        "booking_id", "version_no", *_BOOKING_VALUES, valid_from, "valid_to"
    )


def _build_version_history(df: DataFrame) -> DataFrame:
    """Deduplicate by booking and ``landed_at``, then set ``version_no`` and ``valid_to`` where the values changed."""
    booking_window = Window.partitionBy("booking_id").orderBy("landed_at")
    later_rows_window = (
        Window.partitionBy("booking_id")
        .orderBy(F.desc("landed_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = F.struct(*_BOOKING_VALUES)
    is_new = F.col("is_new")
    return (
        dedup_keep_first(
            df, _DELIVERY_KEY, [F.desc_nulls_last(name) for name in _BOOKING_VALUES]
        )
        .withColumn("is_new", ~values.eqNullSafe(F.lag(values).over(booking_window)))
        .withColumn(
            "version_no",
            F.when(is_new, F.count_if(is_new).over(booking_window).cast("int")),
        )
        .withColumn(
            "valid_to",
            F.when(
                is_new,
                F.min(F.when(is_new, F.col("landed_at"))).over(later_rows_window),
            ),
        )
        .drop("is_new")
    )


@once_per_load
def add_daily_revenue(store: LoadStore, load_id: int, raw_bookings: DataFrame) -> None:
    """Add a load's confirmed revenue to the stored daily totals, with no cutoff for late-arriving data."""
    incoming = prepare_shuffle_reuse(
        kpis.compute_daily_totals(silver.clean_bookings(raw_bookings))
    ).withColumns({"first_load": F.lit(load_id), "last_load": F.lit(load_id)})

    def merge_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("date").agg(
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("bookings_count").alias("bookings_count"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )

    store.merge("daily_revenue", ["date"], incoming, merge_daily_totals)


def stored_daily_revenue(store: LoadStore) -> DataFrame:
    """Return daily revenue, with the first and last load that contributed to each day."""
    return cast_to_double(store.current("daily_revenue", ["date"]), "gross_revenue")


@once_per_load
def flag_payments(
    store: LoadStore, load_id: int, raw_payments: DataFrame, raw_bookings: DataFrame
) -> None:
    """Flag new payments against all bookings loaded so far, and existing payments against the new bookings.

    The flags for a payment and booking row never change, so flagged rows are append-only. An unmatched payment gets
    one placeholder row, which is logically deleted by adding its booking id to ``resolved`` once the booking arrives.
    """
    key = ["booking_id"]
    layout = Layout.by_key("booking_id")
    load_version = F.lit(store.next_version())
    totals = drop_null_rows(silver.clean_bookings(raw_bookings), key).select(
        *key, "total_amount"
    )
    new_totals, new_payments = run_concurrently(
        store.spark,
        [
            lambda: store.append(
                "booking_totals", totals.withColumn("booked_in", load_version), layout
            ),
            lambda: store.append(
                "payments",
                silver.parse_payments(raw_payments).withColumn("paid_in", load_version),
                layout,
            ),
        ],
    )
    affected_keys = new_totals.select(key).union(new_payments.select(key))
    old_totals = prepare_shuffle_reuse(
        store.history_of(
            "booking_totals", new_totals, "booking_id", wanted=affected_keys
        )
    )
    old_payments = store.history_of(
        "payments", new_payments, "booking_id", wanted=new_totals
    )
    first_booked = old_totals.groupBy(key).agg(
        F.min("booked_in").alias("first_booked_in")
    )

    joined_new_payments = lookup_join(
        new_payments, old_totals.unionByName(new_totals), key, "left"
    )
    joined_old_payments = lookup_join(
        lookup_join(old_payments, new_totals, key), first_booked, key, "left"
    )
    is_resolved_late = F.col("paid_in") < F.coalesce("first_booked_in", load_version)
    flagged = store.append(
        "flagged",
        joined_new_payments.unionByName(joined_old_payments, allowMissingColumns=True)
        .withColumns(silver.payment_flags(F.col("amount"), F.col("total_amount")))
        .withColumns(
            {"resolved_late": is_resolved_late, "waiting": F.isnull("booked_in")}
        )
        .drop("total_amount", "booked_in", "first_booked_in", "paid_in"),
    )
    store.append("resolved", flagged.filter("resolved_late").select(key).distinct())


def stored_payments(store: LoadStore) -> DataFrame:
    """Return the clean payments. ``resolved_late`` marks those that arrived in an earlier load than their booking."""
    flagged = store.history("flagged")
    resolved_ids = store.history("resolved", like=flagged.select("booking_id"))
    unmatched = anti_join(flagged.filter("waiting"), resolved_ids, ["booking_id"])
    return flagged.filter("not waiting").unionByName(unmatched).drop("waiting")
