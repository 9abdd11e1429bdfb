"""Overbooking reports: per-hotel summaries, oversold periods, booking clusters and guest relocation.

A room with n overlapping bookings produces O(n^2) alerts, so these reports are not built from the alerts. Each
runs a sweep-line pass over the stays instead, and its cost scales with the number of stays.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import (
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
)
from nightledger.functions.ratios import sum_or_zero
from nightledger.functions.rows import stack_rows
from nightledger.operators.components import connected_components, with_component
from nightledger.operators.joins import semi_join, anti_join, lookup_join, union_all
from nightledger.operators.layout import prepare_shuffle_reuse
from nightledger.operators.overlaps import IntervalColumns, drop_isolated
from nightledger.operators.packing import TaskLimits, assign_slots
from nightledger.operators.rules import drop_null_rows, filter_status
from nightledger.operators.skew import hot_keys
from nightledger.operators.timeline import (
    find_busy_periods,
    merge_intervals,
    compute_overlap_totals,
    with_islands,
)
from nightledger.plans.kpis import get_overlap_candidates
from nightledger.plans.silver import latest_bookings, silver_bookings, silver_rooms
from nightledger.schemas import CANCELLED, CONFIRMED
from nightledger.sources.scratch import materialize, materialized


def summarise_by_hotel(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Aggregate overbooking alerts and conflicts by the room's hotel.

    A conflict is a positive-length overlap between non-cancelled bookings with different, non-null customer ids.
    """
    can_conflict = ~F.col("status").eqNullSafe(CANCELLED) & (
        F.col("checkin_date") < F.col("checkout_date")
    )
    stays = _materialize_intervals(
        bookings, F.when(can_conflict, F.col("customer_id")).alias("guest")
    )
    room_counts = _count_pairs_per_room(stays).filter("alerts > 0")
    return (
        lookup_join(
            room_counts, rooms.select("room_id", "hotel_id"), ["room_id"], "left"
        )
        .groupBy("hotel_id")
        .agg(
            F.sum("alerts").alias("alert_count"),
            F.sum("conflicts").alias("conflict_count"),
            F.count_if(F.col("conflicts") > 0).alias("conflict_rooms"),
            (F.sum("conflict_seconds").cast("double") / SECONDS_PER_HOUR).alias(
                "conflict_hours"
            ),
        )
    )


def find_oversold_periods(bookings: DataFrame) -> DataFrame:
    """Find contiguous periods in which a room has two or more bookings. Versions of one booking count once."""
    merged_stays = merge_intervals(
        _materialize_intervals(bookings).filter("start < end"),
        ["room_id", "booking_id"],
    )
    return find_busy_periods(merged_stays, ["room_id"], min_load=2).select(
        "room_id",
        from_epoch_seconds(F.col("start")).alias("period_start"),
        from_epoch_seconds(F.col("end")).alias("period_end"),
        F.col("peak").alias("peak_bookings"),
    )


def cluster_alerts(bookings: DataFrame) -> DataFrame:
    """Cluster the bookings that raise alerts into connected components of the overlap graph.

    A gaps-and-islands pass groups transitively overlapping stays within each room and labels each island with
    its minimum booking id (``leader``). The graph search then only has to link islands through the few bookings
    whose versions fall in different islands.
    """
    members = materialize(_get_island_members(bookings), "members")
    booking_leaders = prepare_shuffle_reuse(
        members.groupBy("booking_id").agg(F.min("leader").alias("leader"))
    )
    edges = lookup_join(
        members, booking_leaders.withColumnRenamed("leader", "home"), ["booking_id"]
    )
    components = connected_components(edges.select("leader", "home"))

    leader_stats = union_all(
        [
            booking_leaders.groupBy("leader").count(),
            members.filter("booking_id = leader"),
        ]
    )
    clusters = (
        with_component(leader_stats, "leader", components)
        .groupBy("component")
        .agg(
            F.min("leader").alias("cluster_id"),
            F.sum("count").alias("cluster_size"),
            F.count_distinct("room_id").alias("cluster_rooms"),
        )
    )
    return lookup_join(
        with_component(booking_leaders, "leader", components), clusters, ["component"]
    ).drop("leader", "component")


def relocate_stays(
    bookings: DataFrame, rooms: DataFrame, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Determine whether each current, confirmed stay keeps its room, moves or remains unplaced.

    Stays without overlaps keep their rooms. Overlapping stays are greedily assigned to their booked room in
    check-in order. Those that do not fit move to a room of the same hotel and type, if one is free for the whole
    stay. Dates never change and no stay is split.
    """
    current_bookings = latest_bookings(
        bookings, "room_id", "checkin_date", "checkout_date", "status"
    )
    confirmed = filter_status(current_bookings, CONFIRMED).filter(
        "checkin_date < checkout_date"
    )
    has_hotel_and_type = (
        F.col("hotel_id").isNotNull() & F.col("room_type_code").isNotNull()
    )
    pool_key = F.when(
        has_hotel_and_type, F.to_json(F.array("hotel_id", "room_type_code"))
    )
    rooms = materialize(
        drop_null_rows(rooms, ["room_id"]).select("room_id", pool_key.alias("pool")),
        "rooms",
    )
    stays = lookup_join(confirmed, rooms, ["room_id"]).select(
        F.col("booking_id").alias("request"),
        "room_id",
        "pool",
        *_stay_bounds_in_seconds()
    )
    stays = materialize(stays, "stays")

    single_room_pool = {"pool": F.col("room_id")}
    slots = rooms.withColumn("slot", F.col("room_id"))
    interval_columns = IntervalColumns("room_id", "request", "start", "end")
    with materialized(
        drop_isolated(stays, interval_columns, hot_keys(stays, ["room_id"])),
        "contested",
    ) as candidates:
        assigned = assign_slots(
            candidates.withColumns(single_room_pool),
            slots.withColumns(single_room_pool),
            limits=limits,
        )
        unassigned = anti_join(candidates, assigned, ["request"]).select(
            "request", F.lit(True).alias("ousted")
        )
        retained_slot = F.when(F.isnull("ousted"), F.col("room_id"))
        stays = materialize(
            lookup_join(stays, unassigned, ["request"], "left").withColumn(
                "slot", retained_slot
            ),
            "stays",
        )

    pooled_stays = drop_null_rows(stays, ["pool"])
    displaced = pooled_stays.filter("slot is null").drop("slot")
    retained = pooled_stays.filter("slot is not null")
    relocated = assign_slots(
        displaced, drop_null_rows(slots, ["pool"]), retained, limits
    )

    outcome = (
        F.when(F.isnotnull("slot"), "keep")
        .when(F.isnotnull("new_room"), "move")
        .otherwise("unplaced")
    )
    return stays.join(
        relocated.select("request", F.col("slot").alias("new_room")), "request", "left"
    ).select(
        F.col("request").alias("booking_id"),
        "room_id",
        from_epoch_seconds(F.col("start")).alias("checkin_date"),
        from_epoch_seconds(F.col("end")).alias("checkout_date"),
        outcome.alias("outcome"),
        F.coalesce("slot", "new_room").alias("assigned_room_id"),
    )


def _stay_bounds_in_seconds() -> list[Column]:
    return [
        to_epoch_seconds(F.col("checkin_date")).alias("start"),
        to_epoch_seconds(F.col("checkout_date")).alias("end"),
    ]


def _materialize_intervals(bookings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Materialize the overlap candidates, with ``start`` and ``end`` in epoch seconds, to avoid recomputation."""
    stays = get_overlap_candidates(bookings, *extra_columns).select(
        "*", *_stay_bounds_in_seconds()
    )
    return materialize(stays.drop("checkin_date", "checkout_date"), "stays")


def _get_island_members(bookings: DataFrame) -> DataFrame:
    """Return ``booking_id``, ``room_id`` and ``leader`` for stays in islands with two or more distinct bookings."""
    island_stays = drop_null_rows(
        with_islands(_materialize_intervals(bookings), ["room_id"]), ["island"]
    )
    stays = materialize(
        island_stays.select("room_id", "island", "booking_id"), "islands"
    )
    overbooked_islands = (
        stays.groupBy("room_id", "island")
        .agg(F.min("booking_id").alias("leader"), F.max("booking_id").alias("last"))
        .filter("leader < last")
    )
    return lookup_join(stays, overbooked_islands, ["room_id", "island"]).select(
        "booking_id", "room_id", "leader"
    )


def _count_pairs_per_room(stays: DataFrame) -> DataFrame:
    """Count alerts and conflicts per room using the inclusion-exclusion principle.

    Alerts are all overlapping pairs minus same-booking pairs. Conflicts are overlapping pairs with a non-null
    ``guest``, minus same-booking and same-guest pairs, plus pairs that share both. A booking or guest with only
    one stay in the room forms no such pairs and is excluded from the correction terms.
    """

    def filter_duplicate_keys(column: str) -> DataFrame:
        keys = ["room_id", column]
        df = drop_null_rows(stays, keys)
        return semi_join(df, df.groupBy(*keys).count().filter("count > 1"), keys)

    def build_term(
        conflict: bool, same_booking: bool = False, same_guest: bool = False
    ) -> dict[str, object]:
        return {
            "conflict": conflict,
            "sign": 1 if same_booking == same_guest else -1,
            "same_booking": F.when(F.lit(same_booking), F.col("booking_id")),
            "same_guest": F.when(F.lit(same_guest), F.col("guest")),
        }

    def explode_terms(df: DataFrame, *terms: dict[str, object]) -> DataFrame:
        stacked = df.select("room_id", "start", "end", "guest", stack_rows(*terms))
        return stacked.filter("not conflict or guest is not null")

    term_rows = union_all(
        [
            explode_terms(stays, build_term(conflict=False), build_term(conflict=True)),
            explode_terms(
                filter_duplicate_keys("guest"),
                build_term(conflict=True, same_guest=True),
            ),
            explode_terms(
                filter_duplicate_keys("booking_id"),
                build_term(conflict=False, same_booking=True),
                build_term(conflict=True, same_booking=True),
                build_term(conflict=True, same_booking=True, same_guest=True),
            ),
        ]
    )
    conflict, sign = F.col("conflict"), F.col("sign")
    return (
        compute_overlap_totals(
            term_rows, ["room_id", "conflict", "sign", "same_booking", "same_guest"]
        )
        .groupBy("room_id")
        .agg(
            F.sum(F.when(~conflict, sign * F.col("pairs"))).alias("alerts"),
            sum_or_zero(F.when(conflict, sign * F.col("pairs"))).alias("conflicts"),
            sum_or_zero(F.when(conflict, sign * F.col("seconds"))).alias(
                "conflict_seconds"
            ),
        )
    )


def overbooking_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overbooking alert and conflict totals per hotel."""
    return summarise_by_hotel(
        silver_bookings(spark, data_dir), silver_rooms(spark, data_dir)
    )


def overbooking_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's oversold periods with their peak number of concurrent bookings."""
    return find_oversold_periods(silver_bookings(spark, data_dir))


def overbooking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of overlapping bookings that must be resolved together."""
    return cluster_alerts(silver_bookings(spark, data_dir))


def overbooking_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a room to each confirmed stay where one is available."""
    return relocate_stays(
        silver_bookings(spark, data_dir), silver_rooms(spark, data_dir)
    )
