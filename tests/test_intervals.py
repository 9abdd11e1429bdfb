"""Test interval pairing and sweep-line operators against brute force, with lengths from zero to thousands of years."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from nightledger.operators import timeline
from nightledger.plans.kpis import overbooking_alerts
from nightledger.plans.overbooking import find_oversold_periods, summarise_by_hotel
from nightledger.plans.silver import clean_bookings, clean_rooms
from tests.compare import assert_same_rows, collect_rows
from tests.exports import make_raw_df, make_booking

UNITS = [
    1,
    11,
    675,
    43_200,
    86_400,
    32 * 86_400,
    timeline.BLOCK_SECONDS // 2,
    timeline.BLOCK_SECONDS,
    3 * 10**9,
]


@pytest.fixture(scope="module")
def by_key():
    rng = random.Random(3)
    intervals = defaultdict(list)
    for key in range(60):
        units = rng.sample(UNITS, rng.choice([1, 1, 3]))
        for _ in range(rng.randint(1, 25)):
            start = rng.randint(-20, 20) * rng.choice(units)
            end = start + rng.choice([0, 1, 1, 2, 3, 9]) * rng.choice(units)
            intervals[key].append((rng.randrange(20), start, end))
    return intervals


@pytest.fixture(scope="module")
def intervals(spark, by_key):
    rows = [
        dict(zip(("key", "id", "start", "end"), (key, *row)))
        for key in by_key
        for row in by_key[key]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def intervals_overlap(left, right):
    return left[1] < right[2] and right[1] < left[2]


def find_overlapping_pairs(rows):
    return [pair for pair in combinations(rows, 2) if intervals_overlap(*pair)]


def find_load_periods(rows, min_load):
    periods = []
    for start, end in pairwise(
        sorted({endpoint for row in rows for endpoint in row[1:]})
    ):
        active_count = sum(row[1] <= start < row[2] for row in rows)
        if active_count >= min_load and periods and periods[-1][1] == start:
            periods[-1] = (periods[-1][0], end, max(active_count, periods[-1][2]))
        elif active_count >= min_load:
            periods.append((start, end, active_count))
    return periods


def test_overlap_totals_match_pairwise_totals(intervals, by_key):
    lengths = {
        key: [
            min(a[2], b[2]) - max(a[1], b[1]) for a, b in find_overlapping_pairs(rows)
        ]
        for key, rows in by_key.items()
    }
    expected = [
        (key, len(overlaps), sum(overlaps)) for key, overlaps in lengths.items()
    ]
    assert_same_rows(timeline.compute_overlap_totals(intervals, ["key"]), expected)


@pytest.mark.parametrize("min_load", [1, 2, 3])
def test_busy_periods_span_block_boundaries(intervals, by_key, min_load):
    expected = [
        (key, *period)
        for key, rows in by_key.items()
        for period in find_load_periods(rows, min_load)
    ]
    assert_same_rows(timeline.find_busy_periods(intervals, ["key"], min_load), expected)


def test_merge_intervals_preserves_coverage(intervals, by_key):
    expected = [
        (key, interval_id, start, end)
        for key, rows in by_key.items()
        for interval_id in {row[0] for row in rows}
        for start, end, _ in find_load_periods(
            [row for row in rows if row[0] == interval_id], 1
        )
    ]
    assert_same_rows(
        timeline.merge_intervals(intervals.filter("start < end"), ["key", "id"]),
        expected,
    )


def test_islands_group_transitively_overlapping_intervals(intervals, by_key):
    def find_island_start(row, rows):
        visited = {row}
        while (
            frontier := {
                other
                for other in rows
                if any(intervals_overlap(other, member) for member in visited)
            }
            - visited
        ):
            visited |= frontier
        return (
            None
            if row[1] == row[2] and len(visited) == 1
            else min(member[1] for member in visited)
        )

    expected = [
        (key, *row, find_island_start(row, rows))
        for key, rows in by_key.items()
        for row in rows
    ]
    assert_same_rows(timeline.with_islands(intervals, ["key"]), expected)


def replicate_booking(spark, count, booking):
    """Return ``count`` copies of a cleaned booking, indexed from 1 in the ``number`` column."""
    raw_df = make_raw_df(spark, "bookings", booking)
    return clean_bookings(raw_df).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(count)))
    )


def with_unique_ids(bookings_df):
    return bookings_df.withColumns(
        {name: F.concat(name, "number") for name in ("booking_id", "customer_id")}
    )


def test_duplicates_and_zero_length_stays_avoid_pairwise_comparison(spark):
    duplicates_df = replicate_booking(
        spark, 150_000, make_booking("copy", "2024-01-01", "2024-01-03")
    )
    same_day_df = with_unique_ids(
        replicate_booking(
            spark, 150_000, make_booking("pass", "2024-01-10", "2024-01-10")
        )
    )
    overlapping_df = replicate_booking(
        spark, 2, make_booking("other", "2024-01-02", "2024-01-04")
    )
    alerts_df = overbooking_alerts(
        duplicates_df.union(same_day_df).union(overlapping_df)
    )
    assert collect_rows(alerts_df.groupBy("booking_id_1", "booking_id_2").count()) == [
        ("copy", "other", 300_000)
    ]


def test_summarises_billions_of_alerts_without_materializing_pairs(spark):
    count = 100_000
    bookings_df = with_unique_ids(
        replicate_booking(spark, count, make_booking("b", "2024-01-01", "2024-01-02"))
    )
    rooms_df = clean_rooms(
        make_raw_df(spark, "rooms", {"room_id": "R", "hotel_id": "H"})
    )
    num_pairs = count * (count - 1) // 2
    assert collect_rows(summarise_by_hotel(bookings_df, rooms_df)) == [
        ("H", num_pairs, num_pairs, 1, 24.0 * num_pairs)
    ]
    assert collect_rows(find_oversold_periods(bookings_df)) == [
        ("R", datetime(2024, 1, 1), datetime(2024, 1, 2), count)
    ]
