"""Relocation may return any valid assignment, so these tests check invariants rather than exact output."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest

from nightledger.operators.packing import TaskLimits
from nightledger.plans.overbooking import overbooking_relocation, relocate_stays
from nightledger.plans.silver import silver_bookings, silver_rooms
from nightledger.plans.silver_sql import CLEAN_ROOMS, LATEST_BOOKINGS
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.exports import make_booking, write_exports


def assert_valid_assignment(result_df, data_dir):
    """Validate the assignment by brute force and return the row count for each outcome."""
    rows = collect_rows(result_df)
    connection = connect_duckdb(data_dir)
    eligible_sql = f"""
        SELECT booking_id, room_id, checkin_date, checkout_date
        FROM ({LATEST_BOOKINGS}) SEMI JOIN rooms USING (room_id)
        WHERE status = 'confirmed' AND checkin_date < checkout_date
    """
    assert_same_rows([row[:4] for row in rows], connection.sql(eligible_sql).fetchall())
    group_keys = {
        room[0]: room[1:3]
        for room in connection.sql(CLEAN_ROOMS).fetchall()
        if room[0] is not None
    }

    assigned_stays = defaultdict(list)
    unmoved_stays = defaultdict(list)
    for _, _, start, end, outcome, new_room in rows:
        if outcome != "unplaced":
            assigned_stays[new_room].append((start, end))
        if outcome == "keep":
            unmoved_stays[new_room].append((start, end))
    assert all(
        prev[1] <= curr[0]
        for stays in assigned_stays.values()
        for prev, curr in pairwise(sorted(stays))
    )

    def has_overlap(stays, start, end):
        return any(
            start < stay_end and stay_start < end for stay_start, stay_end in stays
        )

    for _, room, start, end, outcome, new_room in rows:
        alternatives = {
            other
            for other in group_keys
            if other != room and None not in group_keys[room] == group_keys[other]
        }
        assert (
            new_room
            in {"keep": {room}, "move": alternatives, "unplaced": {None}}[outcome]
        )
        assert outcome == "keep" or has_overlap(unmoved_stays[room], start, end)
        assert outcome != "unplaced" or all(
            has_overlap(assigned_stays[other], start, end) for other in alternatives
        )
    return Counter(row[4] for row in rows)


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_assignment_is_valid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert set(
        assert_valid_assignment(overbooking_relocation(spark, data_dir), data_dir)
    ) == {"keep", "move", "unplaced"}


def test_empty_input_returns_no_assignments(spark, empty):
    assert overbooking_relocation(spark, empty).isEmpty()


def test_assignment_is_valid_when_hotel_is_partitioned_across_tasks(spark, tmp_path):
    rng = random.Random(5)
    rooms = [
        {"room_id": f"R{i}", "hotel_id": "H", "room_type_code": "S"} for i in range(6)
    ]
    bookings = []
    for i in range(220):
        checkin = date(2024, 2, 10) + timedelta(days=rng.randrange(60))
        checkout = checkin + timedelta(days=rng.choice([1, 1, 2, 2, 3, 9]))
        bookings.append(
            make_booking(
                f"b{i}",
                str(checkin),
                str(checkout),
                room_id=f"R{rng.choice([0, 0, 0, 1, 2])}",
            )
        )
    data_dir = write_exports(tmp_path, rooms=rooms, bookings=bookings)

    limits = TaskLimits(slots=3, intervals=60)
    result_df = relocate_stays(
        silver_bookings(spark, data_dir), silver_rooms(spark, data_dir), limits
    )
    assert set(assert_valid_assignment(result_df, data_dir)) == {
        "keep",
        "move",
        "unplaced",
    }
