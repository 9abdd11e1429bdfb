"""DuckDB SQL queries for the overbooking reports, using brute-force pairwise comparison."""

from nightledger.plans.kpis_sql import OVERBOOKING_ALERTS, OVERLAPPING_PAIRS
from nightledger.plans.silver_sql import CLEAN_BOOKINGS, CLEAN_ROOMS

ALERTS_BY_HOTEL = f"""
SELECT r.hotel_id, count(*) AS alert_count, count(*) FILTER (clash) AS conflict_count,
       count(DISTINCT room_id) FILTER (clash) AS conflict_rooms,
       coalesce(sum(date_diff('second', overlap_start, overlap_end)) FILTER (clash), 0) / 3600 AS conflict_hours
FROM (
    SELECT *, one.status IS DISTINCT FROM 'cancelled' AND other.status IS DISTINCT FROM 'cancelled'
              AND one.customer_id <> other.customer_id AND overlap_start < overlap_end AS clash
    FROM ({OVERLAPPING_PAIRS})
) LEFT JOIN ({CLEAN_ROOMS}) r USING (room_id)
GROUP BY r.hotel_id
"""

OVERSOLD_PERIODS = f"""
WITH stays AS (
    SELECT * FROM ({CLEAN_BOOKINGS})
    WHERE room_id IS NOT NULL AND booking_id IS NOT NULL AND checkin_date < checkout_date
),
instants AS (SELECT room_id, checkin_date AS instant FROM stays UNION SELECT room_id, checkout_date FROM stays),
loads AS (
    SELECT i.room_id, instant, count(DISTINCT booking_id) AS guests
    FROM instants i LEFT JOIN stays s ON i.room_id = s.room_id AND checkin_date <= instant AND instant < checkout_date
    GROUP BY ALL
),
steps AS (
    SELECT *, lead(instant) OVER in_time AS next_instant, count(*) FILTER (guests < 2) OVER in_time AS lulls
    FROM loads WINDOW in_time AS (PARTITION BY room_id ORDER BY instant)
)
SELECT room_id, min(instant) AS period_start, max(next_instant) AS period_end, max(guests) AS peak_bookings
FROM steps WHERE guests >= 2 GROUP BY room_id, lulls
"""

ALERT_CLUSTERS = f"""
WITH RECURSIVE alerts AS ({OVERBOOKING_ALERTS}),
links AS (
    SELECT booking_id_1 AS a, booking_id_2 AS b, room_id FROM alerts
    UNION SELECT booking_id_2, booking_id_1, room_id FROM alerts
),
reached(origin, booking_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON booking_id = a AND origin < b
),
members AS (SELECT booking_id, min(origin) AS cluster_id FROM reached GROUP BY booking_id),
clusters AS (
    SELECT cluster_id, count(DISTINCT a) AS cluster_size, count(DISTINCT room_id) AS cluster_rooms
    FROM members JOIN links ON booking_id = a GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
"""
