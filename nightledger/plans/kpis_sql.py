"""DuckDB SQL queries for the KPIs, using explicit joins and full pair enumeration."""

from nightledger.plans.silver_sql import CLEAN_BOOKINGS, CLEAN_CUSTOMERS, CLEAN_PAYMENTS

DAILY_REVENUE = f"""
SELECT checkin_date::DATE AS date, sum(total_amount)::DOUBLE AS gross_revenue, count(booking_id) AS bookings_count
FROM ({CLEAN_BOOKINGS}) WHERE status = 'confirmed' GROUP BY 1
"""

CANCELLATION_MEASURES = """
count(booking_id) AS total_bookings, count(*) FILTER (status = 'cancelled') AS cancelled,
if(total_bookings = 0, 0, cancelled / total_bookings * 100) AS cancellation_rate_pct
"""

CANCELLATION_RATE = (
    f"SELECT source, {CANCELLATION_MEASURES} FROM bookings GROUP BY source"
)

COLLECTION_RATIO = "if(total_bookings_value = 0, 0, total_payments_value / total_bookings_value) AS collection_rate"

COLLECTION_RATE = f"""
WITH booked AS (SELECT hotel_id, sum(total_amount) AS total FROM ({CLEAN_BOOKINGS}) GROUP BY hotel_id),
paid AS (
    SELECT b.hotel_id, sum(p.amount) AS total
    FROM ({CLEAN_PAYMENTS}) p JOIN ({CLEAN_BOOKINGS}) b ON p.booking_id = b.booking_id GROUP BY b.hotel_id
)
SELECT booked.hotel_id, coalesce(booked.total, 0)::DOUBLE AS total_bookings_value,
       coalesce(paid.total, 0)::DOUBLE AS total_payments_value, {COLLECTION_RATIO}
FROM booked LEFT JOIN paid ON booked.hotel_id = paid.hotel_id
"""

OVERLAPPING_PAIRS = f"""
SELECT a.room_id, a.booking_id AS booking_id_1, b.booking_id AS booking_id_2,
       greatest(a.checkin_date, b.checkin_date) AS overlap_start,
       least(a.checkout_date, b.checkout_date) AS overlap_end, a AS one, b AS other
FROM ({CLEAN_BOOKINGS}) a JOIN ({CLEAN_BOOKINGS}) b
  ON a.room_id = b.room_id AND a.booking_id < b.booking_id
 AND a.checkin_date < b.checkout_date AND b.checkin_date < a.checkout_date
"""

OVERBOOKING_ALERTS = f"SELECT * EXCLUDE (one, other) FROM ({OVERLAPPING_PAIRS})"

DETECTED_ALERTS = f"""
SELECT * EXCLUDE (one, other), greatest(one.landed_at, other.landed_at) AS detected_at
FROM ({OVERLAPPING_PAIRS})
"""

CUSTOMER_VALUE = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.email, count(b.booking_id) AS bookings_count,
       sum(b.total_amount)::DOUBLE AS revenue_sum, if(bookings_count = 0, 0, revenue_sum / bookings_count) AS avg_ticket
FROM ({CLEAN_BOOKINGS}) b JOIN ({CLEAN_CUSTOMERS}) c ON b.customer_id = c.customer_id
GROUP BY 1, 2, 3, 4
"""

HEADLINE_KPIS = f"""
SELECT *, {COLLECTION_RATIO} FROM (
    SELECT coalesce(sum(gross_revenue), 0) AS gross_revenue, coalesce(sum(bookings_count), 0)::BIGINT AS bookings_count,
           coalesce(sum(total_bookings_value), 0) AS total_bookings_value,
           coalesce(sum(total_payments_value), 0) AS total_payments_value
    FROM (({DAILY_REVENUE}) UNION ALL BY NAME ({COLLECTION_RATE}))
)
"""
