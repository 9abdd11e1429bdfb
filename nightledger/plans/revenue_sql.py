"""The time series reports in plain DuckDB SQL."""

from nightledger.plans.kpis_sql import CANCELLATION_MEASURES, DAILY_REVENUE
from nightledger.plans.silver_sql import (
    CLEAN_BOOKINGS,
    CLEAN_HOTELS,
    CLEAN_ROOMS,
    LATEST_BOOKINGS,
)

DAILY_TREND = f"""
WITH daily AS ({DAILY_REVENUE}),
calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily),
filled AS (
    SELECT date, coalesce(gross_revenue, 0) AS gross_revenue, coalesce(bookings_count, 0) AS bookings_count
    FROM calendar LEFT JOIN daily USING (date)
)
SELECT *, avg(gross_revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS avg_7_days,
       sum(gross_revenue::DECIMAL(28, 2)) OVER (ORDER BY date)::DOUBLE AS running_revenue,
       lag(gross_revenue, 364) OVER (ORDER BY date) AS revenue_year_before
FROM filled
"""

REVENUE_BY_GRAIN = f"""
SELECT CASE grouping(country, hotel_id, checkin_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'hotel' WHEN 3 THEN 'country' ELSE 'total' END AS grain,
       country, hotel_id, checkin_month, sum(total_amount)::DOUBLE AS gross_revenue, count(booking_id) AS bookings_count
FROM (
    SELECT b.*, date_trunc('month', checkin_date)::DATE AS checkin_month,
           (SELECT min(country) FROM ({CLEAN_HOTELS}) h WHERE h.hotel_id = b.hotel_id) AS country
    FROM ({CLEAN_BOOKINGS}) b WHERE status = 'confirmed'
)
GROUP BY ROLLUP (country, hotel_id, checkin_month)
"""

MONTHLY_CANCELLATIONS = f"""
WITH monthly AS (
    SELECT source, date_trunc('month', checkin_date)::DATE AS checkin_month, {CANCELLATION_MEASURES},
           coalesce(sum(total_amount) FILTER (status = 'cancelled'), 0)::DOUBLE AS cancelled_value
    FROM ({CLEAN_BOOKINGS}) GROUP BY 1, 2
)
SELECT this.*, previous.cancellation_rate_pct AS previous_rate_pct
FROM monthly this LEFT JOIN monthly previous
  ON this.source IS NOT DISTINCT FROM previous.source AND this.checkin_month = previous.checkin_month + INTERVAL 1 MONTH
"""

_NIGHT_COLUMNS = f"""
hotel_id, room_id, total_amount::DOUBLE / (checkout_date::DATE - checkin_date::DATE) AS rate,
unnest(range(checkin_date::DATE, checkout_date::DATE, INTERVAL 1 DAY))::DATE AS night,
(SELECT count(room_id) FROM ({CLEAN_ROOMS}) r WHERE r.hotel_id = b.hotel_id) AS room_count
"""
_SOLD_FILTER = "status = 'confirmed' AND hotel_id IS NOT NULL"

NIGHTLY_OCCUPANCY = f"""
SELECT hotel_id, night, count(*) AS stay_count, count(DISTINCT room_id) AS rooms_sold, room_count,
       if(room_count = 0, 0, rooms_sold / room_count) AS occupancy, sum(rate) AS revenue
FROM (SELECT {_NIGHT_COLUMNS} FROM ({CLEAN_BOOKINGS}) b WHERE {_SOLD_FILTER}) GROUP BY hotel_id, night, room_count
"""

MONTHLY_PERFORMANCE = f"""
SELECT hotel_id, date_trunc('month', night)::DATE AS month,
       count(DISTINCT (room_id, night)) FILTER (room_id IS NOT NULL) AS nights_sold,
       min(room_count * day(last_day(night))) AS nights_available, sum(rate) AS revenue,
       if(nights_available = 0, 0, nights_sold / nights_available) AS occupancy,
       avg(rate) AS average_daily_rate,
       if(nights_available = 0, 0, revenue / nights_available) AS revenue_per_available_room
FROM (SELECT {_NIGHT_COLUMNS} FROM ({LATEST_BOOKINGS}) b WHERE {_SOLD_FILTER}) GROUP BY 1, 2
"""

LATE_ARRIVING_REVENUE = f"""
SELECT *, coalesce(
    sum(gross_revenue) OVER (PARTITION BY checkin_month ORDER BY months_late)
    / nullif(sum(gross_revenue) OVER (PARTITION BY checkin_month), 0), 0
) AS share_known
FROM (
    SELECT date_trunc('month', checkin_date)::DATE AS checkin_month,
           greatest(date_diff('month', checkin_date, landed_at), 0)::INTEGER AS months_late,
           sum(total_amount)::DOUBLE AS gross_revenue, count(booking_id) AS bookings_count
    FROM ({CLEAN_BOOKINGS}) WHERE status = 'confirmed' AND checkin_date IS NOT NULL GROUP BY 1, 2
)
"""
