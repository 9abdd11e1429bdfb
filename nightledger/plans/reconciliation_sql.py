"""The reconciliation reports in plain DuckDB SQL."""

from nightledger.plans.kpis_sql import COLLECTION_RATIO
from nightledger.plans.silver_sql import (
    PARSED_BOOKINGS,
    LATEST_BOOKINGS,
    TYPED_PAYMENTS,
    parse_amount_sql,
)

BALANCES = f"""
SELECT booking_id, hotel_id, status, total_amount, payment_count, paid::DOUBLE AS paid_amount,
       (total_amount - paid)::DOUBLE AS balance,
       CASE WHEN total_amount IS NULL THEN 'unknown' WHEN total_amount = paid THEN 'settled'
            WHEN total_amount < paid THEN 'overpaid' WHEN paid <= 0 THEN 'unpaid' ELSE 'partial' END AS settlement
FROM (
    SELECT b.booking_id, hotel_id, status, total_amount, count(p.booking_id) AS payment_count,
           coalesce(sum(amount), 0) AS paid
    FROM ({LATEST_BOOKINGS}) b LEFT JOIN ({TYPED_PAYMENTS}) p ON b.booking_id = p.booking_id GROUP BY 1, 2, 3, 4
)
"""

COLLECTION_BY_CURRENCY = f"""
WITH latest AS ({LATEST_BOOKINGS})
SELECT hotel_id, currency, coalesce(sum(total_amount), 0)::DOUBLE AS total_bookings_value,
       coalesce(sum(amount), 0)::DOUBLE AS total_payments_value, {COLLECTION_RATIO}
FROM (
    SELECT hotel_id, currency, total_amount FROM latest
    UNION ALL BY NAME
    SELECT hotel_id, p.currency, amount FROM ({TYPED_PAYMENTS}) p JOIN latest USING (booking_id)
)
GROUP BY hotel_id, currency
"""

ORPHAN_CAUSES = f"""
WITH totals AS ({PARSED_BOOKINGS})
SELECT *, cause IN ('no_reference', 'missing_booking') AS dq_missing_booking FROM (
    SELECT p.*, CASE
        WHEN booking_id IS NULL THEN 'no_reference'
        WHEN NOT EXISTS (FROM totals b WHERE b.booking_id = p.booking_id) THEN 'missing_booking'
        WHEN EXISTS (FROM totals b WHERE b.booking_id = p.booking_id AND total < 0) THEN 'negative_total'
        WHEN EXISTS (FROM totals b WHERE b.booking_id = p.booking_id AND total IS NULL) THEN 'missing_total'
    END AS cause
    FROM ({TYPED_PAYMENTS}) p
)
WHERE cause IS NOT NULL
"""

AGED_RECEIVABLES = f"""
SELECT hotel_id,
       CASE WHEN waited IS NULL THEN 'unknown' WHEN waited <= 0 THEN 'not due' WHEN waited <= 30 THEN '1-30 days'
            WHEN waited <= 60 THEN '31-60 days' WHEN waited <= 90 THEN '61-90 days' ELSE 'over 90 days' END AS age,
       count(*) AS open_bookings, fsum(balance) AS open_balance
FROM (
    SELECT b.*, (SELECT max(landed_at)::DATE FROM bookings) - checkout_date::DATE AS waited
    FROM ({BALANCES}) b JOIN ({LATEST_BOOKINGS}) USING (booking_id)
)
WHERE status = 'confirmed' AND balance > 0 GROUP BY 1, 2
"""

DUPLICATE_PAYMENTS = f"""
SELECT *, if(names_booking, {parse_amount_sql("amount")} * (copies - 1), NULL)::DOUBLE AS excess FROM (
    SELECT booking_id, amount, currency, landed_at, count(*) AS copies,
           EXISTS (FROM bookings b WHERE b.booking_id = p.booking_id) AS names_booking
    FROM payments p WHERE booking_id IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
)
"""
