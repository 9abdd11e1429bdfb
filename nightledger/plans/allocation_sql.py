"""Orphan payment allocation in plain DuckDB SQL, explicitly joining each payment to every candidate booking."""

from nightledger.plans.silver_sql import LATEST_BOOKINGS, TYPED_PAYMENTS, WHITE_SPACE

ALLOCATED_ORPHAN_PAYMENTS = f"""
WITH latest AS MATERIALIZED (
    SELECT *, total_amount - coalesce(paid, 0) AS balance FROM ({LATEST_BOOKINGS})
    LEFT JOIN (SELECT booking_id, sum(amount) AS paid FROM ({TYPED_PAYMENTS}) GROUP BY 1) USING (booking_id)
), strays AS MATERIALIZED (
    SELECT *, row_number() OVER () AS stray FROM ({TYPED_PAYMENTS}) ANTI JOIN latest USING (booking_id)
), named AS (
    SELECT stray, b.booking_id, hotel_id, true AS by_id
    FROM strays s JOIN latest b ON trim(s.booking_id, {WHITE_SPACE}) = b.booking_id
), pairs AS (
    FROM named UNION ALL
    SELECT stray, b.booking_id, hotel_id, false
    FROM strays s JOIN latest b ON s.currency = b.currency AND amount = balance
    WHERE status = 'confirmed' AND balance > 0 AND stray NOT IN (SELECT stray FROM named)
      AND s.landed_at BETWEEN b.landed_at - INTERVAL 30 DAY AND b.landed_at + INTERVAL 120 DAY
), judged AS (
    SELECT stray, count(*) AS candidates, min(booking_id) AS candidate, min(hotel_id) AS hotel,
           CASE WHEN bool_or(by_id) THEN 'by_id' WHEN sum(claims) = 1 THEN 'by_amount' ELSE 'ambiguous' END AS verdict
    FROM (SELECT *, count(*) OVER (PARTITION BY booking_id) AS claims FROM pairs) GROUP BY stray
)
SELECT booking_id, amount, currency, landed_at, coalesce(verdict, 'unmatched') AS outcome,
       coalesce(candidates, 0) AS candidate_count, if(verdict <> 'ambiguous', candidate, NULL) AS proposed_booking_id,
       if(verdict <> 'ambiguous', hotel, NULL) AS hotel_id
FROM strays LEFT JOIN judged USING (stray)
"""
