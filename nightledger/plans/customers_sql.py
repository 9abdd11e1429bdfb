"""DuckDB SQL queries for the customer reports."""

from string import ascii_lowercase, ascii_uppercase

from nightledger.plans.kpis_sql import CUSTOMER_VALUE
from nightledger.plans.silver_sql import CLEAN_BOOKINGS, CLEAN_CUSTOMERS, WHITE_SPACE

RANKED_CUSTOMERS = f"""
SELECT customer_id, row_number() OVER best AS position, bookings_count, revenue_sum,
       coalesce(sum(revenue_sum) OVER best / nullif(sum(revenue_sum) OVER (), 0), 0) AS cumulative_share
FROM ({CUSTOMER_VALUE}) WINDOW best AS (ORDER BY revenue_sum DESC NULLS LAST, customer_id)
"""

TOP_CUSTOMERS = f"""
SELECT hotel_id,
       row_number() OVER (PARTITION BY hotel_id ORDER BY revenue DESC NULLS LAST, customer_id)::INTEGER AS position,
       customer_id, last_name, bookings_count, revenue::DOUBLE AS revenue_sum
FROM (
    SELECT hotel_id, customer_id, last_name, count(booking_id) AS bookings_count, sum(total_amount) AS revenue
    FROM ({CLEAN_BOOKINGS}) JOIN ({CLEAN_CUSTOMERS}) USING (customer_id) WHERE hotel_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
"""

COHORTS = f"""
WITH stays AS (
    SELECT customer_id, total_amount, date_trunc('month', checkin_date)::DATE AS stay_month,
           min(stay_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ({CLEAN_BOOKINGS}) JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)
    WHERE status = 'confirmed' AND checkin_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM stays GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, stay_month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(total_amount)::DOUBLE AS revenue_sum
FROM stays JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, {WHITE_SPACE}), '{ascii_uppercase}', '{ascii_lowercase}') AS address
    FROM customers WHERE customer_id IS NOT NULL AND contains(email, '@')
),
personal AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY address) <= 10),
links AS (SELECT a.customer_id AS a, b.customer_id AS b FROM personal a JOIN personal b USING (address)),
reached(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, b FROM reached JOIN links ON other = a
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""
