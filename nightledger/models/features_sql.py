"""DuckDB SQL for the price model's inputs and baseline metrics."""

from nightledger.plans.silver_sql import CLEAN_BOOKINGS, CLEAN_ROOMS, ENRICHED_BOOKINGS

STAY_FEATURES = f"""
SELECT *, date_diff('second', checkin_date, checkout_date) // 86400 AS duration_of_stay,
       month(checkin_date)::INTEGER AS booking_month, (isodow(checkin_date) - 1)::INTEGER AS day_of_week_checkin
FROM ({ENRICHED_BOOKINGS})
WHERE max_occupancy IS NOT NULL AND stars IS NOT NULL AND room_type_desc IS NOT NULL AND country IS NOT NULL
"""

FEATURE_ROWS = f"""
SELECT booking_id, duration_of_stay, max_occupancy, booking_month, stars, room_type_desc, country,
       day_of_week_checkin, total_amount
FROM ({STAY_FEATURES}) WHERE duration_of_stay > 0 AND total_amount > 0
"""

BOOKING_HASH = "('0x' || md5('42:' || booking_id)[:8])::BIGINT"

SPLIT_ROWS = f"SELECT *, if({BOOKING_HASH} % 100 < 20, 'test', 'train') AS split FROM ({FEATURE_ROWS})"

ENCODED_ROWS = f"""
SELECT booking_id, split, total_amount,
       [duration_of_stay, max_occupancy, booking_month, stars]::DOUBLE[]
       || [(kind = room_type_desc)::DOUBLE FOR kind IN kinds]
       || [(place = country)::DOUBLE FOR place IN places]
       || [(weekday = day_of_week_checkin)::DOUBLE FOR weekday IN weekdays] AS features
FROM (
    WITH split_rows AS ({SPLIT_ROWS}), training AS (FROM split_rows WHERE split = 'train')
    SELECT *, (SELECT coalesce(list_sort(list(DISTINCT room_type_desc)), []) FROM training) AS kinds,
           (SELECT coalesce(list_sort(list(DISTINCT country)), []) FROM training) AS places,
           (SELECT coalesce(list_sort(list(DISTINCT day_of_week_checkin)), []) FROM training) AS weekdays
    FROM split_rows
)
"""

BASELINE_METRICS = f"""
WITH split_rows AS ({SPLIT_ROWS}),
training AS (FROM split_rows WHERE split = 'train'),
scored AS (
    SELECT total_amount::DOUBLE AS amount, coalesce(
        (SELECT avg(total_amount) FROM training WHERE duration_of_stay = t.duration_of_stay),
        (SELECT avg(total_amount) FROM training)
    ) AS price
    FROM split_rows t WHERE split = 'test'
)
SELECT (SELECT count(*) FROM training) AS train_rows, count(*) AS test_rows,
       1 - avg((amount - price) ** 2) / nullif(var_pop(amount), 0) AS r2, sqrt(avg((amount - price) ** 2)) AS rmse
FROM scored
"""

ATTRITION = " UNION ALL ".join(
    f"""SELECT {step_no} AS step_no, '{step}' AS step, count(*) AS row_count,
               coalesce(sum(total_amount), 0)::DOUBLE AS amount_sum FROM {from_clause}"""
    for step_no, step, from_clause in [
        (1, "bookings", f"({CLEAN_BOOKINGS})"),
        (2, "with_room", f"({CLEAN_BOOKINGS}) JOIN ({CLEAN_ROOMS}) USING (room_id)"),
        (3, "with_hotel", f"({ENRICHED_BOOKINGS})"),
        (
            4,
            "complete",
            f"({STAY_FEATURES}) WHERE duration_of_stay IS NOT NULL AND total_amount IS NOT NULL",
        ),
        (
            5,
            "positive_duration",
            f"({STAY_FEATURES}) WHERE duration_of_stay > 0 AND total_amount IS NOT NULL",
        ),
        (6, "positive_amount", f"({FEATURE_ROWS})"),
    ]
)
