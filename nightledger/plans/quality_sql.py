"""The data quality reports in plain DuckDB SQL."""

from nightledger.plans import kpis_sql
from nightledger.plans.silver_sql import (
    PARSED_BOOKINGS,
    CLEAN_BOOKINGS,
    CLEAN_CUSTOMERS,
    CLEAN_HOTELS,
    CLEAN_PAYMENTS,
    CLEAN_ROOMS,
    CURRENCIES,
    WHITE_SPACE,
    parse_amount_sql,
)
from nightledger.schemas import EXPECTED_COLUMNS, ENTITY_KEYS

_INVALID_CHECKIN = "checkin_date IS NOT NULL AND arrival IS NULL"
_INVALID_CHECKOUT = "checkout_date IS NOT NULL AND departure IS NULL"
_INVALID_TOTAL = "total_amount IS NOT NULL AND total IS NULL"
_INVALID_CURRENCY = f"currency NOT IN {CURRENCIES}"
_ROW_NUMBER_TEMPLATE = "SELECT row_number() OVER (PARTITION BY {}) AS n FROM {}"

RULE_HITS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS rows_checked, count(*) FILTER ({condition}) AS rows_hit
        FROM ({source_query})"""
    for table, rule, source_query, condition in [
        (
            "hotels",
            "country_dropped",
            "FROM hotels",
            "country IS NULL OR country = 'XX'",
        ),
        (
            "rooms",
            "repeat_dropped",
            _ROW_NUMBER_TEMPLATE.format("room_id", "rooms"),
            "n > 1",
        ),
        (
            "customers",
            "repeat_dropped",
            _ROW_NUMBER_TEMPLATE.format("customer_id", "customers"),
            "n > 1",
        ),
        (
            "customers",
            "blank_email",
            "FROM customers",
            f"trim(email, {WHITE_SPACE}) = ''",
        ),
        (
            "bookings",
            "unreadable_date",
            PARSED_BOOKINGS,
            f"{_INVALID_CHECKIN} OR {_INVALID_CHECKOUT}",
        ),
        ("bookings", "inverted_dates", PARSED_BOOKINGS, "arrival > departure"),
        ("bookings", "unreadable_amount", PARSED_BOOKINGS, _INVALID_TOTAL),
        ("bookings", "negative_amount", PARSED_BOOKINGS, "total < 0"),
        ("bookings", "invalid_currency", "FROM bookings", _INVALID_CURRENCY),
        (
            "payments",
            "unreadable_amount",
            "FROM payments",
            f"amount IS NOT NULL AND {parse_amount_sql('amount')} IS NULL",
        ),
        ("payments", "invalid_currency", "FROM payments", _INVALID_CURRENCY),
        ("payments", "orphan", CLEAN_PAYMENTS, "dq_orphan"),
        ("payments", "over_amount", CLEAN_PAYMENTS, "dq_over_amount"),
    ]
)

BOOKING_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT booking_id, landed_at, '{column}' AS column_name, '{violation}' AS fault, {column} AS raw_value
        FROM ({PARSED_BOOKINGS}) WHERE {condition}"""
    for column, violation, condition in [
        ("checkin_date", "unreadable", _INVALID_CHECKIN),
        ("checkin_date", "inverted", "arrival > departure"),
        ("checkout_date", "unreadable", _INVALID_CHECKOUT),
        ("total_amount", "unreadable", _INVALID_TOTAL),
        ("total_amount", "negative", "total < 0"),
        ("currency", "invalid", _INVALID_CURRENCY),
    ]
)

BROKEN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS column_name, {key} AS missing_key, row_count,
               CASE WHEN {key} IS NULL THEN 'null_key' WHEN {key} IN (SELECT {key} FROM {parent}) THEN 'removed'
                    ELSE 'unknown' END AS cause
        FROM (SELECT {key}, count(*) AS row_count FROM ({child_query}) GROUP BY 1) ANTI JOIN ({parent_query}) USING ({key})"""
    for child, child_query, key, parent, parent_query in [
        ("bookings", CLEAN_BOOKINGS, "hotel_id", "hotels", CLEAN_HOTELS),
        ("bookings", CLEAN_BOOKINGS, "room_id", "rooms", CLEAN_ROOMS),
        ("bookings", CLEAN_BOOKINGS, "customer_id", "customers", CLEAN_CUSTOMERS),
        ("rooms", CLEAN_ROOMS, "hotel_id", "hotels", CLEAN_HOTELS),
        ("payments", CLEAN_PAYMENTS, "booking_id", "bookings", CLEAN_BOOKINGS),
    ]
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
               count(DISTINCT [{", ".join(EXPECTED_COLUMNS[table])}]) AS version_count,
               min(landed_at) AS first_landed, max(landed_at) AS last_landed
        FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in ENTITY_KEYS.items()
)

VERSION_DIFFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER ({group_key} IS NULL) AS dropped_rows,
               coalesce(sum({value_column}) FILTER ({group_key} IS NULL), 0)::DOUBLE AS dropped_value,
               count(*) FILTER ({group_key} IS NOT NULL AND {value_column} IS NULL) AS zeroed_rows
        FROM ({kpi_query})"""
    for table, kpi_query, group_key, value_column in [
        ("kpi_daily_revenue", kpis_sql.DAILY_REVENUE, "date", "gross_revenue"),
        (
            "kpi_cancellation_rate",
            kpis_sql.CANCELLATION_RATE,
            "source",
            "total_bookings",
        ),
        (
            "kpi_collection_rate",
            kpis_sql.COLLECTION_RATE,
            "hotel_id",
            "total_bookings_value",
        ),
        (
            "kpi_customer_value",
            kpis_sql.CUSTOMER_VALUE,
            "(first_name || last_name || email)",
            "revenue_sum",
        ),
    ]
)

HOTEL_MISMATCHES = f"""
SELECT b.hotel_id AS booked_hotel_id, r.hotel_id AS room_hotel_id, count(*) AS row_count,
       sum(total_amount)::DOUBLE AS amount_sum
FROM ({CLEAN_BOOKINGS}) b JOIN ({CLEAN_ROOMS}) r ON b.room_id = r.room_id AND b.hotel_id <> r.hotel_id GROUP BY 1, 2
"""
