"""DuckDB reference queries that compute the expected output of the trial runs from the raw exports."""

from collections.abc import Mapping

from nightledger.plans import kpis_sql, silver_sql
from nightledger.plans.landing_sql import parse_records_sql
from nightledger.schemas import DECLARED_TYPES, ENTITIES, GOLD, SILVER

SILVER_TABLES = {
    "hotels": silver_sql.CLEAN_HOTELS,
    "rooms": silver_sql.CLEAN_ROOMS,
    "customers": silver_sql.CLEAN_CUSTOMERS,
    "bookings": silver_sql.CLEAN_BOOKINGS,
    "payments": silver_sql.CLEAN_PAYMENTS,
}
GOLD_TABLES = {
    "kpi_daily_revenue": kpis_sql.DAILY_REVENUE,
    "kpi_cancellation_rate": kpis_sql.CANCELLATION_RATE,
    "kpi_collection_rate": kpis_sql.COLLECTION_RATE,
    "kpi_overbooking_alerts": kpis_sql.OVERBOOKING_ALERTS,
    "kpi_customer_value": kpis_sql.CUSTOMER_VALUE,
}

ROUNDED_CANCELLATION_RATE = f"""
SELECT * REPLACE (round_even(cancellation_rate_pct * 100, 0) / 100 AS cancellation_rate_pct)
FROM ({kpis_sql.CANCELLATION_RATE})
"""


def build_column_profile_sql(
    layer: str,
    tables: Mapping[str, str],
    count_flags: bool = False,
    sum_string_lengths: bool = False,
) -> str:
    """Build a query for the row count, non-null count and total of every declared column in a layer's tables."""

    def build_total_expr(column: str, data_type: str) -> str:
        if data_type == "boolean" and count_flags:
            return f"count(*) FILTER ({column})"
        if data_type == "string" and sum_string_lengths:
            return f"sum(length({column}))"
        return (
            f"fsum({column})"
            if data_type.startswith(("int", "bigint", "double", "decimal"))
            else "NULL"
        )

    def build_table_profile_sql(name: str) -> str:
        column_profiles_sql = " UNION ALL ".join(
            f"""SELECT '{f"{SILVER}_{name}" if layer == SILVER else name}' AS table_name, '{column}' AS column_name,
                       count(*) AS row_count, count({column}) AS filled_count,
                       ({build_total_expr(column, data_type)})::DOUBLE AS total FROM stored"""
            for column, data_type in DECLARED_TYPES[layer][name].items()
        )
        return f"(WITH stored AS MATERIALIZED ({tables[name]}) {column_profiles_sql})"

    return " UNION ALL ".join(map(build_table_profile_sql, tables))


_RAW_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, count(*) AS raw_rows,
               (SELECT count(*) FROM (DESCRIBE {entity}))::INTEGER AS raw_columns FROM {entity}"""
    for entity in ENTITIES
)

CATALOG_LISTING = f"""
SELECT 'bronze' AS layer, entity || '_bronze' AS table_name, 'Raw ' || entity AS description,
       raw_columns AS column_count, raw_rows AS row_count
FROM ({_RAW_ROW_COUNTS})
"""

SILVER_PROFILE = f"""
SELECT table_name, column_name, raw_rows AS input_rows, row_count, filled_count, total
FROM ({build_column_profile_sql(SILVER, SILVER_TABLES, count_flags=True)})
JOIN ({_RAW_ROW_COUNTS}) ON table_name = 'silver_' || entity
"""

GOLD_PROFILE = f"SELECT * FROM ({build_column_profile_sql(GOLD, GOLD_TABLES)})"

EXPORT_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) > 0 AS written, count(*) AS row_count, fsum({total_col}::DOUBLE) AS total,
               first({key_col} ORDER BY {order_by})::VARCHAR AS first_key, last({key_col} ORDER BY {order_by})::VARCHAR AS last_key
        FROM (SELECT *, NULL AS nothing FROM ({query}))"""
    for name, query, total_col, key_col, order_by in [
        (
            "kpi_daily_revenue",
            kpis_sql.DAILY_REVENUE,
            "gross_revenue",
            "date",
            "date NULLS LAST",
        ),
        (
            "kpi_cancellation_rate",
            ROUNDED_CANCELLATION_RATE,
            "cancellation_rate_pct",
            "nothing",
            "nothing",
        ),
        (
            "kpi_collection_rate",
            kpis_sql.COLLECTION_RATE,
            "total_payments_value",
            "nothing",
            "nothing",
        ),
        (
            "kpi_overbooking_alerts",
            kpis_sql.OVERBOOKING_ALERTS,
            "nothing",
            "nothing",
            "nothing",
        ),
        (
            "kpi_customer_value",
            kpis_sql.CUSTOMER_VALUE,
            "revenue_sum",
            "customer_id",
            "-revenue_sum, customer_id",
        ),
    ]
)

COLLECTION_RATE_FROM_FILES = f"""
WITH bookings AS MATERIALIZED (SELECT *, NULL AS landed_at FROM ({parse_records_sql("bookings")}) WHERE sound),
payments AS MATERIALIZED (SELECT *, NULL AS landed_at FROM ({parse_records_sql("payments")}) WHERE sound)
SELECT * FROM ({kpis_sql.COLLECTION_RATE})
"""

_BOOKING_STRING_COLUMNS = [
    column
    for column, data_type in DECLARED_TYPES[SILVER]["bookings"].items()
    if data_type == "string"
]

BOOKINGS_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({", ".join(f"nullif({column}, '') AS {column}" for column in _BOOKING_STRING_COLUMNS)})
FROM ({silver_sql.CLEAN_BOOKINGS})
"""

PERSONAL_DATA_AFTER_ERASURE = f"""
WITH active AS (
    SELECT customer_id FROM customers WHERE landed_at >= '2025-01-01' UNION
    SELECT customer_id FROM ({silver_sql.CLEAN_BOOKINGS})
    WHERE landed_at >= '2025-01-01' OR checkin_date >= '2025-01-01' OR checkout_date >= '2025-01-01'
), held AS (
    SELECT 'bronze' AS layer, * FROM customers
    UNION ALL BY NAME SELECT 'silver' AS layer, * FROM ({silver_sql.CLEAN_CUSTOMERS})
    UNION ALL BY NAME SELECT 'gold' AS layer, * FROM ({kpis_sql.CUSTOMER_VALUE})
)
SELECT layer, customer_id, row_no, if(stays, first_name, NULL) AS first_name, if(stays, last_name, NULL) AS last_name,
       if(stays, email, NULL) AS email, revenue_sum
FROM (SELECT *, if(customer_id IS NULL, landed_at >= '2025-01-01', customer_id IN (FROM active)) AS stays FROM held)
"""
