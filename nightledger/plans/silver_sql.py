"""DuckDB SQL for the silver tables over the raw exports. Tests use it as the reference for the Spark plans."""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
CURRENCIES = "('EUR', 'USD', 'GBP')"


def parse_timestamp_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as a timestamp, or NULL if invalid."""
    trimmed = f"trim({column}, {WHITE_SPACE})"
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    is_valid = (
        f"regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'"
    )
    return f"if({is_valid}, try_cast({trimmed} AS TIMESTAMP), NULL)"


def parse_amount_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as a decimal amount, or NULL if invalid."""
    trimmed = f"trim({column}, {WHITE_SPACE})"
    pattern = r"[+-]?\d{1,12}(\.\d+)?"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS DECIMAL(18, 2)), NULL)"


def parse_integer_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as an integer, or NULL if invalid."""
    trimmed = f"trim({column}, {WHITE_SPACE})"
    pattern = r"[+-]?\d{1,9}(\.0+)?"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast(split_part({trimmed}, '.', 1) AS INTEGER), NULL)"


CLEAN_HOTELS = f"""
SELECT hotel_id, hotel_name, {parse_integer_sql("stars")} AS stars, country, landed_at
FROM hotels WHERE country <> 'XX'
"""

CLEAN_ROOMS = f"""
SELECT room_id, hotel_id, room_type_code, room_type_desc, {parse_integer_sql("max_occupancy")} AS max_occupancy,
       landed_at
FROM rooms WHERE row_no IN (SELECT min(row_no) FROM rooms GROUP BY room_id)
"""

CLEAN_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, if(trim(email, {WHITE_SPACE}) <> '', email, NULL) AS email, landed_at
FROM customers WHERE row_no IN (SELECT min(row_no) FROM customers GROUP BY customer_id)
"""

PARSED_BOOKINGS = f"""
SELECT *, {parse_timestamp_sql("checkin_date")} AS arrival, {parse_timestamp_sql("checkout_date")} AS departure,
       {parse_amount_sql("total_amount")} AS total
FROM bookings
"""

CLEAN_BOOKINGS = f"""
SELECT booking_id, customer_id, hotel_id, room_id,
       if(arrival > departure, departure, arrival) AS checkin_date,
       if(arrival > departure, arrival, departure) AS checkout_date,
       if(total >= 0, total, NULL) AS total_amount,
       if(currency IN {CURRENCIES}, currency, NULL) AS currency,
       status, source, notes, landed_at
FROM ({PARSED_BOOKINGS})
"""

_VALUE_COLUMNS = "customer_id, hotel_id, room_id, checkin_date, checkout_date, total_amount, currency, status, source, notes"
_TIEBREAK_ORDER = ", ".join(
    f"{column} DESC NULLS LAST" for column in _VALUE_COLUMNS.split(", ")
)

LATEST_BOOKINGS = f"""
SELECT * FROM ({CLEAN_BOOKINGS}) WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed_at DESC, {_TIEBREAK_ORDER}) = 1
"""

BOOKING_VERSIONS = f"""
SELECT booking_id, (row_number() OVER in_time)::INTEGER AS version_no, {_VALUE_COLUMNS}, landed_at AS valid_from,
       lead(landed_at) OVER in_time AS valid_to
FROM (
    SELECT * FROM (
        SELECT * FROM ({CLEAN_BOOKINGS}) WHERE booking_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY booking_id, landed_at ORDER BY {_TIEBREAK_ORDER}) = 1
    )
    QUALIFY row({_VALUE_COLUMNS}) IS DISTINCT FROM lag(row({_VALUE_COLUMNS})) OVER (PARTITION BY booking_id ORDER BY landed_at)
)
WINDOW in_time AS (PARTITION BY booking_id ORDER BY landed_at)
"""

TYPED_PAYMENTS = f"""
SELECT booking_id, {parse_amount_sql("amount")} AS amount, if(currency IN {CURRENCIES}, currency, NULL) AS currency,
       landed_at
FROM payments
"""

CLEAN_PAYMENTS = f"""
SELECT p.*, b.total_amount IS NULL AS dq_orphan, p.amount > b.total_amount AS dq_over_amount
FROM ({TYPED_PAYMENTS}) p LEFT JOIN ({CLEAN_BOOKINGS}) b ON p.booking_id = b.booking_id
"""

ENRICHED_BOOKINGS = f"""
SELECT b.*, r.room_type_code, r.room_type_desc, r.max_occupancy, h.hotel_name, h.stars, h.country
FROM ({CLEAN_BOOKINGS}) b
JOIN ({CLEAN_ROOMS}) r ON b.room_id = r.room_id
JOIN ({CLEAN_HOTELS}) h ON b.hotel_id = h.hotel_id
"""
