"""DuckDB SQL queries for parsing and inspecting landing files."""

from nightledger.plans.silver_sql import parse_amount_sql, parse_timestamp_sql
from nightledger.schemas import EXPECTED_COLUMNS

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

SPLIT_LINES = f"""
SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name,
       line_no = min(line_no) FILTER (line_text <> '') OVER (PARTITION BY file_path) AS is_header,
       CASE WHEN regexp_full_match(line_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
       ] END AS fields
FROM landing_lines
"""

FILE_HEADERS = f"""
SELECT file_path, file_name, any_value(line_text) FILTER (is_header) AS header_text,
       any_value(fields) FILTER (is_header) AS head, count(*) FILTER (line_text <> '' AND NOT is_header) AS records
FROM ({SPLIT_LINES}) GROUP BY file_path, file_name
"""

HEADER_NAMES = f"""
SELECT DISTINCT file_path, file_name, name, list_position(head, name) AS position
FROM (SELECT *, unnest(head) AS name FROM ({FILE_HEADERS})) WHERE name IS NOT NULL
"""

RECORDS = f"""
SELECT l.*, head, coalesce(len(fields) = len(head), false) AS sound
FROM ({SPLIT_LINES}) l JOIN ({FILE_HEADERS}) USING (file_path) WHERE line_text <> '' AND NOT is_header
"""


def parse_records_sql(entity: str) -> str:
    """Build a query that parses an entity's records into its expected columns, ``rescued_data`` and ``sound``."""
    columns = list(EXPECTED_COLUMNS[entity])
    return f"""
    SELECT file_path, line_no, {", ".join(f"fields[list_position(head, '{name}')] AS {name}" for name in columns)},
           if(sound AND list_has_all(taken, filled), NULL, line_text) AS rescued_data, sound
    FROM (
        SELECT *, [list_position(head, name) FOR name IN {columns}] AS taken,
               [place FOR place IN range(1, len(fields) + 1) IF fields[place] IS NOT NULL] AS filled
        FROM ({RECORDS}) WHERE file_name = '{entity}.csv'
    )
    """


RESCUED_BOOKINGS = f"SELECT * EXCLUDE (sound) FROM ({parse_records_sql('bookings')})"

DELIVERED_TABLES = f"""
SELECT left(file_name, length(file_name) - 4) AS table_name, count(*) AS file_count,
       count(*) FILTER (records = 0) AS empty_files, sum(records)::BIGINT AS record_count,
       count(DISTINCT header_text) AS header_versions, min(file_path) AS first_path, max(file_path) AS last_path
FROM ({FILE_HEADERS}) WHERE ends_with(file_name, '.csv') GROUP BY 1
"""

_EXPECTED_COLUMN_VALUES = ", ".join(
    f"('{entity}', {list(columns)})" for entity, columns in EXPECTED_COLUMNS.items()
)

HEADER_DRIFT = f"""
SELECT file_path, entity,
       CASE WHEN missing <> [] THEN 'missing' WHEN extra <> [] THEN 'extra'
            WHEN head IS NOT DISTINCT FROM agreed THEN 'ok' ELSE 'reordered' END AS verdict,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns
FROM (
    SELECT *, [name FOR name IN agreed IF list_position(head, name) IS NULL] AS missing,
           [head[place] FOR place IN range(1, len(head) + 1)
            IF list_position(head, head[place]) = place AND NOT list_contains(agreed, head[place])] AS extra
    FROM ({FILE_HEADERS}) JOIN (VALUES {_EXPECTED_COLUMN_VALUES}) entities(entity, agreed) ON file_name = entity || '.csv'
)
"""

INFERRED_TYPES = f"""
SELECT file_path, name AS column_name, position, count(field) AS filled_count,
       count(line_no) - count(field) AS null_count,
       CASE count(field)
           WHEN 0 THEN 'empty'
           WHEN count({parse_amount_sql("field")}) FILTER (NOT contains(field, '.')) THEN 'integer'
           WHEN count({parse_amount_sql("field")}) THEN 'number'
           WHEN count({parse_timestamp_sql("field")}) THEN 'time'
           ELSE 'text'
       END AS inferred_type
FROM (
    SELECT n.*, r.line_no, r.fields[n.position] AS field
    FROM ({HEADER_NAMES}) n LEFT JOIN ({RECORDS}) r ON n.file_path = r.file_path AND r.sound
    WHERE ends_with(n.file_name, '.csv')
)
GROUP BY 1, 2, 3
"""
