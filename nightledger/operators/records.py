"""Parse CSV lines into records, mapping fields to columns by each file's own header.

A file's header is its first non-empty line and its other non-empty lines are its records. A record is
well-formed (``sound``) if it and the header are correctly quoted and have the same field count. Lines are
joined to their header, never grouped by file, so a very large file is processed by many tasks.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.csv_fields import distinct_names, file_name, split_fields
from nightledger.functions.text import ascii_lower, quote_name, quote_text
from nightledger.operators.dedup import dedup_keep_first
from nightledger.operators.joins import lookup_join
from nightledger.operators.layout import add_optimizer_barrier
from nightledger.schemas import (
    INGESTION_DATE,
    LANDING_LINES_SCHEMA,
    RESCUED_DATA,
    SOURCE_FILE,
    SOURCE_POSITION,
)

# Column limit for schema evolution. Only headerless files, whose values are mistaken for column names, reach it.
MAX_COLUMNS = 2_000

_RESERVED_COLUMNS = {*LANDING_LINES_SCHEMA.names, "sound", RESCUED_DATA, INGESTION_DATE}


def filter_lines_by_table(lines: DataFrame, *tables: str) -> DataFrame:
    """Keep the lines from files named exactly ``<table>.csv``, at any directory depth."""
    return lines.filter(
        file_name(F.col("file_path")).isin([f"{table}.csv" for table in tables])
    )


def extract_file_headers(lines: DataFrame, lower_case: bool = False) -> DataFrame:
    """Return one row per file with ``header_line``, ``header_text`` and the parsed fields as ``header``.

    The text and fields are null if the file has only empty lines. The fields are also null if the quoting is invalid.
    """
    text = F.nullif(F.col("line_text"), F.lit(""))
    header_lines = dedup_keep_first(
        lines, ["file_path"], [F.col("line_text") == "", "line_no"]
    )
    return header_lines.select(
        "file_path",
        F.col("line_no").alias("header_line"),
        text.alias("header_text"),
        split_fields(ascii_lower(text) if lower_case else text).alias("header"),
    )


def encode_column_name(name: str) -> str:
    """Return the column name for a lower-cased header name: unchanged if safe, otherwise ``_x`` plus its hex bytes.

    This avoids names that catalogs reject, that differ only in case, or that are reserved for ingestion.
    """
    is_safe = (
        re.fullmatch(r"[a-z0-9][a-z0-9_ -]*", name) and name not in _RESERVED_COLUMNS
    )
    return name if is_safe else f"_x{name.encode().hex()}"


def decode_column_name(column: str) -> str:
    """Return the header name for a column. This is the inverse of :func:`encode_column_name`."""
    return bytes.fromhex(column[2:]).decode() if column.startswith("_x") else column


def build_column_mapping(
    headers: DataFrame,
    expected: Sequence[str],
    stored: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> dict[str, str]:
    """Map expected and discovered header names to columns, given the table's existing ``stored`` columns.

    If the table would exceed ``max_columns``, files without any expected name add no columns, and the other
    files add the most frequent names that fit. Unmapped values are preserved in ``rescued_data``.
    """
    has_expected_name = F.exists("header", lambda name: name.isin(*expected))
    discovered = (
        headers.select(
            has_expected_name.alias("recognised"),
            F.posexplode(distinct_names(F.col("header"))),
        )
        .groupBy("col")
        .agg(F.count_if("recognised").alias("files"), F.min("pos").alias("position"))
        .orderBy(F.desc("files"), "position", "col")
        .take(max_columns + 1)
    )
    known_cols = {*expected, *stored}
    new_cols = [
        row for row in discovered if encode_column_name(row.col) not in known_cols
    ]
    if len(known_cols) + len(new_cols) > max_columns:
        new_cols = [row for row in new_cols if row.files][
            : max(max_columns - len(known_cols), 0)
        ]
    known_cols.update(encode_column_name(row.col) for row in new_cols)
    names = [*expected, *[row.col for row in discovered]]
    return {
        name: encode_column_name(name)
        for name in names
        if encode_column_name(name) in known_cols
    }


def split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each record into ``fields``, adding its file's metadata from ``headers`` and the ``sound`` flag."""
    header_widths = headers.withColumn("_width", F.array_size("header")).drop(
        "header", "header_text"
    )
    records = (
        lookup_join(
            lines.filter(F.col("line_text") != ""), header_widths, ["file_path"]
        )
        .filter("line_no > header_line")
        .withColumn("fields", split_fields(F.col("line_text")))
    )
    is_well_formed = F.coalesce(F.array_size("fields") == F.col("_width"), F.lit(False))
    return (
        add_optimizer_barrier(records, "fields")
        .withColumn("sound", is_well_formed)
        .drop("_width")
    )


def parse_records(
    lines: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    headers: DataFrame | None = None,
) -> DataFrame:
    """Return records with their line's columns, a string column per requested name, ``sound`` and ``rescued_data``.

    ``columns`` lists header names or maps them to output columns. Fields are matched left to right, and a duplicate
    header name uses its first occurrence. ``rescued_data`` holds the raw line whenever parsing loses data:
    the record is malformed, or it has a value that maps to no column.
    """
    mapping = (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: name for name in columns}
    )
    headers = extract_file_headers(lines) if headers is None else headers
    positions = f"transform(array({', '.join(map(quote_text, mapping))}), name -> array_position(header, string(name)))"
    records = split_records(lines, headers.withColumn("places", F.expr(positions)))

    names = list(map(quote_name, mapping.values()))
    values = [
        f"nullif(get(fields, int(places[{index}]) - 1), '') as {name}"
        for index, name in enumerate(names)
    ]
    parsed = records.selectExpr(
        *LANDING_LINES_SCHEMA.names,
        *values,
        "sound",
        "array_size(array_remove(fields, '')) as _sent",
    )
    num_mapped = f"array_size(array_remove(array({', '.join(f'{name} is null' for name in names)}), true))"
    return parsed.withColumn(
        RESCUED_DATA, F.expr(f"if(not sound or _sent > {num_mapped}, line_text, null)")
    ).drop("_sent")


def to_bronze_rows(records: DataFrame) -> DataFrame:
    """Convert parsed records to bronze rows, keeping the source file and line number for lineage."""
    return records.withColumnsRenamed(
        {"file_path": SOURCE_FILE, "line_no": SOURCE_POSITION}
    ).drop("line_text", "sound")


def get_malformed_lines(records: DataFrame) -> DataFrame:
    """Return the raw lines of malformed records for quarantine."""
    return records.filter("not sound").select(LANDING_LINES_SCHEMA.names)
