"""Streaming ingestion with schema evolution: new source columns are added to the bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightledger.concurrency import run_concurrently
from nightledger.functions.csv_fields import distinct_names
from nightledger.functions.rows import stack_rows
from nightledger.functions.text import quote_name
from nightledger.jobs.arrivals import prepare_bronze
from nightledger.operators.records import (
    to_bronze_rows,
    parse_records,
    build_column_mapping,
    extract_file_headers,
    filter_lines_by_table,
    get_malformed_lines,
)
from nightledger.operators.rules import fill_nulls_with_zero, add_ingestion_date
from nightledger.schemas import (
    EXPECTED_COLUMNS,
    BRONZE,
    LANDING_HEADERS_SCHEMA,
    LANDING_LINES_SCHEMA,
    LOAD_ID,
)
from nightledger.sources.text import with_line_numbers
from nightledger.sources.warehouse import Warehouse
from nightledger.streaming.queries import start


def start_evolving_ingestion(
    warehouse: Warehouse, lines: DataFrame, entity: str, interval: str | None = None
) -> StreamingQuery:
    """Append an entity's well-formed records to bronze, adding a string column for each new header name.

    Header names are lowercased (ASCII only). Each loaded file's header is stored in ``<entity>_headers``, and
    malformed records are written to ``<entity>_quarantine``.
    """
    headers_table = f"{entity}_headers"
    quarantine_table = f"{entity}_quarantine"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = with_line_numbers(batch_df)
        warehouse.append_load(
            BRONZE,
            headers_table,
            batch_id,
            extract_file_headers(batch_df, lower_case=True),
        )
        headers = (
            warehouse.read(BRONZE, headers_table)
            .filter(F.col(LOAD_ID) == batch_id)
            .drop(LOAD_ID)
        )
        records = parse_records(
            batch_df, _get_column_mapping(warehouse, headers, entity), headers
        )
        valid_df = add_ingestion_date(to_bronze_rows(records.filter("sound")))
        run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.append_load(BRONZE, entity, batch_id, valid_df),
                lambda: warehouse.append_load(
                    BRONZE, quarantine_table, batch_id, get_malformed_lines(records)
                ),
            ],
        )

    prepare_bronze(warehouse, entity)
    warehouse.prepare_for_loads(
        BRONZE,
        headers_table,
        LANDING_HEADERS_SCHEMA,
        f"Headers of the loaded {entity} files",
    )
    warehouse.prepare_for_loads(
        BRONZE,
        quarantine_table,
        LANDING_LINES_SCHEMA,
        f"Malformed lines of {entity} files",
    )
    return start(
        filter_lines_by_table(lines, entity).writeStream.foreachBatch(process_batch),
        warehouse.checkpoint(entity),
        interval,
    )


def compute_column_coverage(warehouse: Warehouse, entity: str) -> DataFrame:
    """For each expected or added column of an evolved table, count the files containing it and its non-null rows."""
    headers = warehouse.read(BRONZE, f"{entity}_headers")
    column_metrics = [
        {
            "column_name": name,
            "added": name not in EXPECTED_COLUMNS[entity],
            "row_count": F.count("*"),
            "filled_count": F.count(quote_name(column)),
        }
        for name, column in _get_column_mapping(warehouse, headers, entity).items()
    ]
    header_names = headers.select(
        F.explode(distinct_names(F.col("header"))).alias("column_name")
    )
    file_counts = header_names.groupBy("column_name").agg(
        F.count("*").alias("file_count")
    )
    coverage = (
        warehouse.read(BRONZE, entity)
        .agg(stack_rows(*column_metrics))
        .join(file_counts, "column_name", "left")
    )
    return fill_nulls_with_zero(coverage, ["file_count"]).select(
        "column_name", "added", "file_count", "row_count", "filled_count"
    )


def _get_column_mapping(
    warehouse: Warehouse, headers: DataFrame, entity: str
) -> dict[str, str]:
    return build_column_mapping(
        headers, EXPECTED_COLUMNS[entity], warehouse.read(BRONZE, entity).columns
    )
