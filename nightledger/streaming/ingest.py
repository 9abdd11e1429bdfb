"""Exactly-once ingestion of files from one landing directory into five bronze tables.

Each entity has its own stream and checkpoint. Each load is written to a separate partition, so a retry after
a failure overwrites that partition instead of duplicating rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.concurrency import run_concurrently
from nightledger.jobs.arrivals import load_arrivals, prepare_bronze
from nightledger.operators.records import (
    to_bronze_rows,
    parse_records,
    filter_lines_by_table,
)
from nightledger.operators.rules import add_ingestion_date
from nightledger.schemas import EXPECTED_COLUMNS, BRONZE, ENTITIES
from nightledger.sources.landing import stream_files
from nightledger.sources.text import with_line_numbers
from nightledger.sources.warehouse import Warehouse
from nightledger.streaming.queries import start


def start_csv_ingestion(
    warehouse: Warehouse, landing_dir: str, entity: str, interval: str | None = None
) -> StreamingQuery:
    """Run an incremental load for an entity whenever a new file arrives in the landing directory.

    The stream and the incremental job share a log of loaded files, so they can run alternately on one warehouse.
    """

    def process_batch(_new_files: DataFrame, _batch_id: int) -> None:
        load_arrivals(warehouse, landing_dir, entity, run_id)

    warehouse.finish_rewrites()
    run_id = warehouse.start_run()
    file_stream = stream_files(warehouse.spark, landing_dir, entity)
    return start(
        file_stream.writeStream.foreachBatch(process_batch),
        warehouse.checkpoint(f"{entity}_files"),
        interval,
    )


def ingest_new_lines(
    warehouse: Warehouse, get_line_stream: Callable[[str], DataFrame]
) -> None:
    """Ingest all available lines from each entity's stream using :func:`start_line_ingestion`."""

    def ingest_entity(entity: str) -> None:
        start_line_ingestion(
            warehouse, get_line_stream(entity), entity
        ).awaitTermination()

    run_concurrently(
        warehouse.spark, [partial(ingest_entity, entity) for entity in ENTITIES]
    )


def start_line_ingestion(
    warehouse: Warehouse, lines: DataFrame, entity: str, interval: str | None = None
) -> StreamingQuery:
    """Append an entity's records from a line stream of complete files, ignoring unrelated files.

    The schema is fixed to the expected columns. Each record is parsed using its file's header, and the raw line is
    kept as rescued data on a mismatch. Batch IDs serve as load IDs, so this must be the table's only loader.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = parse_records(with_line_numbers(batch_df), EXPECTED_COLUMNS[entity])
        warehouse.append_load(
            BRONZE, entity, batch_id, add_ingestion_date(to_bronze_rows(records))
        )

    prepare_bronze(warehouse, entity)
    return start(
        filter_lines_by_table(lines, entity).writeStream.foreachBatch(process_batch),
        warehouse.checkpoint(entity),
        interval,
    )
