"""Batch ingestion from the raw lines of landing files. Every record is either loaded or quarantined."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_concurrently
from nightledger.functions.parsing import parse_amount
from nightledger.operators.joins import semi_join, anti_join
from nightledger.operators.layout import prepare_shuffle_reuse
from nightledger.operators.records import (
    parse_records,
    extract_file_headers,
    filter_lines_by_table,
    get_malformed_lines,
)
from nightledger.plans import kpis, silver
from nightledger.schemas import EXPECTED_COLUMNS, BRONZE, bronze_table_comment
from nightledger.sources.loads import LoadStore, once_per_load
from nightledger.sources.scratch import materialize
from nightledger.sources.warehouse import Warehouse


def load_sound_records(
    warehouse: Warehouse, lines: DataFrame, entity: str
) -> DataFrame:
    """Overwrite an entity's bronze table with its valid records and ``<entity>_quarantine`` with the malformed ones.

    Returns the bronze table.
    """
    valid, malformed = _validate(filter_lines_by_table(lines, entity), entity)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.write(
                BRONZE, entity, valid, bronze_table_comment(entity)
            ),
            lambda: warehouse.write(
                BRONZE,
                f"{entity}_quarantine",
                malformed,
                f"Malformed lines of {entity} files",
            ),
        ],
    )
    return warehouse.read(BRONZE, entity)


def collection_rate_from_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load the booking and payment files, and return the collection rate KPI over their valid records."""
    loads = [
        partial(load_sound_records, warehouse, lines, entity)
        for entity in ("bookings", "payments")
    ]
    raw_bookings, raw_payments = run_concurrently(warehouse.spark, loads)
    return kpis.collection_rate(
        silver.clean_bookings(raw_bookings), silver.parse_payments(raw_payments)
    )


@once_per_load
def load_changed_files(
    store: LoadStore, load_id: int, lines: DataFrame, entity: str
) -> None:
    """Load an entity's new or modified files, replacing any rows previously loaded from them.

    A file's fingerprint is the sum of the hashes of its numbered lines, which allows partial aggregation across tasks.
    """
    lines = filter_lines_by_table(lines, entity)
    fingerprint = F.sum(F.xxhash64("line_no", "line_text").cast("decimal(20,0)"))
    changed_files = lines.groupBy("file_path").agg(
        fingerprint.alias("fingerprint"), F.lit(load_id).alias("loaded_in")
    )
    changed_files = prepare_shuffle_reuse(changed_files)
    loaded_files = store.current("files", ["file_path"], only=changed_files)
    changed_files = materialize(
        anti_join(changed_files, loaded_files, ["file_path", "fingerprint"]),
        "changed-files",
    )

    valid, malformed = _validate(semi_join(lines, changed_files, ["file_path"]), entity)
    run_concurrently(
        store.spark,
        [
            lambda: store.upsert("files", ["file_path"], changed_files),
            lambda: store.append("rows", valid.withColumn("loaded_in", F.lit(load_id))),
            lambda: store.append(
                "quarantine", malformed.withColumn("loaded_in", F.lit(load_id))
            ),
        ],
    )


def read_latest_file_rows(store: LoadStore, table: str = "rows") -> DataFrame:
    """Read the bronze ``rows`` or ``quarantine`` table, filtered to the latest loaded version of each file."""
    return semi_join(
        store.history(table),
        store.current("files", ["file_path"]),
        ["file_path", "loaded_in"],
    )


def summarize_payment_files(store: LoadStore) -> DataFrame:
    """Return the latest load id, row count and total amount for each loaded payment file."""
    totals = (
        store.history("rows")
        .groupBy("file_path", "loaded_in")
        .agg(
            F.count("*").alias("rows"),
            F.sum(parse_amount(F.col("amount"))).cast("double").alias("amount_sum"),
        )
    )
    return (
        store.current("files", ["file_path"])
        .join(totals, ["file_path", "loaded_in"], "left")
        .select(
            "file_path",
            "loaded_in",
            F.coalesce("rows", F.lit(0)).alias("row_count"),
            "amount_sum",
        )
    )


def _validate(lines: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """Return the valid records with the expected columns, and the raw lines of the malformed records."""
    records = parse_records(
        lines,
        EXPECTED_COLUMNS[entity],
        materialize(extract_file_headers(lines), "headers"),
    )
    return records.filter("sound").drop("line_text", "sound"), get_malformed_lines(
        records
    )
