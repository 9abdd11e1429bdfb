"""Trial runs of the jobs that write tables.

Each function runs a job in scratch storage on a directory of raw exports and reads back the output, so a delivery
can be validated without touching a real warehouse. Jobs that are meant to be idempotent run twice to simulate a
scheduler retry.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.jobs import accounting, erasure, layers
from nightledger.jobs.export import export_kpis
from nightledger.jobs.landing import collection_rate_from_files
from nightledger.jobs.pricing import PREDICTIONS_TABLE, publish_predictions
from nightledger.models.features import FEATURES, LABEL
from nightledger.models.forest import PREDICTED_PRICE
from nightledger.plans import kpis, silver
from nightledger.schemas import (
    BRONZE,
    DECLARED_TYPES,
    ENTITIES,
    GOLD,
    SILVER,
    bronze_table_comment,
)
from nightledger.sources.csv_files import read_csv, write_csv
from nightledger.sources.csv_lake import CsvLake
from nightledger.sources.raw import raw_path, read_landing_lines, read_raw
from nightledger.sources.scratch import create_scratch_dir
from nightledger.sources.warehouse import Warehouse

RUNS = 2
ACTIVE_SINCE = date(2025, 1, 1)


def layer_catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers, publish the raw exports as bronze tables with comments, and return the catalog listing."""
    warehouse = _create_temp_warehouse(spark)
    layers.publish_bronze(
        warehouse,
        {entity: spark.read.parquet(raw_path(data_dir, entity)) for entity in ENTITIES},
    )
    warehouse.create_layers()
    return accounting.account_for_catalog(warehouse)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five silver tables from bronze and return their column profiles."""
    warehouse = _create_temp_warehouse(spark, data_dir, *ENTITIES)
    for _ in range(RUNS):
        layers.refresh_silver(warehouse)
    return accounting.account_for_silver(warehouse)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five KPI tables from the stored silver tables and return their column profiles."""
    warehouse = _create_temp_warehouse(spark, data_dir, *layers.KPI_INPUTS)
    layers.refresh_silver(warehouse, layers.KPI_INPUTS)
    for _ in range(RUNS):
        layers.refresh_gold(warehouse)
    return accounting.account_for_layers(warehouse, GOLD)


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five KPIs as CSV and return a summary of the exported files."""
    lake = CsvLake(spark, create_scratch_dir(spark, "lake"))
    bookings = silver.silver_bookings(spark, data_dir)
    customers = silver.silver_customers(spark, data_dir)
    payments = silver.typed_payments(spark, data_dir)
    export_kpis(lake, kpis.all_kpis(bookings, customers, payments))
    return accounting.account_for_export(lake)


def bookings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver bookings to CSV and read them back typed. Lossless, except that empty strings become null."""
    output_dir = create_scratch_dir(spark, "bookings")
    write_csv(silver.silver_bookings(spark, data_dir), output_dir)
    return read_csv(spark, output_dir, DECLARED_TYPES[SILVER]["bookings"])


def dq_booking_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored audit trail of booking values that are discarded or swapped during cleaning."""
    return layers.audit_bookings(_create_temp_warehouse(spark, data_dir, "bookings"))


def landing_to_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collection rate KPI directly from the landing files, quarantining malformed lines."""
    return collection_rate_from_files(
        _create_temp_warehouse(spark), read_landing_lines(spark, data_dir)
    )


def booking_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price job, and return each eligible booking's features, amount and published prediction."""
    warehouse = _create_temp_warehouse(spark)
    tables = [
        read(spark, data_dir)
        for read in (silver.silver_bookings, silver.silver_rooms, silver.silver_hotels)
    ]
    publish_predictions(warehouse, *tables)
    return warehouse.read(GOLD, PREDICTIONS_TABLE).select(
        "booking_id", *FEATURES, LABEL, PREDICTED_PRICE
    )


def customer_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the names and emails of customers inactive since 2025, and return those remaining in each layer."""
    warehouse = _create_temp_warehouse(spark)
    entities = ("bookings", "customers")
    kpi_table = "kpi_customer_value"
    layers.publish_bronze(
        warehouse, {entity: read_raw(spark, data_dir, entity) for entity in entities}
    )
    layers.refresh_silver(warehouse, entities)
    customer_value_df = kpis.customer_value(
        *[warehouse.read(SILVER, entity) for entity in entities]
    )
    warehouse.write(
        GOLD, kpi_table, customer_value_df, layers.TABLE_DESCRIPTIONS[kpi_table]
    )
    for _ in range(RUNS):
        erasure.erase_inactive_customers(warehouse, ACTIVE_SINCE)
    return erasure.audit_personal_data(warehouse)


def _create_temp_warehouse(
    spark: SparkSession, data_dir: str = "", *entities: str
) -> Warehouse:
    """Create a scratch warehouse and register each entity's raw export as a bronze table without copying it."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.create_layers()
    for entity in entities:
        warehouse.attach(
            BRONZE, entity, bronze_table_comment(entity), raw_path(data_dir, entity)
        )
    return warehouse
