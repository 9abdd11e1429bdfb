"""Rebuild each medallion layer from its upstream layer. Tables within a layer are written concurrently."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_concurrently
from nightledger.operators.rules import add_ingestion_date
from nightledger.plans import kpis, silver
from nightledger.plans.quality import booking_faults
from nightledger.schemas import (
    BRONZE,
    ENTITIES,
    GOLD,
    ORDERED_ENTITIES,
    SILVER,
    SOURCE_FILE,
    SOURCE_POSITION,
    bronze_table_comment,
)
from nightledger.sources import files
from nightledger.sources.csv_lake import CsvLake
from nightledger.sources.landing import discover_tables, landing_table
from nightledger.sources.warehouse import Warehouse

LayerStore = Warehouse | CsvLake

TABLE_DESCRIPTIONS = {
    "hotels": "Hotels with a valid country",
    "rooms": "One row per room, as first exported",
    "customers": "One row per customer, as first exported, with blank emails as null",
    "bookings": "All bookings, typed, with inverted dates swapped and invalid amounts and currencies as null",
    "payments": "All payments, typed and flagged as orphan or excessive",
    "kpi_daily_revenue": "Confirmed revenue and bookings per check-in day",
    "kpi_cancellation_rate": "Share of cancelled bookings per sales channel",
    "kpi_collection_rate": "Booked value against money received per hotel",
    "kpi_overbooking_alerts": "Pairs of bookings that overlap in one room",
    "kpi_customer_value": "Bookings, revenue and average ticket per customer",
}

# The silver tables that the KPIs are computed from.
KPI_INPUTS = ("bookings", "customers", "payments")


def publish_bronze(store: LayerStore, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite bronze tables with the given DataFrames, without transforming them."""
    writes = [
        partial(store.write, BRONZE, name, df, bronze_table_comment(name))
        for name, df in tables.items()
    ]
    run_concurrently(store.spark, writes)


def reload_bronze(
    store: LayerStore, landing_dir: str, started_at: datetime | None = None
) -> list[str]:
    """Overwrite bronze with all landing tables, as strings with a shared ingestion timestamp. Return the table names.

    Order-sensitive tables keep each row's source position and source file path, relative to the landing directory.
    """
    spark, started_at = store.spark, started_at or datetime.now(timezone.utc)
    _, landing_path = files.resolve_hadoop_path(
        spark, files.qualify_path(spark, landing_dir)
    )
    source = F.col(SOURCE_FILE)
    prefix = landing_path.toUri().toString().rstrip("/") + "/"
    relative_path = F.when(
        source.startswith(prefix), F.substr(source, F.lit(len(prefix) + 1))
    ).otherwise(source)

    def load_table(table: str) -> None:
        with landing_table(spark, landing_dir, table) as df:
            is_ordered = table in ORDERED_ENTITIES
            bronze_df = (
                df.withColumn(SOURCE_FILE, relative_path)
                if is_ordered
                else df.drop(SOURCE_FILE, SOURCE_POSITION)
            )
            store.write(
                BRONZE,
                table,
                add_ingestion_date(bronze_df, started_at),
                bronze_table_comment(table),
            )

    tables = discover_tables(spark, landing_dir)
    run_concurrently(spark, [partial(load_table, table) for table in tables])
    return tables


def refresh_silver(
    store: LayerStore,
    entities: Sequence[str] = ENTITIES,
    keep_null_country: bool = False,
    null_as_false: bool = False,
) -> None:
    """Rebuild silver tables from bronze. Payments run after bookings because they are flagged against them."""
    cleaners = {
        "hotels": lambda raw: silver.clean_hotels(raw, keep_null_country),
        "rooms": silver.clean_rooms,
        "customers": lambda raw: silver.clean_customers(raw, stored=True),
        "bookings": silver.clean_bookings,
        "payments": lambda raw: silver.clean_payments(
            raw, store.read(SILVER, "bookings"), null_as_false
        ),
    }

    def refresh_chain(*chain: str) -> None:
        for entity in chain:
            if entity in entities:
                store.write(
                    SILVER,
                    entity,
                    cleaners[entity](store.read(BRONZE, entity)),
                    TABLE_DESCRIPTIONS[entity],
                )

    dependency_chains = [
        ("bookings", "payments"),
        ("customers",),
        ("rooms",),
        ("hotels",),
    ]
    run_concurrently(
        store.spark, [partial(refresh_chain, *chain) for chain in dependency_chains]
    )


def audit_bookings(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the audit table of invalid bronze booking values, so they can be corrected at the source."""
    violations = booking_faults(warehouse.read(BRONZE, "bookings"))
    warehouse.write(
        SILVER,
        "booking_faults",
        violations,
        "Booking values that cleaning discards or swaps",
    )
    return warehouse.read(SILVER, "booking_faults")


def get_kpi_builders(store: LayerStore) -> dict[str, Callable[[], DataFrame]]:
    """Return the functions that build the five KPIs from the silver tables, keyed by KPI name."""
    reads = [partial(store.read, SILVER, entity) for entity in KPI_INPUTS]
    bookings, customers, payments = run_concurrently(store.spark, reads)
    return kpis.all_kpis(bookings, customers, payments, flagged=True)


def refresh_gold(store: LayerStore) -> None:
    """Rebuild the five KPI tables from silver. A KPI with no rows is written as an empty table."""

    def refresh_kpi(name: str, build: Callable[[], DataFrame]) -> None:
        store.write(GOLD, name, build(), TABLE_DESCRIPTIONS[name])

    run_concurrently(
        store.spark,
        [
            partial(refresh_kpi, name, build)
            for name, build in get_kpi_builders(store).items()
        ],
    )
