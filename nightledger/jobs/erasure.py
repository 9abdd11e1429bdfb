"""Erase the PII (names and emails) of long-inactive customers from every layer, without changing business metrics.

Landing files are owned by the source system and are not modified. They are only re-ingested if they are overwritten.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import timestamp_ntz_literal
from nightledger.operators.joins import lookup_join, union_all
from nightledger.plans.silver import clean_bookings
from nightledger.schemas import BRONZE, GOLD, RESCUED_DATA, SILVER
from nightledger.sources.scratch import materialized
from nightledger.sources.warehouse import Warehouse

PII_COLUMNS = ("first_name", "last_name", "email")

# Tables that contain PII. Bronze comes first so that rebuilding downstream layers cannot restore erased values.
PII_TABLES = {BRONZE: "customers", SILVER: "customers", GOLD: "kpi_customer_value"}


def erase_inactive_customers(warehouse: Warehouse, cutoff_date: date) -> None:
    """Null out the PII of customers with no landed record, check-in or check-out on or after ``cutoff_date``.

    Rows with a null id are evaluated on their own ``landed_at``, and exports without that column on stay dates alone.
    Rescued data duplicates the row's values, so it is erased too. The tables' data files are rewritten, and an
    interrupted run is completed by the next one.
    """
    warehouse.finish_rewrites()
    sources = warehouse.read(BRONZE, "customers"), clean_bookings(
        warehouse.read(BRONZE, "bookings")
    )
    active_ids = union_all(
        df.filter(_is_recent(df, cutoff_date)).select("customer_id") for df in sources
    )
    with materialized(
        active_ids.distinct().withColumn("_active", F.lit(True)), "active-customers"
    ) as active_customers:

        def erase_pii(df: DataFrame) -> DataFrame:
            is_active = F.when(
                F.isnull("customer_id"), _is_recent(df, cutoff_date)
            ).otherwise(F.col("_active"))
            pii_columns = [
                name for name in (*PII_COLUMNS, RESCUED_DATA) if name in df.columns
            ]
            flagged = lookup_join(df, active_customers, ["customer_id"], "left")
            return flagged.withColumns(
                {name: F.when(is_active, F.col(name)) for name in pii_columns}
            ).drop("_active")

        for layer, name in PII_TABLES.items():
            warehouse.rewrite(layer, name, erase_pii)


def audit_personal_data(warehouse: Warehouse) -> DataFrame:
    """Return the customer PII stored in each layer, with the row number for bronze and the revenue for gold."""

    def select_pii(layer: str, name: str) -> DataFrame:
        df = warehouse.read(layer, name)
        row_no = (
            F.col("row_no").try_cast("long")
            if "row_no" in df.columns
            else F.lit(None).cast("long")
        )
        revenue_columns = ["revenue_sum"] if layer == GOLD else []
        return df.select(
            F.lit(layer).alias("layer"),
            "customer_id",
            row_no.alias("row_no"),
            *PII_COLUMNS,
            *revenue_columns
        )

    return union_all(select_pii(layer, name) for layer, name in PII_TABLES.items())


def _is_recent(df: DataFrame, since: date) -> Column:
    time_columns = [
        name
        for name in ("landed_at", "checkin_date", "checkout_date")
        if name in df.columns
    ]
    conditions = [
        F.col(name).try_cast("timestamp_ntz")
        >= timestamp_ntz_literal(since.isoformat())
        for name in time_columns
    ]
    return F.array_contains(F.array(F.lit(False), *conditions), True)
