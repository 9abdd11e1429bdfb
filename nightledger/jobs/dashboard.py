"""Dashboard tables built only from the gold KPI tables. This module does not write to any layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.ratios import sum_or_zero
from nightledger.functions.rows import stack_rows
from nightledger.jobs.layers import LayerStore
from nightledger.operators.joins import union_all
from nightledger.operators.rules import cast_to_double
from nightledger.plans.customers import rank_by_revenue
from nightledger.plans.kpis import with_collection_rate
from nightledger.plans.revenue import compute_daily_trend
from nightledger.schemas import GOLD

ALERTS = "kpi_overbooking_alerts"

# The row label column of each panel. The headline panel has a single row and needs none.
_PANEL_ITEM_COLUMNS = {
    "kpi_headline": None,
    "revenue_trend": "date",
    "kpi_cancellation_rate": "source",
    "kpi_collection_rate": "hotel_id",
    "customer_ranking": "customer_id",
    ALERTS: "room_id",
}
_HEADLINE_SUMS = (
    "gross_revenue",
    "bookings_count",
    "total_bookings_value",
    "total_payments_value",
)


def build_dashboard_panels(store: LayerStore) -> dict[str, DataFrame]:
    """Build the six panels, keyed by name: headline, revenue trend, channels, hotels, customer ranking and alerts."""
    daily_revenue = _cast_to_decimal(
        store.read(GOLD, "kpi_daily_revenue"), "gross_revenue"
    )
    collection_rates = store.read(GOLD, "kpi_collection_rate")
    totals = union_all(
        [
            daily_revenue,
            _cast_to_decimal(
                collection_rates, "total_bookings_value", "total_payments_value"
            ),
        ]
    ).agg(*[sum_or_zero(name).alias(name) for name in _HEADLINE_SUMS])
    return {
        "kpi_headline": with_collection_rate(cast_to_double(totals, "gross_revenue")),
        "revenue_trend": compute_daily_trend(daily_revenue),
        "kpi_cancellation_rate": store.read(GOLD, "kpi_cancellation_rate"),
        "kpi_collection_rate": collection_rates,
        "customer_ranking": rank_by_revenue(
            _cast_to_decimal(store.read(GOLD, "kpi_customer_value"), "revenue_sum")
        ),
        ALERTS: store.read(GOLD, ALERTS),
    }


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all panels into ``panel, item, measure, value`` rows for charting tools, counting alerts per room."""

    def unpivot_panel(name: str, panel: DataFrame) -> DataFrame:
        item_col = _PANEL_ITEM_COLUMNS[name]
        measures = [
            {"measure": col, "value": F.col(col).cast("double")}
            for col in panel.columns
            if col != item_col
        ]
        label = F.col(item_col) if item_col else F.lit(None)
        return panel.select(
            F.lit(name).alias("panel"),
            label.cast("string").alias("item"),
            stack_rows(*measures),
        )

    chart_panels = {
        **panels,
        ALERTS: panels[ALERTS]
        .groupBy("room_id")
        .agg(F.count("*").alias("alert_count")),
    }
    return union_all(unpivot_panel(name, panel) for name, panel in chart_panels.items())


def _cast_to_decimal(df: DataFrame, *columns: str) -> DataFrame:
    """Cast published totals back to decimal so that they can be summed exactly."""
    return df.withColumns({name: F.col(name).cast("decimal(28,2)") for name in columns})
