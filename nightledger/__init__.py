"""Hotel booking analytics on Spark: builds clean tables, KPIs and price predictions from CSV exports."""

__version__ = "0.1.0"
