"""Command-line interface. See ``python -m nightledger --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nightledger import jobs, models, plans
from nightledger.jobs import (
    accounting,
    arrivals,
    dashboard,
    erasure,
    incremental,
    layers,
    medallion,
)
from nightledger.jobs.export import export_kpis
from nightledger.jobs.pricing import publish_diagnostics, publish_predictions
from nightledger.plans.landing import delivered_tables, header_drift
from nightledger.schemas import DECLARED_TYPES, GOLD, SILVER, raw_schema
from nightledger.session import session_builder
from nightledger.sources.csv_lake import CsvLake
from nightledger.sources.loads import LoadStore
from nightledger.sources.raw import read_raw, stream_deliveries
from nightledger.sources.text import read_lines
from nightledger.sources.warehouse import Warehouse
from nightledger.streaming import kpis, matching

Report = Callable[[SparkSession, str], DataFrame]

SHOWN_ROWS = 60


class IncrementalTable(NamedTuple):
    """An incrementally maintained table: its update job, reader function and source entities."""

    update: Callable
    read: Callable[[LoadStore], DataFrame]
    entities: Sequence[str]


BATCH_TABLES = {
    "customers": IncrementalTable(
        incremental.merge_customers, incremental.stored_customers, ["customers"]
    ),
    "bookings": IncrementalTable(
        incremental.upsert_bookings, incremental.stored_bookings, ["bookings"]
    ),
    "booking-history": IncrementalTable(
        incremental.extend_booking_history,
        incremental.stored_booking_history,
        ["bookings"],
    ),
    "payments": IncrementalTable(
        incremental.flag_payments, incremental.stored_payments, ["payments", "bookings"]
    ),
    "daily-revenue": IncrementalTable(
        incremental.add_daily_revenue, incremental.stored_daily_revenue, ["bookings"]
    ),
}
STREAMING_TABLES = {
    "daily-revenue": IncrementalTable(
        kpis.start_daily_revenue, kpis.current_daily_revenue, ["bookings"]
    ),
    "cancellations": IncrementalTable(
        kpis.start_cancellation_windows, kpis.current_cancellation_windows, ["bookings"]
    ),
    "collection-rate": IncrementalTable(
        kpis.start_collection_rate,
        kpis.current_collection_rate,
        ["bookings", "payments"],
    ),
    "customer-value": IncrementalTable(
        kpis.start_customer_value,
        kpis.current_customer_value,
        ["bookings", "customers"],
    ),
    "overbooking": IncrementalTable(
        matching.start_overbooking_alerts, matching.raised_alerts, ["bookings"]
    ),
    "payment-matches": IncrementalTable(
        matching.start_payment_matching,
        matching.matched_payments,
        ["payments", "bookings"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("nightledger").setLevel(logging.INFO)
    options.command(options)


def reports() -> dict[str, Report]:
    """Discover all functions with the signature ``(spark, data_dir) -> DataFrame``, keyed by name."""
    reports_by_name = {}
    for package in (plans, models, jobs):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                if (
                    list(signature.parameters) == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    reports_by_name[name] = function
    return dict(sorted(reports_by_name.items()))


def _run(options: argparse.Namespace) -> None:
    """Load new and overwritten landing files into bronze, then rebuild the silver and gold tables."""
    warehouse = _open_warehouse(options)
    medallion.run_incremental(
        warehouse, options.landing, multi_line=not options.single_line
    )
    _show(accounting.account_for_layers(warehouse, SILVER, GOLD))


def _reload_csv(options: argparse.Namespace) -> None:
    """Reload every landing file and rewrite bronze, silver and gold as CSV."""
    lake = CsvLake(_spark(), options.lake)
    medallion.run_csv_reload(lake, options.landing)
    _show(accounting.account_for_export(lake))


def _export(options: argparse.Namespace) -> None:
    """Compute KPIs from a warehouse's silver tables and export them as CSV."""
    lake = CsvLake(_spark(), options.lake)
    export_kpis(
        lake,
        layers.get_kpi_builders(_open_warehouse(options, SILVER, *layers.KPI_INPUTS)),
    )
    _show(accounting.account_for_export(lake))


def _dashboard(options: argparse.Namespace) -> None:
    """Show the dashboard panels built from a warehouse's KPIs, or write them in full as Parquet."""
    for name, panel in dashboard.build_dashboard_panels(
        _open_warehouse(options, GOLD, *DECLARED_TYPES[GOLD])
    ).items():
        if options.output:
            panel.write.parquet(f"{options.output}/{name}")
        else:
            print(name)
            _show(
                panel.orderBy(
                    "position" if "position" in panel.columns else panel.columns[0]
                )
            )


def _erase(options: argparse.Namespace) -> None:
    """Erase from all layers the names and emails of customers inactive since the given date."""
    warehouse = _open_warehouse(options)
    warehouse.finish_rewrites()
    for layer in (SILVER, GOLD):
        warehouse.attach(
            layer,
            erasure.PII_TABLES[layer],
            layers.TABLE_DESCRIPTIONS[erasure.PII_TABLES[layer]],
        )
    for entity in ("bookings", "customers"):
        arrivals.prepare_bronze(warehouse, entity)
    erasure.erase_inactive_customers(warehouse, options.inactive_since)


def _predict_prices(options: argparse.Namespace) -> None:
    """Train the random forest price model on a warehouse's silver tables and publish predictions and diagnostics."""
    inputs = ("bookings", "rooms", "hotels")
    warehouse = _open_warehouse(options, SILVER, *inputs)
    training_run = publish_predictions(
        warehouse, *[warehouse.read(SILVER, entity) for entity in inputs]
    )
    publish_diagnostics(warehouse, training_run.forest)
    if options.save_model:
        training_run.forest.save(options.save_model)


def _apply_load(options: argparse.Namespace) -> None:
    """Apply one batch of raw Parquet exports to a stored table, unless its load id was already applied."""
    store = LoadStore(_spark(), options.store)
    table = BATCH_TABLES[options.table]
    table.update(
        store,
        options.id,
        *[read_raw(store.spark, options.delivery, entity) for entity in table.entities],
    )
    _show(table.read(store))


def _stream(options: argparse.Namespace) -> None:
    """Update a stored table by streaming the Parquet files that arrive in INBOX/<entity>."""
    store = LoadStore(_spark(), options.store)
    table = STREAMING_TABLES[options.table]
    streams = [
        stream_deliveries(store.spark, f"{options.inbox}/{name}", raw_schema(name))
        for name in table.entities
    ]
    table.update(*streams, store, options.interval).awaitTermination()
    _show(table.read(store))


def _inspect(options: argparse.Namespace) -> None:
    """List the tables in a landing folder, and the files whose header does not match the expected schema."""
    lines = read_lines(_spark(), options.landing, "*.csv")
    _show(delivered_tables(lines).orderBy("table_name"))
    _show(header_drift(lines).filter("verdict <> 'ok'").orderBy("file_path"))


def _report(options: argparse.Namespace) -> None:
    """Compute one report from a folder of raw Parquet exports."""
    result = reports()[options.name](_spark(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _list_reports(_options: argparse.Namespace) -> None:
    """List the reports."""
    for name, report in reports().items():
        print(f"{name:30}{inspect.getdoc(report).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "nightledger", description="Hotel booking analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        if "warehouse" in folders:
            subparser.add_argument(
                "--prefix",
                default="",
                help="put before the names of the layers in the catalog",
            )
        return subparser

    run = add_command("run", _run, "landing", "warehouse")
    run.add_argument(
        "--single-line",
        action="store_true",
        help="never join lines: no value holds a line break",
    )
    add_command("reload-csv", _reload_csv, "landing", "lake")
    add_command("export", _export, "warehouse", "lake")
    add_command("dashboard", _dashboard, "warehouse").add_argument(
        "--output", help="a new folder for the panels as Parquet"
    )
    erase = add_command("erase", _erase, "warehouse")
    erase.add_argument(
        "--inactive-since",
        required=True,
        type=date.fromisoformat,
        help="a day, as yyyy-mm-dd",
    )
    add_command("predict-prices", _predict_prices, "warehouse").add_argument(
        "--save-model", help="a new folder for the model"
    )
    load = add_command("apply-load", _apply_load, "delivery", "store")
    load.add_argument("--table", required=True, choices=BATCH_TABLES)
    load.add_argument(
        "--id", required=True, type=int, help="a number that no other delivery has"
    )
    stream = add_command("stream", _stream, "inbox", "store")
    stream.add_argument("--table", required=True, choices=STREAMING_TABLES)
    stream.add_argument(
        "--interval",
        help="keep running and take a batch this often, such as '5 minutes'",
    )
    add_command("inspect", _inspect, "landing")
    add_command("reports", _list_reports)
    report = add_command("report", _report)
    report.add_argument(
        "name",
        choices=reports(),
        metavar="name",
        help="one of those that 'reports' lists",
    )
    report.add_argument(
        "data_dir", help="the folder with hotels.parquet, rooms.parquet and so on"
    )
    report.add_argument(
        "--output",
        help="a new folder for all rows as Parquet, instead of showing the first",
    )
    return parser


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _open_warehouse(
    options: argparse.Namespace, layer: str = SILVER, *tables: str
) -> Warehouse:
    """Open the warehouse and register the given tables, written by an earlier process, in this session's catalog."""
    warehouse = Warehouse(_spark(), options.warehouse, options.prefix)
    warehouse.create_layers()
    for name in tables:
        warehouse.attach(layer, name, layers.TABLE_DESCRIPTIONS[name])
    return warehouse


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=60)
