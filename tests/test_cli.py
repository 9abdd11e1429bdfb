"""Tests for the report, load and stream commands. End-to-end job commands are tested with their jobs."""

import inspect
import shutil

import pytest

from nightledger import cli
from nightledger.plans import kpis_sql, silver_sql
from tests.compare import assert_matches_sql


def test_reports_can_be_listed_and_written(spark, small, tmp_path, capsys):
    cli.main(["reports"])
    assert "kpi_cancellation_rate" in capsys.readouterr().out
    cli.main(["report", "kpi_headline", small, "--output", str(tmp_path / "out")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), kpis_sql.HEADLINE_KPIS, small
    )


def test_apply_load_is_idempotent(store, small):
    for _ in range(2):
        cli.main(
            ["apply-load", small, store.folder, "--table", "payments", "--id", "17"]
        )
    stored_df = cli.BATCH_TABLES["payments"].read(store)
    assert_matches_sql(
        stored_df.drop("resolved_late"), silver_sql.CLEAN_PAYMENTS, small
    )


def test_stream_processes_available_files(store, small, tmp_path):
    for entity in ("bookings", "customers"):
        (tmp_path / entity).mkdir()
        shutil.copy(f"{small}/{entity}.parquet", tmp_path / entity)
    cli.main(["stream", str(tmp_path), store.folder, "--table", "customer-value"])
    assert_matches_sql(
        cli.STREAMING_TABLES["customer-value"].read(store),
        kpis_sql.CUSTOMER_VALUE,
        small,
    )


@pytest.mark.parametrize(
    "tables", [cli.BATCH_TABLES, cli.STREAMING_TABLES], ids=["loads", "streams"]
)
def test_entity_order_matches_job_signature(tables):
    for table in tables.values():
        raw_params = [
            name
            for name in inspect.signature(table.update).parameters
            if name.startswith("raw_")
        ]
        assert raw_params == [f"raw_{entity}" for entity in table.entities]
