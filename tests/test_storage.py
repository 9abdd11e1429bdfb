"""Tests for CSV and text input, the warehouse, load stores and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightledger.concurrency import run_concurrently
from nightledger.schemas import BRONZE, GOLD
from nightledger.sources import files
from nightledger.sources.files import exists
from nightledger.sources.loads import Layout, LoadStore, once_per_load
from nightledger.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    RollingTable,
    materialize,
    materialized,
    create_scratch_dir,
)
from nightledger.sources.text import read_lines
from nightledger.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.exports import write_landing_files


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 1_001)]
    landing_dir = write_landing_files(
        tmp_path, {"big.csv": "\n".join(lines), "sub/small.csv": "only\r\n"}
    )
    lines_df = read_lines(spark, landing_dir).withColumn(
        "file_path", F.substring_index("file_path", "/", -1)
    )
    assert_same_rows(
        lines_df,
        [
            ("small.csv", 1, "only"),
            *[("big.csv", *line) for line in enumerate(lines, start=1)],
        ],
    )


def test_write_overwrites_rows_schema_and_description(spark, warehouse):
    warehouse.write(GOLD, "kpi", spark.sql("VALUES 1, 2 AS t(old)"), "Before")
    warehouse.write(GOLD, "kpi", spark.sql("VALUES 'x' AS t(new)"), "It's \\ after")
    assert warehouse.read(GOLD, "kpi").toArrow().to_pylist() == [{"new": "x"}]
    assert (
        spark.catalog.getTable(warehouse.table(GOLD, "kpi")).description
        == "It's \\ after"
    )


def test_writes_loads_and_rewrites_are_smaller_than_default_parquet(
    spark, warehouse, tmp_path
):
    def get_size_bytes(table_df):
        return sum(
            Path(urlparse(path).path).stat().st_size for path in table_df.inputFiles()
        )

    df = spark.range(20_000, numPartitions=1).selectExpr(
        "format_string('B%010d', id * 7919 % 100003) as id"
    )
    df.write.parquet(str(tmp_path / "plain"))
    warehouse.write(GOLD, "written", df, "Ids")
    for name in ("loaded", "rewritten"):
        warehouse.prepare_for_loads(GOLD, name, df.schema, "Ids")
        warehouse.append_load(GOLD, name, 0, df)
    warehouse.rewrite(GOLD, "rewritten", lambda stored_df: stored_df, 0)
    for name in ("written", "loaded", "rewritten"):
        assert_same_rows(warehouse.read(GOLD, name).select("id"), df)
        assert get_size_bytes(warehouse.read(GOLD, name)) < 0.7 * get_size_bytes(
            spark.read.parquet(str(tmp_path / "plain"))
        )


@pytest.mark.parametrize("by_key", [False, True])
def test_load_store_uses_zstd_compression(spark, store, by_key):
    df = spark.range(1_000).selectExpr("format_string('B%010d', id) as id")
    stored_df = store.append("ids", df, Layout.by_key("id") if by_key else None)
    assert_same_rows(stored_df, df)
    footers = [pq.read_metadata(urlparse(path).path) for path in stored_df.inputFiles()]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_loads_are_idempotent_and_recoverable_without_catalog_entries(spark, warehouse):
    initial_df = spark.sql("SELECT 'a' AS id")
    evolved_df = spark.sql("SELECT 'b' AS id, 'new' AS extra")
    warehouse.prepare_for_loads(BRONZE, "rooms", initial_df.schema, "Rooms")
    for load_id, df in [(0, initial_df), (1, evolved_df), (1, evolved_df)]:
        warehouse.append_load(BRONZE, "rooms", load_id, df)

    recovered_warehouse = Warehouse(spark, warehouse.root, f"again_{warehouse.prefix}")
    recovered_warehouse.create_layers()
    recovered_warehouse.prepare_for_loads(BRONZE, "rooms", initial_df.schema, "Rooms")
    for instance in (warehouse, recovered_warehouse):
        assert_same_rows(
            instance.read(BRONZE, "rooms"), [("a", None, 0), ("b", "new", 1)]
        )


def test_loads_are_atomic_and_applied_exactly_once(spark, store):
    @once_per_load
    def apply_load(store, load_id, fail=False):
        store.append("rows", spark.range(load_id, load_id + 1))
        if fail:
            raise RuntimeError("interrupted")

    with pytest.raises(FileNotFoundError):
        store.history("rows")
    apply_load(store, 7)
    with pytest.raises(RuntimeError):
        apply_load(store, 8, fail=True)
    assert_same_rows(store.history("rows"), [(7,)])

    for load_id in (3, 8, 7):
        apply_load(store, load_id)
    assert store.applied_loads() == [7, 3, 8]
    assert_same_rows(store.history("rows"), [(3,), (7,), (8,)])


def test_tiered_compaction_merges_loads(spark, tmp_path):
    store = LoadStore(spark, str(tmp_path), merge_factor=2)
    for load_id, keys in enumerate(
        ["'a', 'b', NULL", "'b'", "'c'", "'d', NULL", "'c'"]
    ):
        df = spark.sql(f"SELECT key, {load_id} AS value FROM VALUES {keys} AS t(key)")
        store.upsert("rows", ["key"], df)
        store.append("log", df.filter("key <> 'c'"), Layout.by_key("key"))
        store.commit(load_id)
    current_df = store.current("rows", ["key"])
    assert_same_rows(current_df, [("a", 0), ("b", 1), ("c", 4), ("d", 3), (None, 3)])
    assert_same_rows(store.history("log"), [("a", 0), ("b", 0), ("b", 1), ("d", 3)])
    assert {path.split("/")[-3] for path in current_df.inputFiles()} == {
        "_version=3",
        "_version=4",
    }


def test_reopened_store_avoids_listing_all_commit_markers(spark, store, monkeypatch):
    for load_id in range(100):
        store.commit(1_000 - load_id)
    listings, list_names = [], files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listings.append(list_names(*args)) or listings[-1],
    )
    reopened = LoadStore(spark, store.folder)
    assert (
        reopened.next_version(),
        reopened.has_applied(950),
        reopened.has_applied(5),
    ) == (100, True, False)
    assert len(listings) < 20 and max(map(len, listings)) == 1


def test_scratch_dir_is_created_under_shared_checkpoint_dir(spark, tmp_path):
    conf = {CHECKPOINT_DIR_KEY: str(tmp_path)}
    cluster_session = SimpleNamespace(
        conf=conf, sparkContext=None, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(create_scratch_dir(cluster_session, "test")).parent == tmp_path


def test_local_mode_does_not_require_checkpoint_dir(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert exists(spark, create_scratch_dir(local_session, "test"))


def test_rolling_table_deletes_previous_iteration_files(spark):
    table = RollingTable("test")
    initial_df = table.replace(spark.range(3))
    paths = initial_df.inputFiles()
    assert_same_rows(table.replace(initial_df.selectExpr("id + 1")), [(1,), (2,), (3,)])
    assert paths and not any(exists(spark, path) for path in paths)


def test_materialized_context_deletes_only_its_own_files_on_exit(spark):
    persistent_df = materialize(spark.range(3), "test")
    with materialized(persistent_df, "test") as temp_df:
        paths = temp_df.inputFiles()
    assert paths and not any(exists(spark, path) for path in paths)
    assert persistent_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
