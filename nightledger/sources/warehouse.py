"""Manage the bronze, silver and gold tables and their comments in the session catalog."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from nightledger.functions.text import quote_name, quote_text
from nightledger.schemas import LAYERS, LOAD_ID
from nightledger.sources import files
from nightledger.sources.scratch import create_scratch_dir

_WHOLE_TABLE_MARKER = "all"


class Warehouse:
    """Parquet tables registered as ``<prefix><layer>.<name>_<layer>`` and stored in ``<root>/<layer>/<name>``.

    The tables are external, so a session with an empty catalog can reuse a root written by another session.
    Roots that share a catalog need distinct prefixes.
    Overwriting a Parquet table is not atomic: a run that fails partway through must be retried.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a temporary warehouse with a unique root and prefix. Its files are deleted on application exit."""
        return cls(
            spark,
            create_scratch_dir(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex[:12]}_",
        )

    def namespace(self, layer: str) -> str:
        """Return the quoted catalog namespace of a layer."""
        return quote_name(self.prefix + layer)

    def table(self, layer: str, name: str) -> str:
        """Return the quoted, qualified name of a table."""
        return f"{self.namespace(layer)}.{quote_name(f'{name}_{layer}')}"

    def path(self, layer: str, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.root}/checkpoints/{name}"

    def create_layers(self) -> None:
        """Create the three layer namespaces if they do not exist."""
        for layer in LAYERS:
            location = quote_text(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)} LOCATION {location}"
            )

    def start_run(self) -> int:
        """Allocate and return the next run ID, starting from 1."""
        run_id = files.find_first_missing_index(
            lambda index: files.exists(self.spark, f"{self.root}/runs/{index}"), start=1
        )
        files.create(self.spark, f"{self.root}/runs/{run_id}")
        return run_id

    def listed_tables(self, layer: str) -> list[str]:
        """Return the catalog names of a layer's tables, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace(layer)}").collect()
        return [table.tableName for table in tables if not table.isTemporary]

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.read.table(self.table(layer, name))

    def write(self, layer: str, name: str, rows: DataFrame, description: str) -> None:
        """Overwrite a table's data, schema and description."""
        table = self.table(layer, name)
        _parquet_writer(rows).saveAsTable(
            table, format="parquet", mode="overwrite", path=self.path(layer, name)
        )
        self.spark.sql(f"COMMENT ON TABLE {table} IS {quote_text(description)}")

    def attach(
        self, layer: str, name: str, description: str, path: str | None = None
    ) -> None:
        """Register Parquet files as a table if it does not exist. ``path`` defaults to the table's storage path."""
        location = (
            files.qualify_path(self.spark, path) if path else self.path(layer, name)
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(layer, name)} USING parquet "
            f"LOCATION {quote_text(location)} COMMENT {quote_text(description)}"
        )

    def prepare_for_loads(
        self, layer: str, name: str, schema: StructType, description: str
    ) -> None:
        """Create a partitioned table for :meth:`append_load` if it is missing, recovering existing partitions."""
        table = self.table(layer, name)
        path = self.path(layer, name)
        if self.spark.catalog.tableExists(table):
            return
        has_loads = files.glob_exists(self.spark, f"{path}/{LOAD_ID}=*/*.parquet")
        if has_loads:
            schema = (
                self.spark.read.parquet(path, mergeSchema=True).drop(LOAD_ID).schema
            )
        columns_ddl = (
            StructType(schema.toNullable().fields).add(LOAD_ID, LongType()).toDDL()
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet PARTITIONED BY ({LOAD_ID}) "
            f"LOCATION {quote_text(path)} COMMENT {quote_text(description)}"
        )
        if has_loads:
            self.spark.catalog.recoverPartitions(table)

    def next_load(self, layer: str, name: str) -> int:
        """Return the highest load ID among the table's rows plus one, or 0 if the table is empty."""
        return (
            self.read(layer, name)
            .agg(F.coalesce(F.max(LOAD_ID) + 1, F.lit(0)))
            .first()[0]
        )

    def append_load(self, layer: str, name: str, load_id: int, rows: DataFrame) -> None:
        """Write a load to its own partition, overwriting it on retry so that the write is idempotent.

        New columns are added to the table schema and are null in earlier loads.
        """
        table = self.table(layer, name)
        _parquet_writer(rows).parquet(
            f"{self.path(layer, name)}/{LOAD_ID}={load_id}", mode="overwrite"
        )
        existing_columns = {column.lower() for column in self.read(layer, name).columns}
        if new_fields := [
            field
            for field in rows.schema.toNullable()
            if field.name.lower() not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        self.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({LOAD_ID}={load_id})"
        )
        self.spark.catalog.refreshTable(table)

    def rewrite(
        self,
        layer: str,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        load_id: int | None = None,
    ) -> None:
        """Overwrite a table, or one load partition, with the result of applying ``transform`` to its rows.

        The new rows are fully staged in a journal before the existing files are overwritten. If the job stops
        between those steps, :meth:`finish_rewrites` completes the rewrite.
        """
        df = self.read(layer, name)
        if load_id is not None:
            df = df.filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)
        journal_dir = self._open_journal(layer, name)
        _parquet_writer(transform(df)).parquet(f"{journal_dir}/rows", mode="overwrite")
        files.create(
            self.spark,
            f"{journal_dir}/ready/{_WHOLE_TABLE_MARKER if load_id is None else load_id}",
        )
        self._finish_rewrite(layer, name)

    def finish_rewrites(self) -> None:
        """Complete any interrupted :meth:`rewrite`. Jobs that rewrite tables call this at startup."""
        for layer in files.list_names(self.spark, f"{self.root}/rewrites"):
            for name in files.list_names(self.spark, f"{self.root}/rewrites/{layer}"):
                self._finish_rewrite(layer, name)

    def _open_journal(self, layer: str, name: str) -> str:
        """Return the table's first journal directory without a ``done`` marker."""
        base_dir = f"{self.root}/rewrites/{layer}/{name}"
        return f"{base_dir}/{files.find_first_missing_index(lambda index: files.exists(self.spark, f'{base_dir}/{index}/done'))}"

    def _finish_rewrite(self, layer: str, name: str) -> None:
        journal_dir = self._open_journal(layer, name)
        table = self.table(layer, name)
        for marker in files.list_names(self.spark, f"{journal_dir}/ready"):
            df = self.spark.read.parquet(f"{journal_dir}/rows")
            target_path = self.path(layer, name) + (
                "" if marker == _WHOLE_TABLE_MARKER else f"/{LOAD_ID}={marker}"
            )
            partition_columns = [LOAD_ID] if LOAD_ID in df.columns else None
            writer = _parquet_writer(df).option("partitionOverwriteMode", "dynamic")
            writer.parquet(target_path, mode="overwrite", partitionBy=partition_columns)
            files.create(self.spark, f"{journal_dir}/done")
            self.spark.createDataFrame([], df.schema).limit(0).write.parquet(
                f"{journal_dir}/rows", mode="overwrite"
            )
            if self.spark.catalog.tableExists(table):
                self.spark.catalog.refreshTable(table)


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**files.PARQUET_WRITE_OPTIONS)
