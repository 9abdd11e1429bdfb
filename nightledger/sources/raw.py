"""Readers for the raw export directory, which holds one Parquet table per entity and one of landing file lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightledger.schemas import ENTITIES, LANDING_LINES_SCHEMA, raw_schema
from nightledger.sources.files import INCLUDE_OLD_FILES_OPTIONS


def raw_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the export directory."""
    return f"{data_dir}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read an entity's raw export. The explicit schema avoids a schema inference job."""
    return spark.read.schema(raw_schema(entity)).parquet(raw_path(data_dir, entity))


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw exports of all five entities, keyed by entity name."""
    return {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported landing files as rows of ``file_path``, ``line_no`` and ``line_text``."""
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(
        raw_path(data_dir, "landing_lines")
    )


def stream_deliveries(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a directory or its subdirectories.

    Leave ``max_bytes_per_batch`` unset for landing lines, because each micro-batch must contain whole landing files.
    """
    batch_options = (
        {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    )
    reader = spark.readStream.options(
        recursiveFileLookup=True, **INCLUDE_OLD_FILES_OPTIONS, **batch_options
    )
    return reader.schema(schema).parquet(input_dir)
