"""Read landing files as numbered lines, for loaders that handle schema drift and malformed records.

Unlike multiline CSV, a large text file can be split across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.running import with_running_aggregates
from nightledger.schemas import LANDING_LINES_SCHEMA
from nightledger.sources.files import INCLUDE_OLD_FILES_OPTIONS


def read_lines(spark: SparkSession, landing: str, name_glob: str = "*") -> DataFrame:
    """Recursively read a directory's files as rows of ``file_path``, ``line_no`` and ``line_text``."""
    return with_line_numbers(
        _with_file_metadata(
            spark.read.text(landing, recursiveFileLookup=True, pathGlobFilter=name_glob)
        )
    )


def stream_lines(spark: SparkSession, landing: str, name_glob: str = "*") -> DataFrame:
    """Stream the lines of files arriving in a directory. Apply :func:`with_line_numbers` to each micro-batch."""
    reader = spark.readStream.options(**INCLUDE_OLD_FILES_OPTIONS)
    return _with_file_metadata(
        reader.text(landing, recursiveFileLookup=True, pathGlobFilter=name_glob)
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1 across its splits. Input that already has ``line_no`` is returned unchanged."""
    if "line_no" in lines_df.columns:
        return lines_df
    indexed_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    return with_running_aggregates(
        indexed_df, ["file_path"], "split", ["place"], {"line_no": F.lit(1)}
    ).select(LANDING_LINES_SCHEMA.names)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start as split",
        "value as line_text",
    )
