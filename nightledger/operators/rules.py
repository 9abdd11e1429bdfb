"""Row-level cleaning rules. All are shuffle-free, support streaming, and pass unknown columns through."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import is_blank
from nightledger.schemas import INGESTION_DATE, TECHNICAL_COLUMNS


def add_ingestion_date(df: DataFrame, run_start: datetime | None = None) -> DataFrame:
    """Add ``ingestion_date``: the processing time, or ``run_start`` as a ``yyyy-MM-dd HH:mm:ss`` string if given."""
    timestamp = (
        F.current_timestamp()
        if run_start is None
        else F.lit(f"{run_start:%Y-%m-%d %H:%M:%S}")
    )
    return df.withColumn(INGESTION_DATE, timestamp)


def drop_technical_columns(df: DataFrame) -> DataFrame:
    """Drop the rescued data and helper columns added during ingestion."""
    return df.drop(*TECHNICAL_COLUMNS)


def parse_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each parser to its column, skipping missing and non-string columns."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: parse(F.col(name))
            for name, parse in parsers.items()
            if name in string_cols
        }
    )


def exclude_sentinel(
    df: DataFrame, column: str, sentinel: str, keep_null: bool = False
) -> DataFrame:
    """Drop the rows where ``column`` equals the sentinel. Nulls are dropped too unless ``keep_null`` is set."""
    value = F.col(column)
    return df.filter(~value.eqNullSafe(sentinel) if keep_null else value != sentinel)


def filter_status(df: DataFrame, status: str) -> DataFrame:
    """Keep the rows whose status exactly matches ``status``."""
    return df.filter(F.col("status") == status)


def blank_to_null(df: DataFrame, column: str) -> DataFrame:
    """Replace empty or whitespace-only strings with null. Other values are not trimmed."""
    return df.withColumn(column, F.when(~is_blank(F.col(column)), F.col(column)))


def negative_to_null(df: DataFrame, column: str) -> DataFrame:
    """Replace negative numbers with null. Zero is kept."""
    return df.withColumn(column, F.when(F.col(column) >= 0, F.col(column)))


def restrict_to_domain(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Replace values that are not in ``allowed`` with null."""
    return df.withColumn(column, F.when(F.col(column).isin(*allowed), F.col(column)))


def repair_interval(df: DataFrame, start: str, end: str) -> DataFrame:
    """Swap ``start`` and ``end`` where the start is after the end. Rows where either is null are unchanged."""
    is_inverted = F.col(start) > F.col(end)
    return df.withColumns(
        {
            start: F.when(is_inverted, F.col(end)).otherwise(F.col(start)),
            end: F.when(is_inverted, F.col(start)).otherwise(F.col(end)),
        }
    )


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to Parquet scans."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_positive(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the rows where all of the given columns are greater than zero."""
    for column in columns:
        df = df.filter(F.col(column) > 0)
    return df


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in the given numeric columns with 0."""
    return df.withColumns({name: F.coalesce(name, F.lit(0)) for name in columns})


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact sums to double for output. Casting last keeps them independent of row order."""
    return df.withColumns({name: F.col(name).cast("double") for name in columns})
