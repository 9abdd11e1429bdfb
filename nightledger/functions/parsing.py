"""Strict parsers for string columns in the raw exports.

Spark's casts accept formats that the exports do not allow (``2024``, ``1e3``, time zones), so each
value is validated with a regex before it is cast. Invalid input becomes null, even in ANSI mode.
In these patterns ``\\s`` and ``\\d`` match ASCII characters only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.schemas import MONEY

TIME_PATTERN = r"\A\s*(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\s*\z"
AMOUNT_PATTERN = r"\A\s*[+-]?\d{1,12}(?:\.\d+)?\s*\z"
WHOLE_NUMBER_PATTERN = r"\A\s*[+-]?\d{1,9}(?:\.0+)?\s*\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally with ``HH:mm:ss``, as ``timestamp_ntz``. Invalid dates become null."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal number as ``MONEY``, rounded to cents with ties away from zero."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer, accepting the trailing decimal zeros that spreadsheets add (``4.0``)."""
    return F.when(
        text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast(MONEY).try_cast("int")
    )
