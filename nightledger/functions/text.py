"""ASCII-only string helpers. Non-ASCII characters, including no-break spaces, are left unchanged."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check for an empty or whitespace-only string; null for null. A first-byte comparison usually skips the regex."""
    return (text < "!") & text.rlike(r"\A\s*\z")


def ascii_lower(text: Column) -> Column:
    """Convert the letters A to Z to lowercase."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def quote_name(name: str) -> str:
    """Quote a column or table identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Return an escaped SQL string literal for statements that cannot be parameterized, such as DDL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
