"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Covers null, empty and whitespace-only text, null and duplicate IDs, a duplicate row, and non-ASCII text.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n\v\f\r"),
    (None, None),
    (None, "a text without an id"),
    (904, "one id, first text"),
    (904, "one id, and a second text that differs"),
    (905, "this row comes twice"),
    (905, "this row comes twice"),
    (
        906,
        "ÉCOLE İ straße 😀 a\N{NO-BREAK SPACE}b \x00 e\N{COMBINING ACUTE ACCENT} 漢字",
    ),
]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "row",
    "lines",
    "block",
    "size",
    "rank",
    "path",
    "_hash",
    "_block",
    "_position",
    "a.b c",
)


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a three-partition DataFrame with an extra column for each of :data:`CONFLICTING_COLUMN_NAMES`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("kept") for name in CONFLICTING_COLUMN_NAMES})
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs using :func:`create_test_df`."""
    return create_test_df(spark, rows, "doc_id long, text string")


def generate_text(seed: object, num_words: int) -> str:
    """Generate text from a vocabulary of a few thousand words with a heavily skewed frequency distribution."""
    rng = random.Random(str(seed))
    return " ".join(f"w{int(5_000 ** rng.random())}" for _ in range(num_words))
