"""Generator expressions that explode one row into several."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_rows(*rows: Mapping[str, object]) -> Column:
    """Generate one row per mapping. All mappings must have the same keys; non-Column values become literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )
