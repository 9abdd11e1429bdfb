"""Global and per-group top-k selection without sorting all rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit
    in every task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(F.col(position) <= k)


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, position: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows overall, numbered from 1. The window runs over only those ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(position, F.row_number().over(Window.orderBy(*order_by)))
    )
