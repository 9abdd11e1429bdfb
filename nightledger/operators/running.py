"""Running aggregates that avoid moving a whole table or group into a single partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.layout import prepare_shuffle_reuse
from nightledger.sources.scratch import materialize


def with_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str], block_col: str
) -> DataFrame:
    """Range-partition the rows into evenly sized blocks whose ids ascend with ``order_by``.

    The range bounds are sampled, so the result is materialized: a retried task must see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(block_col, F.spark_partition_id()),
        "blocks",
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    agg_func: Callable[[str], Column] = F.sum,
    include_current: bool = True,
) -> DataFrame:
    """Add the running sum (or ``F.max``, ``F.min``) of each of ``values``, partitioned by ``keys``.

    ``block_col`` must be non-decreasing in ``order_by`` order. Each block is scanned independently,
    seeded with an extra row that holds the aggregate of all preceding blocks. The only window that
    spans a whole group processes one row per block.
    """
    rows = prepare_shuffle_reuse(df).withColumns(dict(values))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        rows.groupBy(*keys, block_col)
        .agg(*[agg_func(name).alias(name) for name in values])
        .withColumns({name: agg_func(name).over(preceding_blocks) for name in values})
    )
    running_window = (
        Window.partitionBy(*keys, block_col)
        .orderBy("_is_row", *order_by)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return (
        rows.withColumn("_is_row", F.lit(True))
        .unionByName(
            seed_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter("_is_row")
        .drop("_is_row")
    )
