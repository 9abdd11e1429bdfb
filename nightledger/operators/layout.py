"""Operators that control query planning and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import quote_name

COPIES_PER_BLOCK = 100_000


def add_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, but hide the lineage of ``columns`` from the optimizer.

    The columns pass through a single-row generator. Downstream filters on them then use the computed
    value, instead of being pushed down and duplicating an expensive expression. Column pruning and
    predicate pushdown still apply to the other columns.
    """
    first_index = min(map(df.columns.index, columns))
    before = df.columns[:first_index]
    after = [name for name in df.columns[first_index:] if name not in columns]
    generator = f"inline(array(struct({', '.join(map(quote_name, columns))})))"
    result = df.selectExpr(*map(quote_name, before), generator, *map(quote_name, after))
    return (
        result
        if [*before, *columns, *after] == df.columns
        else result.selectExpr(*map(quote_name, df.columns))
    )


def prepare_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Prepare a shuffled DataFrame for reuse by several branches of one query.

    Spark reuses a shuffle only if its child plans are identical, so no branch may prune its columns.
    """
    return add_optimizer_barrier(df, *df.columns)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy data that AQE would otherwise coalesce into one partition."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *map(quote_name, df.columns)
    )


def repeat_rows(
    df: DataFrame, times: Column, at_most: int, block_size: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``times`` times. ``times`` must be between 1 and ``at_most``.

    Rows with up to ``block_size`` copies are expanded without a shuffle. Larger counts are split into blocks and
    repartitioned, so a row with billions of copies is expanded by many tasks.
    """

    def explode_copies(rows: DataFrame, copies: Column) -> DataFrame:
        return rows.withColumn(
            "_copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
        ).drop("_copy")

    if at_most <= block_size:
        return explode_copies(df, times)
    remaining_counts = F.sequence(times, F.lit(1), F.lit(-block_size))
    blocks = df.filter(times > block_size).withColumn(
        "_left", F.explode(remaining_counts)
    )
    expanded = explode_copies(
        repartition_across_cores(blocks), F.least("_left", F.lit(block_size))
    ).drop("_left")
    return explode_copies(df.filter(times <= block_size), times).unionByName(expanded)
