"""Single-pass aggregation at multiple grains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.rows import stack_rows
from nightledger.operators.joins import union_all


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate once per named ``grain``. Keys outside a grain's grouping set are null.

    Unlike with ``rollup`` and ``cube``, a grain without keys produces a row even for empty input. This
    relies on a placeholder row of nulls, so the measures must ignore nulls.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    projections = [
        {"grain": name, **{key: F.col(key) if key in grain else None for key in keys}}
        for name, grain in grains.items()
    ]
    stacked = df.select(stack_rows(*projections), *df.drop(*keys).columns)
    one_row = df.sparkSession.range(1, numPartitions=1)
    placeholders = [
        one_row.select(F.lit(name).alias("grain"))
        for name in grains
        if not grains[name]
    ]
    return union_all([stacked, *placeholders]).groupBy("grain", *keys).agg(*measures)
