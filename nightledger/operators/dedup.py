"""Deduplication to one complete row per key. Null keys form a single group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from nightledger.operators.bloom import BloomFilter
from nightledger.operators.ranking import top_k_per_group


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in the given order. Each task shuffles at most one row per key."""
    return top_k_per_group(df, keys, order_by, k=1, position="_position").drop(
        "_position"
    )


def dedup_in_place(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Like :func:`dedup_keep_first`, for a materialized table with few duplicates. Unique keys skip the shuffle."""
    possible_duplicates, unique_rows = BloomFilter.of_repeated(df, keys).split(df)
    return unique_rows.unionByName(
        dedup_keep_first(possible_duplicates, keys, order_by)
    )


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep an arbitrary row per key, for exports with no known order. Values from different rows are never mixed."""
    return df.dropDuplicates(list(keys))


def dedup_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows and add their count as ``copies``."""
    return df.groupBy(df.columns).count().withColumnRenamed("count", "copies")
