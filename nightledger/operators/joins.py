"""Equi-joins that tolerate skewed join keys.

These joins never force a broadcast. Spark broadcasts a side whose estimated or measured size is under its
threshold; otherwise it shuffles both, and adaptive query execution (AQE) splits the skewed partitions.

AQE does this only if the join does not share its shuffles, as it would with an adjacent aggregation on the same
key. To prevent sharing, these joins match on a hash of the keys as well as on the keys, which no aggregation does.
Sorting by the hash is also faster than sorting ids with a common prefix. The hash appears only in the join
condition: as a column it would add incompressible data to every shuffled row.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import quote_name


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Inner or left join ``lookup`` to ``facts``, whose columns come first and take precedence on name conflicts."""
    fact_cols = {name.lower() for name in facts.columns}
    return _join(
        facts,
        lookup,
        keys,
        how,
        match_nulls,
        [name for name in lookup.columns if name.lower() not in fact_cols],
    )


def semi_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``facts`` whose key is in ``lookup``. Duplicate lookup keys cause no fan-out."""
    return _join(facts, lookup.select(*keys).distinct(), keys, "left_semi", match_nulls)


def anti_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``facts`` whose key is not in ``lookup``. Null keys match only if ``match_nulls`` is set."""
    return _join(facts, lookup.select(*keys).distinct(), keys, "left_anti", match_nulls)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    lookup_cols: Sequence[str] = (),
) -> DataFrame:
    if any(facts.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"The keys {', '.join(keys)} need the same types on both sides, or their hashes differ."
        )
    names = [quote_name(key) for key in keys]
    aliases = [f"_key_{index}" for index in range(len(keys))]
    right = lookup.selectExpr(
        *map("{} as {}".format, names, aliases), *map(quote_name, lookup_cols)
    )
    hash_match = f"xxhash64({', '.join(names)}) = xxhash64({', '.join(aliases)})"
    eq_op = "<=>" if match_nulls else "="
    conditions = [
        hash_match,
        *[f"{name} {eq_op} {alias}" for name, alias in zip(names, aliases)],
    ]
    return facts.join(right, F.expr(" and ".join(conditions)), how).drop(*aliases)
