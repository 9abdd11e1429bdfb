"""A blocked Bloom filter (Putze, Sanders and Singler, WEA 2007), built and probed with DataFrame functions.

A key sets one bit in each of the eight words of one 512-bit block, so a probe reads a single row of the filter.
Applying the filter before a join avoids shuffling rows that cannot match.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.sources.scratch import materialize

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 20
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over a table's keys, with a false positive rate of about 0.1% and no false negatives.

    The filter is capped at :data:`MAX_BLOCKS` rows (a 64 MiB bitset), which bounds the broadcast size when probing.
    Beyond roughly 30 million keys the false positive rate rises instead. Null is treated as a regular key value.
    """

    keys: Sequence[str]
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        bits_per_key: float = BITS_PER_KEY,
        rows: int | None = None,
    ) -> "BloomFilter":
        """Build a filter on the ``keys`` of a materialized table. Pass the row count as ``rows`` to skip counting."""
        n_blocks = min(
            max(math.ceil((rows or table.count()) * bits_per_key / _BLOCK_BITS), 1),
            MAX_BLOCKS,
        )
        blocks_df = (
            table.select(F.xxhash64(*keys).alias("_bloom_hash"))
            .groupBy(F.pmod("_bloom_hash", F.lit(n_blocks)).alias("_block"))
            .agg(
                *[
                    F.bit_or(_bit_mask(i)).alias(word_col)
                    for i, word_col in enumerate(_WORD_COLUMNS)
                ]
            )
        )
        return cls(keys, blocks_df, n_blocks)

    @classmethod
    def of_repeated(cls, table: DataFrame, keys: Sequence[str]) -> "BloomFilter":
        """Build a filter of the table's duplicate keys. Only the key columns are shuffled to find them."""
        return cls.of(
            materialize(
                table.groupBy(*keys).count().filter("count > 1"), "repeated-keys"
            ),
            keys,
        )

    def probe(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags possible matches. Key types must match the source table's."""
        all_bits_set = reduce(
            and_,
            [
                F.col(word_col).bitwiseAND(_bit_mask(i)) != 0
                for i, word_col in enumerate(_WORD_COLUMNS)
            ],
        )
        return (
            df.withColumn("_bloom_hash", F.xxhash64(*self.keys))
            .join(
                F.broadcast(self.blocks),
                F.pmod("_bloom_hash", F.lit(self.n_blocks)) == F.col("_block"),
                "left",
            )
            .withColumn(name, F.coalesce(all_bits_set, F.lit(False)))
            .drop("_bloom_hash", "_block", *_WORD_COLUMNS)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        probed_df = self.probe(df, "_possible")
        return probed_df.filter("_possible").drop("_possible"), probed_df.filter(
            "not _possible"
        ).drop("_possible")

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys may be in the source table."""
        return self.split(df)[0]


def _bit_mask(word_index: int) -> Column:
    """Return the key's single-bit mask for one word of its block. Each word uses six of the hash's upper 48 bits."""
    return F.expr(
        f"shiftleft(1L, int(shiftrightunsigned(_bloom_hash, {16 + 6 * word_index}) & 63))"
    )
