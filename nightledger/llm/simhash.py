"""Near-duplicate document detection with SimHash fingerprints (Charikar, STOC 2002).

Texts are read once. Fingerprints are deduplicated before the search, so exact copies add no search cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.documents import (
    DOCUMENT_KEY,
    document_order,
    keyed_rows,
    keyed_texts,
    configure_arrow_batch_size,
)
from nightledger.llm.vantage_trees import link_fingerprints
from nightledger.operators.bloom import BloomFilter
from nightledger.operators.components import connected_components, with_component
from nightledger.operators.dedup import dedup_keep_first
from nightledger.operators.joins import semi_join, anti_join, lookup_join
from nightledger.sources.scratch import materialize, materialized

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint zero.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
        )
        digests = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
            bit_counts += (
                np.unpackbits(np.frombuffer(batch, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
        )

    @F.arrow_udf("long")
    def simhash_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(content.as_py() or b"") for content in contents],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document key, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the minimum ``doc_id`` in
    the row's connected component, including its own.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Long texts are not truncated.
    Duplicate rows are preserved. Null ids are ignored in the minimum, so ``component_id`` is null only if every id
    in the group is null. Empty input returns no rows. Other columns are not read.
    """
    grouped = _assign_components(docs, shingle_words, max_distance)
    component_ids = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(grouped, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row in document order, with all its columns, from each :func:`near_duplicate_groups` group.

    Exact duplicate rows are also reduced to one, as are all null or blank texts.
    """
    grouped = _assign_components(docs, shingle_words, max_distance)
    duplicate_groups = grouped.groupBy("component").count().filter("count > 1")
    members = materialize(
        semi_join(grouped, duplicate_groups, ["component"]), "near-duplicates"
    )
    representatives = dedup_keep_first(members, ["component"], document_order())
    duplicates = anti_join(members, representatives, DOCUMENT_KEY, match_nulls=True)

    candidates, unique_docs = BloomFilter.of(members, DOCUMENT_KEY).split(
        keyed_rows(docs)
    )
    retained = anti_join(candidates, duplicates, DOCUMENT_KEY, match_nulls=True)
    deduplicated = dedup_keep_first(
        retained, DOCUMENT_KEY, [F.xxhash64(F.col("row").cast("string"))]
    )
    return unique_docs.unionByName(deduplicated).select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component``, which is a representative fingerprint of its group."""
    configure_arrow_batch_size(docs.sparkSession)
    hashed = keyed_texts(docs).select(
        *DOCUMENT_KEY, simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    with (
        materialized(hashed, "fingerprints") as fingerprints,
        materialized(
            fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
        ) as distinct_fingerprints,
    ):
        components = connected_components(
            link_fingerprints(distinct_fingerprints, max_distance)
        )
        return materialize(
            with_component(fingerprints, "fingerprint", components),
            "fingerprint-groups",
        )
