"""Document keys, and helpers for filtering documents without shuffling the whole corpus.

A document table has ``doc_id`` and ``text`` columns. The key is built from both, so rows with duplicate or null ids
are still evaluated on their own text, and rows with the same id and text get the same result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.bloom import BloomFilter
from nightledger.operators.joins import anti_join
from nightledger.sources.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_order() -> list[Column]:
    """Return the document sort order: ascending by id with nulls last, then by text hash."""
    return [F.asc_nulls_last(name) for name in DOCUMENT_KEY]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` and ``text`` of every row."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose :data:`DOCUMENT_KEY` is in ``rejected``.

    A Bloom filter lets almost all retained rows bypass the anti-join's shuffle.
    """
    rejected_keys = materialize(rejected.select(*DOCUMENT_KEY), "rejected")
    candidates_df, unmatched_df = BloomFilter.of(rejected_keys, DOCUMENT_KEY).split(
        keyed_rows(docs)
    )
    return unmatched_df.unionByName(
        anti_join(candidates_df, rejected_keys, DOCUMENT_KEY, match_nulls=True)
    ).select("row.*")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to :data:`BATCH_BYTES`, unless the session already sets a size.

    Executors hold several off-heap copies of each batch, which adds up to hundreds of megabytes per core at Spark's
    default size. The batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``slice_bytes`` to bound a task's memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
