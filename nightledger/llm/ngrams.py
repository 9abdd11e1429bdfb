"""Vectorized n-gram hashing for batches of text, and hash bucket counts over a DataFrame."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.documents import text_slices

SLICE_BYTES = 1 << 18
STEM_BYTES = (4, 5, 6, 7, 8, 10, 12)

_SPACE, _PUNCTUATION, _LETTER = range(3)
_BYTE_CLASS = np.full(256, _LETTER, np.uint8)
_BYTE_CLASS[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASS[list(string.punctuation.encode())] = _PUNCTUATION

# Odd multipliers from the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9
_REPETITION = 1


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every token unigram and bigram.

    A token is a run of ASCII punctuation or a run of other non-whitespace bytes; case is preserved. A token equal to
    the previous one is replaced with a repetition sentinel, so keyword stuffing yields the same features for any word.
    """
    tokens = _Tokens(texts)
    rows = tokens.rows
    hashes = tokens.hashes(tokens.starts, tokens.lengths)
    same_row = rows[1:] == rows[:-1]
    hashes[1:][same_row & (hashes[1:] == hashes[:-1])] = _REPETITION
    unigrams = _mix(hashes)
    bigrams = _mix(_mix(unigrams[:-1]) + unigrams[1:])[same_row]
    return np.concat([rows, rows[1:][same_row]]), _hashes_to_buckets(
        np.concat([unigrams, bigrams]), buckets
    )


def hashed_stems(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every token and of its prefixes with lengths in :data:`STEM_BYTES`.

    The prefixes approximate stems, since inflected forms of a word share them.
    """
    tokens = _Tokens(texts)
    rows = [tokens.rows]
    hashes = [~tokens.hashes(tokens.starts, tokens.lengths)]
    for prefix_length in STEM_BYTES:
        eligible_indices = np.flatnonzero(tokens.lengths >= prefix_length)
        rows.append(tokens.rows[eligible_indices])
        hashes.append(tokens.hashes(tokens.starts[eligible_indices], prefix_length))
    return np.concat(rows), _hashes_to_buckets(_mix(np.concat(hashes)), buckets)


def count_buckets(
    docs: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], buckets: int
) -> DataFrame:
    """Count the occurrences (``n``) of each ``bucket`` that ``bucket_fn`` returns for the ``text`` column.

    Counts are pre-aggregated per partition, so each task shuffles at most one row per bucket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for batch_slice in text_slices(batch["text"], SLICE_BYTES):
                np.add.at(counts, bucket_fn(batch["text"][batch_slice]), 1)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "n"]
        )

    return (
        docs.select("text")
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
    )


def to_count_vector(counts: DataFrame, buckets: int) -> np.ndarray:
    """Collect the output of :func:`count_buckets` into a dense vector indexed by bucket."""
    totals = counts.toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


class _Tokens:
    """A tokenized batch, holding each token's row index (``rows``) and byte range (``starts``, ``lengths``)."""

    def __init__(self, texts: pa.Array) -> None:
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(
            binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
        )
        content = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        byte_classes = _BYTE_CLASS[content]
        offsets = offsets - offsets[0]
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_token = byte_classes[boundaries[:-1]] != _SPACE
        self.starts = boundaries[:-1][is_token]
        self.lengths = np.diff(boundaries)[is_token]
        self.rows = np.repeat(
            np.arange(len(binary)), np.diff(np.searchsorted(self.starts, offsets))
        )

        # A prefix-sum difference carries an extra factor of _BASE for each preceding byte. Multiplying by the
        # reversed powers makes that factor the same at every position.
        powers = np.cumprod(np.full(len(content), _BASE, np.uint64))
        self._sums = np.concat([np.zeros(1, np.uint64), np.cumsum(powers * content)])
        self._mirrored = powers[::-1]
        self._excess = np.uint64(pow(_BASE, -len(content), 1 << 64))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the polynomial hash of each byte range, modulo 2 ** 64."""
        return (
            (self._sums[starts + lengths] - self._sums[starts])
            * self._mirrored[starts]
            * self._excess
        )


def _hashes_to_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def _mix(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * np.uint64(_MIXER)
