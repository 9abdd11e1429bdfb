"""A generative model of toxic text: the target distribution with a few word stems heavily overrepresented.

In an inflected language an insult has dozens of forms, each too rare to learn separately. The model therefore counts
word-initial character n-grams, hashed into enough buckets that a rare stem seldom collides with a common word.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.ngrams import to_count_vector, count_buckets, hashed_stems

STEM_BUCKETS = 1 << 22

# A stem is a candidate marker if its count in the toxic examples exceeds factor * expected count + surplus.
_MARKING_FACTOR, _MARKING_SURPLUS = 20, 5
# A candidate is dominated in an example if another candidate there is more than this many times as frequent overall.
_DOMINANCE_THRESHOLD = 3


@dataclass
class _StemIndex:
    """Maps selected hash buckets to zero-based indices. All other buckets map to ``len(buckets)``."""

    buckets: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        indices = np.full(
            STEM_BUCKETS, len(self.buckets), np.min_scalar_type(len(self.buckets))
        )
        indices[self.buckets] = np.arange(len(self.buckets))
        return indices

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and stem index of every stem in the texts."""
        rows, buckets = hashed_stems(texts, STEM_BUCKETS)
        return rows, self._numbers[buckets]


@dataclass
class ToxicModel:
    """Toxic marker stems, with a target-to-toxic log frequency ratio for each and one for all other stems."""

    marks: _StemIndex
    log_ratios: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood ratio of the target model to the toxic model."""
        rows, indices = self.marks.find(texts)
        return np.bincount(rows, self.log_ratios[indices], len(texts))


def fit_toxic_model(target: DataFrame, toxic: DataFrame) -> ToxicModel:
    """Learn marker stems from the full ``text`` of all rows in both tables, collecting at most one count per bucket.

    A heavily duplicated example makes all of its rare words overrepresented. These are not selected as markers,
    because a far more frequent stem dominates the same examples. If either table is empty, there are no markers and
    every log ratio is zero.
    """
    counts_df = count_buckets(
        toxic, lambda texts: hashed_stems(texts, STEM_BUCKETS)[1], STEM_BUCKETS
    )
    bucket = (
        F.when(F.col("n") > _MARKING_SURPLUS, F.col("bucket"))
        .otherwise(STEM_BUCKETS)
        .alias("bucket")
    )
    bucket_counts = to_count_vector(
        counts_df.groupBy(bucket).agg(F.sum("n").alias("n")), STEM_BUCKETS + 1
    )
    frequent_stems = _StemIndex(np.flatnonzero(bucket_counts[:-1]))
    observed = bucket_counts[frequent_stems.buckets]
    total = bucket_counts.sum() + 1

    size = len(observed) + 1
    target_counts = to_count_vector(
        count_buckets(target, lambda texts: frequent_stems.find(texts)[1], size), size
    )
    expected = (target_counts[:-1] + 1) * total / (target_counts.sum() + 1)
    markers = np.flatnonzero(observed > _MARKING_FACTOR * expected + _MARKING_SURPLUS)
    markers = markers[
        _is_top_candidate(
            toxic, _StemIndex(frequent_stems.buckets[markers]), observed[markers]
        )
    ]

    background_ratio = (total - expected[markers].sum()) / (
        total - observed[markers].sum()
    )
    return ToxicModel(
        _StemIndex(frequent_stems.buckets[markers]),
        np.log([*(expected / observed)[markers], background_ratio]),
    )


def _is_top_candidate(
    toxic: DataFrame, candidates: _StemIndex, counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates that are not dominated in at least one example containing them."""

    def find_top_candidates(texts: pa.Array) -> np.ndarray:
        rows, indices = candidates.find(texts)
        rows = rows[indices < len(counts)]
        indices = indices[indices < len(counts)]
        max_counts = np.zeros(len(texts))
        np.maximum.at(max_counts, rows, counts[indices])
        return indices[_DOMINANCE_THRESHOLD * counts[indices] >= max_counts[rows]]

    return (
        to_count_vector(
            count_buckets(toxic, find_top_candidates, len(counts)), len(counts)
        )
        > 0
    )
