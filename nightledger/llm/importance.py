"""Select documents similar to a target corpus using importance resampling (Xie et al., NeurIPS 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the target corpus and one on all raw text.
A document's importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.

A few toxic words barely affect the weight of a long, otherwise high-quality document. When toxic examples are
available, raw text is therefore modelled as a mixture with a separate toxic component.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.ratios import sum_or_zero
from nightledger.llm.documents import (
    DOCUMENT_KEY,
    document_order,
    keyed_texts,
    configure_arrow_batch_size,
    text_slices,
)
from nightledger.llm.ngrams import (
    SLICE_BYTES,
    to_count_vector,
    count_buckets,
    hashed_ngrams,
)
from nightledger.llm.toxic_model import fit_toxic_model
from nightledger.operators.dedup import dedup_with_counts
from nightledger.operators.joins import lookup_join
from nightledger.operators.running import with_running_aggregates, with_range_blocks
from nightledger.sources.scratch import materialized

BUCKETS = 1 << 16
PRIOR_NGRAMS = 1_000
TOXIC_SHARE = 0.05
MAX_EXAMPLES = 1_000_000
SEED = 42


def count_ngrams(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""
    return to_count_vector(
        count_buckets(docs, lambda texts: hashed_ngrams(texts, buckets)[1], buckets),
        buckets,
    )


def log_ratios(
    target_counts: np.ndarray,
    raw_counts: np.ndarray,
    prior_ngrams: float = PRIOR_NGRAMS,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target model is smoothed towards the raw model by adding a pseudocount of ``prior_ngrams`` to each bucket's
    observed and expected counts. Rare n-grams therefore have little influence, and an empty target makes every
    probability ratio one.
    """
    raw = (raw_counts + 1) / (raw_counts + 1).sum()
    target = (
        raw
        * (target_counts + prior_ngrams)
        / (raw * target_counts.sum() + prior_ngrams)
    )
    return np.log(target / target.sum() / raw)


def log_weight(
    text: Column, mixture: Sequence[tuple[float, Callable[[pa.Array], np.ndarray]]]
) -> Column:
    """Compute the log importance weight of ``text``.

    ``mixture`` has one pair per component of the raw model: its mixture weight, and a function that returns
    ``log(p_target / p_component)`` for each text.
    """

    @F.arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = np.zeros(len(texts))
        for batch_slice in text_slices(texts, SLICE_BYTES):
            log_raw_over_target = [
                np.log(prior) - log_ratio(texts[batch_slice])
                for prior, log_ratio in mixture
            ]
            weights[batch_slice] = -np.logaddexp.reduce(log_raw_over_target)
        return pa.array(weights)

    return compute_log_weights(text)


def weigh_documents(
    docs: DataFrame,
    target: DataFrame,
    toxic: DataFrame | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return one row per document with its key, ``log_weight`` and input row count (``copies``).

    Each model is fitted on the full text of every row in its DataFrame. Null or empty text has no n-grams and gets a
    log weight of zero, as does all text if the target is empty. Rows are deduplicated by id and text, and ids may be
    null. Empty input produces empty output. Other columns are not read.
    """
    configure_arrow_batch_size(docs.sparkSession)
    target_counts = count_ngrams(target, buckets)
    bucket_log_ratios = log_ratios(target_counts, count_ngrams(docs, buckets))

    def score_against_corpus(texts: pa.Array) -> np.ndarray:
        row_indices, bucket_ids = hashed_ngrams(texts, buckets)
        return np.bincount(row_indices, bucket_log_ratios[bucket_ids], len(texts))

    mixture = [(1.0, score_against_corpus)]
    if toxic is not None and target_counts.any():
        mixture = [
            (1 - TOXIC_SHARE, score_against_corpus),
            (TOXIC_SHARE, fit_toxic_model(target, toxic)),
        ]
    return dedup_with_counts(
        keyed_texts(docs).select(
            *DOCUMENT_KEY, log_weight(F.col("text"), mixture).alias("log_weight")
        )
    )


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Sample ``k`` documents from a materialized DataFrame of weighted documents, or all if there are fewer.

    Adds ``gumbel_key``, the 1-based sampling rank ``draw``, and a ``selected`` flag. The noise is derived from a hash
    of the document, so task retries are deterministic. Ranking is exact and distributed across tasks, with ties
    broken by document order.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2.0**52
    order = [F.desc("gumbel_key"), *document_order()]
    keyed = weighted.withColumn(
        "gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    ranked = with_running_aggregates(
        with_range_blocks(keyed, order, "block"), [], "block", order, {"draw": F.lit(1)}
    )
    return ranked.drop("block").withColumn("selected", F.col("draw") <= k)


def importance_resample(
    docs: DataFrame, target: DataFrame, k: int, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """Score documents against ``target`` with :func:`weigh_documents`, then sample ``k`` with :func:`gumbel_top_k`."""
    with materialized(
        weigh_documents(docs, target, buckets=buckets), "log-weights"
    ) as weighted:
        return gumbel_top_k(weighted, k, seed)


def resample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Resample as in :func:`importance_resample`, deriving examples and ``k`` from ``labels`` (doc_id, quality, toxic).

    Documents with quality 1 are toxic examples if flagged as toxic, and target examples otherwise. Each set is
    randomly sampled down to at most ``max_examples``, and its ids are broadcast to avoid shuffling text. ``k`` is the
    number of documents whose weight is high enough to classify them as target-like. Labels with a null id or quality
    are ignored, and a null toxic flag means non-toxic. Without labels, all documents are selected.
    """
    is_quality = F.col("quality") == 1
    is_toxic = F.col("toxic").eqNullSafe(1)
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    valid_labels = labels.dropna(subset="quality").select(
        doc_id, (is_quality & ~is_toxic).alias("good"), is_quality.alias("sound")
    )

    def sample_examples(condition: str) -> DataFrame:
        ids = (
            valid_labels.filter(condition)
            .select("doc_id")
            .orderBy(F.xxhash64("doc_id", F.lit(seed)))
            .limit(max_examples)
        )
        return docs.select("doc_id", "text").join(
            F.broadcast(ids), "doc_id", "left_semi"
        )

    weighted = weigh_documents(
        docs,
        target=sample_examples("good"),
        toxic=sample_examples("sound and not good"),
    )
    with materialized(weighted, "log-weights") as materialized_weights:
        return gumbel_top_k(
            materialized_weights,
            _estimate_sample_size(materialized_weights, valid_labels),
            seed,
        )


def _estimate_sample_size(weighted: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the weight threshold that best separates ``good`` labels from the rest.

    Ties resolve to the largest count. Weights are binned into geometrically widening strata, so the full range of
    doubles needs fewer than 1,500 of them.
    """
    votes = labels.groupBy("doc_id").agg(
        F.sum(F.when(F.col("good"), 1).otherwise(-1)).alias("votes")
    )
    strata = (
        lookup_join(weighted, votes, ["doc_id"], "left")
        .groupBy(F.round(F.asinh("log_weight")).alias("stratum"))
        .agg(sum_or_zero("votes").alias("votes"), F.count("*").alias("documents"))
        .collect()
    )
    totals_by_weight_desc = [
        (0, 0),
        *[(row.votes, row.documents) for row in sorted(strata, reverse=True)],
    ]
    return max(np.cumsum(totals_by_weight_desc, axis=0).tolist())[1]
