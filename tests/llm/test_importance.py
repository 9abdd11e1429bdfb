"""Tests for importance resampling: counts and sampling against reference results, and selection on held-out labels."""

import os
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightledger.llm import importance
from nightledger.llm.documents import drop_documents
from nightledger.llm.ngrams import hashed_ngrams
from nightledger.llm.reports import quality_selection, read_table
from nightledger.llm.toxic_model import fit_toxic_model
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    generate_text,
)

PUNCTUATION = re.escape(string.punctuation)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def reference_ngrams(text):
    tokens = re.findall(rf"[{PUNCTUATION}]+|[^\s{PUNCTUATION}]+", text or "", re.ASCII)
    unigrams = [
        None if token == prev_token else token
        for prev_token, token in pairwise(["", *tokens])
    ]
    return [*unigrams, *pairwise(unigrams)]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("abA é!,\n", max_size=20), min_size=1, max_size=6))
def test_ngrams_map_one_to_one_to_buckets_regardless_of_position(texts):
    row_indices, buckets = hashed_ngrams(
        pa.array(["sliced off", *texts], pa.string())[1:], 1 << 32
    )
    expected = [ngram for text in texts for ngram in reference_ngrams(text)]
    ordered_buckets = buckets[np.argsort(row_indices, stable=True)].tolist()
    assert np.bincount(row_indices, minlength=len(texts)).tolist() == [
        len(reference_ngrams(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, ordered_buckets)))
        == len(set(expected))
        == len(set(ordered_buckets))
    )
    assert (
        buckets[row_indices == 0].tolist()
        == hashed_ngrams(pa.array(texts[:1], pa.string()), 1 << 32)[1].tolist()
    )


def test_weights_equal_log_likelihood_ratio_of_target_and_raw_models(spark):
    rows = [(i, generate_text(i, 50)) for i in range(20)] + [
        (20, generate_text("long", 200_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    counts = [
        np.bincount(hashed_ngrams(pa.array([text], pa.string()), 512)[1], minlength=512)
        for _, text in rows
    ]
    smoothed_counts = sum(counts) + 1
    log_ratios = importance.log_ratios(sum(counts[:10]), sum(counts))
    assert (smoothed_counts / smoothed_counts.sum()) @ np.exp(
        log_ratios
    ) == pytest.approx(1)

    resampled_df = importance.importance_resample(
        documents(spark, rows), documents(spark, rows[:10]), k=7, buckets=512
    )
    expected_copies = Counter(
        (doc_id, text, float(count @ log_ratios))
        for (doc_id, text), count in zip(rows, counts)
    )
    expected_rows = [
        (doc_id, weight, copies)
        for (doc_id, _, weight), copies in expected_copies.items()
    ]
    assert_same_rows(
        resampled_df.select("doc_id", "log_weight", "copies"), expected_rows
    )
    ranked_rows = sorted(resampled_df.collect(), key=lambda row: -row.gumbel_key)
    assert [(row.draw, row.selected) for row in ranked_rows] == [
        (rank, rank <= 7) for rank in range(1, len(expected_rows) + 1)
    ]


def test_sampling_is_proportional_to_weights_and_independent_of_partitioning(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id as doc_id", "0L as text_hash", "ln(1 + id % 2 * 2) as log_weight"
    )
    samples = [
        importance.gumbel_top_k(weighted_df.repartition(n), 1_200)
        .filter("selected")
        .collect()
        for n in (2, 5)
    ]
    assert sorted(samples[0]) == sorted(samples[1])
    assert sum(row.doc_id % 2 for row in samples[0]) == pytest.approx(900, abs=50)


def test_rejects_low_quality_and_selects_clean_held_out_documents(spark, medium):
    docs_df = read_table(spark, medium, "documents")
    labels_df = read_table(spark, medium, "labels")
    resampled_df = importance.resample_by_labels(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    held_out_df = resampled_df.join(
        labels_df.filter("doc_id % 2 = 1 and (quality = 0 or toxic = 0)"), "doc_id"
    )
    selection_rates = dict(
        held_out_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert selection_rates[1] >= 0.98
    assert selection_rates[0] <= 0.15


def test_rejects_held_out_toxic_documents_in_every_language(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    resampled_df = importance.resample_by_labels(
        docs_df, labels_df.filter("doc_id % 3 > 0")
    ).join(docs_df, "doc_id")
    held_out_df = resampled_df.join(
        labels_df.filter("doc_id % 3 = 0 and quality = 1"), "doc_id"
    )
    selection_rates = (
        held_out_df.groupBy("toxic", "lang")
        .agg(F.avg(F.col("selected").cast("int")).alias("kept"))
        .collect()
    )
    assert max(row.kept for row in selection_rates if row.toxic) <= 0.25
    assert min(row.kept for row in selection_rates if not row.toxic) >= 0.98


def test_rejects_unlabelled_text_with_a_few_toxic_words_regardless_of_length(spark):
    # The toxic terms are synthetic placeholders.
    rows = [
        (i, generate_text(i, 300) + " grumbleworm snarkfish" * 2 * (i % 5 == 0))
        for i in range(200)
    ]
    rows += [
        (200, generate_text("toxic", 2_000) + " grumbleworm snarkfish" * 5),
        (201, generate_text("clean", 2_000)),
    ]
    labels_df = create_test_df(
        spark, [(i, 1, int(i % 5 == 0)) for i in range(100)], LABELS_SCHEMA
    )
    rejected_df = importance.resample_by_labels(
        documents(spark, rows), labels_df
    ).filter("not selected")
    assert_same_rows(rejected_df.select("doc_id"), zip(range(0, 201, 5)))


def test_toxic_model_flags_unseen_inflections_but_not_rare_words_from_duplicates(spark):
    # The toxic terms are synthetic placeholders.
    def make_toxic_terms(variant):
        return "".join(f" grumble{suffix}{variant}" for suffix in "abcd")

    benign_terms = " heliotrope marzipan quince" * 2
    toxic_rows = [(i, generate_text(i, 300) + make_toxic_terms(i)) for i in range(40)]
    toxic_rows += [
        (40, generate_text("copied", 300) + benign_terms + make_toxic_terms(0))
    ] * 15
    clean_rows = [(i, generate_text(i, 300)) for i in range(100, 400)]
    model = fit_toxic_model(
        documents(spark, clean_rows + EDGE_CASE_DOCUMENTS), documents(spark, toxic_rows)
    )
    inflected_score, rare_score, baseline_score = model(
        pa.array(
            [
                generate_text("new", 300) + suffix
                for suffix in (make_toxic_terms(999), benign_terms, "")
            ]
        )
    )
    assert inflected_score < -20 and rare_score > 0 and baseline_score > 0
    assert model(pa.array([None, ""], pa.string())).tolist() == [0, 0]


def test_report_has_one_row_per_document(spark, small):
    docs_df = read_table(spark, small, "documents")
    assert_same_rows(
        quality_selection(spark, small).select("doc_id"), docs_df.select("doc_id")
    )


def test_keeps_all_rows_when_no_labels_are_valid(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    labels_df = create_test_df(spark, [(None, 0, 0), (905, None, None)], LABELS_SCHEMA)
    assert_same_rows(
        drop_documents(
            docs_df,
            importance.resample_by_labels(docs_df, labels_df).filter("not selected"),
        ),
        docs_df,
    )
    assert importance.resample_by_labels(
        documents(spark, []), create_test_df(spark, [], LABELS_SCHEMA)
    ).isEmpty()
