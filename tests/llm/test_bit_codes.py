"""Tests for binary-quantized nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from nightledger.llm import bit_codes
from nightledger.llm.reports import embedding_neighbours
from nightledger.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_test_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, stable=True)
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, start=1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


@pytest.fixture(scope="module")
def vectors():
    """Return random vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    samples = rng.standard_normal((3_000, 48)) * rng.uniform(0.5, 2, (3_000, 1))
    samples[::3] = samples[0]
    return samples


@pytest.fixture(scope="module")
def index(spark, vectors):
    return materialize(
        bit_codes.build_index(
            create_test_df(spark, enumerate(vectors.tolist()), SCHEMA)
        ),
        "index",
    )


def test_error_bounds_improve_recall_over_estimates_alone(vectors, index):
    queries_df = index.filter("vec_id % 50 = 0")
    expected = list(brute_force_top_k(vectors, range(0, 3_000, 50), 10))
    assert (
        compute_recall(
            collect_rows(bit_codes.search_index(index, queries_df, 10)), expected
        )
        >= 0.995
    )
    assert (
        0.5
        < compute_recall(
            collect_rows(
                bit_codes.search_index(index, queries_df, 10, confidence=-math.inf)
            ),
            expected,
        )
        < 0.95
    )


def test_multi_block_search_returns_exact_scores_and_breaks_ties_by_id(vectors, index):
    result_df = bit_codes.search_index(
        index, index.filter("vec_id < 30"), 10, confidence=6, block_values=40_000
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, range(30), 10))


def test_report_meets_recall_threshold(spark, medium):
    table = pq.read_table(f"{medium}/embeddings.parquet").sort_by("vec_id")
    expected = list(
        brute_force_top_k(
            np.array(table["embedding"].to_pylist()), range(0, len(table), 20), 20
        )
    )
    actual = collect_rows(embedding_neighbours(spark, medium))
    assert len(actual) == len(expected)
    assert compute_recall(actual, expected) >= 0.99


def test_skips_invalid_vectors_and_returns_all_available_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (7, [1.0, 2.0]),
        *[(8, [-3.0, 0.0])] * 2,
        (9, [1.0] * 300),
    ]
    df = create_test_df(spark, rows, SCHEMA)
    assert_same_rows(
        bit_codes.nearest_neighbours(df, df, 5),
        [(7, 1, 8, -3.0), (7, 2, 8, -3.0), (8, 1, 7, -3.0)],
    )
    assert bit_codes.nearest_neighbours(
        create_test_df(spark, [], SCHEMA), df, 5
    ).isEmpty()
    assert bit_codes.nearest_neighbours(
        df, create_test_df(spark, [], SCHEMA), 5
    ).isEmpty()
