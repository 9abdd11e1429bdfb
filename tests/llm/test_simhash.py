"""Tests for SimHash grouping and vantage-point tree search against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from nightledger.llm.reports import simhash_groups
from nightledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from nightledger.llm.vantage_trees import link_fingerprints
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_cluster_labels(fingerprints, max_distance):
    points = np.array(sorted(set(fingerprints)), np.uint64)
    pair_indices = np.nonzero(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    )
    return label_connected_components(
        points.tolist(), zip(*[points[indices].tolist() for indices in pair_indices])
    )


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = brute_force_cluster_labels(fingerprints, 4)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(labels[fingerprint], doc_id)
    return [
        (row[0], fp, min_doc_ids.get(labels[fp])) for row, fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(
    ("max_distance", "limits"),
    [
        (4, {}),
        (4, {"shard_fingerprints": 20}),
        (4, {"task_rows": 400}),
        (1, {}),
        (7, {"shard_fingerprints": 100}),
    ],
    ids=["usual", "deep top", "blocks", "narrow", "wide"],
)
def test_vantage_tree_connected_components_match_brute_force(
    spark, max_distance, limits
):
    rng = np.random.default_rng(max_distance)

    def flip_random_bits(point, n_bits, bit_positions=64):
        return point ^ sum(
            1 << int(bit) for bit in rng.choice(bit_positions, n_bits, replace=False)
        )

    points = rng.integers(2**64, size=1_500, dtype=np.uint64).tolist()
    points += [
        flip_random_bits(point, max_distance + i % 2) for i, point in enumerate(points)
    ]
    # Add two dense clusters: one around a single point, and one that is identical on the bits the first tree uses.
    points += [flip_random_bits(points[0], 4) for _ in range(600)] + [
        flip_random_bits(0, 6, range(1, 64, 3)) for _ in range(600)
    ]
    fingerprints_df = create_test_df(
        spark,
        zip(np.unique(np.array(points, np.uint64)).view(np.int64).tolist()),
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            link_fingerprints(fingerprints_df, max_distance, **limits)
        )
    ]
    assert label_connected_components(points, edges) == brute_force_cluster_labels(
        points, max_distance
    )


@pytest.mark.usefixtures("unusual_session")
def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    original = generate_text("original", 3_000)
    rows = [(i, generate_text(i, 40)) for i in range(30)] + [
        (30, generate_text("long", 100_000)),
        (31, "Two WORDS"),
    ]
    rows += [(40 + i, f"{original} edit{i}") for i in range(10)]
    rows += [
        (None, original),
        (32, "two\n words"),
        (33, original.upper()),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = documents(spark, rows)
    expected = reference_duplicate_groups(rows)
    actual = collect_rows(near_duplicate_groups(docs_df).drop("text_hash"))
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        expected,
    )

    dropped_ids = {32, *range(40, 50), 902, 903}
    retained_rows = {row for row in rows if row[0] not in dropped_ids} - {
        (None, original),
        (None, None),
    }
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [row + ("kept",) * len(CONFLICTING_COLUMN_NAMES) for row in retained_rows],
    )


def test_report_matches_brute_force(spark, medium):
    table = pq.read_table(f"{medium}/documents.parquet")
    expected = reference_duplicate_groups(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert_same_rows(
        simhash_groups(spark, medium),
        [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected],
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
