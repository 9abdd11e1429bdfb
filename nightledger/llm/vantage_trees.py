"""Exact Hamming-distance neighbor search on 64-bit fingerprints with vantage-point trees (Yianilos, SODA 1993).

Each node splits its fingerprints at their median distance from a vantage point. By the triangle inequality, only
points within the search radius of that boundary can have a neighbor across it, so these are replicated to the other
side. The ``at_home`` flag distinguishes a point's primary copy from its replicas. The top levels of a tree are built
from a sample and partition the fingerprints into overlapping shards. Each task builds the subtree for its shard.

Distances between unrelated fingerprints concentrate around 32, so at a radius of 4 a single tree would prune little.
Instead, several trees each use a disjoint subset of the bits: a pair that differs in at most 4 bits differs in at
most 1 bit on one of three subsets.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.sources.scratch import materialize, materialized

SHARD_FINGERPRINTS = 100_000
TASK_ROWS = 2_000_000
MAX_DEPTH = 15

_SAMPLE_PER_SHARD = 32
_LEAF_PAIRS = 1 << 16
_PAIRS_IN_MEMORY = 1 << 20
_ALL_BITS = (1 << 64) - 1


class _HammingMetric(NamedTuple):
    """Hamming distance restricted to the bits in ``mask``, with its search radius."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        return np.bitwise_count(
            (points ^ np.uint64(vantage)) & np.uint64(self.mask)
        ).astype(np.int16)


class _Node(NamedTuple):
    """A tree node. Points within ``boundary`` of the vantage point belong to the inner branch, others to the outer."""

    metric: _HammingMetric
    vantage: int
    boundary: int

    def branches(
        self, points: np.ndarray, is_primary: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the points and primary flags of the inner and outer branches.

        Primary points are only replicated outwards, since each pair only needs to be compared once.
        """
        margin = self.metric.distances(points, self.vantage) - self.boundary
        inner = margin <= np.where(is_primary, 0, self.metric.radius)
        outer = margin > -self.metric.radius
        return [
            (points[inner], is_primary[inner]),
            (points[outer], (is_primary & (margin > 0))[outer]),
        ]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    shard_fingerprints: int = SHARD_FINGERPRINTS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table with a ``fingerprint`` column of distinct, non-null longs. Each task
    reduces its pairs to at most one edge per fingerprint. The top trees are built from a sample of 32 fingerprints
    per shard, about a million at most. A shard that still exceeds ``task_rows`` rows is split into blocks, and each
    pair of blocks is compared in one task.
    """
    count = fingerprints.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    depth = min(
        math.ceil(math.log2(max(count / shard_fingerprints, parallelism))), MAX_DEPTH
    )
    points = fingerprints.select("fingerprint")
    sample_size = _SAMPLE_PER_SHARD << depth
    sample_df = points.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(count // sample_size + 1)) == 0
    ).limit(sample_size)
    sample = _to_uint64(sample_df.toArrow()["fingerprint"])

    n_trees = max_distance // 2 + 1
    masks = [
        sum(1 << bit for bit in range(tree_id, 64, n_trees))
        for tree_id in range(n_trees)
    ]
    metrics = [
        (
            _HammingMetric(mask, max_distance // n_trees),
            _HammingMetric(_ALL_BITS, max_distance),
        )
        for mask in masks
    ]
    top_trees = [
        _build_top_tree(sample, tree_metrics, depth) for tree_metrics in metrics
    ]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, top_tree in enumerate(top_trees if batch.num_rows else ()):
                shard_ids, members, is_primary = zip(
                    *_route_to_shards(top_tree, _to_uint64(batch["fingerprint"]))
                )
                shard = np.repeat(shard_ids, list(map(len, members)))
                columns = (
                    np.full_like(shard, tree_id),
                    shard,
                    np.concat(members).view(np.int64),
                    np.concat(is_primary),
                )
                yield pa.record_batch(
                    list(columns), ["tree", "shard", "fingerprint", "at_home"]
                )

    def link_group(group: pa.Table) -> pa.Table:
        members = _to_uint64(group["fingerprint"])
        pairs = _find_close_pairs(
            members,
            group["at_home"].to_numpy(),
            metrics[group["tree"][0].as_py()],
            max_distance,
        )
        return pa.table(
            list(_spanning_links(members, pairs).view(np.int64)), ["a", "b"]
        )

    routed = points.mapInArrow(
        route_batches, "tree long, shard long, fingerprint long, at_home boolean"
    )
    with materialized(routed, "shards") as shards:
        tasks = _replicate_to_block_pairs(shards, task_rows).groupBy(
            "tree", "shard", "low_block", "high_block"
        )
        return materialize(
            tasks.applyInArrow(link_group, "a long, b long"), "fingerprint-links"
        )


def _replicate_to_block_pairs(shards: DataFrame, task_rows: int) -> DataFrame:
    """Replicate each row to every block pair in its shard that includes its own block. Most shards have one block."""
    # Safe to broadcast: one row per shard, and each tree has at most 2 ** MAX_DEPTH shards.
    block_counts = F.broadcast(
        shards.groupBy("tree", "shard").agg(
            F.ceil(F.count("*") / task_rows).alias("blocks")
        )
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    return (
        shards.join(block_counts, ["tree", "shard"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least(block_id, "other"),
                "high_block": F.greatest(block_id, "other"),
            }
        )
        .drop("blocks", "other")
    )


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _choose_split(
    points: np.ndarray, metrics: tuple[_HammingMetric, ...]
) -> _Node | None:
    """Return the most balanced split around a pseudorandom point, using the first metric that separates any points."""
    if len(points) < 2:
        return None
    vantage = int(points[int(np.bitwise_xor.reduce(points)) % len(points)])
    for metric in metrics:
        cumulative_counts = np.cumsum(np.bincount(metric.distances(points, vantage)))[
            :-1
        ]
        if len(cumulative_counts):
            return _Node(
                metric,
                vantage,
                int(np.abs(2 * cumulative_counts - len(points)).argmin()),
            )
    return None


def _build_top_tree(
    sample: np.ndarray, metrics: tuple[_HammingMetric, ...], depth: int
) -> dict[int, _Node]:
    """Build a tree's top levels, keyed by node id. The root is 1, and ``n`` has children ``2n`` and ``2n + 1``."""
    nodes, stack = {}, [(1, np.sort(sample))]
    while stack:
        node_id, node_points = stack.pop()
        if node_id < 1 << depth and (node := _choose_split(node_points, metrics)):
            nodes[node_id] = node
            branches = node.branches(node_points, np.ones(len(node_points), bool))
            stack += [
                (2 * node_id + side, points[is_primary])
                for side, (points, is_primary) in enumerate(branches)
            ]
    return nodes


def _route_to_shards(
    top_tree: dict[int, _Node], points: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the shard id, points and primary flags for every shard the points are routed to."""
    stack = [(1, points, np.ones(len(points), bool))]
    while stack:
        node_id, points, is_primary = stack.pop()
        if node_id not in top_tree:
            yield node_id, points, is_primary
        elif len(points):
            branches = top_tree[node_id].branches(points, is_primary)
            stack += [
                (2 * node_id + side, *branch) for side, branch in enumerate(branches)
            ]


def _find_close_pairs(
    points: np.ndarray,
    is_primary: np.ndarray,
    metrics: tuple[_HammingMetric, ...],
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Split a shard into small leaves, compare their points on all bits, and yield close pairs in bounded batches."""
    stack = [(points, is_primary)]
    buffer = []
    n_buffered = 0
    while stack:
        points, is_primary = stack.pop()
        primary_points = points[is_primary]
        if len(primary_points) * len(points) > _LEAF_PAIRS and (
            node := _choose_split(primary_points, metrics)
        ):
            stack += node.branches(points, is_primary)
            continue
        rows, columns = np.nonzero(
            np.bitwise_count(primary_points[:, None] ^ points) <= max_distance
        )
        buffer.append(np.stack([primary_points[rows], points[columns]]))
        n_buffered += len(rows)
        if n_buffered >= _PAIRS_IN_MEMORY or not stack:
            yield np.concat(buffer, axis=1)
            buffer, n_buffered = [], 0


def _spanning_links(
    points: np.ndarray, pair_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Link each point to the minimum of its connected component using union-find."""
    points, root = np.sort(points), np.arange(len(points))
    for batch in pair_batches:
        edges = np.searchsorted(points, batch)
        while (edges := edges[:, root[edges[0]] != root[edges[1]]]).size:
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root[root] != root).any():
                root = root[root]
    return np.stack([points, points[root]])[:, points != points[root]].copy()
