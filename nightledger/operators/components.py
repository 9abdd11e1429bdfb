"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes randomly and relabels every node with the lowest-ranked node it is known
to be connected to. This removes a constant fraction of the nodes regardless of graph shape, so a path of
a million edges needs about twenty iterations instead of a million. Each task also computes the components
of its local edges, which saves most of those iterations once the graph is small.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from nightledger.functions.rows import stack_rows
from nightledger.operators.dedup import dedup_keep_first
from nightledger.operators.joins import lookup_join
from nightledger.sources.scratch import RollingTable, materialized

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges_df: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` connected to another node with its ``component``, identified by one of its members.

    ``edges_df`` has two non-null columns of the same type. Every iteration is materialized, so losing an executor
    costs only one iteration. These intermediate results are released once the labels are computed.
    """
    edge_table = RollingTable("links")
    label_table = RollingTable("labels")
    mappings = []
    edges = edge_table.replace(edges_df.toDF("a", "b").filter("a <> b"))
    with ExitStack() as stack:
        while not mappings or not edges.isEmpty():
            relabelled = _relabel_nodes(edges, len(mappings), links_in_memory)
            mappings.append(stack.enter_context(materialized(relabelled, "renaming")))
            edges = edge_table.replace(_contract_edges(edges, mappings[-1]))

        labels = mappings.pop()
        if not mappings:
            return label_table.replace(labels)
        for mapping in reversed(mappings):
            joined = lookup_join(
                mapping, labels.toDF("component", "final"), ["component"], "left"
            )
            labels = label_table.replace(
                joined.select(
                    "node", F.coalesce("final", "component").alias("component")
                )
            )
        return labels


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    labelled = lookup_join(
        df, components.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _relabel_nodes(edges: DataFrame, seed: int, links_in_memory: int) -> DataFrame:
    """Map each node to its new label.

    Rebalancing splits a high-degree node's edges across tasks, so the lowest-ranked candidate label is kept.
    """
    a, b = F.col("a"), F.col("b")
    node_type = edges.schema["a"].dataType
    candidate_labels = (
        edges.select(stack_rows({"a": a, "b": b}, {"a": b, "b": a}))
        .hint("rebalance", "a")
        .withColumns(
            {"rank_a": F.xxhash64(F.lit(seed), a), "rank_b": F.xxhash64(F.lit(seed), b)}
        )
        .mapInPandas(
            _make_local_components_udf(links_in_memory),
            StructType()
            .add("node", node_type)
            .add("component", node_type)
            .add("rank", LongType()),
        )
    )
    return dedup_keep_first(candidate_labels, ["node"], ["rank", "component"]).drop(
        "rank"
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel the edge endpoints, dropping self-loops and duplicate edges."""
    relabelled = lookup_join(
        lookup_join(edges, mapping.toDF("a", "new_a"), ["a"]),
        mapping.toDF("b", "new_b"),
        ["b"],
    )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return relabelled.filter("new_a <> new_b").select(*endpoints).distinct()


def _make_local_components_udf(
    links_in_memory: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function. It is nested so that executors need not import this package."""

    def find_components(edges: pd.DataFrame) -> pd.DataFrame:
        node_ids = np.concatenate([edges["a"], edges["b"]])
        ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
        nodes = pd.Series(ranks, index=node_ids)
        nodes = nodes[~nodes.index.duplicated()].sort_values()
        endpoints = nodes.index.get_indexer(node_ids).reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame(
            {
                "node": nodes.index,
                "component": nodes.index[root],
                "rank": nodes.to_numpy()[root],
            }
        )

    def find_components_in_chunks(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_in_memory:
                yield find_components(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_components(pd.concat(buffer))

    return find_components_in_chunks
