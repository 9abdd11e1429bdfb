"""Tests for running totals, connected components and utility operators."""

import random
from collections import defaultdict
from itertools import accumulate as running
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightledger.operators import bloom
from nightledger.operators.components import connected_components
from nightledger.operators.grains import aggregate_grouping_sets
from nightledger.operators.joins import semi_join, anti_join, lookup_join
from nightledger.operators.layout import repeat_rows
from nightledger.operators.running import with_running_aggregates, with_range_blocks
from tests.compare import assert_same_rows, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_totals_accumulate_across_range_blocks(spark, configure):
    configure(NO_COALESCE_CONF)
    values = random.Random(1).sample(range(10_000), 500)
    blocks_df = with_range_blocks(
        spark.createDataFrame(pa.table({"value": values})), [F.desc("value")], "block"
    )
    assert blocks_df.select("block").distinct().count() > 1

    totals_df = with_running_aggregates(
        blocks_df,
        [],
        "block",
        [F.desc("value")],
        {"position": F.lit(1), "total": F.col("value")},
    )
    sorted_values = sorted(values, reverse=True)
    assert_same_rows(
        totals_df.drop("block"),
        zip(sorted_values, range(1, 501), running(sorted_values)),
    )


def test_connected_components_handles_path_and_star_graphs_across_partitions(
    spark, configure
):
    configure(NO_COALESCE_CONF)
    groups = [
        list(range(400)),
        random.Random(2).sample(range(1_000, 1_150), 150),
        [2_000, 2_001],
    ]
    edges = [edge for group in groups for edge in pairwise(group)] + [
        (2_001, 2_000),
        (9_000, 9_000),
    ]
    groups.append(list(range(3_000, 3_200)))
    edges += [(3_100, neighbor) for neighbor in groups[-1]]

    edge_table = pa.table(
        {"a": [str(a) for a, _ in edges], "b": [str(b) for _, b in edges]}
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edge_table), links_in_memory=50)
    ):
        nodes_by_component[int(component)].append(int(node))
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_lookup_join_keeps_left_value_on_column_name_conflict(spark):
    facts_df = spark.sql("VALUES ('own', 1), ('own', NULL) AS facts(hotel, room)")
    rooms_df = spark.sql(
        "VALUES (1, 'other', 2), (NULL, 'other', 3) AS rooms(room, hotel, beds)"
    )
    assert_same_rows(
        lookup_join(facts_df, rooms_df, ["room"], "left"),
        [("own", 1, 2), ("own", None, None)],
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(spark.sql("SELECT 1 AS id"), spark.range(2), ["id"])


def test_null_safe_key_matching_is_opt_in(spark):
    facts_df = spark.sql("VALUES 1, 2, NULL AS t(key)")
    keys_df = spark.sql("VALUES 1, 1, NULL AS t(key)")
    assert_same_rows(semi_join(facts_df, keys_df, ["key"]), [(1,)])
    assert_same_rows(
        semi_join(facts_df, keys_df, ["key"], match_nulls=True), [(1,), (None,)]
    )
    assert_same_rows(anti_join(facts_df, keys_df, ["key"]), [(2,), (None,)])


def test_rows_are_repeated_across_blocks(spark):
    repeated_df = repeat_rows(spark.range(1, 9), F.col("id"), at_most=8, block_size=3)
    assert_same_rows(
        repeated_df.groupBy("id").count(), [(count, count) for count in range(1, 9)]
    )


def test_grouping_sets_distinguish_null_key_from_grand_total(spark):
    df = spark.sql("VALUES ('a', 1), (NULL, 2) AS t(key, value)")
    grouping_sets = {"key": ["key"], "total": []}
    totals_df = aggregate_grouping_sets(df, grouping_sets, F.sum("value"))
    assert_same_rows(totals_df, [("key", "a", 1), ("key", None, 2), ("total", None, 3)])
    assert_same_rows(
        aggregate_grouping_sets(df.limit(0), grouping_sets, F.count("value")),
        [("total", None, 0)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) as key")
    keys_df = df.filter("key is null or key % 10 = 0")
    candidates_df, unmatched_df = bloom.BloomFilter.of(keys_df, ["key"]).split(df)
    assert unmatched_df.intersect(keys_df).isEmpty()
    assert 20_000 <= candidates_df.count() == 200_000 - unmatched_df.count() < 20_400


def test_bloom_filter_size_is_capped_at_max_blocks(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 4)
    saturated_filter = bloom.BloomFilter.of(spark.range(10_000), ["id"])
    assert (
        saturated_filter.blocks.count(),
        saturated_filter.possible(spark.range(10_000)).count(),
    ) == (4, 10_000)
