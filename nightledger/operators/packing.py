"""Interval scheduling: assign each interval to a slot in its pool, with no overlaps within a slot.

Requests are assigned greedily by start time, and one is rejected only if it has a conflict in every slot of
its pool. This invariant holds for any processing order, so the work can be split into bounded partitions:

* A pool with many slots is split into shards, which an unassigned request tries in turn.
* A pool with many intervals is split into the cells of a time grid. A request that crosses a cell boundary
  is handled in an earlier pass, on a shifted or coarser grid.
* Among requests with the same start, a shard can accept at most one per slot, and none if a shorter one
  was rejected. Only that many of the shortest requests are sent to the shard.

Pools of typical size need a single pass. Each pass writes only its own assignments.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from math import inf
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import SECONDS_PER_DAY
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.ranking import top_k_per_group
from nightledger.sources.scratch import materialize, create_scratch_dir


class TaskLimits(NamedTuple):
    """Thresholds above which a pool is split into shards, and a shard into time cells."""

    slots: int = 500
    intervals: int = 200_000


class _TimeGrid(NamedTuple):
    width: int
    shift: int

    def cell(self, seconds: Column) -> Column:
        return F.floor((seconds + self.shift) / self.width)


# Ordered coarse to fine. The first grid has one cell for all time; the others come in pairs, offset by half a cell.
_TIME_GRIDS = [_TimeGrid(2**41, 2**40)] + [
    _TimeGrid(days * SECONDS_PER_DAY, half * days * SECONDS_PER_DAY // 2)
    for days in (512, 64, 8)
    for half in (1, 0)
]
_ASSIGNMENT_SCHEMA = "pool string, slot string, start long, end long, request string"


def assign_slots(
    requests: DataFrame,
    slots: DataFrame,
    reserved: DataFrame | None = None,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return the requests that can be assigned, with their four columns and the assigned ``slot``.

    ``requests`` has ``pool``, a unique ``request``, and ``start < end`` in whole seconds. ``slots`` has one
    row per ``pool`` and ``slot``. ``reserved`` lists existing reservations by ``pool``, ``slot``, ``start``
    and ``end``. All three inputs are read more than once.
    """
    spark = requests.sparkSession
    assigned = spark.createDataFrame([], _ASSIGNMENT_SCHEMA).limit(0)
    scratch_dir = create_scratch_dir(spark, "grants")
    reserved = assigned if reserved is None else reserved
    pools = materialize(_compute_pool_stats(requests, slots, reserved, limits), "pools")
    requests = lookup_join(requests, pools, ["pool"]).withColumn(
        "grid", _finest_grid_index()
    )
    slots = lookup_join(slots.select("pool", "slot"), pools, ["pool"]).withColumn(
        "shard", _shard_id(F.col("slot"))
    )
    max_shard_size = (
        slots.groupBy("pool", "shard").count().agg(F.max("count")).first()[0]
    )

    for grid_index, max_attempts in sorted(
        requests.groupBy("grid").agg(F.max("shards")).collect()
    ):
        for attempt in range(max_attempts):
            pending = requests.filter(
                (F.col("grid") == grid_index) & (F.col("shards") > attempt)
            )
            if attempt:
                pending = pending.join(assigned, "request", "left_anti")
                if pending.isEmpty():
                    break
            pending = pending.withColumn("shard", _shard_id(F.col("request"), attempt))
            pending = top_k_per_group(
                pending, ["pool", "shard", "start"], ["end", "request"], max_shard_size
            )
            in_use = lookup_join(
                union_all([reserved, assigned]).select("pool", "slot", "start", "end"),
                pools,
                ["pool"],
            )
            _run_assignment_pass(pending, slots, in_use, grid_index).write.parquet(
                f"{scratch_dir}/{grid_index}-{attempt}"
            )
            assigned = spark.read.schema(_ASSIGNMENT_SCHEMA).parquet(
                scratch_dir, recursiveFileLookup=True
            )
    return assigned


def _compute_pool_stats(
    requests: DataFrame, slots: DataFrame, reserved: DataFrame, limits: TaskLimits
) -> DataFrame:
    """Compute the shard count, ``crowded`` flag and requested time range of each pool with requests and slots."""
    dfs = [
        requests.select("pool", "start", "end"),
        reserved.select("pool"),
        slots.select("pool", "slot"),
    ]
    num_shards = F.ceil(F.count("slot") / limits.slots)
    return (
        union_all(dfs)
        .groupBy("pool")
        .agg(
            num_shards.alias("shards"),
            (F.count("*") - F.count("slot") > num_shards * limits.intervals).alias(
                "crowded"
            ),
            F.min("start").alias("first_start"),
            F.max("end").alias("last_end"),
        )
        .filter("shards > 0 and first_start is not null")
    )


def _finest_grid_index() -> Column:
    """Return the index of the finest grid where a request fits in one cell, or 0 if its pool is not ``crowded``."""
    candidate_indexes = [
        F.when(
            F.col("crowded")
            & (grid.cell(F.col("start")) == grid.cell(F.col("end") - 1)),
            index,
        )
        for index, grid in enumerate(_TIME_GRIDS)
    ]
    return F.greatest(F.lit(0), *candidate_indexes)


def _shard_id(key: Column, attempt: int = 0) -> Column:
    return F.pmod(F.hash(key).cast("long") + attempt, F.col("shards"))


def _run_assignment_pass(
    pending: DataFrame, slots: DataFrame, in_use: DataFrame, grid_index: int
) -> DataFrame:
    """Run one pass. Within each shard and cell, slots sort first, then their reservations, then the requests."""
    grid = _TIME_GRIDS[grid_index]
    slot_rows = union_all([slots, in_use.withColumn("shard", _shard_id(F.col("slot")))])
    start = F.greatest("start", "first_start")
    end = F.least("end", "last_end")
    slot_rows = slot_rows.filter(
        (start < end) & (F.col("crowded") | F.lit(grid_index == 0))
    )
    rows = union_all(
        [
            slot_rows.withColumn(
                "cell", F.explode(F.sequence(grid.cell(start), grid.cell(end - 1)))
            ),
            pending.withColumn("cell", grid.cell(F.col("start"))),
        ]
    )
    partition_keys = ["pool", "shard", "cell"]
    return (
        rows.select(*partition_keys, "slot", "start", "end", "request")
        .repartition(*partition_keys)
        .sortWithinPartitions(
            *partition_keys,
            F.isnull("slot"),
            F.asc_nulls_first("start"),
            "end",
            "request",
        )
        .mapInPandas(_make_greedy_packing_udf(), _ASSIGNMENT_SCHEMA)
    )


def _make_greedy_packing_udf() -> (
    Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
):
    """Build the ``mapInPandas`` function. It is nested so that executors need not import this package."""

    def find_free_gaps(slot_rows: Iterable[tuple]) -> list[tuple]:
        gaps, free_since = [], {}
        for *_, slot, start, end, _ in slot_rows:
            if slot in free_since:
                gaps.append((free_since[slot], start, slot))
                free_since[slot] = end
            else:
                free_since[slot] = -inf
        return sorted(
            gaps + [(gap_start, inf, slot) for slot, gap_start in free_since.items()]
        )

    def assign_best_fit(
        requests: Iterable[tuple], upcoming_gaps: list[tuple]
    ) -> Iterator[tuple]:
        open_gaps = []
        for pool, *_, start, end, request in requests:
            while upcoming_gaps and upcoming_gaps[0][0] <= start:
                insort(open_gaps, heapq.heappop(upcoming_gaps)[1:])
            del open_gaps[: bisect_left(open_gaps, (start,))]
            best_index = bisect_left(open_gaps, (end,))
            if best_index < len(open_gaps):
                gap_end, slot = open_gaps.pop(best_index)
                heapq.heappush(upcoming_gaps, (end, gap_end, slot))
                yield pool, slot, int(start), int(end), request

    def generate_assignments(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, cell_rows in groupby(rows, key=lambda row: row[:3]):
            gaps = []
            for is_slot_row, group in groupby(
                cell_rows, key=lambda row: row[-1] is None
            ):
                if is_slot_row:
                    gaps = find_free_gaps(group)
                else:
                    yield from assign_best_fit(group, gaps)

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        assigned = generate_assignments(
            row for batch in batches for row in batch.itertuples(index=False, name=None)
        )
        while chunk := list(islice(assigned, 10_000)):
            yield pd.DataFrame(chunk)

    return pack_partition
