"""Sweep-line operators that analyse overlapping intervals without a pairwise self-join.

Every function takes a DataFrame with key columns and ``start`` and ``end`` in whole seconds, both non-null,
with ``start <= end``. Two intervals overlap if each starts before the other ends: adjacent intervals do not,
and a zero-length interval overlaps only if it is strictly inside another.

Rows are first aggregated to one per key and second, then swept in blocks of about three months. Regardless
of key skew, no window partition has more rows than there are seconds in a block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.rows import stack_rows
from nightledger.operators.joins import semi_join, lookup_join
from nightledger.operators.layout import prepare_shuffle_reuse
from nightledger.operators.running import with_running_aggregates

BLOCK_SECONDS = 2**23


def compute_concurrency_steps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and ``instant`` at which an interval starts or ends.

    ``arrivals`` and ``departures`` count the positive-length intervals that start and end at that instant,
    ``points`` counts the zero-length ones, and ``load`` counts those active from that instant on.
    """
    has_duration = (F.col("start") < F.col("end")).cast("int")
    events = stack_rows(
        {
            "instant": F.col("start"),
            "arrivals": has_duration,
            "departures": 0,
            "points": 1 - has_duration,
        },
        {
            "instant": F.col("end"),
            "arrivals": 0,
            "departures": has_duration,
            "points": 0,
        },
    )
    steps = (
        intervals.select(*keys, events)
        .groupBy(*keys, "instant")
        .agg(
            *[F.sum(name).alias(name) for name in ("arrivals", "departures", "points")]
        )
        .withColumn("block", _block(F.col("instant")))
    )
    return with_running_aggregates(
        steps,
        keys,
        "block",
        ["instant"],
        {"load": F.col("arrivals") - F.col("departures")},
    )


def compute_overlap_totals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of overlapping ``pairs`` and their exact total overlap in ``seconds`` for each key.

    A starting interval overlaps every ongoing interval and all others that start at the same instant. The
    total duration is the sum of the overlaps' end times minus the sum of their start times.
    """
    arrivals = F.col("arrivals")
    departures = F.col("departures")
    ongoing = F.col("load") - arrivals
    overlaps_started = arrivals * ongoing + _pair_count(arrivals)
    overlaps_ended = departures * ongoing + _pair_count(departures)
    return (
        compute_concurrency_steps(intervals, keys)
        .groupBy(*keys)
        .agg(
            F.sum(overlaps_started + F.col("points") * ongoing).alias("pairs"),
            F.sum(
                (overlaps_ended - overlaps_started)
                * F.col("instant").cast("decimal(12,0)")
            ).alias("seconds"),
        )
    )


def find_busy_periods(
    intervals: DataFrame, keys: Sequence[str], min_load: int
) -> DataFrame:
    """Find the maximal contiguous periods (``start``, ``end``) with ``load >= min_load``, and their ``peak`` load."""
    is_busy = F.col("load") >= min_load
    was_busy = F.col("load") - F.col("arrivals") + F.col("departures") >= min_load
    block_window = Window.partitionBy(*keys, "block").orderBy("instant")
    segments = (
        compute_concurrency_steps(intervals, keys)
        .filter(is_busy | was_busy)
        .withColumn(
            "start", F.max(F.when(~was_busy, F.col("instant"))).over(block_window)
        )
        .groupBy(*keys, "block", "start")
        .agg(
            F.max("instant").alias("end"),
            F.max("load").alias("peak"),
            F.bool_or(~is_busy).alias("closed"),
        )
    )

    # At most two segments per block cross its boundaries. Only those are merged across the key's blocks.
    enclosing_block = F.when(
        F.col("start").isNotNull() & F.col("closed"), F.col("block")
    )
    return (
        segments.withColumn("block", enclosing_block)
        .withColumn(
            "start",
            F.max("start").over(Window.partitionBy(*keys, "block").orderBy("end")),
        )
        .groupBy(*keys, "block", "start")
        .agg(F.max("end").alias("end"), F.max("peak").alias("peak"))
        .drop("block")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's intervals into non-overlapping intervals that cover the same time.

    If all intervals of a key share an instant (trivially true for a single interval), the result is their
    bounding interval. Only the remaining keys need a sweep. The input is read twice.
    """
    bounds = prepare_shuffle_reuse(
        intervals.groupBy(*keys).agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("start") <= F.min("end")).alias("unbroken"),
        )
    )
    merged = find_busy_periods(
        semi_join(intervals, bounds.filter("not unbroken"), keys), keys, min_load=1
    )
    return bounds.filter("unbroken").drop("unbroken").unionByName(merged.drop("peak"))


def with_islands(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``island``: the earliest start in each group of transitively overlapping intervals (gaps and islands).

    It is null for a zero-length interval that is not inside another. The input is read twice.
    """
    start = F.col("start")
    starts = (
        intervals.groupBy(*keys, "start")
        .agg(F.max("end").alias("reach"))
        .withColumn("block", _block(start))
    )
    prior_ends = with_running_aggregates(
        starts,
        keys,
        "block",
        [start],
        {"reach": F.col("reach")},
        F.max,
        include_current=False,
    )
    flagged = prior_ends.select(
        *keys,
        "block",
        start,
        F.coalesce(F.col("reach") > start, F.lit(False)).alias("_inside")
    )
    islands = with_running_aggregates(
        flagged,
        keys,
        "block",
        [start],
        {"island": F.when(~F.col("_inside"), start)},
        F.max,
    )
    return (
        lookup_join(intervals, islands.drop("block"), [*keys, "start"])
        .withColumn(
            "island", F.when(F.col("_inside") | (start < F.col("end")), F.col("island"))
        )
        .drop("_inside")
    )


def _block(seconds: Column) -> Column:
    return F.floor(seconds / BLOCK_SECONDS)


def _pair_count(count: Column) -> Column:
    return F.shiftright(count * (count - 1), 1)
