"""Pack document pieces into training sequences with little padding and no further splitting.

Only the histogram of piece lengths is collected to the driver. The resulting cutting-stock plan is a short list of
patterns, and the n-th piece of each length is assigned to the plan's n-th slot for that length.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.cutting_stock import Pattern, plan_patterns
from nightledger.llm.tokens import ID_TYPE
from nightledger.operators.running import with_running_aggregates
from nightledger.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
MAX_SIZES = 1024

# Rank the pieces of each size in blocks to avoid skew: no single task has to rank all pieces of a common size.
_MIN_BLOCKS, _PIECES_PER_BLOCK = 32, 1_000_000


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    max_sizes: int = MAX_SIZES,
) -> DataFrame:
    """Assign each piece (``doc_id, start, length``) a ``sequence_id`` and an ``offset``, both 0-based and gapless.

    For planning, lengths are rounded up to at most ``max_sizes`` distinct sizes (multiples of four by default). This
    bounds the size of the histogram, the plan and the broadcast table, at the cost of a few padding tokens per piece.

    Pieces of the same size are ranked by a hash of id and start, so the result is independent of partitioning.
    Duplicate pieces and pieces with null ids each get their own slot. Raises ``ValueError`` if a length is null or
    not between 1 and ``sequence_length``. Empty input produces empty output. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    granularity = math.ceil(sequence_length / max_sizes)
    capacity = sequence_length // granularity
    length = F.col("length")
    size = F.when(
        length.between(1, sequence_length),
        F.least(F.ceil(length / granularity), F.lit(capacity)),
    )
    sized = materialize(
        pieces.select(F.struct("*").alias("piece"), size.alias("size")), "pieces"
    )
    histogram = dict(sized.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {sequence_length}."
        )
    slot_ranges = pieces.sparkSession.createDataFrame(
        _build_slot_ranges(plan_patterns(histogram, capacity))
    )

    n_blocks = max(_MIN_BLOCKS, max(histogram.values(), default=0) // _PIECES_PER_BLOCK)
    block = F.pmod(F.xxhash64("piece.doc_id", "piece.start"), F.lit(n_blocks))
    # Break ties between identical pieces by file name and row index, so ranks are deterministic across task retries.
    blocked = sized.withColumns(
        {
            "block": block,
            "stored_at": F.struct("_metadata.file_name", "_metadata.row_index"),
        }
    )
    order = ["piece.doc_id", "piece.start", "piece.length", "stored_at"]
    ranked = with_running_aggregates(
        blocked, ["size"], "block", order, {"rank": F.lit(1)}
    )
    assigned = (
        ranked.join(F.broadcast(slot_ranges), "size")
        .filter("rank between first_rank and last_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("piece.length").over(sequence_window) - F.col("piece.length")
    piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        assigned.withColumn("offset", offset)
        .select(piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per sequence: ``sequence_id``, padded ``ids`` and ``pieces``.

    ``pieces`` lists each piece's ``offset, length, doc_id, start`` in order, so a trainer can build its attention mask.
    """
    fields = ("offset", "length", "doc_id", "start")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        sequence_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return grouped.select(
        "sequence_id", padded_ids.alias("ids"), piece_metadata.alias("pieces")
    )


def _build_slot_ranges(plan: list[Pattern]) -> pa.Table:
    """Build a lookup table that maps rank ranges to sequences, with one row per pattern and piece size."""
    rows, allocated, first_sequence = [], Counter(), 0
    for counts, repeats in plan:
        for size, per_sequence in counts.items():
            rows.append(
                (
                    size,
                    allocated[size] + 1,
                    allocated[size] + per_sequence * repeats,
                    first_sequence,
                    per_sequence,
                )
            )
            allocated[size] += per_sequence * repeats
        first_sequence += repeats
    columns = ["size", "first_rank", "last_rank", "first_sequence", "per_sequence"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
