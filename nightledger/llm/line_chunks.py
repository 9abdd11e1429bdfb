"""Deduplicate multi-line passages across a corpus, such as licences, signatures and mirrored sections.

Uses content-defined chunking: a rolling hash is computed over the line hashes, and a chunk ends at each local minimum
(Bjørner, Blass and Gurevich, JCSS 2010). Boundaries depend only on nearby lines, so the interior of a long passage
is chunked identically wherever it appears. That does not hold for its edges or for short passages, so these are
covered by a sliding window of a few lines. Duplicate candidates are found by counting chunk and window hashes, and
only the candidates' text is shuffled and compared.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.documents import (
    DOCUMENT_KEY,
    document_order,
    keyed_rows,
    keyed_texts,
)
from nightledger.operators.bloom import BloomFilter
from nightledger.operators.dedup import dedup_keep_first
from nightledger.operators.joins import anti_join, lookup_join, union_all
from nightledger.operators.layout import add_optimizer_barrier
from nightledger.sources.scratch import materialize, materialized

ROLLING_LINES = 2
HORIZON = 1
MIN_LINES = 2


def split_into_chunks(
    docs: DataFrame, rolling_lines: int = ROLLING_LINES, horizon: int = HORIZON
) -> DataFrame:
    """Return one row per chunk with the document key, 0-based ``first_line``, ``n_lines`` and ``chunk`` text.

    Text is split on line feeds. A chunk ends where the rolling hash over ``rolling_lines`` lines is lower than at the
    ``horizon`` lines on either side. Chunks therefore average ``2 * horizon + 1`` lines and have more than ``horizon``
    lines unless the text itself is too short. Null text produces no chunks.
    """
    lines = keyed_texts(docs).select(
        *DOCUMENT_KEY, F.split("text", "\n").alias("lines")
    )
    hashed = add_optimizer_barrier(
        lines.withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line))),
        "hashes",
    )
    last_idx = F.size("lines") - 1

    def compute_rolling_hash(line_hash: Column, idx: Column) -> Column:
        lagged = [
            _rotate_left(F.coalesce(F.get("hashes", idx - lag), F.lit(0)), lag)
            for lag in range(1, rolling_lines)
        ]
        return reduce(lambda acc, x: acc.bitwiseXOR(x), lagged, line_hash)

    def is_boundary(idx: Column) -> Column:
        neighbours = [
            F.get("rolling", idx + offset)
            for offset in range(-horizon, horizon + 1)
            if offset
        ]
        return reduce(
            and_,
            [F.get("rolling", idx) < neighbour for neighbour in neighbours],
            idx + horizon < last_idx,
        )

    with_rolling = add_optimizer_barrier(
        hashed.withColumn("rolling", F.transform("hashes", compute_rolling_hash)),
        "rolling",
    )
    ends = F.filter(
        F.transform("lines", lambda _, idx: idx),
        lambda idx: (idx == last_idx) | is_boundary(idx),
    )
    return _explode_spans(
        add_optimizer_barrier(with_rolling.withColumn("ends", ends), "ends"),
        F.transform("ends", _span_to_end),
    )


def build_sliding_windows(docs: DataFrame, n_lines: int = MIN_LINES) -> DataFrame:
    """Return every window of ``n_lines`` consecutive lines, with the same schema as :func:`split_into_chunks`.

    Blank lines alone never count as duplicates, so a run of them long enough to fill a window is also emitted as a
    single span together with the next non-blank line.
    """
    lines = add_optimizer_barrier(
        keyed_texts(docs).select(*DOCUMENT_KEY, F.split("text", "\n").alias("lines")),
        "lines",
    )
    line_indices = F.transform("lines", lambda _, idx: idx)
    starts = F.filter(line_indices, lambda idx: idx + n_lines <= F.size("lines"))
    windows = F.transform(starts, lambda start: _span(start, F.lit(n_lines)))
    non_blank = F.filter(line_indices, lambda idx: F.get("lines", idx).rlike(r"\S"))
    gaps = F.filter(
        F.transform("ends", _span_to_end), lambda span: span["n_lines"] > n_lines
    )
    return _explode_spans(
        add_optimizer_barrier(lines.withColumn("ends", non_blank), "ends"),
        F.concat(windows, gaps),
    )


def repeated_chunks(chunks: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return the document key, ``first_line`` and ``n_lines`` of each exact duplicate of an earlier chunk.

    Whitespace-only chunks and chunks shorter than ``min_lines`` lines never count as duplicates. A window that
    overlaps its own first occurrence, as in a run of identical lines, is also excluded, because removing it would
    delete part of that occurrence.
    """
    eligible = add_optimizer_barrier(chunks, "chunk").filter(
        (F.col("n_lines") >= min_lines) & F.col("chunk").rlike(r"\S")
    )
    hashed = eligible.withColumn("chunk_hash", F.xxhash64("chunk"))
    join_keys = [*DOCUMENT_KEY, "first_line", "n_lines", "chunk_hash"]
    with (
        materialized(
            hashed.groupBy("chunk_hash").count().filter("count > 1"), "repeated-hashes"
        ) as duplicate_hashes,
        materialized(
            BloomFilter.of(duplicate_hashes, ["chunk_hash"]).possible(hashed),
            "suspect-chunks",
        ) as candidates,
    ):
        first_occurrences = dedup_keep_first(
            candidates, ["chunk_hash", "chunk"], [*document_order(), "first_line"]
        )
        overlapping = first_occurrences.withColumn(
            "first_line", F.explode(_line_numbers())
        )
        duplicates = anti_join(
            candidates.select(*join_keys).distinct(),
            overlapping,
            join_keys,
            match_nulls=True,
        )
        return materialize(duplicates.drop("chunk_hash"), "repeated-chunks")


def remove_repeated_chunks(
    docs: DataFrame,
    rolling_lines: int = ROLLING_LINES,
    horizon: int = HORIZON,
    min_lines: int = MIN_LINES,
) -> DataFrame:
    """Return each input row as a ``row`` struct with deduplicated text, plus ``n_lines`` and ``removed_lines``.

    A passage of at least ``min_lines`` lines is removed if it occurred earlier (by document order, then line number),
    regardless of context and including within the same document. The first occurrence of a line is always kept, and a
    long run of identical lines keeps its first ``min_lines``. ``removed_lines`` holds the sorted, 0-based indices of
    the removed lines.

    Null, empty and single-line texts are unchanged, and a fully duplicated text becomes empty. Long texts are chunked
    like any other. Rows with the same id and text count as one document and are not deduplicated against each other.
    All other columns are preserved in ``row``, regardless of name. Empty input produces empty output.
    """
    long_chunks = split_into_chunks(docs, rolling_lines, horizon).filter(
        F.col("n_lines") > min_lines
    )
    duplicates = repeated_chunks(
        union_all([long_chunks, build_sliding_windows(docs, min_lines)]), min_lines
    )
    removed_indices = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list(_line_numbers())))
    )
    removals = duplicates.groupBy(*DOCUMENT_KEY).agg(removed_indices.alias("removed"))
    candidates, unaffected = BloomFilter.of(duplicates, DOCUMENT_KEY).split(
        keyed_rows(docs)
    )
    rows = union_all(
        [
            lookup_join(candidates, removals, DOCUMENT_KEY, "left", match_nulls=True),
            unaffected,
        ]
    )

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.get("lines", idx)), "\n"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    return add_optimizer_barrier(
        rows.withColumn("lines", F.split("row.text", "\n")), "lines"
    ).select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce("removed", F.array()).alias("removed_lines"),
    )


def _line_numbers() -> Column:
    return F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)


def _span(first_line: Column, n_lines: Column) -> Column:
    return F.struct(first_line.alias("first_line"), n_lines.alias("n_lines"))


def _span_to_end(end: Column, number: Column) -> Column:
    """Build the span from the line after the previous entry in ``ends`` to ``end``, inclusive."""
    first_line = F.coalesce(F.get("ends", number - 1) + 1, F.lit(0))
    return _span(first_line, end - first_line + 1)


def _explode_spans(lines: DataFrame, spans: Column) -> DataFrame:
    def with_text(span: Column) -> Column:
        return span.withField(
            "chunk",
            F.array_join(
                F.slice("lines", span["first_line"] + 1, span["n_lines"]), "\n"
            ),
        )

    return lines.select(*DOCUMENT_KEY, F.inline(F.transform(spans, with_text)))


def _rotate_left(value: Column, n_bits: int) -> Column:
    return F.shiftleft(value, n_bits).bitwiseOR(
        F.shiftrightunsigned(value, 64 - n_bits)
    )
