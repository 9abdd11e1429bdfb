"""Read landing CSV files, including large or malformed ones, without dropping or merging records.

Files are read in place as text lines, so a large file is split across many tasks. A first pass summarises each split:
its line count, its first line, and the few lines with unbalanced quotes. This yields each file's header, each line's
number and the candidate spans for multiline records. Only the lines in those spans are materialized or shuffled.

Lines are merged into one record only if the result is correctly quoted and has as many fields as the header. A stray
quote therefore corrupts only its own line, which is preserved in ``rescued_data``.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nightledger.concurrency import run_concurrently
from nightledger.functions.csv_fields import csv_table_name, split_fields
from nightledger.functions.text import ascii_lower
from nightledger.operators.bloom import BloomFilter
from nightledger.operators.joins import anti_join, lookup_join, union_all
from nightledger.operators.layout import add_optimizer_barrier
from nightledger.operators.records import (
    to_bronze_rows,
    parse_records,
    build_column_mapping,
)
from nightledger.schemas import EXPECTED_COLUMNS, LANDING_LINES_SCHEMA
from nightledger.sources.files import INCLUDE_OLD_FILES_OPTIONS
from nightledger.sources.scratch import materialized

# Quotes further apart than this are treated as stray quotes, and the lines between them as separate records.
MAX_RECORD_LINES = 100_000

# Spark can broadcast up to this many line numbers, so a Bloom filter would not reduce shuffling.
_FEW_LINES = 20_000
_LINE_KEYS = ("file_path", "line_no")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_TASKS_PER_CORE = 2
_BYTES_PER_TASK = 32 << 20
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LINE_TEXT_EXPR = "if(endswith(line_text, char(13)), left(line_text, length(line_text) - 1), line_text)"
_LINE_NO_EXPR = """if(place between first_place and last_place, place + shift,
    raise_error('Content or splits changed while loading ' || file_path))"""


def discover_tables(spark: SparkSession, landing: str) -> list[str]:
    """List the tables in a landing directory. Every ``<table>.csv``, at any depth, is a source file for that table."""
    files_df = _scan_files(
        spark, landing, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    table_names_df = files_df.select(csv_table_name(F.col("path"))).coalesce(
        _estimate_task_count(spark)
    )
    return sorted(row[0] for row in table_names_df.distinct().collect())


def list_files(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Return the ``file_path``, ``size`` and ``modified`` time of a table's files. Zero-byte files are skipped."""
    return _list_table_files(spark, landing, table)


def stream_files(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Stream the :func:`list_files` metadata of arriving files, regardless of their modification time."""
    reader = spark.readStream.format("binaryFile").options(
        **_table_file_options(table), **INCLUDE_OLD_FILES_OPTIONS
    )
    return _select_file_metadata(reader.schema(_FILE_SCHEMA).load(landing))


@contextmanager
def landing_table(
    spark: SparkSession,
    landing: str,
    table: str,
    only_files: Sequence[str] | None = None,
    stored_columns: Sequence[str] = (),
    multi_line: bool = True,
) -> Iterator[DataFrame]:
    """Yield the records of a table's landing files as a DataFrame that is valid only inside the ``with`` block.

    ``only_files`` restricts the read to the given ``file_path`` values. Each record is parsed with its own file's
    header, mapped to the columns that :func:`build_column_mapping` derives from all headers, and includes
    ``rescued_data`` and its source file and position. If ``multi_line`` is false, every line is a record.

    If a file is overwritten before the block exits, an error is raised and the block's output must be rewritten.
    """
    paths = (
        landing
        if only_files is None
        else [_escape_glob(unquote(path)) for path in dict.fromkeys(only_files)]
    )
    files_df = _list_table_files(spark, paths, table)
    fingerprint = _fingerprint_files(files_df)
    raw_lines_df = _scan_files(
        spark, paths, "text", lineSep="\n", **_table_file_options(table)
    ).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start as split",
        "monotonically_increasing_id() as place",
        "value as line_text",
    )
    raw_lines_df = raw_lines_df.coalesce(
        _estimate_task_count(spark, fingerprint.size or 0)
    )
    with ExitStack() as stack:
        splits_df = stack.enter_context(
            materialized(_summarise_splits(raw_lines_df), "splits")
        )
        # Safe to broadcast: one row per split or file is no more than Spark's own file listing holds.
        offsets_df = F.broadcast(
            splits_df.select("file_path", "split", "shift", "first_place", "last_place")
        )
        lines_df = lookup_join(raw_lines_df, offsets_df, ["file_path", "split"], "left")
        lines_df = lines_df.selectExpr(
            "file_path", f"{_LINE_NO_EXPR} as line_no", "line_text"
        )
        headers_df = splits_df.filter("has_header").select(
            "file_path", "header_line", "header_text", "header"
        )
        records_df, column_mapping = run_concurrently(
            spark,
            [
                lambda: (
                    _merge_multiline_records(lines_df, splits_df, stack)
                    if multi_line
                    else lines_df
                ),
                lambda: build_column_mapping(
                    headers_df, EXPECTED_COLUMNS.get(table, ()), stored_columns
                ),
            ],
        )
        records_df = add_optimizer_barrier(
            records_df.withColumn("line_text", F.expr(_LINE_TEXT_EXPR)), "line_text"
        )
        yield to_bronze_rows(
            parse_records(records_df, column_mapping, F.broadcast(headers_df))
        )
    if _fingerprint_files(files_df) != fingerprint:
        raise OSError(
            f"A file of {table} in {landing} changed while loading. Load it again."
        )


def _fingerprint_files(files_df: DataFrame) -> Row:
    """Return the current total ``size`` of the files and a hash of their paths, sizes and modification times."""
    return files_df.selectExpr(
        "sum(size) as size", "bit_xor(xxhash64(file_path, size, modified))"
    ).first()


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's line number offset (``shift``), its file's header, and the ``spans`` that start in it.

    A quoted value that is open at the end of a line stays open until the next line with an odd number of quotes. A
    span is a pair of successive odd-quote lines where the first can start a record and the second can end it. A span
    is ``contested`` if it may share a line with another. ``claimed`` is the total line count of the split's spans.
    """
    has_odd_quotes = (
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
    )
    field_counts = _width(f"""{_LINE_TEXT_EXPR} || '"'""").alias("opens"), _width(
        f"""'"' || {_LINE_TEXT_EXPR}"""
    ).alias("closes")
    preceding_window = "over (partition by file_path order by split rows between unbounded preceding and 1 preceding)"
    following_window = "over (partition by file_path order by split desc rows between unbounded preceding and 1 preceding)"
    spans_expr = f"""array_compact(zip_with(odd, slice(array_append(odd, next_odd), 2, size(odd)), (a, b) -> if(
        a.opens + b.closes - 1 <= array_size(header) and b.place - a.place < {MAX_RECORD_LINES},
        struct(a.place as first_line, b.place as last_line), null)))"""
    has_overlap = "get(spans, i - 1).last_line = span.first_line or get(spans, i + 1).first_line = span.last_line"
    return (
        lines_df.groupBy("file_path", "split")
        .agg(
            F.expr(
                f"coalesce(sum(count(*)) {preceding_window}, 0) + 1 - min(place) as shift"
            ),
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            F.expr(
                f"min(if(line_text in ('', char(13)), null, struct(place, {_LINE_TEXT_EXPR} as text))) as top"
            ),
            F.collect_list(
                F.when(F.expr(has_odd_quotes), F.struct("place", *field_counts))
            ).alias("odd"),
        )
        .withColumns(
            {
                "top": F.expr(
                    "if(top is null, null, struct(top.place + shift as place, top.text as text))"
                ),
                "odd": F.expr(
                    """transform(sort_array(odd), line ->
                    struct(line.place + shift as place, line.opens as opens, line.closes as closes))"""
                ),
            }
        )
        .selectExpr(
            "*",
            "min(top) over (partition by file_path) as head",
            f"last(get(odd, 0), true) {following_window} as next_odd",
        )
        .withColumn("header", split_fields(ascii_lower(F.col("head.text"))))
        .withColumn("spans", F.expr(spans_expr))
        .selectExpr(
            "file_path",
            "split",
            "shift",
            "first_place",
            "last_place",
            "top = head as has_header",
            "head.place as header_line",
            "head.text as header_text",
            "header",
            "array_size(header) as width",
            "aggregate(spans, 0L, (total, span) -> total + span.last_line - span.first_line + 1) as claimed",
            f"""transform(spans, (span, i) -> struct(span.first_line as first_line, span.last_line as last_line,
            coalesce({has_overlap}, true) as contested)) as spans""",
        )
    )


def _merge_multiline_records(
    lines_df: DataFrame, splits_df: DataFrame, stack: ExitStack
) -> DataFrame:
    """Merge each span that forms a valid record into one row numbered by its first line. Other lines are unchanged."""
    if not (
        span_line_count := splits_df.coalesce(1).selectExpr("sum(claimed)").first()[0]
    ):
        return lines_df
    explode_lines_expr = "explode(sequence(first_line, last_line)) as line_no"
    span_lines_df = splits_df.selectExpr(
        "file_path", "width", "inline(spans)"
    ).selectExpr("*", explode_lines_expr)
    candidates_df = lines_df
    passthrough_df = lines_df.limit(0)
    if span_line_count > _FEW_LINES:
        candidates_df, passthrough_df = BloomFilter.of(
            span_lines_df, _LINE_KEYS, rows=span_line_count
        ).split(lines_df)
        candidates_df = stack.enter_context(
            materialized(candidates_df, "continued-lines")
        )

    valid_spans_df = (
        lookup_join(candidates_df, span_lines_df, _LINE_KEYS)
        .groupBy("file_path", "first_line", "last_line", "width", "contested")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, char(10)) line_text"
            )
        )
        .filter(_width(_LINE_TEXT_EXPR) == F.col("width"))
    )
    merged_df = stack.enter_context(
        materialized(_select_non_overlapping_spans(valid_spans_df), "joined-records")
    )
    consumed_lines_df = merged_df.selectExpr("file_path", explode_lines_expr)
    records_df = merged_df.selectExpr("file_path", "first_line as line_no", "line_text")
    return union_all(
        [
            passthrough_df,
            anti_join(candidates_df, consumed_lines_df, _LINE_KEYS),
            records_df,
        ]
    )


def _select_non_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Keep every other span, starting with the first, in each chain of spans that share a boundary line.

    This matches how a sequential parser would read them. Such chains are rare and arise by coincidence in the data.
    """
    overlap_window = "over (partition by file_path, alone order by first_line)"
    return (
        spans_df.selectExpr("*", "if(contested, null, first_line) as alone")
        .selectExpr(
            "*",
            f"row_number() {overlap_window} as number",
            f"first_line <=> lag(last_line) {overlap_window} as chained",
        )
        .selectExpr(
            "*", f"max(if(chained, null, number)) {overlap_window} as chain_start"
        )
        .filter("(number - chain_start) % 2 = 0")
        .select("file_path", "first_line", "last_line", "line_text")
    )


@cache
def _width(record: str) -> Column:
    """Count the CSV fields of a SQL string expression. Cached: it is slow to build and reused by every table and load."""
    return F.array_size(split_fields(F.expr(record)))


def _scan_files(
    spark: SparkSession, paths: str | list[str], source: str, **options: object
) -> DataFrame:
    """Read files, setting the session's listing parallelism and minimum partition count if they are unset.

    Listing then uses a few tasks instead of one per directory, and splits stay stable as executors are added or removed.
    """
    for key, value in (
        (_LISTING_PARALLELISM_KEY, _estimate_task_count(spark)),
        (_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism),
    ):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark.read.format(source).options(**options).load(paths)


def _estimate_task_count(spark: SparkSession, size_bytes: int = 0) -> int:
    """Estimate read tasks from total size, not file count. Spark assumes an open cost of megabytes per file."""
    return max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_TASK,
    )


def _list_table_files(
    spark: SparkSession, paths: str | list[str], table: str
) -> DataFrame:
    return _select_file_metadata(
        _scan_files(spark, paths, "binaryFile", **_table_file_options(table))
    ).coalesce(_estimate_task_count(spark))


def _select_file_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "_metadata.file_path", "length as size", "modificationTime as modified"
    )


def _table_file_options(table: str) -> dict[str, object]:
    return {"recursiveFileLookup": True, "pathGlobFilter": _escape_glob(table) + ".csv"}


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that the name or path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)
