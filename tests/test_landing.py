"""Tests for reading CSV files from the landing zone. All records, including malformed ones, are synthetic."""

import csv
import io
import os
import random
from itertools import product
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from nightledger.operators.records import (
    encode_column_name,
    build_column_mapping,
    decode_column_name,
)
from nightledger.schemas import SOURCE_FILE, SOURCE_POSITION
from nightledger.sources.landing import discover_tables, landing_table, list_files
from tests.compare import assert_same_rows, collect_rows
from tests.exports import EDGE_CASE_STRINGS, write_landing_files


def read_landing_records(spark, landing_dir, table, **options):
    """Return each record's values and rescued data, ordered by source file and position."""
    with landing_table(spark, landing_dir, table, **options) as df:
        return collect_rows(
            df.orderBy(SOURCE_FILE, SOURCE_POSITION).drop(SOURCE_FILE, SOURCE_POSITION)
        )


def to_csv_text(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def test_discovers_tables_recursively_and_preserves_malformed_records(spark, tmp_path):
    files = {
        "a/zones.csv": "\N{BYTE ORDER MARK}a,b\r\n\r\n1,2\r\n",
        "late/deep/zones.csv": "\nB,a\n3\n4,5,6\n",
        "tax[1].csv": "zone\nnorth\n",
        "ZONES.CSV": "a\nstray\n",
        "zones.csv.tmp": "a\nstray\n",
    }
    landing_dir = write_landing_files(tmp_path, files)
    assert discover_tables(spark, landing_dir) == ["tax[1]", "zones"]
    assert read_landing_records(spark, landing_dir, "tax[1]") == [("north", None)]
    assert read_landing_records(spark, landing_dir, "zones") == [
        ("1", "2", None),
        (None, "3", "3"),
        ("5", "4", "4,5,6"),
    ]


def test_unclosed_quote_does_not_corrupt_other_records(spark, tmp_path):
    valid_rows = [(f"b{i}", "1", "EUR", None) for i in range(1_000)]
    content = 'booking_id,amount,currency\na,2,EUR\n"c,3,EUR\n' + to_csv_text(
        row[:3] for row in valid_rows
    )
    expected = [("a", "2", "EUR", None), (None, None, None, '"c,3,EUR'), *valid_rows]
    assert (
        read_landing_records(
            spark, write_landing_files(tmp_path, {"payments.csv": content}), "payments"
        )
        == expected
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.usefixtures("unusual_session")
def test_parses_multiline_values_across_input_splits(
    spark, tmp_path, configure, quoting
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    values = [
        "".join(chars)
        for length in range(1, 4)
        for chars in product('a,"\n\r', repeat=length)
    ]
    rows = [
        *product(EDGE_CASE_STRINGS, repeat=2),
        *zip(values, reversed(values)),
        ("long", 'note, "quoted"\n\n' * 400),
    ]
    # Ambiguous boundaries: the end of one record plus the start of the next also parses as a valid record.
    rows += [(",\n", "x")] * 5 + [(",x\n", "")] * 4 + [("\n", "\n")] * 3
    landing_dir = write_landing_files(
        tmp_path, {"notes.csv": to_csv_text([("a", "b"), *rows], quoting=quoting)}
    )
    assert read_landing_records(spark, landing_dir, "notes") == [
        (a or None, b or None, None) for a, b in rows
    ]


@pytest.mark.parametrize("few_lines", [0, 20_000], ids=["filtered", "broadcast"])
def test_large_malformed_file_is_read_in_parallel_without_shuffle(
    spark, tmp_path, configure, capsys, monkeypatch, few_lines
):
    monkeypatch.setattr("nightledger.sources.landing._FEW_LINES", few_lines)
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    rng = random.Random(2)
    content = "id,kind,note\n"
    expected = []
    for i in range(3_000):
        if rng.random() < 0.1:
            content += f'"{i},stray,\n'
            expected.append((None, None, None, f'"{i},stray,'))
        else:
            expected.append(
                (
                    str(i),
                    "sound",
                    rng.choice(["x", "x", "\nfirst", "last\n", "a\n\nb,c"]),
                    None,
                )
            )
            content += to_csv_text([expected[-1][:3]])
    with landing_table(
        spark, write_landing_files(tmp_path, {"notes.csv": content}), "notes"
    ) as df:
        assert_same_rows(df.drop(SOURCE_FILE, SOURCE_POSITION), expected)
        assert df.select(F.spark_partition_id()).distinct().count() > 10
        df.explain()
        assert "Exchange" not in capsys.readouterr().out.partition("FileScan")[0]


def test_small_files_are_batched_into_listing_and_read_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    sc = spark.sparkContext
    num_files = 40 * spark.sparkContext.defaultParallelism
    landing_dir = write_landing_files(
        tmp_path, {f"{i} 5%+{{x}}/notes.csv": f"a\n{i}\n" for i in range(num_files)}
    )
    sc.setLocalProperty("spark.jobGroup.id", "small-files")
    try:
        paths = [
            row.file_path for row in list_files(spark, landing_dir, "notes").collect()
        ]
        records = read_landing_records(spark, landing_dir, "notes", only_files=paths)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(records, [(str(i), None) for i in range(num_files)])
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small-files"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= num_files / 4


def test_reads_source_without_staging_a_full_copy(spark, tmp_path):
    rng = random.Random(1)
    content = to_csv_text(
        [
            ("a", "b"),
            ("two\nlines", ""),
            *[(rng.randbytes(50).hex(), "") for _ in range(5_000)],
        ]
    )
    with landing_table(
        spark, write_landing_files(tmp_path, {"notes.csv": content}), "notes"
    ) as df:
        assert df.count() == 5_001
        staging_paths = [
            urlparse(path).path
            for path in df.inputFiles()
            if not path.endswith("notes.csv")
        ]
        assert sum(map(os.path.getsize, staging_paths)) < len(content) / 10


def test_load_fails_if_file_is_overwritten_while_loading(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path, {"notes.csv": "a,b\n1,2\n"})
    with pytest.raises(OSError, match="changed while loading"), landing_table(
        spark, landing_dir, "notes"
    ) as df:
        write_landing_files(tmp_path, {"notes.csv": "b,a\n2,10\n"})
        df.collect()
    assert read_landing_records(spark, landing_dir, "notes") == [("2", "10", None)]


def test_load_fails_if_input_splits_change_between_passes(spark, tmp_path, configure):
    with landing_table(
        spark,
        write_landing_files(tmp_path, {"notes.csv": "a,b\n" + "1,2\n" * 500}),
        "notes",
    ) as df:
        configure({"spark.sql.files.maxPartitionBytes": "500"})
        with pytest.raises(Exception, match="changed while loading"):
            df.collect()


def test_file_with_malformed_header_is_rescued_line_by_line(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path, {"notes.csv": 'a,"b\n1,2"\n3,4\n'})
    assert read_landing_records(spark, landing_dir, "notes") == [('1,2"',), ("3,4",)]


def test_empty_files_or_empty_file_list_return_no_rows(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, {"a/notes.csv": "a,b\n", "b/notes.csv": "\r\n\n"}
    )
    assert read_landing_records(spark, landing_dir, "notes") == []
    assert read_landing_records(spark, landing_dir, "notes", only_files=[]) == []


def test_multiline_parsing_can_be_disabled(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path, {"notes.csv": 'a,b\n1,"x\n2,y"\n'})
    assert read_landing_records(spark, landing_dir, "notes") == [("1", "x\n2,y", None)]
    assert read_landing_records(spark, landing_dir, "notes", multi_line=False) == [
        (None, None, '1,"x'),
        (None, None, '2,y"'),
    ]


def test_headerless_files_do_not_exhaust_column_limit(spark):
    headers = [
        ["id", "new"],
        ["id", "new", "rare"],
        *[[f"value {i}", "7"] for i in range(10)],
    ]
    headers_df = spark.createDataFrame(zip(headers), "header array<string>")
    assert len(build_column_mapping(headers_df, ["id"])) == 14
    assert list(build_column_mapping(headers_df, ["id"], max_columns=10)) == [
        "id",
        "new",
        "rare",
    ]
    assert list(
        build_column_mapping(headers_df, ["id"], stored=["old"], max_columns=3)
    ) == ["id", "new"]


@pytest.mark.parametrize("name", ["plain", "opened in", "a.b", "É", "line_no", "_x41"])
def test_column_name_encoding_round_trips(name):
    assert decode_column_name(encode_column_name(name)) == name
