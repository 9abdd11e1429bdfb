"""End-to-end tests for the five pipeline stages on a synthetic corpus with a test case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from nightledger.llm.reports import read_table
from nightledger.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    generate_text,
)

JUNK = range(100, 110)
SHORTENED = 200
COPY = 201
NEAR_COPY = 202
LEAK = 203


def write_corpus(data_dir, rows, labels, benchmark_items):
    def write_table(name, records, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in records], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")

    int_type, string_type = pa.int64(), pa.string()
    doc_rows = [
        (doc_id, text, len(text or ""), *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in rows
    ]
    write_table(
        "documents",
        doc_rows,
        doc_id=int_type,
        text=string_type,
        n_chars=int_type,
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, string_type),
    )
    write_table("labels", labels, doc_id=int_type, quality=int_type, toxic=int_type)
    write_table("benchmark", benchmark_items, item_id=int_type, text=string_type)
    return str(data_dir)


def paragraphs(seed, count):
    return "\n".join(generate_text((seed, i), 30) for i in range(count))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [(doc_id, paragraphs(doc_id, 15)) for doc_id in range(30)] + [
        (30, generate_text("one line", 20_000))
    ]
    rows += [
        (doc_id, generate_text(doc_id, 200).replace(" ", "$$$ ")) for doc_id in JUNK
    ]
    rows += [
        (SHORTENED, f"{paragraphs('own', 15)}\n{paragraphs(0, 15)}"),
        (COPY, paragraphs(1, 15)),
        (NEAR_COPY, generate_text("one line", 20_001)),
        (LEAK, f"{paragraphs('leak', 5)} {generate_text('item', 12)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [(doc_id, 1, 0) for doc_id in (*range(15), 906)] + [
        (doc_id, 0, None) for doc_id in JUNK[:5]
    ]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, generate_text("item", 30))])

    docs_df, dropped_ids = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        dropped_ids[name] = {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in result_df.collect()
        }
        if name != "packing":
            assert result_df.dtypes == docs_df.dtypes
            assert result_df.filter("n_chars <> length(text)").isEmpty()
        if name == "line_dedup":
            assert (
                15
                <= result_df.filter(result_df.doc_id == SHORTENED)
                .first()
                .text.count("\n")
                + 1
                <= 22
            )
        docs_df = result_df
    assert list(dropped_ids.values()) == [
        set(JUNK),
        {COPY},
        {NEAR_COPY, 902, 903},
        {LEAK},
        set(),
    ]


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
