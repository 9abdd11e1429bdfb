"""Tests for cutting-stock planning and the round trip of tokenized text through packed sequences."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightledger.llm.cutting_stock import plan_patterns, solve_relaxation
from nightledger.llm.packing import assemble_sequences, pack_pieces
from nightledger.llm.reports import TOKENIZER_NAME, packed_documents, packing_manifest
from nightledger.llm.tokens import tokenize_into_pieces
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    generate_text,
)


def get_tokenizer_path(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_chunks(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield from (
            (doc_id, start, tuple(token_ids[start : start + max_length]))
            for start in range(0, len(token_ids), max_length)
        )


def validate_and_get_sequence_lengths(packed_df):
    """Assert that sequence IDs and offsets are contiguous, and return the token count of each sequence."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_lp_relaxation_reaches_known_optimum_of_textbook_case():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, frequencies = solve_relaxation(sizes, demand * 1_000, 100, tolerance=0)
    assert patterns @ frequencies == pytest.approx(demand * 1_000)
    assert frequencies.sum() == pytest.approx(452_250)


def test_generated_patterns_outperform_first_fit_decreasing():
    """First-fit decreasing needs 11/9 times the optimal number of bins on this input."""
    demand = {
        size: count * 10**9 for size, count in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert sum(
        pattern.repeats for pattern in plan_patterns(demand, 100)
    ) == pytest.approx(9 * 10**9, abs=4)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_meets_demand_exactly_within_capacity(demand):
    allocated = Counter()
    for counts, repeats in plan_patterns(demand, 40):
        assert sum(size * count for size, count in counts.items()) <= 40
        allocated.update({size: count * repeats for size, count in counts.items()})
    assert allocated == demand


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
@pytest.mark.usefixtures("unusual_session")
def test_token_ids_round_trip_through_packed_sequences(spark, name):
    edge_case_text = "It's <|endoftext|>x ΟΔΟΣ. \N{COMBINING ACUTE ACCENT}a \x1c \N{EM SPACE} İİ ﬁn 한 12,5\x85end "
    rows = [(i, generate_text(i, 3 * i)) for i in range(60)]
    rows += [
        (60, generate_text("long", 30_000)),
        (61, edge_case_text),
        *EDGE_CASE_DOCUMENTS,
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), get_tokenizer_path(name), 2, 250),
        250,
        max_sizes=64,
    )
    assert max(validate_and_get_sequence_lengths(packed_df)) <= 250

    actual = []
    for _, token_bytes, pieces in assemble_sequences(
        packed_df, pad_id=1, sequence_length=250
    ).collect():
        token_ids = np.frombuffer(token_bytes, "<u4").tolist()
        actual += [
            (doc_id, start, tuple(token_ids[offset : offset + length]))
            for offset, length, doc_id, start in pieces
        ]
        assert token_ids[sum(piece.length for piece in pieces) :] == [1] * (
            250 - sum(piece.length for piece in pieces)
        )
    assert_same_rows(actual, reference_token_chunks(rows, name, 250))


def test_manifest_matches_reference_with_under_one_percent_padding(spark, medium):
    table = pq.read_table(f"{medium}/documents.parquet")
    pieces = list(
        reference_token_chunks(
            zip(table["doc_id"].to_pylist(), table["text"].to_pylist()),
            TOKENIZER_NAME,
            4096,
        )
    )
    token_counts = {
        doc_id: start + len(token_ids) for doc_id, start, token_ids in pieces
    }
    manifest_df = packed_documents(spark, medium)
    assert_same_rows(
        manifest_df.drop("sequence_id", "offset"),
        [
            (
                doc_id,
                start,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
                token_counts[doc_id],
            )
            for doc_id, start, token_ids in pieces
        ],
    )
    sequence_lengths = validate_and_get_sequence_lengths(manifest_df)
    assert 0.99 * 4096 < np.mean(sequence_lengths) <= max(sequence_lengths) <= 4096


def test_packs_all_duplicate_pieces_and_preserves_other_columns(spark):
    packed_df = pack_pieces(
        create_test_df(
            spark,
            [(None, 0, 1_024, -1)] * 10,
            "doc_id long, start long, length long, offset long",
        )
    )
    assert sorted(
        validate_and_get_sequence_lengths(
            packed_df.filter("size = 'kept' and rank = 'kept'")
        )
    ) == [2_048, 4_096, 4_096]


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert packing_manifest(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_test_df(
                spark,
                [(1, 0, 4_097), (2, 0, None), (3, 0, 1)],
                "doc_id long, start long, length long",
            )
        )
