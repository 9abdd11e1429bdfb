"""Tests for content-defined line chunking and chunk deduplication against a reference implementation."""

import random
from itertools import accumulate, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from nightledger.llm import line_chunks
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_DOCUMENTS, documents


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_chunks(text):
    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        to_signed_int64(curr ^ (prev << 1 | prev >> 63))
        for prev, curr in zip([0, *hashes], hashes)
    ]
    ends = [
        i + 1
        for i in range(1, len(lines) - 1)
        if rolling_hashes[i - 1] > rolling_hashes[i] < rolling_hashes[i + 1]
    ]
    ends = [end for end in ends if end < len(lines) - 1] + [len(lines)]
    return ["\n".join(lines[start:end]) for start, end in zip([0, *ends], ends)]


def reference_spans(text):
    lines = text.split("\n")
    chunk_ends = accumulate(chunk.count("\n") + 1 for chunk in reference_chunks(text))
    nonblank_ends = [i + 1 for i, line in enumerate(lines) if line.strip()]
    windows = [(start, start + 2) for start in range(len(lines) - 1)]
    return sorted(
        {*pairwise([0, *chunk_ends]), *pairwise([0, *nonblank_ends]), *windows}
    )


def reference_deduplicate(rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            to_signed_int64(xxhash.xxh64_intdigest(row[1].encode(), 42)),
        )

    seen, deduped_texts = {}, {}
    for row in sorted({row for row in rows if row[1] is not None}, key=sort_key):
        lines, removed_lines = row[1].split("\n"), set()
        for start, end in reference_spans(row[1]):
            chunk = "\n".join(lines[start:end])
            first_row, first_end = seen.setdefault(chunk, (row, end))
            if (
                (first_row != row or first_end <= start)
                and "\n" in chunk
                and chunk.strip()
            ):
                removed_lines.update(range(start, end))
        deduped_texts[row] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
    return [(row[0], deduped_texts.get(row)) for row in rows]


def make_numbered_lines(prefix, count):
    return [f"{prefix} {i}" for i in range(count)]


@pytest.mark.usefixtures("unusual_session")
def test_deduplication_matches_reference_and_preserves_other_columns(spark):
    rng = random.Random(3)
    passages = [
        make_numbered_lines(f"passage {i}", rng.randrange(1, 12)) for i in range(12)
    ] + [[""] * 5]
    texts = [
        "\n".join(line for passage in rng.choices(passages, k=4) for line in passage)
        for _ in range(60)
    ]
    texts += [
        "\n".join(make_numbered_lines("long", 25_000) * 2),
        "\n\n\n",
        "\n\n\n",
        "one line",
        "one line",
    ]
    rows = [
        *enumerate(texts),
        *enumerate(texts[:5]),
        (None, texts[7]),
        (3, texts[9]),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduped_df = line_chunks.remove_repeated_chunks(documents(spark, rows))
    assert_same_rows(
        deduped_df.select("row.*"),
        [
            row + ("kept",) * len(CONFLICTING_COLUMN_NAMES)
            for row in reference_deduplicate(rows)
        ],
    )


def test_removes_interior_of_shifted_passage_and_all_lines_of_exact_duplicate(spark):
    passage = make_numbered_lines("licence", 60)
    texts = [
        "\n".join(
            make_numbered_lines(f"own {shift}", shift) + passage + [f"end {shift}"]
        )
        for shift in range(8)
    ]
    result = sorted(
        line_chunks.remove_repeated_chunks(
            documents(spark, enumerate([*texts, texts[0]]))
        ).collect()
    )
    assert (result[0].row.text, result[0].removed_lines) == (texts[0], [])
    for shift, (_, n_lines, removed_lines) in enumerate(result[1:8], start=1):
        assert n_lines == shift + 61
        assert (
            set(range(shift + 7, shift + 53))
            <= set(removed_lines)
            <= set(range(shift, shift + 60))
        )
    assert (result[8].row.text, result[8].removed_lines) == ("", list(range(61)))


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_entire_duplicate_passages_regardless_of_context(spark, min_lines):
    passages = [
        make_numbered_lines(f"passage of {length}", length)
        for length in (1, 2, 3, 4, 5, 60)
    ]
    passages.append(["above a gap", "", "", " ", "", "", "", "below a gap"])
    rows, expected = [], []
    for passage in passages:
        for copy_index in range(12):
            doc_id = len(rows)
            prefix = make_numbered_lines(f"above {doc_id}", copy_index % 4)
            suffix = make_numbered_lines(f"below {doc_id}", copy_index % 3)
            retained_lines = (
                passage if copy_index == 0 or len(passage) < min_lines else []
            )
            rows.append((doc_id, "\n".join(prefix + passage + suffix)))
            expected.append(
                (
                    doc_id,
                    "\n".join(prefix + retained_lines + suffix),
                    len(passage) - len(retained_lines),
                )
            )
    deduped_df = line_chunks.remove_repeated_chunks(
        documents(spark, rows), min_lines=min_lines
    )
    assert_same_rows(
        deduped_df.select("row.doc_id", "row.text", F.size("removed_lines")), expected
    )


def test_keeps_only_first_passage_of_consecutive_duplicate_lines(spark):
    cases = [
        (["top", *["again"] * 100, "bottom"], ["top", "again", "again", "bottom"]),
        (["head", *["again"] * 101, "foot"], ["head", "foot"]),
        (["three"] * 3, ["three"] * 3),
        (["four"] * 4, ["four"] * 2),
        (["tick", "tock"] * 50, ["tick", "tock"]),
        (["above", *[""] * 100, "below"], ["above", *[""] * 100, "below"]),
    ]
    texts, expected = (
        ["\n".join(lines) for lines in line_lists] for line_lists in zip(*cases)
    )
    deduped_df = line_chunks.remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_same_rows(
        deduped_df.select("row.doc_id", "row.text"), list(enumerate(expected))
    )


def test_chunks_cover_text_and_horizon_controls_chunk_length(spark):
    text = "\n".join(make_numbered_lines("line", 2_000))
    chunks_df = line_chunks.split_into_chunks(
        documents(spark, [(1, text)]), rolling_lines=3, horizon=3
    )
    _, lengths, chunk_texts = zip(
        *sorted(collect_rows(chunks_df.select("first_line", "n_lines", "chunk")))
    )
    assert "\n".join(chunk_texts) == text
    assert min(lengths) > 3
    assert sum(lengths) / len(lengths) == pytest.approx(7, rel=0.1)


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    chunks_df = line_chunks.split_into_chunks(
        documents(spark, enumerate(["a\nb", "c\nd", "a\nb"]))
    )
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    assert_same_rows(line_chunks.repeated_chunks(chunks_df).select("doc_id"), [(2,)])


def test_empty_input_returns_empty_result(spark):
    assert line_chunks.remove_repeated_chunks(documents(spark, [])).isEmpty()
