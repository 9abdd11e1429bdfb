"""Tests for the prefix-filtered join against a brute-force comparison of all window-passage pairs."""

import random
import re

import duckdb
import pytest

from nightledger.llm.decontamination import drop_contaminated, find_contamination
from nightledger.llm.reports import benchmark_contamination
from nightledger.llm.reports_sql import CONTAMINATION_BY_ALL_WINDOWS
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    generate_text,
)

COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def benchmark(spark, items):
    return create_test_df(spark, items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, is_match=list.__eq__):
    windows = [
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ]
    windows = [
        (item_id, words[i : i + 10])
        for item_id, words in windows
        for i in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words, hit_positions, item_ids = tokenize_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids - {None})


def generate_two_letter_texts(seed, lengths):
    """Generate texts from a two-word vocabulary, so all shingles are common and only verification rejects candidates."""
    rng = random.Random(seed)
    return [
        "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "\n"]) for _ in range(length)
        )
        for length in lengths
    ]


@pytest.mark.usefixtures("unusual_session")
def test_contamination_matches_brute_force(spark):
    items = list(enumerate(generate_two_letter_texts(1, [7, 9, 10, 10, 11, 14, 25])))
    items += [
        items[5],
        (5, generate_text("item", 12)),
        (None, "comes TWICE"),
        (20, "École"),
    ]
    items += [(21, None), (22, "?!"), (23, "😀 x")]
    rows = list(enumerate(generate_two_letter_texts(2, range(80)))) + [
        (80 + item_id, text) for item_id, text in items[:7]
    ]
    rows += [
        (99, f"{generate_text('long', 30_000)} {generate_text('item', 11)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(result_df.select(*COLUMNS), brute_force_contamination(rows, items))


def test_lower_containment_threshold_finds_all_matches_with_longer_prefix(spark):
    def meets_containment(window, passage):
        return sum(window[i : i + 2] == passage[i : i + 2] for i in range(9)) >= 7

    rows = list(enumerate(generate_two_letter_texts(3, range(40))))
    items = list(enumerate(generate_two_letter_texts(4, [10, 13])))
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        shingle_words=2,
        min_containment=0.7,
    )
    assert_same_rows(
        result_df.select(*COLUMNS),
        brute_force_contamination(rows, items, meets_containment),
    )


def test_drops_only_contaminated_rows(spark):
    item_text = generate_text("item", 20)
    clean_rows = [(1, generate_text("item", 9) + " other"), *EDGE_CASE_DOCUMENTS]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (904, f"Quoted: {generate_text('item', 10).upper()}!"),
            *[(None, item_text)] * 2,
        ],
    )
    result_df = drop_contaminated(docs_df, benchmark(spark, [(1, item_text)]))
    assert_same_rows(
        result_df,
        [row + ("kept",) * len(CONFLICTING_COLUMN_NAMES) for row in clean_rows],
    )


def test_handles_empty_benchmark_or_documents(spark):
    result_df = find_contamination(
        documents(spark, EDGE_CASE_DOCUMENTS), benchmark(spark, [])
    )
    assert_same_rows(
        result_df.select(*COLUMNS), brute_force_contamination(EDGE_CASE_DOCUMENTS, [])
    )
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, [(1, "word")])
    ).isEmpty()


def test_report_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {table} AS FROM '{small}/{table}.parquet'")
        expected = connection.sql(CONTAMINATION_BY_ALL_WINDOWS)
        report_df = benchmark_contamination(spark, small)
        assert report_df.columns == expected.columns
        assert_same_rows(report_df, expected.fetchall())
        assert not report_df.filter("contaminated").isEmpty()
