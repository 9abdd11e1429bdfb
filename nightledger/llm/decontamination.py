"""Benchmark contamination detection using a prefix-filtered set similarity join (Xiao et al., WWW 2008).

Each window of a benchmark item is a set of shingles. A passage with enough matching shingles must contain one from the
window's prefix: its few shingles that are rarest in the corpus. Only prefixes are joined, so common phrases produce
no candidate pairs. Candidates are pruned by length and position, then verified word by word.

The corpus is scanned once and full texts are never shuffled. Only positions that pass a Bloom filter of the benchmark's
shingles are processed further, each with a few words of context. Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.text import ascii_lower
from nightledger.llm.documents import DOCUMENT_KEY, drop_documents, keyed_texts
from nightledger.operators.bloom import BloomFilter
from nightledger.operators.joins import lookup_join
from nightledger.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

# Matches a word in lowercased text: a run of anything except ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the key, ``n_words``, and sorted ``hit_words`` and ``item_ids`` arrays for each row of ``docs``.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id, text``), or the whole item if it is
    shorter. It matches a passage of equal length if at least the fraction ``min_containment`` of its shingles appear
    at the same offsets, so the default requires a word-for-word match. ``hit_words`` lists the zero-based positions
    of the words in matching passages.

    Null and empty texts never match on either side. Long texts are not truncated. Duplicate documents each produce a
    row, while duplicate items count once. An item with a null id can match but is omitted from ``item_ids``. An empty
    benchmark produces no matches. Other columns are not read.
    """
    item_windows = materialize(_item_windows(benchmark, window_words), "item-windows")
    shingles = materialize(
        _window_shingles(item_windows, shingle_words, min_containment),
        "window-shingles",
    )
    positions = materialize(
        _find_candidate_positions(
            keyed_texts(docs), shingles, window_words, shingle_words
        ),
        "shingle-places",
    )
    occurrences = positions.filter("possible")

    # A second Bloom filter drops the many occurrences of common phrases, which are in no prefix, before the shuffle.
    prefixes = materialize(
        _select_prefix_shingles(shingles, occurrences), "window-prefixes"
    )
    candidates = lookup_join(
        BloomFilter.of(prefixes, ["shingle"]).possible(occurrences),
        prefixes,
        ["shingle", "width"],
    )
    matches = materialize(_verify_candidates(candidates), "window-hits")

    matched_words = matches.select(
        *DOCUMENT_KEY,
        F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("word")
    )
    matched_items = lookup_join(
        matches.select(*DOCUMENT_KEY, "window").distinct(), item_windows, ["window"]
    )
    report = positions.filter("is_first").select(*DOCUMENT_KEY, "n_words")
    for df, value_col, output_col in (
        (matched_words, "word", "hit_words"),
        (matched_items, "item_id", "item_ids"),
    ):
        aggregated_df = df.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set(value_col)).alias(output_col)
        )
        report = lookup_join(
            report, aggregated_df, DOCUMENT_KEY, "left", match_nulls=True
        )
        report = report.withColumn(output_col, F.coalesce(output_col, F.array()))
    return report


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match, preserving all columns."""
    return drop_documents(
        docs,
        find_contamination(docs, benchmark, window_words).filter(
            F.size("hit_words") > 0
        ),
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text_col, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _shingle_hash(position_col: str, max_width: int) -> Column:
    """Hash ``width`` consecutive elements of ``words``, starting at the index in ``position_col``."""
    offsets = range(max_width)
    return F.xxhash64(
        *[
            F.when(
                F.col("width") > offset, F.get("words", F.col(position_col) + offset)
            )
            for offset in offsets
        ]
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``item_id, window`` pairs, with each window's words joined by spaces."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .withColumn("start", F.explode(F.when(F.size("words") > 0, starts)))
        .select(
            "item_id",
            F.array_join(F.slice("words", F.col("start"), window_words), " ").alias(
                "window"
            ),
        )
        .distinct()
    )


def _window_shingles(
    item_windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Explode distinct windows into ``shingle, offset`` rows. ``needed`` is how many shingles a passage must match."""
    num_shingles = F.col("length") - F.col("width") + 1
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least("length", F.lit(shingle_words)))
        .withColumn(
            "needed",
            F.greatest(F.ceil(F.round(num_shingles * min_containment, 9)), F.lit(1)),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), num_shingles - 1)))
        .withColumn("shingle", _shingle_hash("offset", shingle_words))
        .drop("words")
    )


def _find_candidate_positions(
    texts: DataFrame, shingles: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return positions that may match a benchmark shingle (``possible``), and each text's first row (``is_first``).

    ``context`` holds the words, starting at ``context_start``, that a window containing the position could span.
    Only items shorter than ``shingle_words`` produce shorter shingles, so there are few distinct widths, usually just
    one. A shorter shingle spans its whole window and needs no surrounding context.
    """
    widths = sorted(
        row.width for row in shingles.select("width").distinct().collect()
    ) or [1]
    positions = (
        texts.select(*DOCUMENT_KEY, _words("text").alias("words"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "position",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(F.size("words") - F.col("width"), F.lit(0))
                )
            ),
        )
        .withColumn("shingle", _shingle_hash("position", widths[-1]))
        .withColumn(
            "is_first", (F.col("position") == 0) & (F.col("width") == widths[0])
        )
    )
    context_radius = F.when(F.col("width") < shingle_words, 0).otherwise(
        window_words - shingle_words
    )
    context = F.slice(
        "words", F.col("context_start") + 1, 2 * context_radius + F.col("width")
    )
    return (
        BloomFilter.of(shingles, ["shingle"])
        .probe(positions, "possible")
        .filter("possible or is_first")
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn(
            "context_start", F.greatest(F.col("position") - context_radius, F.lit(0))
        )
        .withColumn("context", F.when(F.col("possible"), context))
        .drop("words")
    )


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, taking one more than the number of mismatches allowed."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    frequency_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        lookup_join(shingles, frequencies, ["shingle"], "left")
        .withColumn("rarer", F.row_number().over(frequency_window) - 1)
        .filter("frequency is not null and rarer <= length - width + 1 - needed")
        .drop("frequency", "rarer")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Compare candidates word by word, returning the ``start`` and ``length`` of passages that match a ``window``."""
    in_bounds = F.expr("length <= n_words and start between 0 and n_words - length")
    passage = F.slice(
        "context", F.col("start") - F.col("context_start") + 1, F.col("length")
    )
    words = F.split("window", " ")
    width = F.col("width")
    matching_starts = F.filter(
        F.sequence(F.lit(1), F.col("length") - width + 1),
        lambda start: F.slice(passage, start, width) == F.slice(words, start, width),
    )
    return (
        candidates.withColumn("start", F.col("position") - F.col("offset"))
        .filter(F.when(in_bounds, F.size(matching_starts) >= F.col("needed")))
        .select(*DOCUMENT_KEY, "start", "length", "window")
    )
