"""Reports that run the operators with production parameters on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Long outputs are reduced to digests, so that two
runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.bit_codes import nearest_neighbours
from nightledger.llm.decontamination import find_contamination
from nightledger.llm.importance import resample_by_labels
from nightledger.llm.line_chunks import remove_repeated_chunks
from nightledger.llm.main_text import extract_main_text
from nightledger.llm.packing import SEQUENCE_LENGTH, pack_pieces
from nightledger.llm.secret_scan import BASE_RULES, BlobScanCache
from nightledger.llm.simhash import near_duplicate_groups
from nightledger.llm.tokens import tokenize_into_pieces
from nightledger.sources.raw import raw_path
from nightledger.sources.scratch import create_scratch_dir

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(raw_path(data_dir, name))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight, sampling rank and whether it is selected for training."""
    ranked = resample_by_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return ranked.select("doc_id", "log_weight", "gumbel_key", "draw", "selected")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base-rule findings, plus all findings as ``kind:start:end``."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    scan_cache = BlobScanCache(spark, create_scratch_dir(spark, "blob-ledger"))
    return scan_cache.scan(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id",
        *[
            F.size(filter_findings(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ],
        F.sha2(
            format_findings(filter_findings(*[rule.kind for rule in BASE_RULES])), 256
        ).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
        "blob_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate chunks removed, plus its original and removed line counts."""
    deduplicated = remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "row.*", "n_lines", F.size("removed_lines").alias("n_removed_lines")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, END_ID, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, plus the count and a digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
