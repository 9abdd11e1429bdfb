"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the
columns of ``docs``, regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.decontamination import drop_contaminated
from nightledger.llm.documents import drop_documents
from nightledger.llm.importance import resample_by_labels
from nightledger.llm.line_chunks import remove_repeated_chunks
from nightledger.llm.reports import packing_manifest, read_table
from nightledger.llm.simhash import drop_near_duplicates
from nightledger.sources.scratch import RollingTable


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled high-quality and non-toxic.

    Null and empty texts get a neutral weight, long texts are scored in full, and duplicate rows are kept or dropped
    together.
    """
    resampled = resample_by_labels(docs, read_table(spark, sf_dir, "labels"))
    return drop_documents(docs, resampled.filter(~F.col("selected")))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, and drop documents that are left with only whitespace as a result.

    ``n_chars`` is recomputed for shortened texts. Null and empty texts pass through unchanged, and duplicate rows get
    the same result.
    """
    row = F.col("row")
    is_changed = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        length = F.length(row["text"]).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(row["n_chars"])
        )
    deduplicated = remove_repeated_chunks(docs).filter(
        ~is_changed | F.col("row.text").rlike(r"\S")
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Duplicate rows form a cluster, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any word 10-gram of a benchmark item, or the whole item if it is shorter.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and return one row per document segment.

    A null or empty text becomes a one-token segment, a long text is split into several, and duplicates are all packed.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality", select_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet and deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingTable("corpus")
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
