"""Incremental secret scanning across all versions of all files, without rescanning identical content.

Each text is identified by its SHA-256 (the blob id) and each rule by a hash of its definition (the rule version). A
cache stores the findings for every scanned pair, so new history only scans new content and a rule change only reruns
that rule. The cache stores match offsets, never the secrets. Only built-in DataFrame functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.text import quote_name
from nightledger.operators.bloom import BloomFilter
from nightledger.operators.joins import anti_join, lookup_join, union_all
from nightledger.sources.files import exists
from nightledger.sources.scratch import materialize, materialized

_SCAN_CACHE_SCHEMA = "blob_id binary, rule_version string, spans array<struct<start: bigint, end: bigint>>"
# Shuffling more than this fraction of the texts costs more than re-reading all of them.
_MAX_SHUFFLED_SHARE = 0.1


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose ``group`` has fewer than ``min_length`` characters is
    discarded, and the matched text is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:16]}"


# Values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus private key headers, signed JWTs, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{6,}+@"),
)


@dataclass(frozen=True)
class BlobScanCache:
    """A persistent cache of scan results, stored in a directory shared by all executors.

    Each row holds all findings for one blob and rule version, so an interrupted scan leaves only complete entries
    and the next scan processes the remainder.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Return every scanned ``blob_id`` and ``rule_version`` pair with its ``spans``, which are usually empty."""
        if not exists(self.spark, self.folder):
            return self.spark.range(0).select(
                F.inline(F.lit(None).cast(f"array<struct<{_SCAN_CACHE_SCHEMA}>>"))
            )
        return self.spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(self.folder)

    def scan(
        self,
        versions: DataFrame,
        path_cols: Sequence[str],
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan the uncached values of the ``text`` column and return cached and new findings for all rows.

        ``path_cols`` names the columns that locate a text, such as file and commit. Each input row yields one row
        with these columns, a hex ``blob_id`` and ``findings``: structs of ``kind``, ``start`` and ``end`` (zero-based
        code point offsets, end exclusive), sorted by start and then by rule order.

        A null text is treated as the empty blob and has no findings. Texts are never truncated. Paths may be null
        or duplicated, and every row gets the findings for its own text. Empty input adds no cache entries and
        returns no rows. Other columns are not read.
        """
        rules_by_version = {rule.version: rule for rule in rules}
        text = F.coalesce("text", F.lit(""))
        location = F.struct(*map(quote_name, path_cols))
        texts = versions.select(
            location.alias("path"),
            F.xxhash64(location, text).alias("holder"),
            text.alias("text"),
        )
        blob_refs = materialize(_with_blob_id(texts).drop("text"), "blob-addresses")

        with materialized(
            self._unseen(blob_refs, list(rules_by_version)), "unseen-blobs"
        ) as unscanned:
            if not unscanned.isEmpty():
                blobs = _join_blob_texts(unscanned, texts.drop("path"), blob_refs)
                _scan_blobs(blobs, rules_by_version).write.mode("append").parquet(
                    self.folder
                )

        joined = lookup_join(
            blob_refs, self._findings(rules_by_version), ["blob_id"], "left"
        )
        findings = F.coalesce("findings", F.array()).alias("findings")
        return joined.select(
            "path.*", F.lower(F.hex("blob_id")).alias("blob_id"), findings
        )

    def _unseen(self, blob_refs: DataFrame, rule_versions: list[str]) -> DataFrame:
        """Return the blobs to scan, each with its pending rule versions (``due``) and one source row (``holder``)."""
        blobs = blob_refs.groupBy("blob_id").agg(F.min("holder").alias("holder"))
        cached = self.entries().filter(F.col("rule_version").isin(rule_versions))
        scanned = cached.groupBy("blob_id").agg(
            F.collect_set("rule_version").alias("seen")
        )
        pending = F.array_except(
            F.lit(rule_versions), F.coalesce("seen", F.array())
        ).alias("due")
        return (
            lookup_join(blobs, scanned, ["blob_id"], "left")
            .select("blob_id", "holder", pending)
            .filter(F.size("due") > 0)
        )

    def _findings(self, rules: dict[str, SecretRule]) -> DataFrame:
        """Return the sorted ``findings`` of each blob that has at least one under the given rules."""
        rule_index = F.array_position(F.lit(list(rules)), F.col("rule_version")).cast(
            "int"
        )
        kind = F.element_at(F.lit([rule.kind for rule in rules.values()]), rule_index)
        spans = (
            self.entries()
            .filter(F.col("rule_version").isin(list(rules)))
            .select("*", F.inline("spans"))
        )
        sorted_spans = F.sort_array(
            F.collect_set(
                F.struct("start", rule_index.alias("number"), "end", kind.alias("kind"))
            )
        )
        findings = F.transform(
            sorted_spans,
            lambda span: F.struct(
                *[span[x].alias(x) for x in ("kind", "start", "end")]
            ),
        )
        return spans.groupBy("blob_id").agg(findings.alias("findings"))


def _with_blob_id(texts: DataFrame) -> DataFrame:
    return texts.withColumn("blob_id", F.unhex(F.sha2("text", 256)))


def _join_blob_texts(
    unscanned: DataFrame, texts: DataFrame, blob_refs: DataFrame
) -> DataFrame:
    """Attach ``text`` to the unscanned blobs. Bloom filters on ``holder`` keep most texts out of the join.

    On the first scan, or after a rule change, most rows have the same pending rules. Rows that definitely fall into
    that common case bypass the join and are scanned without a shuffle.
    """
    join_keys = ["holder", "blob_id"]

    def join_unscanned(df: DataFrame) -> DataFrame:
        return lookup_join(
            _with_blob_id(BloomFilter.of(unscanned, ["holder"]).possible(df)),
            unscanned,
            join_keys,
        )

    common_rules, n_common = (
        unscanned.groupBy("due").count().orderBy(F.desc("count"), "due").first()
    )
    if n_common <= _MAX_SHUFFLED_SHARE * blob_refs.count():
        return join_unscanned(texts)
    exceptions = anti_join(
        blob_refs, unscanned.filter(F.col("due") == F.lit(common_rules)), join_keys
    ).select("holder")
    possible_exceptions, common_texts = BloomFilter.of(
        materialize(exceptions, "exceptions"), ["holder"]
    ).split(texts)
    return union_all(
        [
            join_unscanned(possible_exceptions),
            _with_blob_id(common_texts).withColumn("due", F.lit(common_rules)),
        ]
    )


def _scan_blobs(blobs: DataFrame, rules: dict[str, SecretRule]) -> DataFrame:
    """Apply each blob's pending rules and return the new cache entries.

    Spark's regex functions do not return offsets for all matches, so each end offset is computed as the running sum
    of the match lengths and the gaps before them.
    """
    cache_key = ["blob_id", "rule_version"]
    matches = F.coalesce(
        *[
            F.when(F.col("rule_version") == version, _matches(rule))
            for version, rule in rules.items()
        ]
    )
    running_window = Window.partitionBy(*cache_key).orderBy("number")
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "end")
    return (
        blobs.withColumn("rule_version", F.explode("due"))
        .select(*cache_key, F.posexplode_outer(matches).alias("number", "match"))
        .distinct()
        .withColumn(
            "end",
            F.sum(F.col("match.gap") + F.col("match.length")).over(running_window),
        )
        .groupBy(*cache_key)
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("match.long_enough"), span))
            ).alias("spans")
        )
    )


def _matches(rule: SecretRule) -> Column:
    """Return each match's preceding ``gap``, ``length`` and ``long_enough`` flag, or null if nothing matches."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    values = F.regexp_extract_all(text, pattern, rule.group)
    match_info = F.arrays_zip(
        F.transform(F.split(text, pattern), lambda gap: F.length(gap)).alias("gap"),
        F.transform(
            F.regexp_extract_all(text, pattern, 0), lambda match: F.length(match)
        ).alias("length"),
        F.transform(values, lambda value: F.length(value) >= rule.min_length).alias(
            "long_enough"
        ),
    )
    return F.when(text.rlike(rule.pattern), match_info)
