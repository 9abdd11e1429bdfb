"""URL filtering with a few host and path rules and a block list that may hold billions of individual pages.

A blocked Bloom filter is built from the list's canonical URLs. Only possible matches are shuffled into the exact join
with the list, which removes the filter's false positives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import ascii_lower
from nightledger.operators.bloom import BITS_PER_KEY, BloomFilter
from nightledger.operators.joins import lookup_join, union_all
from nightledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only identify the traffic source.
_TRACKING_PARAMETER = r"\A(?:utm_[a-z]+|ref|fbclid|gclid|msclkid)(?:=|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths with the prefix ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, default port, ``www.``, trailing dots and slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    path = F.rtrim(F.regexp_replace(url_path(url), r"/\.?(?=/)", ""), F.lit("/"))
    params = F.filter(
        F.split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Classify each page and return ``page_id, host, path, rule, verdict, canonical_url, listed``.

    The longest matching rule (host plus path) determines the verdict, with ties broken by rule order. If no rule
    matches, a page is blocked when it is ``listed``, meaning its canonical URL equals that of a ``url`` in
    ``block_list``.

    A URL that is null, empty or missing ``://`` has an empty host and path, is never listed and is therefore allowed.
    Such URLs are ignored in the block list. Duplicate pages are preserved, and duplicate list entries have no effect.
    Ids may be null, URLs may be any length, and either table may be empty. Other columns are not read.
    """
    blocked_urls = block_list.select(
        canonical_url(F.col("url")).alias("canonical_url"), F.lit(True).alias("listed")
    )
    blocked_urls = materialize(blocked_urls.distinct().dropna(), "block-list")
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    candidates, unlisted = BloomFilter.of(
        blocked_urls, ["canonical_url"], bits_per_key
    ).split(parsed)
    checked = union_all(
        [
            lookup_join(
                candidates, blocked_urls.hint("shuffle_hash"), ["canonical_url"], "left"
            ),
            unlisted,
        ]
    )

    is_listed = F.col("listed").isNotNull()
    return checked.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
