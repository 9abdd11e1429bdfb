"""Tests for URL rules, canonicalization and the blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from nightledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonical_url,
    classify_urls,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import create_test_df

RULES = [
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
]


def pages(spark, urls):
    return create_test_df(spark, enumerate(urls), "page_id long, url string")


def test_equivalent_urls_share_canonical_form(spark):
    expected = {
        "HTTPS://User@WWW.Example.org.:443/A//./b/?utm_source=x&z=1&ref=y&a=2#top": "example.org/A/b?a=2&z=1",
        "http://example.org/A/b?z=1&a=2&": "example.org/A/b?a=2&z=1",
        "http://example.org:8080/?referee=1": "example.org:8080?referee=1",
        "http://m.www.example.org#x?y": "m.www.example.org",
        **dict.fromkeys([None, "", "example.org/a", "file:///a"]),
    }
    assert_same_rows(
        pages(spark, expected).select("url", canonical_url(F.col("url"))),
        expected.items(),
    )


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    long_path = "/" + "x" * 1_000_000
    expected = {
        "http://a.example.com/en/1?q#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://WWW.Example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
        "http://example.com/EN/listed": ("example.com", "/EN/listed", "com/", ALLOW),
        "http://example.com?x=/en/": ("example.com", "", None, ALLOW),
        "https://www.example.org/listed/#top": (
            "www.example.org",
            "/listed/",
            None,
            BLOCK,
        ),
        "x://É\nA/b\n://c": ("É\na", "/b\n://c", None, ALLOW),
        "http://example.org" + long_path: ("example.org", long_path, None, ALLOW),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, ALLOW)),
    }
    blocklist_df = pages(
        spark,
        [None, "", "http://example.com/EN/listed", *["http://example.org/listed"] * 2],
    )
    pages_df = create_test_df(
        spark, [(None, url) for url in expected] * 2, "page_id long, url string"
    )
    classified_df = classify_urls(pages_df, blocklist_df, RULES)
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [*expected.values()] * 2,
    )


@pytest.mark.parametrize(
    "bits_per_key", [16, 0.5], ids=["sharp filter", "saturated filter"]
)
@pytest.mark.usefixtures("unusual_session")
def test_bloom_filter_false_positives_are_not_blocked(spark, bits_per_key):
    crawl_df = spark.range(20_000).selectExpr(
        "id as page_id", "'http://example.org/' || least(id, 14000) as url"
    )
    classified_df = classify_urls(
        crawl_df, crawl_df.filter("page_id % 7 = 0"), bits_per_key=bits_per_key
    )
    expected = [
        (page_id, BLOCK if min(page_id, 14_000) % 7 == 0 else ALLOW)
        for page_id in range(20_000)
    ]
    assert_same_rows(classified_df.select("page_id", "verdict"), expected)


def test_handles_empty_pages_or_blocklist(spark):
    single_page_df = pages(spark, ["http://example.org/"])
    empty_df = pages(spark, [])
    assert_same_rows(
        classify_urls(single_page_df, empty_df).select("verdict"), [(ALLOW,)]
    )
    assert classify_urls(empty_df, single_page_df, RULES).isEmpty()
