"""Tests for URL classification using rules and a blocklist with a Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from milepost.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockList,
    UrlRule,
    canonicalize_url,
    classify_urls,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_df,
    has_clashing_columns,
    get_physical_plan,
    with_conflicting_columns,
)


def urls(spark, *values):
    return make_df(spark, [(url,) for url in values], "url string")


def make_url_df(spark, start, end):
    return spark.range(start, end).select(
        "id", F.format_string("https://site.example/%d", "id").alias("url")
    )


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "https://a.example/x/y?b=2&a=1",
        "HTTP://user@WWW.A.Example.:443//x///y/?utm_source=feed&a=1&&b=2#top",
    ]
    other_urls = [
        "http://a.example/X/y?a=1&b=2",
        "http://a.example:8080/",
        "http://a.example#?x",
        "a.example/x",
        None,
    ]
    canonical_urls = [
        row[0]
        for row in urls(spark, *equivalent_urls, *other_urls)
        .select(canonicalize_url(F.col("url")))
        .collect()
    ]
    assert canonical_urls == ["a.example/x/y?a=1&b=2"] * 2 + [
        "a.example/X/y?a=1&b=2",
        "a.example:8080",
        "a.example",
        None,
        None,
    ]


def test_longest_matching_rule_takes_precedence_with_blocklist_fallback(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "example.org", "/es/"),
        UrlRule(ALLOW, "example.org", "/es/"),
    ]
    block_list_df = urls(
        spark,
        "http://bad.example/1",
        "http://www.bad.example/1/",
        "http://a.org/",
        None,
        "x",
    )
    expected = [
        ("https://A.org/?x", "a.org", "/", "org/", ALLOW, False),
        ("https://a.org/", "a.org", "/", "org/", ALLOW, True),
        ("https://a.org", "a.org", "", None, BLOCK, True),
        (
            "http://m.example.org/es/1#/x",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
            False,
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW, False),
        ("http://Éorg/go?to=http://b.org/", "Éorg", "/go", None, ALLOW, False),
        ("https://bad.example/1?ref=x", "bad.example", "/1", None, BLOCK, True),
        ("x", "", "", None, ALLOW, False),
        ("", "", "", None, ALLOW, False),
        (None, "", "", None, ALLOW, False),
    ] * 2
    assert_same_rows(
        classify_urls(
            urls(spark, *(row[0] for row in expected)),
            BlockList.of(block_list_df),
            rules,
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("max_filter_bytes", "passed_on"),
    [(1 << 20, range(100)), (64, range(19_000, 20_001))],
)
def test_bloom_filter_has_no_false_negatives_and_join_removes_false_positives(
    spark, max_filter_bytes, passed_on
):
    block_list = BlockList.of(
        make_url_df(spark, 0, 3_000), max_filter_bytes=max_filter_bytes
    )
    pages_df = make_url_df(spark, 0, 23_000)
    candidates_df = block_list.screen(
        pages_df.withColumn("canonical", canonicalize_url(F.col("url")))
    ).filter("possible")
    assert (
        candidates_df.filter("id < 3000").count() == 3_000
        and candidates_df.filter("id >= 3000").count() in passed_on
    )
    blocked_df = classify_urls(pages_df, block_list).filter(F.col("verdict") == BLOCK)
    assert blocked_df.agg(F.count("*"), F.max("id")).first() == (3_000, 2_999)


def test_long_urls_are_compared_without_truncation(spark):
    long_prefix = "http://a.example/" + "x/" * 200_000
    classified_df = classify_urls(
        urls(spark, f"{long_prefix}1", f"{long_prefix}2"),
        BlockList.of(urls(spark, f"{long_prefix}1")),
    )
    assert_same_rows(
        classified_df.selectExpr("right(path, 1)", "verdict"),
        [("1", BLOCK), ("2", ALLOW)],
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    empty_block_list = BlockList.of(urls(spark))
    classified_df = classify_urls(
        with_conflicting_columns(urls(spark, "http://a.example/"), "Host"),
        empty_block_list,
    )
    (row,) = classified_df.collect()
    assert has_clashing_columns(row) and (row.host, row.verdict) == ("a.example", ALLOW)
    assert classify_urls(
        urls(spark), empty_block_list
    ).isEmpty() and "Python" not in get_physical_plan(classified_df)
