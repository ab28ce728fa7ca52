"""Tests that URL verdicts are exact despite being computed with Bloom filters. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import PAGE_COLUMNS, assert_extra_columns_preserved, create_df
from tests.support.compare import assert_same_rows
from tightknit.llm.cascade import build_cascade
from tightknit.llm.jobs import URL_RULES
from tightknit.llm.urls import apply_url_rules, create_rule_table

pytestmark = pytest.mark.concurrent

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "file:///en/",
    "http://com/",
    "http://com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com/en",
    "http://a.www.example.com/en/#x",
    "http://awww.example.com/en/",
    "http://example.com:80/en/",
    "http://Ä.net/es/\n",
    "x://a.org/?u=http://b.net/fr/",
    "http://.net/fr/",
    "http://net./fr/",
    "http://" + "a." * 30_000 + "net/fr/" + "b" * 9999,
]


def assert_equals_brute_force(spark, urls, rules, default="allow", **options):
    pages = create_df(spark, [(None, url) for url in urls], PAGE_COLUMNS).withColumn(
        "host", F.lit(0)
    )
    result_df = apply_url_rules(
        pages, create_rule_table(spark, rules), default, **options
    )
    expected = [(url, *brute_force.url_verdict(url, rules, default)) for url in urls]
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    return result_df


def test_handles_edge_case_urls_without_joins_or_python_udfs(spark):
    result_df = assert_equals_brute_force(spark, EDGE_CASE_URLS * 2, URL_RULES)
    assert_extra_columns_preserved(result_df)
    assert not re.search(
        "Join|Python|Arrow|Pandas",
        result_df._jdf.queryExecution().optimizedPlan().toString(),
    )


@pytest.mark.parametrize("error_rate", [0.01, 0.3])
def test_overlapping_and_tied_rules_match_brute_force(spark, error_rate):
    rng = random.Random(0)

    def make_host(max_labels):
        return ".".join(rng.choices("abcde", k=rng.randint(1, max_labels)))

    def make_path(max_segments):
        return "/".join(["", *rng.choices("xyz", k=rng.randint(0, max_segments))])

    rules = [
        (rng.choice(["allow", "block"]), f"{make_host(2)}.{make_host(2)}", make_path(2))
        for _ in range(500)
    ]
    urls = [f"http://{make_host(5)}{make_path(3)}" for _ in range(3000)]
    assert_equals_brute_force(spark, urls, rules, "block", error_rate=error_rate)


def test_later_cascade_levels_correct_false_positives(spark):
    universe = spark.range(20_000).selectExpr(
        "string(id) AS key", "id % 7 = 0 AS is_listed"
    )
    cascade = build_cascade(universe.where("is_listed"), universe, error_rate=0.2)
    assert (
        universe.where(
            cascade.levels[0].might_contain(F.col("key")) & ~F.col("is_listed")
        ).count()
        > 1000
    )
    assert (
        universe.where(cascade.contains(F.col("key")) != F.col("is_listed")).count()
        == 0
    )
    with pytest.raises(ValueError, match="bytes"):
        build_cascade(universe, universe, max_bytes=1000)


def test_handles_empty_rules_and_empty_pages(spark):
    assert_equals_brute_force(spark, EDGE_CASE_URLS, [])
    assert_equals_brute_force(spark, [], URL_RULES)


@pytest.mark.parametrize(
    "rule",
    [("deny", "a", "/"), (None, "a", "/"), ("block", None, "/"), ("block", "a", "x")],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="each rule needs"):
        apply_url_rules(
            create_df(spark, [], PAGE_COLUMNS), create_rule_table(spark, [rule])
        )
