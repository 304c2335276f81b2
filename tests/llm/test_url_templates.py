"""Tests for URL classification. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.url_templates import TemplateRules, classify_urls
from holdfast.sources.tables import create_small_df
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import to_pandas, stored

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "url string, is_bad boolean").repartition(3)


def name(n: int) -> str:
    return "".join(chr(ord("k") + int(digit)) for digit in str(n))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://Example.ORG": ("example.org", "", None, "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://a.example.org/es/x?y=/z#w": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "x://É.com/DE/\n://b": ("É.com", "/DE/\n://b", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.com?/de/": ("a.com", "", None, "allow"),
        "http://a.com/de/"
        + "x/" * 50_000: ("a.com", "/de/" + "x/" * 50_000, "com/de/", "block"),
    }
    pages = with_conflicting_columns(
        make_pages_df(spark, [(url, None) for url in [*expected, None]]),
        "host",
        "shape",
        "verdict",
    )
    classified = classify_urls(
        pages, F.col("is_bad"), queries.URL_RULES, TemplateRules(levels=1)
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == expected
    assert [row.shape for row in classified] == ["extra"] * (len(expected) + 1)


def test_templates_generalise_merge_similar_branches_and_block_high_purity_ones(spark):
    rows = [
        (f"http://a.test/{segment}/{n}", False)
        for segment in ("news", "blog")
        for n in range(30)
    ]
    rows += [
        (f"http://a.test/tag/{name(n)}", True if n < 20 else None) for n in range(30)
    ]
    rows += [
        (f"http://b.test/{lang}/{segment}/{n}", segment == "cart" if n < 2 else None)
        for lang in ("de", "en", "es", "fr")
        for segment in ("cart", "help")
        for n in range(5)
    ]
    rows += [
        (f"http://c.test/tag/{name(n)}", True if n < 2 else None) for n in range(9)
    ] + [("http://c.test/", None)]
    classified = to_pandas(classify_urls(make_pages_df(spark, rows), F.col("is_bad")))
    assert classified.groupby(["host", "template", "verdict"]).size().to_dict() == {
        ("a.test", "/news/{n}", "allow"): 30,
        ("a.test", "/blog/{n}", "allow"): 30,
        ("a.test", "/tag/{rare}", "block"): 30,
        ("b.test", "/*/cart/{n}", "block"): 20,
        ("b.test", "/*/help/{n}", "allow"): 20,
        ("c.test", "/tag/{rare}", "allow"): 9,
        ("c.test", "", "allow"): 1,
    }
    assert set(classified.purity[classified.template == "/*/cart/{n}"]) == {
        (8 + 0.5) / (8 + 2)
    }


def test_ids_and_deep_paths_share_template_and_rule_overrides_it(spark):
    ids = [
        "0123456789abcdef01",
        "123e4567-e89b-12d3-a456-426614174000",
        "FFFFFFFFFFFFFFFF",
    ]
    rows = [
        (f"http://a.test//{key}/{suffix}", True)
        for key in ids
        for suffix in ("x", "y/z")
    ]
    one_level = TemplateRules(levels=1)
    classified = collect_by_id(
        classify_urls(
            make_pages_df(spark, rows), F.col("is_bad"), {"test//F": "allow"}, one_level
        ),
        "url",
    )
    assert [(classified[url].template, classified[url].verdict) for url, _ in rows] == [
        ("/{id}/**", "block")
    ] * 4 + [("/{id}/**", "allow")] * 2
    assert classify_urls(make_pages_df(spark, []), F.col("is_bad")).collect() == []


def test_distinguishes_branches_at_any_depth_and_short_circuits_unbranched_paths(spark):
    prefix = "/k/l/m/n/o/p"
    rows = [
        (f"http://a.test{prefix}/{segment}/{name(n)}", segment == "spam")
        for segment in ("spam", "news")
        for n in range(9)
    ]
    rows += [("http://b.test" + "/x" * 5000, None)] * 3 + [
        ("http://c.test" + "/x" * 5000, None)
    ]
    classified = to_pandas(classify_urls(make_pages_df(spark, rows), F.col("is_bad")))
    assert classified.groupby(["template", "verdict"]).size().to_dict() == {
        (prefix + "/spam/{rare}", "block"): 9,
        (prefix + "/news/{rare}", "allow"): 9,
        ("/x" * 5000, "allow"): 3,
        ("/{rare}" * 5000, "allow"): 1,
    }


def test_query_blocks_spam_hosts_when_no_rule_matches(spark, large_dir):
    classified = to_pandas(queries.url_verdicts(spark, large_dir))
    unmatched = classified[classified.rule.isna()]
    is_blocked = unmatched.verdict == "block"
    is_spam = unmatched.host.str.contains("|".join(queries.SPAM_WORDS))
    assert len(classified) == len(stored(large_dir, "pages"))
    assert is_blocked[is_spam].mean() > 0.6 and is_blocked[~is_spam].mean() < 0.01
