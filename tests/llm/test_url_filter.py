"""All hosts, URLs and labels in these tests are synthetic."""

import random
import re
from collections import Counter

import pytest

from stockwright.llm.url_filter import UrlFilter, create_rules_df
from stockwright.llm.url_templates import TemplateTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import reference_match_url_rule

LABELLED_URLS_SCHEMA = "url string, is_bad boolean"
PAGES_SCHEMA = "page_id long, url string"


def make_slug(seed):
    return generate_text(seed, 4).replace(" ", "-")


@pytest.fixture(scope="module")
def tree(spark):
    """Fit a tree where shop tag pages are bad in every language, but each language alone has too few labels."""
    rows = []
    for language in ("de", "en", "es", "fr"):
        base_url = f"https://shop.example/{language}"
        rows += [
            (f"{base_url}/tag/{language}-{make_slug(n)}", True if n < 4 else None)
            for n in range(9)
        ]
        rows += [(f"{base_url}/item/{n}.html", n == 0) for n in range(12)]
    rows += [(f"http://farm.example/{n:08x}/{make_slug(n)}", True) for n in range(30)]
    rows += [("http://blog.example/a/b/c", True)] * 500 + [
        (f"http://quiet.example/{n}", None) for n in range(5)
    ]
    rows += [(None, None), ("no scheme", False)]
    return TemplateTree.fit(
        add_conflicting_columns(
            make_dataframe(spark, LABELLED_URLS_SCHEMA, rows),
            "host",
            "path",
            "node",
            "bad",
        )
    )


def test_variable_segments_become_wildcards_and_similar_branches_pool_labels(tree):
    nodes = {
        row.template: row
        for row in tree.templates().where("host = 'shop.example'").collect()
    }
    assert {
        template: (node.paths, node.labelled, node.bad)
        for template, node in nodes.items()
    } == {
        "/": (84, 64, 20),
        "/{de,…,fr}/": (84, 64, 20),
        "/{de,…,fr}/tag/": (36, 16, 16),
        "/{de,…,fr}/tag/*": (36, 16, 16),
        "/{de,…,fr}/item/": (48, 48, 4),
        "/{de,…,fr}/item/#.html": (48, 48, 4),
    }
    global_bad_rate = (20 + 30 + 1 + 1) / (64 + 30 + 2 + 2)
    item_bad_rate = (4 + 3 * global_bad_rate) / (48 + 3)
    assert nodes["/{de,…,fr}/tag/*"].purity == pytest.approx(
        (16 + 3 * item_bad_rate) / (16 + 3)
    )


def test_unseen_urls_use_template_verdict_unless_a_rule_matches(spark, tree):
    expected_verdicts = {
        "https://SHOP.example/fr/tag/never-seen?x=1": "block",
        "https://shop.example/en/tag/deeper/than/ever/seen": "block",
        "https://shop.example/es/tag/spared-by-a-rule": "allow",
        "https://shop.example/de/item/987654.html": "allow",
        "https://shop.example/de/item/7.html": "block",
        "https://shop.example/about": "allow",
        "http://farm.example/123e4567-e89b-12d3-a456-426614174000/new": "block",
        "http://farm.example": "block",
        "http://blog.example/a/b/c": "allow",
        "http://quiet.example/3": "allow",
        "http://unknown.example/fr/tag/x": "allow",
    }
    rules_df = create_rules_df(
        spark, [("allow", "shop.example", "/es/"), ("block", "example", "/de/item/7")]
    )
    pages_df = add_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, enumerate(expected_verdicts)),
        "place",
        "verdict",
    )
    assert (
        dict(
            UrlFilter(rules_df, tree).judge(pages_df).select("url", "verdict").collect()
        )
        == expected_verdicts
    )
    allowed_df = UrlFilter(rules_df, tree).keep_allowed(pages_df)
    assert sorted(allowed_df.collect()) == [
        row for row in pages_df.collect() if expected_verdicts[row.url] == "allow"
    ]


def test_equal_rate_siblings_with_opposite_subtrees_stay_unmerged_and_classify_held_out_urls(
    spark,
):
    rng = random.Random(2)
    section_labels = {
        f"http://{host}/{area}/{infix}{kind}": (area == "forum") == (kind == "user")
        for host, infix in (("near.example", ""), ("far.example", "2024/"))
        for area in ("forum", "wiki")
        for kind in ("user", "talk")
    }
    ground_truth = [
        (f"{section}/{n}", n, is_bad)
        for section, is_bad in section_labels.items()
        for n in range(100)
    ]
    # Add 5% label noise and hold out the last 20 pages of each section as unlabelled.
    rows = [
        (url, is_bad != (rng.random() < 0.05) if n < 80 else None)
        for url, n, is_bad in ground_truth
    ]
    urls_df = make_dataframe(spark, LABELLED_URLS_SCHEMA, rows)
    predictions = (
        UrlFilter(create_rules_df(spark, []), TemplateTree.fit(urls_df))
        .judge(urls_df.where("is_bad IS NULL"))
        .collect()
    )
    assert {row.url: row.verdict == "block" for row in predictions} == {
        url: is_bad for url, n, is_bad in ground_truth if n >= 80
    }
    blocked_templates = {row.template for row in predictions if row.verdict == "block"}
    assert blocked_templates == {
        "/forum/user/#",
        "/wiki/talk/#",
        "/forum/#/user/#",
        "/wiki/#/talk/#",
    }


def test_rules_match_brute_force_with_edge_case_urls_and_host_skew(spread_spark):
    rng = random.Random(1)
    hosts = [
        "net",
        "a.net",
        "b.a.net",
        "xa.net",
        "A.Net",
        "a.net:80",
        "net.",
        "É.net",
        "org",
        "a..org",
    ]
    paths = ["", "/", "/a", "/a/", "/A/", "/a/b", "/ab", "//", "/é"]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(25)
    ]
    urls = [
        f"http://{host}{path}{suffix}"
        for host in hosts
        for path in paths
        for suffix in ("", "?q=/a", "#://org/")
    ]
    urls += [
        *EDGE_CASE_TEXTS,
        "://",
        "a.net/a",
        "x\n://a.net/a\nb",
        f"ftp://{'a.' * 50_000}net/{'a/' * 100_000}",
    ]
    rows = [*enumerate(urls), *[(None, "http://b.a.net/a/b")] * 150]
    pages_df = add_conflicting_columns(
        make_dataframe(spread_spark, PAGES_SCHEMA, rows),
        "host",
        "place",
        "segments",
        "domain",
        "purity",
    )
    empty_tree = TemplateTree.fit(
        make_dataframe(spread_spark, LABELLED_URLS_SCHEMA, [])
    )
    verdicts_df = UrlFilter(create_rules_df(spread_spark, rules), empty_tree).judge(
        pages_df
    )
    actual = (
        verdicts_df.where("place = 'kept'")
        .select("page_id", "host", "path", "rule", "verdict")
        .collect()
    )
    expected = [
        (page_id, *reference_match_url_rule(url, rules)) for page_id, url in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(
        (*row, verdict or "allow") for *row, verdict in expected
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_path_beyond_max_depth_collapses_to_one_segment_that_still_separates_labels(
    spread_spark,
):
    deep_prefix = "http://deep.example/" + "a/" * 5000
    rows = [
        (f"{deep_prefix}{section}/{n}", section == "spam")
        for section in ("spam", "news")
        for n in range(20)
    ]
    tree = TemplateTree.fit(
        make_dataframe(spread_spark, LABELLED_URLS_SCHEMA, rows), depth=1
    )
    leaves = tree.templates().where("template <> '/'").collect()
    assert {row.template[-6:]: row.purity > 0.8 for row in leaves} == {
        "spam/#": True,
        "news/#": False,
    }


def test_empty_input_returns_no_rows_and_unknown_verdict_raises(spark):
    tree = TemplateTree.fit(make_dataframe(spark, LABELLED_URLS_SCHEMA, []))
    pages_df = make_dataframe(spark, PAGES_SCHEMA, [])
    assert UrlFilter(create_rules_df(spark, []), tree).judge(pages_df).count() == 0
    with pytest.raises(ValueError, match="verdict other than"):
        UrlFilter(create_rules_df(spark, [("deny", "net", "/")]), tree).judge(pages_df)
