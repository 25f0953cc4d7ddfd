"""Tests for URL rules, link extraction and block propagation. All sites are fictional."""

from random import Random
from urllib.parse import urljoin

import pytest

from billwright.errors import ConfigurationError
from billwright.llm.url_filter import classify_urls, extract_page_links, build_url_rules
from tests.building import make_df, physical_plan, values
from tests.llm import corpus
from tests.llm.graphs import groups_of

LINKS_SCHEMA = "url STRING, target STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def pages(spark, urls):
    return make_df(spark, "url STRING", [(url,) for url in urls])


def test_longest_matching_rule_takes_precedence(spark, either_join):
    rules = build_url_rules(
        spark,
        allow=["org/", "com/fr/", "tie.test/a"],
        block=[
            "example.org/es/",
            "example.org/en/1",
            "com/de/",
            "tie.test/a",
            "Whole.Test",
        ],
    )
    expected = {
        "http://example.org/es/x": ("example.org", "/es/x", "example.org/es/", "block"),
        "http://A.Example.ORG/en/15?q#f": (
            "a.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "ftp://com/de/://x.org/": ("com", "/de/://x.org/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://tie.test/a": ("tie.test", "/a", "tie.test/a", "allow"),
        "http://whole.test#/": ("whole.test", "", "whole.test", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = classify_urls(
        pages(spark, expected), rules, make_df(spark, LINKS_SCHEMA, [])
    )
    assert {
        url: tuple(rest) for url, *rest in values(classified.drop("blocked_alias"))
    } == expected
    assert "Python" not in physical_plan(classified)


def test_random_rules_and_links_match_reference_implementation(spark):
    def get_rule_verdict(url):
        host, slash, path = url.removeprefix("http://").partition("/")
        matches = [
            (-len(domain + prefix), verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and (slash + path).startswith(prefix)
        ]
        return min(matches, default=(0, None))[1]

    rng = Random(0)
    paths = ["/", "/a", "/a/b", "/ab", "/b"]
    hosts = [f"{sub}site{n}.test" for n in range(12) for sub in ("", "x.", "y.x.")]
    urls = [f"http://{host}{path}" for host in hosts for path in paths]
    rules = [
        tuple(map(rng.choice, (hosts, paths, ["allow", "block"]))) for _ in range(20)
    ]
    links = [tuple(rng.sample(urls, 2)) for _ in range(80)]
    blocked_component_urls = set().union(
        *(g for g in groups_of(urls, links) if "block" in map(get_rule_verdict, g))
    )
    expected = {
        url: get_rule_verdict(url)
        or ("block" if url in blocked_component_urls else "allow")
        for url in urls
    }
    assert {expected[url] for url in urls if not get_rule_verdict(url)} == {
        "allow",
        "block",
    }
    classified = classify_urls(
        pages(spark, urls),
        make_df(spark, RULES_SCHEMA, rules),
        make_df(spark, LINKS_SCHEMA, links),
    )
    assert dict(values(classified, "url", "verdict")) == expected


def test_blocks_propagate_to_aliases_unless_allowlisted(spark, either_join):
    rules = build_url_rules(spark, allow=["good.test/"], block=["bad.test/"])
    chain = [(f"http://hop{n}.test/", f"http://hop{n + 1}.test/") for n in range(12)]
    links = [
        *chain,
        ("https://HOP12.test?utm_source=x#top", "http://bad.test/landing"),
        ("http://good.test/moved", "http://hop3.test/"),
        ("http://bad.test/old", "http://mirror.test/p?id=1"),
        ("http://loop.test/a", "http://loop.test/b"),
        ("http://loop.test/b", "http://loop.test/a"),
        *[(None, "http://bad.test/"), ("nonsense", "http://bad.test/"), *chain],
    ]
    expected = {
        "http://hop0.test/": ("block", "bad.test/landing"),
        "http://good.test/moved": ("allow", None),
        "http://bad.test/old": ("block", None),
        "https://mirror.test/p?utm_medium=mail&id=1": ("block", "bad.test/old"),
        "http://mirror.test/p?id=2": ("allow", None),
        "http://loop.test/a": ("allow", None),
        "nonsense": ("allow", None),
        None: ("allow", None),
    }
    classified = classify_urls(
        pages(spark, expected), rules, make_df(spark, LINKS_SCHEMA, links)
    )
    actual = values(classified, "url", "verdict", "blocked_alias")
    assert {url: tuple(rest) for url, *rest in actual} == expected


def test_extracts_links_from_tags_ignoring_comments_and_scripts(spark):
    html = """
        <LINK href='http://a.test/?x=1&amp;y=2' REL=canonical><link rel="stylesheet" href="s.css">
        <meta content="0; URL='/next'" http-equiv="Refresh"><meta name="url" content="url=no">
        <!-- <link rel="canonical" href="/commented"> -->
        <script>write('<link rel="canonical" href="/scripted">')</script>
    """
    rows = [
        ("http://b.test/p", "<p>" * 300_000 + html),
        ("http://c.test/", None),
        (None, "<link"),
    ]
    assert values(
        extract_page_links(make_df(spark, "url STRING, html STRING", rows)), "target"
    ) == [
        "http://a.test/?x=1&y=2",
        "http://b.test/next",
    ]


def test_relative_link_resolution_matches_urljoin(spark):
    bases = ["http://a.test/b/c/d?q#f", "https://a.test", "http://a.test/b/"]
    hrefs = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g.test/h",
        "?y",
        "g?y/../z",
        "#s",
        ".",
        "..",
        "../../../g",
    ]
    rows = [
        (base, f'<link rel="canonical" href="{href}">')
        for base in bases
        for href in hrefs
    ]
    actual = values(extract_page_links(make_df(spark, "url STRING, html STRING", rows)))
    assert actual == sorted(
        (base, urljoin(base, href)) for base in bases for href in hrefs
    )


def test_handles_edge_case_pages_and_rules(spark):
    urls = ["http://x.test/a", "http://x.test/a", "http://" + "a." * 50_000 + "x.test/"]
    rules = [("x.test", None, "block"), ("x.test", None, "block"), (None, "/", "allow")]
    input_df = corpus.with_clashing_columns(pages(spark, urls))
    classified = classify_urls(
        input_df, make_df(spark, RULES_SCHEMA, rules), make_df(spark, LINKS_SCHEMA, [])
    )
    corpus.assert_passed_through(classified, "host")
    assert values(classified, "rule", "verdict") == [("x.test", "block")] * 3


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    links = make_df(spark, LINKS_SCHEMA, [])
    single_page = pages(spark, ["http://x.test/"])
    assert values(
        classify_urls(single_page, build_url_rules(spark), links), "verdict"
    ) == ["allow"]
    assert classify_urls(
        pages(spark, []), build_url_rules(spark, block=["test"]), links
    ).isEmpty()
    with pytest.raises(ConfigurationError):
        classify_urls(
            single_page, make_df(spark, RULES_SCHEMA, [("x.test", "/", "maybe")]), links
        )
