"""Tests for URL parsing, filter rules and alias resolution. All URLs and pages are synthetic."""

import random
from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import lit

from arpent.llm import jobs
from arpent.llm.components import find_connected_components
from arpent.llm.url_filters import evaluate_urls, match_rules
from arpent.llm.urls import extract_alias_links, extract_host, extract_path, resolve_url
from arpent.operators import joins
from tests.llm.corpus import assert_no_python_udfs, collect_rows
from tests.llm.graphs import partition
from tests.support.tables import create_df, grouped, read_parquet_rows

PAGES = "page_id long, url string, html string"
RULES = "action string, host string, path string"


def slow_parts(url):
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = host_and_path.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def reference_matching_rule(host, path, rules):
    matches = [
        (h + p, action)
        for action, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return max(
        matches,
        key=lambda rule: (len(rule[0]), rule[1] == "allow", rule[0]),
        default=None,
    )


def test_extracts_host_and_path(spark):
    urls = [
        None,
        "",
        "a.org/x",
        "://",
        "HTTP://É.Example.ORG",
        "x://h?q=/a",
        "x://h#/a",
        "x://u@h:80/A/b?c#d",
    ]
    urls += ["?u=a://b/c\n"]
    result = (
        create_df(spark, [(url,) for url in urls], "url string")
        .select(extract_host("url"), extract_path("url"))
        .collect()
    )
    assert list(map(tuple, result)) == list(map(slow_parts, urls))


def test_resolve_url_matches_urljoin(spark):
    links = [
        "d",
        "./d/",
        "../d?x=../y",
        "../../../d",
        "/d/./e/..",
        ".",
        "?q",
        "//b.test/d",
        "https://b.test/d",
    ]
    pairs = [
        (base, link)
        for base in ("http://a.test/b/c/page?old", "https://a.test")
        for link in links
    ]
    input_df = create_df(
        spark, [*pairs, ("http://a.test", "mailto:x")], "base string, link string"
    )
    result_df = input_df.select(resolve_url("base", "link"))
    assert [target for (target,) in result_df.collect()] == [
        *(urljoin(*pair) for pair in pairs),
        None,
    ]


def test_extracts_canonical_and_meta_refresh_links_outside_comments_and_scripts(spark):
    html = """<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>
        <LINK href='/one?a=1&amp;b=2' REL="alternate canonical"/><link rel=stylesheet href=/canonical.css>
        <meta content="0; URL='two'" http-equiv=Refresh><meta http-equiv="refresh" content="30">
        <link rel=canonical><!--"""
    links_df = extract_alias_links(
        create_df(
            spark, [(1, "http://a.test/x/y", html), (2, "http://a.test", None)], PAGES
        )
    )
    assert sorted(target for _, target in links_df.collect()) == [
        "http://a.test/one?a=1&b=2",
        "http://a.test/x/two",
    ]


def test_match_rules_agrees_with_reference_without_broadcast(
    spark, monkeypatch, scattered
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(4)

    def random_host_path(max_labels):
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels))
        path = rng.choices("/a", k=rng.randint(0, 4))
        return ".".join(labels), "".join(path)

    rules = [(rng.choice(["allow", "block"]), *random_host_path(3)) for _ in range(60)]
    host_paths = [random_host_path(5) for _ in range(400)] + [("", "")]
    invalid_rules = [
        ("warn", "a", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/"),
    ]
    input_df = create_df(spark, host_paths, "host string, path string")
    result = match_rules(
        input_df, create_df(spark, rules + invalid_rules, RULES)
    ).collect()
    assert sorted(map(tuple, result)) == sorted(
        (*pair, *rule)
        for pair in set(host_paths)
        if (rule := reference_matching_rule(*pair, rules))
    )


def test_connected_components_converge_in_few_iterations_on_chains_hubs_and_cycles(
    spark, plans
):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1001 + n) for n in range(500)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(300)
    ]
    edges += [(5000, 5001), (5001, 5000)]
    result = collect_rows(
        find_connected_components(
            create_df(spark, [*edges, (9, None), (7000, 7000)], "a long, b long")
        )
    )
    components = {
        label: frozenset(row["node"] for row in rows)
        for label, rows in grouped(result, "component").items()
    }
    assert set(components.values()) == partition(edges) and all(
        label in nodes for label, nodes in components.items()
    )
    assert len(plans) < 3 * 20


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, plans):
    rules_df = create_df(
        spark, [("block", "bad.test", None), ("allow", "good.test", "/")], RULES
    )
    expected = {
        (1, "http://www.bad.test/page", None): "block",
        (2, "https://short.test/a?utm_source=x#top", None): "block",
        (
            3,
            "http://mirror.test/copy",
            '<link rel="canonical" href="//short.test/a">',
        ): "block",
        (
            4,
            "http://good.test/cite",
            '<link rel="canonical" href="http://mirror.test/copy">',
        ): "allow",
        (
            5,
            "http://far.test/",
            '<meta http-equiv="refresh" content="0;url=http://good.test/cite">',
        ): "block",
        (6, "http://short.test/a?id=2", None): "allow",
        (7, "http://short.test/unfetched", None): "block",
        (8, "http://loop.test/1", None): "allow",
        (9, None, '<link rel="canonical" href="http://bad.test/">'): "allow",
        (None, "no address", None): "allow",
    }
    redirects = [
        ("http://short.test/a", "http://hop.test/"),
        ("http://hop.test/", "http://www.bad.test/page"),
        ("http://short.test/unfetched", "http://bad.test/other"),
        ("http://loop.test/1", "http://loop.test/2"),
        ("http://loop.test/2", "http://loop.test/1"),
        (None, "http://bad.test/"),
    ]
    pages_df = create_df(spark, [*expected, *expected], PAGES)
    pages_df = pages_df.withColumns(
        dict.fromkeys(
            ["host", "rule", "verdict", "address", "tag", "link", "target"], lit(0)
        )
    )
    result = collect_rows(
        evaluate_urls(
            pages_df,
            rules_df,
            create_df(spark, redirects * 2, "url string, target string"),
        )
    )
    verdict_counts = Counter((row["page_id"], row["verdict"]) for row in result)
    assert verdict_counts == {
        (page[0], verdict): 2 for page, verdict in expected.items()
    }
    assert {
        (row["rule"], row["alias_rule"]) for row in result if row["page_id"] == 4
    } == {("good.test/", "bad.test")}
    assert_no_python_udfs(plans)


def test_evaluate_urls_handles_empty_tables(spark):
    assert (
        collect_rows(
            evaluate_urls(create_df(spark, [], PAGES), create_df(spark, [], RULES))
        )
        == []
    )


def test_url_verdicts_job_applies_built_in_rules(spark, sample_data):
    result = (
        jobs.url_verdicts(spark, str(sample_data / "sf0.01"))
        .drop("alias_rule")
        .collect()
    )
    url_parts = {
        page["page_id"]: slow_parts(page["url"])
        for page in read_parquet_rows(sample_data / "sf0.01/pages.parquet")
    }
    expected = [
        (
            page_id,
            *parts,
            *(reference_matching_rule(*parts, jobs.URL_RULES) or (None, "allow")),
        )
        for page_id, parts in url_parts.items()
    ]
    assert sorted(map(tuple, result)) == sorted(expected)
