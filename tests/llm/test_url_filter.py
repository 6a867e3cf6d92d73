"""Tests for URL rule matching and block propagation across aliases. All sites are fictitious."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, transform

from spikesieve.llm.markup import declared_aliases
from spikesieve.llm.queries import URL_RULES, url_verdicts
from spikesieve.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from spikesieve.llm.urls import resource_of
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
REDIRECT_SCHEMA = "source string, target string"


def reference_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), action == ALLOW, domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, ALLOW))[2:]


def collect_verdicts(df):
    return {
        row.page_id: (row.host, row.path, row.rule, row.verdict) for row in df.collect()
    }


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rules = [
        *URL_RULES,
        (BLOCK, "b.net", "/"),
        (ALLOW, "net", "/ab"),
        (BLOCK, "x.y.z.io", ""),
    ]
    urls = [
        *(None, "", "example.org/es/", "://", "http://", "a?u=http://example.org/es/1"),
        *("HTTP://WWW.Example.ORG/es/x", "http://example.org/ES/", "http://É.org/"),
        *("http://notexample.org/es/", "http://example.org", "http://example.org?/es/"),
        *(
            "http://example.org/en/1",
            "http://example.org/en/21",
            "http://example.org:80/es/",
        ),
        *(
            "http://com/de/#x",
            "http://a.com/fr/\n",
            "http://b.net/abc",
            "http://b.net/x",
        ),
        *("http://w.x.y.z.io", "http://" + "a." * 5000 + "com/de/" + "x" * 100_000),
    ]
    pages_df = spark.createDataFrame(
        [(n, url, None) for n, url in enumerate(urls)], PAGE_SCHEMA
    )
    pages_df = with_conflicting_columns(
        pages_df, "host", "path", "rule", "verdict", "id", "node", "targets"
    )
    verdicts = collect_verdicts(
        apply_url_rules(pages_df, build_rule_table(spark, rules))
    )
    assert verdicts == {n: reference_verdict(url, rules) for n, url in enumerate(urls)}
    assert verdicts[urls.index("http://b.net/abc")][2:] == ("net/ab", ALLOW)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    def make_canonical_link(target):
        return f'<link href="{target}" rel="canonical">'

    rows = [
        (1, "http://bad.net/a", None),
        (
            2,
            "https://mirror.net/a#top",
            make_canonical_link("https://BAD.net:443/a?utm_source=x"),
        ),
        (
            3,
            "http://old.net/d/p",
            '<meta http-equiv=refresh content="0; url=//mirror.net/a">',
        ),
        (4, "http://good.net/a", make_canonical_link("http://bad.net/a")),
        (5, "http://fan.net/", make_canonical_link("http://good.net/a")),
        (6, "http://short.net/1", None),
        (7, "http://other.net/", f"<!-- {make_canonical_link('http://bad.net/a')} -->"),
        (8, None, make_canonical_link("http://bad.net/a")),
        (None, "http://short.net/1", None),
    ]
    redirects = [
        ("http://short.net/1", "http://bad.net/never-stored"),
        (None, "http://bad.net/"),
    ]
    verdicts = apply_url_rules(
        spark.createDataFrame(rows + rows[:1], PAGE_SCHEMA),
        build_rule_table(spark, [(BLOCK, "bad.net", "/"), (ALLOW, "good.net", "/")]),
        spark.createDataFrame(redirects, REDIRECT_SCHEMA),
    ).collect()
    assert len(verdicts) == len(rows) + 1
    assert {row.page_id for row in verdicts if row.verdict == BLOCK} == {
        1,
        2,
        3,
        5,
        6,
        None,
    }
    blocked_by = {row.page_id: row.blocked_by for row in verdicts}
    assert (blocked_by[1], blocked_by[3], blocked_by[4]) == (
        None,
        "http://bad.net/a",
        None,
    )
    assert blocked_by[6] == "http://bad.net/never-stored"


def test_alias_classes_match_connected_components_with_chains_and_skew(spark):
    rng = random.Random(1)
    urls = [f"http://s{rng.random()}.net/" for _ in range(300)]
    edges = [(n, n + 1) for n in range(30)] + [(n, 299) for n in range(200, 299)]
    edges += [tuple(rng.sample(range(40, 200), 2)) for _ in range(70)]
    components = [{n} for n in range(300)]
    for a, b in edges:
        for node in (merged := components[a] | components[b]):
            components[node] = merged
    verdicts_df = apply_url_rules(
        spark.createDataFrame(
            [(n, url, "") for n, url in enumerate(urls)], PAGE_SCHEMA
        ),
        build_rule_table(spark, [(BLOCK, urls[n][7:-1], "/") for n in (0, 50, 250)]),
        spark.createDataFrame([(urls[a], urls[b]) for a, b in edges], REDIRECT_SCHEMA),
    )
    for row in verdicts_df.collect():
        assert row.alias_class == min(urls[n][7:] for n in components[row.page_id])
        assert (row.verdict == BLOCK) == bool(components[row.page_id] & {0, 50, 250})


def test_links_are_resolved_against_page_url(spark):
    cases = {
        "<LINK REL='Canonical' HREF='x?a=1&amp;b=2'>": ["s.net/d/e/x?a=1&b=2"],
        "<link rel=canonical href=../../../up>": ["s.net/up"],
        '<link rel="canonical" href="/"/><link rel="canonical" href="?p=2">': [
            "s.net/",
            "s.net/d/e/page?p=2",
        ],
        """<meta content="5;URL='./n'" http-equiv="Refresh">""": ["s.net/d/e/n"],
        '<meta http-equiv="refresh" content="30"><link rel="icon" href="/i">': [],
        '<link rel="canonical" href="mailto:a@b"><link rel="canonical">': [],
        """<script>s = '<link rel="canonical" href="/x">'</script>""": [],
    }
    pages_df = spark.createDataFrame([(html,) for html in cases], "html string")
    aliases = declared_aliases(col("html"), lit("https://s.net/d/e/page?q=1"))
    assert (
        dict(pages_df.select("html", transform(aliases, resource_of)).collect())
        == cases
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        apply_url_rules(
            spark.createDataFrame([], PAGE_SCHEMA), build_rule_table(spark, [])
        ).collect()
        == []
    )


def test_query_classifies_every_page_without_python_udfs(spark, floor_dir):
    pages = pq.read_table(f"{floor_dir}/pages.parquet").to_pylist()
    verdicts_df = url_verdicts(spark, floor_dir)
    assert collect_verdicts(verdicts_df) == {
        page["page_id"]: reference_verdict(page["url"], URL_RULES) for page in pages
    }
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
