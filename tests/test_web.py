"""Crawl-record operators on small hand-built records, and the in-link pipeline against plain Python.

The records below are made up for the test; they mix well-formed responses with odd ones (no
HTTP head, request records, relative and self links, junk dates, repeated anchors).
"""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomkit.functions.web import url_host
from loomkit.operators import web as ops
from loomkit.plans import web as plans

HEAD_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nDate: Tue, 05 Mar 2019 10:00:00 GMT"
HEAD_LM = HEAD_OK + "\r\nLast-Modified: Sun, 01 Jan 2017 00:00:00 GMT"
HEAD_JUNK_LM = HEAD_OK + "\r\nLast-Modified: yesterday"
HEAD_NO_TYPE = "HTTP/1.1 200 OK\r\nDate: Tue, 05 Mar 2019 10:00:00 GMT"
HEAD_REPEAT = "HTTP/1.1 200 OK\r\ncontent-type: a\r\nContent-Type: text/html\r\nbroken line"
BODY = (
    '<html><a href="http://www.alpha.test/x">a</a> <A HREF="https://beta.test/">b</A>'
    '<a href="/relative">r</a><a href="http://self.test/again">s</a>'
    '<a href="http://beta.test/y">b2</a><a name="nohref">n</a><a href=\'mailto:x@y.test\'>m</a></html>'
)

RECORDS = [
    # record_id, warc_type, target_uri, http_head, body
    ("r1", "response", "http://www.self.test/page", HEAD_OK, BODY),
    ("r1", "response", "http://www.self.test/page", HEAD_OK, BODY),  # a copy
    ("r2", "response", "http://other.test/", HEAD_LM, '<a href="http://alpha.test">x</a>'),
    ("r3", "response", "http://junk.test/", HEAD_JUNK_LM, '<a href="http://alpha.test">x</a>'),
    ("r4", "response", "http://notype.test/", HEAD_NO_TYPE, '<a href="http://alpha.test">x</a>'),
    ("r5", "request", "http://other.test/", "GET / HTTP/1.1\r\nHost: other.test", None),
    ("r6", "metadata", "http://other.test/", None, "fetchTimeMs: 12"),
    ("r7", "response", "relative/path", HEAD_OK, '<a href="http://alpha.test">x</a>'),
    ("r8", "response", "http://repeat.test/", HEAD_REPEAT, None),
]
SCHEMA = "record_id string, warc_type string, target_uri string, http_head string, body string"


@pytest.fixture(scope="module")
def records(spark):
    return ops.parse_records(spark.createDataFrame(RECORDS, SCHEMA))


def test_parse_records_flags_and_headers(records):
    rows = {r.record_id: r for r in records.collect()}
    assert rows["r1"].is_http and rows["r1"].has_content_headers
    assert rows["r1"].http_headers["content-type"] == "text/html"
    assert rows["r5"].is_http
    assert not rows["r6"].is_http and not rows["r6"].has_content_headers
    assert rows["r6"].http_headers == {}
    assert rows["r8"].http_headers == {"content-type": "text/html"}


def test_http_responses_keep_typed_responses(records):
    kept = sorted(r.record_id for r in ops.http_responses(records).collect())
    assert kept == ["r1", "r1", "r2", "r3", "r7", "r8"]


def test_url_domains_and_years(records):
    pages = ops.page_years(ops.url_domains(ops.http_responses(records)))
    got = sorted((r.record_id, r.domain, r.year) for r in pages.collect())
    assert got == [
        ("r1", "self.test", 2019),
        ("r1", "self.test", 2019),
        ("r2", "other.test", 2017),
        ("r3", "junk.test", 0),
        ("r8", "repeat.test", 0),
    ]


def test_page_hrefs_keep_repeats_and_skip_anchors_without_href(records):
    hrefs = ops.page_hrefs(ops.http_responses(records)).where(F.col("record_id") == "r1")
    got = Counter(r.href for r in hrefs.collect())
    assert got == Counter(
        {
            "http://www.alpha.test/x": 2,
            "https://beta.test/": 2,
            "/relative": 2,
            "http://self.test/again": 2,
            "http://beta.test/y": 2,
            "mailto:x@y.test": 2,
        }
    )


def test_external_links_drop_self_relative_and_hostless(records):
    got = Counter((r.domain, r.year, r.link) for r in ops.external_links(records).collect())
    assert got == Counter(
        {
            ("self.test", 2019, "alpha.test"): 2,
            ("self.test", 2019, "beta.test"): 4,
            ("other.test", 2017, "alpha.test"): 1,
            ("junk.test", 0, "alpha.test"): 1,
        }
    )


def test_url_host_odd_inputs(spark):
    urls = [
        ("http://www.Example.test:8080/a?b#c", "Example.test"),
        ("//cdn.test/lib.js", "cdn.test"),
        ("http://bad_host.test/", None),
        ("http://has space.test/", None),
        ("mailto:someone@x.test", None),
        ("ftp://files.test/", "files.test"),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(u,) for u, _ in urls], "url string")
    got = [r.host for r in df.select(url_host(F.col("url")).alias("host")).collect()]
    assert got == [h for _, h in urls]


# ------------------------------------------------------- in-links against a brute-force count


@pytest.fixture(scope="module")
def edges(spark, sf01):
    return plans.external_links(spark, sf01).cache()


@pytest.fixture(scope="module")
def edge_rows(edges):
    return [(r.domain, r.year, r.link) for r in edges.collect()]


def _inlinks(edge_rows, min_links):
    counts = Counter((link, year) for _, year, link in edge_rows)
    return {(d, y): n for (d, y), n in counts.items() if n >= min_links}


@pytest.mark.parametrize("min_links", [1, 5, 100])
def test_inlink_counts(edges, edge_rows, min_links):
    got = {(r.domain, r.year): r.amount for r in ops.inlink_counts(edges, min_links).collect()}
    assert got == _inlinks(edge_rows, min_links)


def test_site_pipeline_against_python(spark, edges, edge_rows):
    import re

    min_links = 5
    inlinks = ops.inlink_counts(edges, min_links).cache()
    sites = ops.site_suffix(inlinks).cache()
    expected = []
    for (domain, year), n in _inlinks(edge_rows, min_links).items():
        m = re.search(r"\w{4,}\.\w+[\.\w+]?$", domain)
        if m:
            expected.append((domain, year, n, m.group(0)))
    got = [(r.domain, r.year, r.amount, r.top_level) for r in sites.collect()]
    assert Counter(got) == Counter(expected)

    by_year = Counter(y for _, y in _inlinks(edge_rows, min_links))
    hist = [(r.year, r.n) for r in ops.year_histogram(inlinks).collect()]
    assert hist == sorted(by_year.items(), key=lambda kv: -kv[0])

    links = defaultdict(int)
    site_years = defaultdict(int)
    host_rows = Counter()
    hosts = defaultdict(set)
    for domain, year, n, site in expected:
        links[site] += n
        site_years[(site, year)] += n
        host_rows[site] += 1
        hosts[site].add(domain)
    top = sorted(links.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.top_level, r.links) for r in ops.top_sites(sites, 20).collect()] == top
    top_sy = sorted(site_years.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    assert [((r.top_level, r.year), r.links) for r in ops.top_site_years(sites, 20).collect()] == top_sy
    top_h = sorted(host_rows.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.top_level, r.n) for r in ops.top_sites_by_hosts(sites, 20).collect()] == top_h
    distinct = {r.top_level: r.n_hosts for r in ops.site_distinct_hosts(sites).collect()}
    assert distinct == {s: len(h) for s, h in hosts.items()}
    if top:
        site = top[0][0]
        assert [(r.top_level, r.n) for r in ops.site_host_count(sites, site).collect()] == [(site, host_rows[site])]
    assert ops.site_host_count(sites, "absent-site.test").count() == 0


def test_registrable_sites_use_longest_suffix(spark):
    suffixes = spark.createDataFrame(
        [("test", "icann"), ("co.test", "icann"), ("example", "private")], "suffix string, kind string"
    )
    inlinks = spark.createDataFrame(
        [
            ("a.b.shop.co.test", 2020, 7),
            ("shop.co.test", 2021, 3),
            ("Www.Other.TEST", 2020, 5),
            ("co.test", 2020, 2),  # a listed suffix itself: no site
            ("host.unlisted", 2020, 9),  # no listed suffix: dropped
        ],
        "domain string, year int, amount long",
    )
    got = sorted((r.domain, r.site) for r in ops.registrable_sites(inlinks, suffixes).collect())
    assert got == [("Www.Other.TEST", "other.test"), ("a.b.shop.co.test", "shop.co.test"), ("shop.co.test", "shop.co.test")]
    top = [(r.site, r.links) for r in ops.top_sites_by_suffix_table(inlinks, suffixes, 5).collect()]
    assert top == [("shop.co.test", 10), ("other.test", 5)]


def test_inlink_trends_by_crawl(spark):
    edges = spark.createDataFrame(
        [("crawl-a/seg/1.warc.gz", "x.test", "hub.test")] * 3
        + [("/crawl-b/seg/2.warc.gz", "y.test", "hub.test")] * 2
        + [("crawl-a/seg/3.warc.gz", "y.test", "rare.test")],
        "archive string, domain string, link string",
    )
    got = sorted(tuple(r) for r in ops.inlink_trends_by_crawl(edges, 2).collect())
    assert got == [("crawl-a", "hub.test", 3), ("crawl-b", "hub.test", 2)]


def test_approx_distinct_linking_hosts_close_to_exact(edges, edge_rows):
    exact = defaultdict(set)
    for domain, _, link in edge_rows:
        exact[link].add(domain)
    got = {r.domain: r.n_sources_est for r in ops.approx_distinct_linking_hosts(edges).collect()}
    assert set(got) == set(exact)
    for link, sources in exact.items():
        assert abs(got[link] - len(sources)) <= max(2, 0.03 * len(sources)), link


# ------------------------------------------------------------------------ PageRank


def _numpy_pagerank(edge_rows, damping=0.85, tol=1e-12):
    nodes = sorted({d for d, _ in edge_rows} | {l for _, l in edge_rows})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for d, l in edge_rows:
        w[index[d], index[l]] += 1.0
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - damping) / n + damping * (share @ w + dangling / n)
        done = np.abs(new - r).sum() < tol
        r = new
        if done:
            break
    return dict(zip(nodes, r))


def test_host_pagerank_small_graph(spark):
    edge_rows = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "e")]
    edges = spark.createDataFrame(edge_rows, "domain string, link string")
    got = {r.host: r.rank for r in ops.host_pagerank(edges, tol=1e-12).collect()}
    expected = _numpy_pagerank(edge_rows)
    assert set(got) == set(expected)
    for host, rank in expected.items():
        assert got[host] == pytest.approx(rank, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_host_pagerank_on_crawl(edges, edge_rows):
    pairs = [(d, l) for d, _, l in edge_rows]
    got = {r.host: r.rank for r in ops.host_pagerank(edges.select("domain", "link"), tol=1e-12).collect()}
    expected = _numpy_pagerank(pairs)
    assert set(got) == set(expected)
    for host, rank in expected.items():
        assert got[host] == pytest.approx(rank, abs=1e-8)
