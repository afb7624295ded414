"""Resolving links, and the report of missing pages that others still link to."""

import datetime as dt

from pyspark.sql import functions as F

from loomkit.functions.web import resolve_url, url_key
from loomkit.operators import web

BASE = "http://a/b/c/d;p?q"
# The examples of RFC 3986, section 5.4, without fragments.
RESOLVED = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g", ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g",
    "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x", "http:g": "http:g",
}


def test_links_resolve_as_the_standard_says(spark):
    rows = [(href, BASE) for href in RESOLVED] + [("x y", "HTTP://h"), ("a//../b", "http://h/"), ("?", "http://h/p?q")]
    urls = spark.createDataFrame(rows, "href string, base string")
    found = [r[0] for r in urls.select(resolve_url(F.col("href"), F.col("base"))).collect()]
    assert found == [*RESOLVED.values(), "HTTP://h/x y", "http://h/a/b", "http://h/p?"]


def test_only_scheme_and_host_ignore_case(spark):
    urls = {"HTTP://Me@HOST.test:80/Path?Q": "http://Me@host.test:80/Path?Q", "MAILTO:Me": "mailto:Me", "//H/X": "//h/X", "": "", "Path/X": "Path/X", "http://É.Test": "http://É.test"}
    rows = spark.createDataFrame([(url,) for url in urls], "url string")
    assert [r[0] for r in rows.select(url_key(F.col("url"))).collect()] == list(urls.values())


def test_dead_links_count_links_of_other_pages(spark):
    ok, gone = (f"HTTP/1.1 {status}\r\nContent-Type: text/html\r\n" for status in ("200 OK", "404 Not Found"))
    day = [dt.datetime(2026, 1, d, tzinfo=dt.UTC) for d in (1, 2)]
    rows = [
        ("1", "http://a.test/x/", day[0], ok, "<a href=' ../gone#top '>1</a><a href=HTTP://A.test/gone>2</a><a href=/Gone>3</a><a href=/back>4</a>"),
        ("1", "http://a.test/x/", day[0], ok, "<a href=' ../gone#top '>1</a><a href=HTTP://A.test/gone>2</a><a href=/Gone>3</a><a href=/back>4</a>"),
        ("2", "http://b.test/", day[0], ok, "<a href=//a.test/gone>1</a><a href=http://never.test/>2</a>"),
        ("3", "http://a.test/gone", day[0], ok, None),
        ("4", "http://a.test/gone", day[1], gone, "<a href=gone>itself</a>"),
        ("5", "http://a.test/back", day[0], gone, None),
        ("6", "http://a.test/back", day[1], ok, None),
        ("7", "http://a.test/unlinked", day[1], gone, None),
        ("8", None, day[1], ok, "<a href=http://a.test/gone>no page</a>"),
    ]
    schema = "record_id string, target_uri string, warc_date timestamp, http_head string, body string, warc_type string, archive string"
    raw = spark.createDataFrame([(*row, "response", "x") for row in rows], schema)
    assert [tuple(r) for r in web.dead_links(raw).collect()] == [("http://a.test/gone", 404, 3, 2)]
    assert web.dead_links(raw.limit(0)).count() == 0


def test_each_link_is_resolved_once(spark):
    schema = "record_id string, target_uri string, warc_date timestamp, http_head string, body string, warc_type string, archive string"
    raw = spark.createDataFrame([], schema)
    alone = raw.select(resolve_url(F.col("body"), F.col("target_uri")))
    splits = [df._jdf.queryExecution().optimizedPlan().toString().count("(//[^/?#]*)?") for df in (alone, web.dead_links(raw))]
    assert 0 < splits[1] <= splits[0], splits
