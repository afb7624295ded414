"""Archives, CSV files and batch jobs, run on files that the tests write."""

import gzip

import pytest
from pyspark.sql import functions as F

from loomkit.functions.html import anchor_hrefs, anchor_tags
from loomkit.functions.web import crawl_of
from loomkit.operators import tabular, web
from loomkit.plans import jobs
from loomkit.sources.csv import read_csv_text
from loomkit.sources.warc import read_warc


def record(kind, name, block, length=None):
    length = len(block) if length is None else length
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n"
    head += "" if length == "missing" else f"Content-Length: {length}\r\n"
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>hello</p>"


def test_archives_keep_exactly_the_valid_records(spark, tmp_path):
    crawl = tmp_path / "crawl-1"
    crawl.mkdir()
    long_request = b"GET /" + b"q" * 3000 + b" HTTP/1.1\r\nHost: a.test\r\n\r\n"
    whole = [record("response", "ok", PAGE), record("response", "negative", PAGE, -1), record("response", "none", PAGE, "missing"), record("request", "long", long_request)]
    (crawl / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, [b"junk before\r\n", *whole])))
    cut = gzip.compress(record("response", "first", PAGE)) + gzip.compress(record("response", "cut", PAGE * 50))[:-30]
    (crawl / "b.warc.gz").write_bytes(cut)
    for path in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}/"):
        rows = {r["record_id"].strip("<>"): r for r in read_warc(spark, path).withColumn("crawl", crawl_of(F.col("archive"))).collect()}
        assert set(rows) == {"ok", "long", "first"}
        assert rows["ok"]["body"] == "<p>hello</p>"
        assert rows["long"]["http_head"].startswith("GET /qqq") and not rows["long"]["body"]
        assert {r["crawl"] for r in rows.values()} == {"crawl-1"}


@pytest.mark.parametrize(
    "body, expected",
    [
        ("<![foo[ x ]]><a href=1>", ["1"]),
        ("<title><a href=x></title><textarea><a href=x></textarea><iframe><a href=x></iframe><a href=2>", ["2"]),
        ('<a href="?a=1&copy=2&amp;b&copy;&copyx">', ["?a=1&copy=2&b©&copyx"]),
        ("<!--><a href=3><!-- <a href=x> --><A HREF='4' >", ["3", "4"]),
        ('<img alt="<a href=x>"><a title=it\'s class="a>b" href = "5" href=6>', ["5"]),
        ("<abbr href=x><a name=q><link href=x><a href>", [""]),
        ("<script><a href=x>", []),
        ("<script><!--<script></script><a href=x>--></script><a href=7>", ["7"]),
        ("<script><!-- <script><a href=x></script></script><a href=8><script><!--></script><a href=9>", ["8", "9"]),
        ("<script><!--<scripts></script><a href=10><!--<script>--><a href=11>", ["10", "11"]),
        ("<script>" + "a<b-->c<!- " * 20_000 + "<a href=x></SCRIPT ><a href=12>", ["12"]),
        ("<a href=13><plaintext><a href=x></plaintext><a href=x>", ["13"]),
        (None, []),
    ],
)
def test_anchors_read_as_a_browser_does(spark, body, expected):
    pages = spark.createDataFrame([(body,)], "body string").select(anchor_tags(F.col("body")).alias("tags"))
    assert pages.select(anchor_hrefs("tags")).first()[0] == expected


def test_csv_keeps_quotes_breaks_backslashes_and_long_ids(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text(',name,hp\n9007199254740993,"The ""Big"" One, x",45.9\n2,a\\\\b,\n3,"two\nlines",7\n')
    rows = {r["entry_id"]: r for r in tabular.cast_columns(read_csv_text(spark, str(path), multi_line=True), {"entry_id": "bigint", "hp": "int"}).collect()}
    assert {i: (r["name"], r["hp"]) for i, r in rows.items()} == {9007199254740993: ('The "Big" One, x', 45), 2: ("a\\\\b", None), 3: ("two\nlines", 7)}


def test_text_counts_write_sorted_lines_and_refuse_to_overwrite(spark, tmp_path):
    source, out = tmp_path / "in.txt", tmp_path / "out"
    source.write_text("The cat\n\nthou the\n")
    jobs.term_count_job(spark, str(source), str(out), ["thou", "The"])
    lines = [line for part in sorted(out.glob("part-*")) for line in part.read_text().splitlines()]
    assert lines == sorted(lines) and {line.split("\t")[1] for line in lines} == {"1", "2"}
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.term_count_job(spark, str(source), str(out), ["thou"])


def test_link_reduction_replaces_its_output_and_takes_no_edges(spark, tmp_path):
    edges, out = str(tmp_path / "edges"), str(tmp_path / "inlinks")
    rows = [("a.test", 2020, "b.test")] * 3 + [("a.test", 2021, "c.test")]
    jobs.write_edges(spark.createDataFrame(rows, "domain string, year int, link string"), edges)
    jobs.reduce_links_job(spark, edges, out, 2)
    assert [tuple(r) for r in jobs.read_inlinks(spark, out).collect()] == [("b.test", 3, 2020)]
    jobs.write_edges(spark.createDataFrame([], "domain string, year int, link string"), edges)
    jobs.reduce_links_job(spark, edges, out, 2)
    assert jobs.read_inlinks(spark, out).collect() == []


def test_crawls_added_to_the_store_one_by_one(spark, tmp_path):
    store = str(tmp_path / "store")

    def add(crawl, *edges):
        jobs.add_crawl(spark.createDataFrame(edges, "link string, year int"), crawl, store)
        return {tuple(r) for r in jobs.stored_inlinks(spark, store).collect()}

    assert add("c1") == set()
    assert add("c1", ("a", 2020), ("a", 2020), ("b", 2021)) == {("a", 2020, 2, 1), ("b", 2021, 1, 1)}
    kept = {path: path.stat().st_mtime_ns for path in (tmp_path / "store").rglob("*.parquet")}
    assert add("c2", ("a", 2020), ("A", 2020)) == {("a", 2020, 3, 2), ("A", 2020, 1, 1), ("b", 2021, 1, 1)}
    assert all(path.stat().st_mtime_ns == at for path, at in kept.items())
    # The first crawl again, now without its link of 2021.
    assert add("c1", ("a", 2020)) == {("a", 2020, 2, 2), ("A", 2020, 1, 1)}
    assert add("c1") == {("a", 2020, 1, 1), ("A", 2020, 1, 1)}


def test_a_stored_crawl_ranks_sites_without_archives(spark, tmp_path):
    crawl, store, out = tmp_path / "crawl-1", str(tmp_path / "store"), str(tmp_path / "top")
    crawl.mkdir()
    page = PAGE + b"<a href=http://x.ones.test/><a href=http://y.ones.test/><a href=http://twos.test/>"
    named = record("response", "p", page).replace(b"WARC-Type", b"WARC-Target-URI: http://home.test/\r\nWARC-Type")
    (crawl / "a.warc.gz").write_bytes(gzip.compress(named))
    jobs.add_crawl_job(spark, str(crawl), store, "crawl-1")
    assert {r["domain"] for r in jobs.stored_inlinks(spark, store).collect()} == {"x.ones.test", "y.ones.test", "twos.test"}
    jobs.write_by_year(jobs.stored_inlinks(spark, store).select("domain", "amount", "year"), str(tmp_path / "inlinks"), jobs.INLINK_SCHEMA)
    jobs.rank_sites_job(spark, str(tmp_path / "inlinks"), out)
    assert [tuple(r) for r in spark.read.parquet(out).orderBy("rank").select("top_level", "links").collect()] == [("ones.test", 2), ("twos.test", 1)]


def test_pagerank_that_does_not_converge_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "domain string, link string")
    with pytest.raises(RuntimeError, match="converge"):
        web.host_pagerank(edges, max_iter=1)
