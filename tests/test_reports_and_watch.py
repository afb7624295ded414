"""Word ties and weights, crawl reports, type matchups and the sales watch against plain Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loomkit.operators import sales as sale_ops
from loomkit.operators import tabular, text, web
from loomkit.plans import jobs as batch_jobs
from loomkit.plans import streams
from loomkit.plans import text as text_plans
from loomkit.streaming import market
from loomkit.streaming import sales as stream_jobs

LINES = [("a", "the cat the dog"), ("a", "the cat"), ("a", "Cat? dog!"), ("b", "a bird the"), ("b", "the cat"), ("c", " -- "), ("d", "")]
UTC = dt.timezone.utc


def tokens(line):
    return [w for w in (re.sub(r"[^a-z0-9_]", "", p) for p in line.lower().split(" ")) if w]


@pytest.fixture(scope="module")
def tokenized(spark):
    return text.with_tokens(spark.createDataFrame(LINES, "work string, line string"))


@pytest.mark.parametrize("k", [2, 10])
def test_word_associates(tokenized, k):
    held, together = Counter(), Counter()
    for _, line in LINES:
        words = sorted(set(tokens(line)))
        held.update(words)
        together.update(combinations(words, 2))
    ties = defaultdict(list)
    for (a, b), n in together.items():
        strength = Fraction(2 * n, held[a] + held[b])
        ties[a].append((-strength, -n, b))
        ties[b].append((-strength, -n, a))
    expected = {(w, rank, other, -n, float(-s)) for w, found in ties.items() for rank, (s, n, other) in enumerate(sorted(found)[:k], 1)}
    assert {tuple(r) for r in text.word_associates(tokenized, k).collect()} == expected


def test_words_are_ranked_where_their_pairs_are_counted(tokenized, monkeypatch):
    expected = {tuple(r) for r in text.word_associates(tokenized, 2).collect()}
    # No word is common, so all of them move with their partners.
    monkeypatch.setattr(text, "COMMON_ONE_IN", 1, raising=False)
    found = text.word_associates(tokenized, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(word#", plan)) == 2, plan
    assert {tuple(r) for r in found.collect()} == expected


def test_fractions_of_large_counts_keep_their_order(spark):
    pairs = [(n, n + m) for n in (1, 3, 10**6, 7 * 10**9, 10**17) for m in (0, 1, 2, n)]
    rows = spark.createDataFrame(pairs, "part long, whole long").select("part", "whole", text.fraction_to_order(F.col("part"), F.col("whole"))).collect()
    assert [r[2] for r in rows] == [(part << 60) // whole for part, whole in pairs]


def test_work_term_weights(tokenized):
    counts = Counter((work, word) for work, line in LINES for word in tokens(line))
    works = Counter(word for _, word in counts)
    rows = text.work_term_weights(tokenized).collect()
    assert {(r["work"], r["word"]): (r["n"], r["n_works"]) for r in rows} == {key: (n, works[key[1]]) for key, n in counts.items()}
    assert all(math.isclose(r["weight"], r["n"] * math.log(4 / r["n_works"])) for r in rows)


def test_count_files_read_back_byte_for_byte(spark, tmp_path):
    lines = spark.createDataFrame([("The thou\tmy",), ("and AND \U0001f600\r",), ("",)], "line string").repartition(3)
    lines.write.parquet(str(tmp_path / "corpus_lines.parquet"))
    found = dict(map(tuple, text_plans.counts_text_write(spark, str(tmp_path), ["thou", "And", "my", "The", "none"]).collect()))
    assert found == {"char_count_job": "Characters\t21\n", "term_count_job": "And\t2\nThe\t1\nmy\t1\nthou\t1\n"}
    out = str(tmp_path / "none")
    batch_jobs.write_term_counts(lines, out, ["none"])
    assert batch_jobs.read_key_counts(spark, out).collect() == [("",)]


def test_type_matchups(spark):
    rows = [(2.0, 0.5, 1.0), (2.0, 1.0, None), (0.5, 0.5, 2.0)]
    df = spark.createDataFrame(rows, "against_water float, against_bug float, against_fire float")
    found = {tuple(r) for r in tabular.type_matchups(df, ("water", "bug", "fire")).collect()}
    assert found == {("bug", "fire", 0, 2, 1), ("bug", "water", 1, 1, 1), ("fire", "water", 1, 2, 0)}
    assert {tuple(r)[2:] for r in tabular.type_matchups(df.limit(0), ("water", "bug", "fire")).collect()} == {(0, 0, 0)}


def test_link_changes_between_crawls(spark):
    archives = spark.createDataFrame([(f"{c}/x.warc.gz",) for c in "1234"], "archive string")
    edges = [("1", "a", "t"), ("1", "b", "t"), ("1", "b", "t"), ("2", "b", "t"), ("2", "c", "t"), ("2", "c", "u"), ("4", "c", "t")]
    edges = spark.createDataFrame([(f"{c}/y.warc.gz", a, b) for c, a, b in edges], "archive string, domain string, link string")
    found = {tuple(r) for r in web.crawl_link_changes(edges, archives).collect()}
    assert found == {("2", "t", 1, 1, 1), ("2", "u", 0, 1, 0), ("3", "t", 0, 0, 2), ("3", "u", 0, 0, 1), ("4", "t", 0, 1, 0)}
    assert web.crawl_link_changes(edges, archives.where("archive LIKE '1%'")).collect() == []


def test_site_report_reads_stored_links_and_replaces_its_output(spark, tmp_path):
    stored, out = str(tmp_path / "inlinks"), str(tmp_path / "report")
    rows = [("b.site.test", 5, 0), ("b.site.test", 2, 2020), ("a.site.test", 7, 2019), ("Site.test", 1, 0), ("x", 9, 2020)]
    for kept, expected in ((rows, {("site.test", 2, 3, 14, 2019, 2020, "a.site.test", 7), ("Site.test", 1, 1, 1, None, None, "Site.test", 1)}), ([], set())):
        links = spark.createDataFrame(kept, "domain string, amount long, year int")
        batch_jobs.write_by_year(links, stored, batch_jobs.INLINK_SCHEMA)
        batch_jobs.site_report_job(spark, stored, out)
        assert {tuple(r) for r in spark.read.parquet(out).collect()} == expected


def test_crawl_index(spark):
    day = [dt.datetime(2026, 1, d, tzinfo=UTC) for d in (1, 2, 3)]
    ok = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    rows = [
        (1, "response", "u", day[0], "x", ok),
        (1, "response", "u", day[0], "x", ok),
        (2, "response", "u", day[1], "y", "HTTP/1.1 404\r\nServer: s\r\n"),
        (3, "response", "u", day[1], "z", None),
        (4, "request", "u", day[2], "z", ok),
        (5, "response", None, day[2], "z", ok),
        (6, "response", "u/", day[2], "z", ok),
    ]
    raw = spark.createDataFrame(rows, "record_id long, warc_type string, target_uri string, warc_date timestamp, archive string, http_head string")
    found = {r["url"]: (r["n_captures"], r["first_seen"].day, r["last_seen"].day, *r[4:]) for r in web.crawl_index(raw).collect()}
    assert found == {"u": (3, 1, 2, 3, "z", None, None), "u/": (1, 3, 3, 6, "z", 200, "text/html")}


def sale(number, hour, value):
    return number, "f", dt.datetime(2027, 2, 14, tzinfo=UTC) + dt.timedelta(hours=hour), value


# Invented sale lines: history, then live ones that are cheap, dear, malformed and late.
FIRST = [sale(1, 1, "Tin Dagger was sold for 10gp"), sale(2, 1.5, "Tin Dagger was sold for 21gp"), sale(3, 2, "hello"), sale(4, 25, "relay: Tin Dagger was sold for 7gp")]
SECOND = [sale(5, 26, "Tin Dagger was sold for 5gp"), sale(6, 26, "Tin Dagger was sold for 90gp"), sale(7, 1.2, "Tin Dagger was sold for 2gp"), sale(7, 1.2, "Tin Dagger was sold for 2gp")]


def write_feed(spark, rows, path, mode="append"):
    spark.createDataFrame(rows, stream_jobs.FEED_SCHEMA).coalesce(1).write.mode(mode).parquet(path)


def test_sales_watch_resumes_with_frozen_averages(spark, tmp_path):
    feed, folder = str(tmp_path / "feed"), str(tmp_path / "market")
    for rows in (FIRST, SECOND):
        write_feed(spark, rows, feed)
        stream_jobs.stop_after(market.start_capture(stream_jobs.feed_stream(spark, feed), folder, available_now=True))
        stream_jobs.stop_after([market.start_alerts(stream_jobs.feed_stream(spark, feed), folder, available_now=True).query])
    found = {tuple(r) for r in market.daily_report(spark, folder).collect()}
    # The average stays 15, although later lines bring a cheaper sale from before the cutoff.
    assert found == {(dt.date(2027, 2, 14), 5, 4, 1, 0, 0), (dt.date(2027, 2, 15), 3, 2, 1, 2, 18)}
    assert [r["value"] for r in spark.read.parquet(f"{folder}/quarantine").orderBy("msg_id").collect()] == [FIRST[2][3], FIRST[3][3]]


def test_capture_stops_after_its_time_and_failures_are_raised(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_feed(spark, FIRST, feed)
    queries = market.start_capture(stream_jobs.feed_stream(spark, feed), str(tmp_path / "market"))
    stream_jobs.stop_after(queries, seconds=1)
    assert not any(q.isActive for q in queries)

    def fail(batch, batch_id):
        raise ValueError("sink is full")

    failing = stream_jobs.keep_batches(stream_jobs.feed_stream(spark, feed), str(tmp_path / "s"), str(tmp_path / "c"), fail, available_now=True)
    with pytest.raises(Exception, match="sink is full"):
        stream_jobs.stop_after([failing])


def test_candles_count_late_lines_once_over_restarts(spark, tmp_path):
    feed, sink, checkpoint = (str(tmp_path / name) for name in ("feed", "sink", "checkpoint"))
    for rows in (FIRST, SECOND):
        write_feed(spark, rows, feed)
        stream_jobs.run_bounded(stream_jobs.price_candles(stream_jobs.feed_stream(spark, feed), sink, checkpoint, available_now=True))
    hours = stream_jobs.latest_candles(spark, sink).withColumn("hour_start", F.hour("hour_start")).collect()
    assert {tuple(r) for r in hours} == {("Tin", "Dagger", 1, 4, 10, 21, 2, 21, 35), ("Tin", "Dagger", 2, 2, 5, 90, 5, 90, 95)}


@pytest.mark.parametrize("rows", [FIRST + SECOND, FIRST[:2], FIRST[:1], []])
def test_broken_off_batch_is_delivered_again(spark, tmp_path, rows):
    write_feed(spark, rows, str(tmp_path / "trade_messages.parquet"))
    found = streams.stream_lines(spark, str(tmp_path)).collect()
    assert Counter((r["msg_id"], r["value"]) for r in found) == Counter((r[0], r[3]) for r in rows)
    batches = {r["batch_id"]: r["deliveries"] for r in found}
    assert batches == {n: 1 + (n == min(1, len(batches) - 1)) for n in range(len(batches))}
    assert len(batches) >= min(2, len(rows))


def test_sales_and_unparsed_lines_make_up_the_feed(spark):
    feed = spark.createDataFrame([*FIRST, sale(9, 1, None)], stream_jobs.FEED_SCHEMA)
    assert sale_ops.well_formed(feed).count() + sale_ops.unparsed(feed).count() == feed.count()
