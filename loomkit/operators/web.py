"""Web-crawl operators: typed records, response pages, cross-host links, in-link counts, sites.

The link pipeline is narrow from records to edges: filters on WARC type and headers run first,
only the page key columns and the body reach the HTML tokenizer, and every page keeps its own
row until its anchors are exploded, so duplicate records and repeated anchors all count. The
only shuffles are the grouped counts over edges, which aggregate partially on the map side,
so a host that draws a large share of all links costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.functions.arrays import explode_present
from loomkit.functions.casts import strip_ws
from loomkit.functions.html import anchor_hrefs, anchor_tags
from loomkit.functions.web import crawl_of, header_map, http_status, is_http, page_year, resolve_url, site_of, url_host, url_key
from loomkit.operators.topk import ranked_top_k
from loomkit.session import stage_bucketed_table, stage_table

EDGE_COLUMNS = ("domain", "year", "link")


def parse_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed records from raw ones (``warc_type``, ``target_uri``, ``http_head``, ``body``).

    ``has_content_headers`` marks a record with an HTTP head, ``is_http`` one whose head starts
    with a status or request line, and ``http_headers`` maps lower-cased header names to values.
    """
    head = F.col("http_head")
    return raw.select(
        *keep,
        "record_id",
        "warc_type",
        F.col("target_uri").alias("url"),
        head.isNotNull().alias("has_content_headers"),
        is_http(head).alias("is_http"),
        header_map(head).alias("http_headers"),
        "body",
    )


def http_responses(records: DataFrame) -> DataFrame:
    """HTTP responses that have content headers and declare any content type."""
    return records.where(
        (F.col("warc_type") == F.lit("response"))
        & F.col("has_content_headers")
        & F.col("is_http")
        & F.map_contains_key("http_headers", "content-type")
    )


def url_domains(pages: DataFrame, url_col: str = "url", out: str = "domain") -> DataFrame:
    """Add each page's host (without one leading 'www.') and drop pages without one."""
    return pages.withColumn(out, url_host(F.col(url_col))).where(F.col(out).isNotNull())


def page_years(pages: DataFrame, out: str = "year") -> DataFrame:
    """Add the page's year: Last-Modified, else Date, else 0."""
    return pages.withColumn(out, page_year(F.col("http_headers")))


def page_hrefs(pages: DataFrame, keep: Sequence[str] = ("record_id",), pos: str | None = None) -> DataFrame:
    """One row per anchor with an href in each page body, repeats included, numbered as ``pos`` if given."""
    tags = explode_present(pages, F.array(anchor_tags(F.col("body"))), "_tags", keep=keep).where(F.size("_tags") > 0)
    with_hrefs = tags.select(*keep, anchor_hrefs(F.col("_tags")).alias("_hrefs"))
    # A plain explode would let the optimizer push an inferred size filter below this projection
    # and read the tags twice per page.
    return explode_present(with_hrefs, F.col("_hrefs"), "href", keep=keep, pos=pos)


def external_links(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The cross-host edge table ``(domain, year, link)`` from typed records.

    Links are the hosts of the anchors as written (relative links have none); a link to the
    page's own host, compared exactly, is dropped. Columns in ``keep`` ride along per edge.
    """
    pages = url_domains(page_years(http_responses(records)))
    anchors = page_hrefs(pages, keep=(*keep, "domain", "year"))
    # The generator keeps the filter from parsing each URL again.
    links = explode_present(anchors, F.array(url_host(F.col("href"))), "link", keep=(*keep, "domain", "year"))
    return links.where(F.col("link") != F.col("domain"))


def inlink_counts(edges: DataFrame, min_links: int = 100) -> DataFrame:
    """Edges per target host and year, keeping counts of at least ``min_links``."""
    counts = edges.groupBy("link", "year").agg(F.count(F.lit(1)).alias("amount"))
    return counts.where(F.col("amount") >= min_links).select(
        F.col("link").alias("domain"), "year", "amount"
    )


def site_suffix(inlinks: DataFrame, pattern: str | None = None) -> DataFrame:
    """Add ``top_level``, the site pattern's match in the host; hosts without one drop out."""
    site = site_of(F.col("domain")) if pattern is None else site_of(F.col("domain"), pattern)
    return inlinks.withColumn("top_level", site).where(F.col("top_level").isNotNull())


def grouped_count(df: DataFrame, keys: Sequence[str], column: str | None = None, name: str = "n") -> DataFrame:
    """Rows (or non-null ``column`` values) per key."""
    value = F.count(F.lit(1)) if column is None else F.count(column)
    return df.groupBy(*keys).agg(value.alias(name))


def year_histogram(inlinks: DataFrame) -> DataFrame:
    """Host-year rows per year, newest first."""
    return grouped_count(inlinks, ["year"]).orderBy(F.desc("year"))


def site_host_count(sites: DataFrame, site: str) -> DataFrame:
    """Host-year rows of one site; no row when the site is absent."""
    return grouped_count(sites.where(F.col("top_level") == F.lit(site)), ["top_level"])


def top_sites(sites: DataFrame, k: int = 20) -> DataFrame:
    links = sites.groupBy("top_level").agg(F.sum("amount").cast("long").alias("links"))
    return ranked_top_k(links, k, [F.desc("links"), F.asc("top_level")])


def top_site_years(sites: DataFrame, k: int = 20) -> DataFrame:
    links = sites.groupBy("top_level", "year").agg(F.sum("amount").cast("long").alias("links"))
    return ranked_top_k(links, k, [F.desc("links"), F.asc("top_level"), F.asc("year")])


def top_sites_by_hosts(sites: DataFrame, k: int = 20) -> DataFrame:
    """Sites by host-year rows; a host passing the threshold in several years counts each time."""
    counts = grouped_count(sites, ["top_level"])
    return ranked_top_k(counts, k, [F.desc("n"), F.asc("top_level")])


def site_distinct_hosts(sites: DataFrame) -> DataFrame:
    """Distinct hosts per site, whatever their years."""
    return sites.groupBy("top_level").agg(F.count_distinct("domain").alias("n_hosts"))


def registrable_sites(inlinks: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``site``: the longest matching suffix of the lower-cased host plus one label.

    Each host yields itself and its suffixes (one per label boundary, so a handful per row); an
    equi-join against the suffix table finds the matching ones and the longest wins. A host that
    is itself a listed suffix has no site, and hosts matching none drop out. The suffix table is joined by size: the planner
    broadcasts it when it is small and shuffles otherwise.
    """
    labels = F.split(F.lower(F.col("domain")), r"\.")
    rows = inlinks.select("domain", "year", "amount", labels.alias("_labels"))
    candidates = rows.select(
        "domain",
        "year",
        "amount",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.size("_labels")),
                lambda i: F.struct(
                    F.array_join(F.slice("_labels", i, F.size("_labels")), ".").alias("suffix"),
                    F.when(i > 1, F.array_join(F.slice("_labels", i - 1, F.size("_labels")), ".")).alias(
                        "site"
                    ),
                ),
            )
        ).alias("_pos", "_c"),
    )
    matched = candidates.select("domain", "year", "amount", "_pos", "_c.suffix", "_c.site").join(
        suffixes.select("suffix"), "suffix"
    )
    best = matched.groupBy("domain", "year", "amount").agg(F.min_by("site", "_pos").alias("site"))
    return best.where(F.col("site").isNotNull())


def top_sites_by_suffix_table(inlinks: DataFrame, suffixes: DataFrame, k: int = 20) -> DataFrame:
    sites = registrable_sites(inlinks, suffixes)
    links = sites.groupBy("site").agg(F.sum("amount").cast("long").alias("links"))
    return ranked_top_k(links, k, [F.desc("links"), F.asc("site")])


def inlink_trends_by_crawl(edges: DataFrame, min_links: int = 100) -> DataFrame:
    """Edges per crawl and target host over all years, keeping counts of at least ``min_links``.

    ``edges`` carries the ``archive`` of each edge's record.
    """
    tagged = edges.select(crawl_of(F.col("archive")).alias("crawl"), "link")
    counts = tagged.groupBy("crawl", "link").agg(F.count(F.lit(1)).alias("amount"))
    return counts.where(F.col("amount") >= min_links).select("crawl", F.col("link").alias("domain"), "amount")


def crawl_link_changes(edges: DataFrame, archives: DataFrame) -> DataFrame:
    """Per crawl but the first, and per target host: linking hosts kept, gained and lost since the crawl before.

    ``edges`` carries the ``archive`` of each edge's record; ``archives`` names all of them, also
    those without links. Every link counts for its own crawl and for the comparison with the next one,
    so two grouped counts do the work of a join.
    """
    by_name = Window.orderBy("crawl")
    crawls = archives.select(crawl_of(F.col("archive")).alias("crawl")).distinct()
    # One row per crawl, so a single ordered pass over them is small.
    crawls = stage_table(crawls.select("crawl", F.row_number().over(by_name).alias("place"), F.lead("crawl").over(by_name).alias("next")), "crawls")
    seen = edges.select(crawl_of(F.col("archive")).alias("crawl"), "domain", "link").distinct().join(crawls, "crawl")
    own = F.struct(F.when(F.col("place") > 1, F.col("crawl")).alias("crawl"), F.lit(True).alias("later"))
    after = F.struct(F.col("next").alias("crawl"), F.lit(False).alias("later"))
    sides = seen.select("domain", "link", F.inline(F.array(own, after))).where(F.col("crawl").isNotNull())
    sources = sides.groupBy("crawl", "link", "domain").agg(F.bool_or("later").alias("now"), F.bool_or(~F.col("later")).alias("before"))
    return sources.groupBy("crawl", F.col("link").alias("domain")).agg(
        F.count_if(F.col("now") & F.col("before")).alias("kept"),
        F.count_if(~F.col("before")).alias("gained"),
        F.count_if(~F.col("now")).alias("lost"),
    )


def site_report(sites: DataFrame) -> DataFrame:
    """Per ``top_level``: its hosts, links, first and last known year, and its most linked host."""
    year = F.when(F.col("year") != 0, F.col("year"))
    hosts = sites.groupBy("top_level", "domain").agg(
        F.count(F.lit(1)).alias("years"), F.sum("amount").alias("links"), F.min(year).alias("first_year"), F.max(year).alias("last_year")
    )
    top = F.min(F.struct((-F.col("links")).alias("fewer"), "domain"))
    report = hosts.groupBy("top_level").agg(
        F.count(F.lit(1)).alias("n_hosts"),
        F.sum("years").alias("n_host_years"),
        F.sum("links").alias("links"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        top.alias("top"),
    )
    return report.select(
        "top_level", "n_hosts", "n_host_years", "links", "first_year", "last_year",
        F.col("top.domain").alias("top_host"), (-F.col("top.fewer")).alias("top_host_links"),
    )


def crawl_index(raw: DataFrame) -> DataFrame:
    """Per captured URL: how often and when it was captured, and the place and kind of its latest capture.

    Captures are the responses with a URL among raw records; copies of a record count once. The
    HTTP head is read where the record lies, so neither heads nor bodies are shuffled.
    """
    captures = raw.where((F.col("warc_type") == "response") & F.col("target_uri").isNotNull()).select(
        F.col("target_uri").alias("url"),
        "record_id",
        "warc_date",
        "archive",
        http_status(F.col("http_head")).alias("status"),
        header_map(F.col("http_head"))["content-type"].alias("content_type"),
    )
    details = ("warc_date", "record_id", "archive", "status", "content_type")
    once = captures.groupBy("url", "record_id").agg(F.max(F.struct(*details)).alias("capture"))
    return (
        once.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("n_captures"),
            F.min("capture.warc_date").alias("first_seen"),
            F.max("capture.warc_date").alias("last_seen"),
            F.max("capture").alias("latest"),
        )
        .select("url", "n_captures", "first_seen", "last_seen", *[f"latest.{c}" for c in details[1:]])
    )


def dead_links(raw: DataFrame) -> DataFrame:
    """Per URL whose latest capture failed (status 400 or more): the links that other pages still have to it.

    The failed URLs are few, so links are matched with them first. Only what is left is shuffled again to
    count the copies of a record once and add up by URL.
    """
    failed = crawl_index(raw).where("status >= 400").select("url", "status", url_key(F.col("url")).alias("key"))
    failed = stage_table(failed, "failed-urls")
    pages = http_responses(parse_records(raw)).where(F.col("url").isNotNull()).withColumnRenamed("url", "page")
    hrefs = page_hrefs(pages, keep=("record_id", "page"), pos="at")
    # A column of its own, as the key refers to the target many times and each time would resolve it again.
    targets = hrefs.withColumn("target", resolve_url(strip_ws(F.col("href")), F.col("page")))
    # The generator keeps the join from working out each key again.
    links = explode_present(targets, F.array(url_key(F.col("target"))), "key", keep=("record_id", "page", "at"))
    found = links.join(failed, "key").where(F.col("page") != F.col("url")).select("url", "status", "page", "record_id", "at").distinct()
    by_page = found.groupBy("url", "status", "page").agg(F.count("*").alias("links"))
    return by_page.groupBy("url", "status").agg(F.sum("links").alias("n_links"), F.count("*").alias("n_pages"))


def approx_distinct_linking_hosts(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct source hosts per target host.

    Each task folds its edges into one HyperLogLog sketch per target (2^lg_k buckets, relative
    error about 0.8% at 14, exact for small counts), and only sketches cross the network.
    """
    sketch = F.hll_sketch_agg(F.col("domain"), lg_k)
    return edges.groupBy("link").agg(F.hll_sketch_estimate(sketch).alias("n_sources_est")).select(
        F.col("link").alias("domain"), "n_sources_est"
    )


def host_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    partitions: int | None = None,
    stage_every: int = 10,
) -> DataFrame:
    """PageRank of hosts over the weighted host graph of ``edges`` (power iteration).

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N)``, where ``D`` is the rank held by
    hosts without out-links. Edge weights are aggregated once into normalized shares, plus one
    zero-share self row per host that carries its old rank and out-link flag forward. The share
    table is written once as a table bucketed by source host, so each step shuffles only the rank
    table (one row per host) to meet it, never the shares; the per-target sums are combined
    before their shuffle. The rank table is written out every ``stage_every`` steps to cut the
    lineage, so a lost executor recomputes at most that many steps. Iteration stops when the L1
    change falls below ``tol``; it is an error if ``max_iter`` steps do not get there.
    """
    spark = edges.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weights = edges.groupBy(F.col("domain").alias("src"), F.col("link").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    weights = stage_table(weights, "pagerank-weights")
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = weights.join(out_weight, "src").select(
        F.col("src").alias("node"), "dst", (F.col("w") / F.col("out_w")).alias("share"), F.lit(False).alias("self")
    )
    nodes = (
        weights.select(F.col("src").alias("node"))
        .union(weights.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_out")), "node", "left")
        .select("node", F.coalesce("_out", F.lit(False)).alias("has_out"))
    )
    nodes = stage_table(nodes, "pagerank-nodes")
    self_rows = nodes.select("node", F.col("node").alias("dst"), F.lit(0.0).alias("share"), F.lit(True).alias("self"))
    shares = stage_bucketed_table(shares.unionByName(self_rows), "pagerank-shares", parts, "node")
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("host"), F.lit(0.0).alias("rank"))
    ranks = stage_table(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")), "pagerank-ranks")
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    held = None
    for step in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        stepped = (
            ranks.join(shares, "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                F.sum(F.col("rank") * F.col("share")).alias("_c"),
                F.max(F.when(F.col("self"), F.col("rank"))).alias("_old"),
                F.max(F.when(F.col("self"), F.col("has_out"))).alias("has_out"),
            )
            .select("node", "has_out", (F.lit(base) + F.lit(damping) * F.col("_c")).alias("rank"), "_old")
        )
        if step % stage_every == 0:
            stepped = stage_table(stepped, "pagerank-ranks")
        else:
            stepped = stepped.persist(StorageLevel.MEMORY_AND_DISK)
        change, dangling = stepped.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        if held is not None:
            held.unpersist()
        held = stepped if step % stage_every else None
        ranks = stepped.drop("_old")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge to {tol} in {max_iter} steps; the last changed by {change}")
    return ranks.select(F.col("node").alias("host"), "rank")
