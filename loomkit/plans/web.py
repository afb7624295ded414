"""Web-crawl queries over the ``crawl_records`` and ``host_suffixes`` tables of a data folder.

Records are typed by ``parse_records``; the edge table and everything built on it follow the
link pipeline of ``operators.web``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.web import crawl_of
from loomkit.operators import host_graph
from loomkit.operators import web as ops
from loomkit.plans.jobs import add_crawl, read_inlinks, reduce_links_job, site_report_job, stored_inlinks, write_crawl_index, write_dead_links, write_edges
from loomkit.session import scratch_path
from loomkit.sources.tables import read_table

RECORDS = "crawl_records"
SUFFIXES = "host_suffixes"
MIN_LINKS = 100


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    raw = raw_records(spark, data_dir).select(*keep, "record_id", "warc_type", "target_uri", "http_head", "body")
    return ops.parse_records(raw, keep=keep)


def warc_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir)


def http_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.http_responses(records(spark, data_dir)).select("record_id", "url")


def url_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = ops.http_responses(records(spark, data_dir)).select("record_id", "url")
    return ops.url_domains(pages)


def page_years(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = ops.http_responses(records(spark, data_dir))
    return ops.page_years(pages).select("record_id", "year")


def page_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_hrefs(ops.http_responses(records(spark, data_dir)))


def external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.external_links(records(spark, data_dir))


def inlink_counts(spark: SparkSession, data_dir: str, min_links: int = MIN_LINKS) -> DataFrame:
    return ops.inlink_counts(external_links(spark, data_dir), min_links)


def site_suffix(spark: SparkSession, data_dir: str, min_links: int = MIN_LINKS) -> DataFrame:
    return ops.site_suffix(inlink_counts(spark, data_dir, min_links))


def year_histogram(spark: SparkSession, data_dir: str, min_links: int = MIN_LINKS) -> DataFrame:
    return ops.year_histogram(inlink_counts(spark, data_dir, min_links))


def site_host_count(
    spark: SparkSession, data_dir: str, site: str = "hubsite.test", min_links: int = MIN_LINKS
) -> DataFrame:
    return ops.site_host_count(site_suffix(spark, data_dir, min_links), site)


def top_sites(spark: SparkSession, data_dir: str, k: int = 20, min_links: int = MIN_LINKS) -> DataFrame:
    return ops.top_sites(site_suffix(spark, data_dir, min_links), k)


def top_site_years(spark: SparkSession, data_dir: str, k: int = 20, min_links: int = MIN_LINKS) -> DataFrame:
    return ops.top_site_years(site_suffix(spark, data_dir, min_links), k)


def top_sites_by_hosts(spark: SparkSession, data_dir: str, k: int = 20, min_links: int = MIN_LINKS) -> DataFrame:
    return ops.top_sites_by_hosts(site_suffix(spark, data_dir, min_links), k)


def site_distinct_hosts(spark: SparkSession, data_dir: str, min_links: int = MIN_LINKS) -> DataFrame:
    return ops.site_distinct_hosts(site_suffix(spark, data_dir, min_links))


def top_sites_by_suffix_table(
    spark: SparkSession, data_dir: str, k: int = 20, min_links: int = MIN_LINKS
) -> DataFrame:
    suffixes = read_table(spark, data_dir, SUFFIXES)
    return ops.top_sites_by_suffix_table(inlink_counts(spark, data_dir, min_links), suffixes, k)


def inlink_trends_by_crawl(spark: SparkSession, data_dir: str, min_links: int = MIN_LINKS) -> DataFrame:
    edges = ops.external_links(records(spark, data_dir, keep=("archive",)), keep=("archive",))
    return ops.inlink_trends_by_crawl(edges, min_links)


def approx_distinct_linking_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_linking_hosts(external_links(spark, data_dir))


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.host_pagerank(external_links(spark, data_dir).select("domain", "link"))


def host_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_graph.host_cores(external_links(spark, data_dir).select("domain", "link"))


def host_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_graph.host_triangles(external_links(spark, data_dir).select("domain", "link"))


def inlink_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-link store after every crawl was added on its own, and the first of them once more."""
    store, crawl = scratch_path(spark, "inlink-store"), crawl_of(F.col("archive"))
    # One name per crawl.
    crawls = sorted(r[0] for r in raw_records(spark, data_dir).select(crawl).distinct().collect())
    for name in [*crawls, *crawls[:1]]:
        of_crawl = records(spark, data_dir, keep=("archive",)).where(crawl == name)
        add_crawl(ops.external_links(of_crawl), name, store)
    return stored_inlinks(spark, store) if crawls else spark.createDataFrame([], "domain string, year int, amount long, n_crawls long")


def crawl_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = ops.external_links(records(spark, data_dir, keep=("archive",)), keep=("archive",))
    return ops.crawl_link_changes(edges, raw_records(spark, data_dir).select("archive"))


def crawl_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index of all crawl records and read it back."""
    out = scratch_path(spark, "crawl-index")
    write_crawl_index(raw_records(spark, data_dir), out)
    return spark.read.parquet(out)


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of missing pages that others still link to and read it back."""
    out = scratch_path(spark, "dead-links")
    write_dead_links(raw_records(spark, data_dir), out)
    return spark.read.parquet(out)


def store_inlinks(spark: SparkSession, data_dir: str, min_links: int = MIN_LINKS) -> str:
    """Store the edge table in the extraction job's layout and run the reduction job; returns its output."""
    edges_path, out = scratch_path(spark, "edges"), scratch_path(spark, "inlinks")
    write_edges(external_links(spark, data_dir), edges_path)
    reduce_links_job(spark, edges_path, out, min_links)
    return out


def reduce_links(spark: SparkSession, data_dir: str, min_links: int = MIN_LINKS) -> DataFrame:
    return read_inlinks(spark, store_inlinks(spark, data_dir, min_links)).select("domain", "amount", "year")


def site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report on every linked site, written from the stored in-links and read back."""
    out = scratch_path(spark, "site-report")
    site_report_job(spark, store_inlinks(spark, data_dir), out)
    return spark.read.parquet(out)
