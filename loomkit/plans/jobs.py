"""Batch jobs that read files and write results, with a command-line entry point.

    python -m loomkit.plans.jobs char-count   <input> <output>
    python -m loomkit.plans.jobs term-count   <input> <output> [term ...]
    python -m loomkit.plans.jobs grep-count   <input> <output> [pattern]
    python -m loomkit.plans.jobs load-entities <csv> <output>
    python -m loomkit.plans.jobs extract-links <archives> <output>
    python -m loomkit.plans.jobs reduce-links  <edges> <output> [min_links]
    python -m loomkit.plans.jobs site-report   <in-links> <output>
    python -m loomkit.plans.jobs crawl-index   <archives> <output>
    python -m loomkit.plans.jobs dead-links    <archives> <output>
    python -m loomkit.plans.jobs add-crawl     <archives> <store> <crawl>
    python -m loomkit.plans.jobs rank-sites    <in-links> <output>
    python -m loomkit.plans.jobs index-phrases <corpus table> <index>
    python -m loomkit.plans.jobs find-phrases  <index> <output> phrase [phrase ...]

The text jobs read plain-text files line by line and write ``key<TAB>n`` lines; like the classic
MapReduce jobs they fail when the output folder exists. The link jobs write Parquet partitioned
by year and replace an existing output, so a rerun after a failure starts clean. Extraction
shuffles only the finished edges, to write each year into few files; reduction shuffles counts that
each task has combined. The site report and ranking read the stored in-links and never the archives.

``add-crawl`` keeps in-link counts in a store that grows by one crawl at a time. It reads the archives of
that crawl only and rewrites only what the same crawl brought before.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.operators import phrase_index
from loomkit.operators import tabular as tabular_ops
from loomkit.operators import text as text_ops
from loomkit.operators import web as web_ops
from loomkit.session import build_session
from loomkit.sources.csv import read_csv_text
from loomkit.sources.tables import path_exists
from loomkit.sources.warc import read_warc

EDGE_SCHEMA = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("link", T.StringType()), T.StructField("year", T.IntegerType())]
)
INLINK_SCHEMA = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("amount", T.LongType()), T.StructField("year", T.IntegerType())]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path``; blank lines kept, line terminators removed."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_key_counts(counts: DataFrame, path: str, key: str = "key", n: str = "n") -> None:
    """Write ``key<TAB>n`` lines in key order; fails if ``path`` exists."""
    lines = counts.orderBy(key).select(F.concat_ws("\t", F.col(key), F.col(n).cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_key_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row: the ``content`` of the files at ``path``, joined in name order ('' for none)."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("name"), "value")
    in_order = F.array_sort(F.collect_list(F.struct("name", "value")))
    return files.agg(F.array_join(F.transform(in_order, lambda f: f["value"]), "").alias("content"))


def write_char_count(lines: DataFrame, output_path: str) -> DataFrame:
    counts = text_ops.char_count(lines)
    write_key_counts(counts, output_path)
    return counts


def write_term_counts(lines: DataFrame, output_path: str, terms: Sequence[str]) -> DataFrame:
    counts = text_ops.term_counts(lines, terms)
    write_key_counts(counts, output_path)
    return counts


def char_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    return write_char_count(read_lines(spark, input_path), output_path)


def term_count_job(spark: SparkSession, input_path: str, output_path: str, terms: Sequence[str]) -> DataFrame:
    return write_term_counts(read_lines(spark, input_path), output_path, terms)


def grep_count_job(spark: SparkSession, input_path: str, output_path: str, pattern: str) -> DataFrame:
    """Write ``n<TAB>matched`` lines, largest count first, as the stock grep example does."""
    counts = text_ops.regex_match_counts(read_lines(spark, input_path), pattern)
    lines = counts.select(F.concat_ws("\t", F.col("n").cast("string"), F.col("matched")).alias("value"))
    lines.write.mode("errorifexists").text(output_path)
    return counts


def entity_csv_load_job(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Read the headered creature CSV as text, cast its numeric columns leniently, write Parquet."""
    typed = tabular_ops.type_creatures(read_csv_text(spark, csv_path))
    typed.write.mode("overwrite").parquet(output_path)
    return typed


def write_by_year(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Write ``df`` partitioned by year, replacing ``path``.

    Rows are rebalanced by year first, so each year is written by few tasks instead of one small
    file per task and year; adaptive execution splits a year that holds a large share of the rows
    and merges small ones. An empty result is written as one empty file that carries the schema, so the output always
    reads back, with or without an explicit schema.
    """
    df.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    out = jvm.org.apache.hadoop.fs.Path(path)
    fs = out.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    has_years = any(s.getPath().getName().startswith("year=") for s in fs.listStatus(out))
    if not has_years:
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


def extract_links_job(spark: SparkSession, archive_path: str, output_path: str) -> None:
    """Turn WARC archives into a year-partitioned dataset of cross-host edges."""
    raw = read_warc(spark, archive_path)
    edges = web_ops.external_links(web_ops.parse_records(raw))
    write_by_year(edges.select("domain", "link", "year"), output_path, EDGE_SCHEMA)


def write_edges(edges: DataFrame, output_path: str) -> None:
    """Write an edge table ``(domain, year, link)`` in the layout of ``extract_links_job``."""
    write_by_year(edges.select("domain", "link", "year"), output_path, EDGE_SCHEMA)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EDGE_SCHEMA).parquet(path)


def reduce_links_job(spark: SparkSession, input_path: str, output_path: str, min_links: int = 100) -> None:
    """Turn a stored edge dataset into year-partitioned in-link counts of at least ``min_links``."""
    edges = read_edges(spark, input_path).select("link", "year")
    counts = web_ops.inlink_counts(edges, min_links)
    write_by_year(counts.select("domain", "amount", "year"), output_path, INLINK_SCHEMA)


def read_inlinks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INLINK_SCHEMA).parquet(path)


STORE_SCHEMA = "domain string, amount long, year int, crawl string"


def add_crawl(edges: DataFrame, crawl: str, store: str) -> None:
    """Add the ``edges`` (``link``, ``year``) of one crawl to the in-link store, replacing what it brought before.

    The store is partitioned by year and crawl, so all other files stay as they are. It starts with its first crawl.
    """
    spark = edges.sparkSession
    counts = edges.groupBy("link", "year").agg(F.count("*").alias("amount")).select(F.col("link").alias("domain"), "amount", "year")
    if path_exists(spark, store):
        # A year that the crawl no longer has is replaced by a row that counts for nothing.
        earlier = spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("crawl") == crawl).select("year").distinct().collect()
        counts = counts.union(spark.createDataFrame([(None, 0, r["year"]) for r in earlier], "domain string, amount long, year int"))
    rows = counts.withColumn("crawl", F.lit(crawl)).hint("rebalance", "year")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "crawl").parquet(store)


def add_crawl_job(spark: SparkSession, archive_path: str, store: str, crawl: str) -> None:
    """Add the WARC archives of one crawl to the in-link store."""
    add_crawl(web_ops.external_links(web_ops.parse_records(read_warc(spark, archive_path))), crawl, store)


def stored_inlinks(spark: SparkSession, store: str) -> DataFrame:
    """Links per target host and year over all crawls in the store, and the number of crawls that have any."""
    rows = spark.read.schema(STORE_SCHEMA).parquet(store).where("amount > 0")
    return rows.groupBy("domain", "year").agg(F.sum("amount").alias("amount"), F.count("*").alias("n_crawls"))


def rank_sites_job(spark: SparkSession, inlinks_path: str, output_path: str, k: int = 20) -> None:
    """Write the ``k`` most linked sites of a stored in-link dataset, replacing an earlier ranking."""
    top = web_ops.top_sites(web_ops.site_suffix(read_inlinks(spark, inlinks_path)), k)
    top.write.mode("overwrite").parquet(output_path)


def site_report_job(spark: SparkSession, inlinks_path: str, output_path: str) -> None:
    """Write a report on every linked site from a stored in-link dataset, replacing an earlier one."""
    report = web_ops.site_report(web_ops.site_suffix(read_inlinks(spark, inlinks_path)))
    report.write.mode("overwrite").parquet(output_path)


def named_records(spark: SparkSession, archive_path: str) -> DataFrame:
    """The records of WARC archives; one without an id is known by its place."""
    place = F.concat_ws(":", "archive", "offset")
    return read_warc(spark, archive_path).withColumn("record_id", F.coalesce("record_id", place))


def crawl_index_job(spark: SparkSession, archive_path: str, output_path: str) -> None:
    """Write an index by URL of the captures in WARC archives, replacing an earlier one."""
    write_crawl_index(named_records(spark, archive_path), output_path)


def dead_links_job(spark: SparkSession, archive_path: str, output_path: str) -> None:
    """Write a report of missing pages that others in WARC archives still link to, replacing an earlier one."""
    write_dead_links(named_records(spark, archive_path), output_path)


def write_dead_links(records: DataFrame, output_path: str) -> None:
    web_ops.dead_links(records).write.mode("overwrite").parquet(output_path)


def write_crawl_index(records: DataFrame, output_path: str) -> None:
    web_ops.crawl_index(records).write.mode("overwrite").parquet(output_path)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loomkit-jobs", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("char-count", "term-count", "grep-count", "load-entities", "extract-links", "reduce-links", "site-report", "crawl-index", "dead-links", "add-crawl", "rank-sites", "index-phrases", "find-phrases"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        if name == "term-count":
            p.add_argument("terms", nargs="*", default=["The", "Thou", "Zephyr"])
        if name == "grep-count":
            p.add_argument("pattern", nargs="?", default="th[a-z]+")
        if name == "add-crawl":
            p.add_argument("crawl")
        if name == "find-phrases":
            p.add_argument("phrases", nargs="+")
        if name == "reduce-links":
            p.add_argument("min_links", nargs="?", type=int, default=100)
    args = parser.parse_args(argv)
    spark = build_session(f"loomkit-{args.job}")
    if args.job == "char-count":
        char_count_job(spark, args.input, args.output)
    elif args.job == "term-count":
        term_count_job(spark, args.input, args.output, args.terms)
    elif args.job == "grep-count":
        grep_count_job(spark, args.input, args.output, args.pattern)
    elif args.job == "load-entities":
        entity_csv_load_job(spark, args.input, args.output)
    elif args.job == "extract-links":
        extract_links_job(spark, args.input, args.output)
    elif args.job == "reduce-links":
        reduce_links_job(spark, args.input, args.output, args.min_links)
    elif args.job == "site-report":
        site_report_job(spark, args.input, args.output)
    elif args.job == "dead-links":
        dead_links_job(spark, args.input, args.output)
    elif args.job == "add-crawl":
        add_crawl_job(spark, args.input, args.output, args.crawl)
    elif args.job == "rank-sites":
        rank_sites_job(spark, args.input, args.output)
    elif args.job == "index-phrases":
        phrase_index.write_index(spark.read.parquet(args.input), args.output)
    elif args.job == "find-phrases":
        phrase_index.find_phrases(spark, args.input, args.phrases).write.mode("overwrite").parquet(args.output)
    else:
        crawl_index_job(spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
